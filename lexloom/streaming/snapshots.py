"""Streaming jobs that merge rows into a catalogue, making them immediately visible to batch jobs and other streams."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexloom.extraction.portals import DIRECTIVE_PORTAL, Portal, read_documents
from lexloom.model import Table
from lexloom.plans.snapshots import (
    merge_into_snapshot,
    restore_snapshot,
    read_snapshot_rows,
)
from lexloom.session import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)
from lexloom.sources import files
from lexloom.sources.catalogue import Catalogue, RunPrecedence, Run
from lexloom.sources.upserts import UpsertTable
from lexloom.streaming.gathering import gather_batches
from lexloom.streaming.job import COMPACTION_INTERVAL, StreamJob


class CatalogueFeed(StreamJob):
    """Commits each batch to a catalogue as a separate run, saving its rows and merging them into the snapshot.

    After every batch, the snapshot equals the compaction of all rows so far and matches a full rebuild. Runs are named
    by stream ID and batch ID, which makes replays idempotent. Progress is stored under `streams/<name>` in the
    catalogue. Streams for different tables can run concurrently, but writers to the same table must run one at a time.
    """

    def __init__(
        self,
        catalogue: Catalogue,
        table: Table,
        name: str,
        children: Sequence[Table] = (),
    ):
        super().__init__(catalogue.spark, f"{catalogue.root}/streams/{name}")
        self.catalogue = catalogue
        self.table = table
        self.tables = (table, *children)

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> StreamingQuery:
        """Rebuild any missing or corrupt snapshots from the catalogue's rows, then start the query."""
        snapshots = product(self.table.scopes, self.tables)
        map_concurrently(
            self.spark,
            lambda snapshot: restore_snapshot(self.catalogue, *snapshot),
            snapshots,
        )
        if not files.exists(self.spark, self._id_path):
            files.write_text(self.spark, self._id_path, uuid.uuid4().hex)
        return super().start(stream_df, interval, fold_every)

    def read(self) -> DataFrame:
        """Read the table's snapshots across all scopes, with a `scope` column."""
        return read_snapshot_rows(self.catalogue, [self.table])

    def fold(self) -> None:
        """Compact deltas and consolidate past batch runs, so that a snapshot rebuild reads fewer directories."""
        super().fold()
        if files.exists(self.spark, self._id_path):
            consolidate_runs = partial(
                gather_batches,
                self.catalogue,
                stream_id=self._stream_id(),
                tables=self.tables,
            )
            map_concurrently(self.spark, consolidate_runs, self.table.scopes)

    def _open_batch(self, scope: str, batch_id: int, precedence: RunPrecedence) -> Run:
        return self.catalogue.open_batch(scope, self._stream_id(), batch_id, precedence)

    def _commit(
        self, scope: str, run: Run, table_dfs: Mapping[Table, DataFrame]
    ) -> None:
        """Save and merge each table's rows. Every DataFrame needs a `row_seq` column; child tables also need `pos`."""

        def commit_table(table: Table) -> None:
            pos_expr = "pos" if table is not self.table else "0 AS pos"
            run.save(
                table,
                table_dfs[table].selectExpr(
                    *table.fields, f"{run.number} AS run_no", "row_seq", pos_expr
                ),
            )
            merge_into_snapshot(
                self.catalogue, scope, table, run.rows(table), run.note_damage
            )

        if not run.is_merged():
            map_concurrently(self.spark, commit_table, table_dfs)
            run.mark_merged()

    def _stream_id(self) -> str:
        return files.read_text(self.spark, self._id_path)

    @property
    def _id_path(self) -> str:
        """Path of the stream ID file.

        Batch IDs restart when a checkpoint is lost. Storing the stream ID in the checkpoint resets it too, so new
        batches aren't skipped as already committed.
        """
        return f"{self.checkpoint_path}/_STREAM_ID"


class TableSnapshot(CatalogueFeed):
    """Maintains one catalogue table across all its scopes, from a stream of rows saved by a crawler.

    Like adopted rows, these rows are ordered by `row_seq` alone, regardless of which stream or batch delivers them,
    and have lower precedence than rows collected by the catalogue's own runs.
    """

    def __init__(self, catalogue: Catalogue, table: Table, name: str = "saved"):
        super().__init__(catalogue, table, f"{name}-{table.name}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df
            if "scope" in stream_df.columns
            else stream_df.withColumn("scope", F.lit(self.table.scopes[0]))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def commit_scope(scope: str) -> None:
            run = self._open_batch(scope, batch_id, RunPrecedence.WITH_ADOPTED)
            self._commit(
                scope, run, {self.table: batch_df.where(F.col("scope") == scope)}
            )

        map_concurrently(self.spark, commit_scope, self.table.scopes)


class PortalSnapshot(CatalogueFeed):
    """Maintains the latest record for each portal document (directives by default), from a stream of fetched pages.

    New records take precedence over everything in the catalogue when they arrive. Consecutive batches with no other
    run between them are ordered by `fetch_id`. A fetch that yields no record or no ID leaves the snapshot unchanged
    and is written to `quarantine`.
    """

    def __init__(
        self,
        catalogue: Catalogue,
        portal: Portal = DIRECTIVE_PORTAL,
        name: str = "fetched",
    ):
        super().__init__(catalogue, portal.table, f"{name}-{portal.detail_pages}")
        self.portal = portal
        quarantine_schema = "fetch_id bigint, url string, problem string"
        self.quarantine = UpsertTable(
            self.spark, f"{self.folder}/quarantine", quarantine_schema, ["fetch_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return read_documents(stream_df, self.portal)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        (scope,) = self.table.scopes
        run = self._open_batch(scope, batch_id, RunPrecedence.WITH_BATCHES)
        with scratch_scope(self.spark):
            fetches_df = materialize(batch_df)
            valid_df = fetches_df.where("problem IS NULL").withColumnRenamed(
                "fetch_id", "row_seq"
            )
            rejected_df = (
                fetches_df.where("problem IS NOT NULL")
                .select("fetch_id", "url", "problem")
                .distinct()
            )
            run_concurrently(
                self.spark,
                partial(self._commit, scope, run, {self.table: valid_df}),
                partial(self.quarantine.write, batch_id, rejected_df),
            )

    def read(self) -> DataFrame:
        """Read the snapshot with a `fetch_id` column, which is set for extracted records and null for adopted ones."""
        return (
            super()
            .read()
            .selectExpr(*self.table.fields, "IF(run_no > 0, row_seq, NULL) AS fetch_id")
        )


def merge_streams(
    catalogue: Catalogue, streams: Mapping[Table, DataFrame], name: str = "saved"
) -> None:
    """Merge the saved rows that have arrived on each table's stream since the last call with this `name`."""

    def merge_table(table: Table) -> None:
        TableSnapshot(catalogue, table, name).start(streams[table]).awaitTermination()

    map_concurrently(catalogue.spark, merge_table, streams)
