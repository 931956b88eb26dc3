"""Streaming ingestion into a catalogue of laws whose tabs are fetched separately.

Compaction never retracts a row. If a law were merged before its properties page arrived, the few fields from its full
text would overwrite a more complete record, and incorrect file rows would remain permanently. A law is therefore
buffered until every tab it links to has arrived, or until the caller signals that the crawl has finished.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.assembly import ASSEMBLED_SCHEMA, join_tabs, flag_missing_ids
from lexloom.extraction.laws import (
    FULLTEXT_PAGE,
    PROPERTIES_PAGE,
    RELATED_PAGE,
    parse_tabs,
)
from lexloom.model import LAW_FILE, LAW_INFO, LAW_RELATION, LAW_SCOPES
from lexloom.plans.collectors import COLLECTORS
from lexloom.plans.snapshots import record_failures
from lexloom.session import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)
from lexloom.sources.catalogue import Catalogue, RunPrecedence, Run
from lexloom.sources.upserts import UpsertTable
from lexloom.streaming.snapshots import CatalogueFeed

_FIRST_MISSING_TAB = f"""
    CASE WHEN NOT bool_or(page_kind = '{FULLTEXT_PAGE}') THEN '{FULLTEXT_PAGE}'
         WHEN NOT bool_or(page_kind = '{PROPERTIES_PAGE}') THEN '{PROPERTIES_PAGE}'
         WHEN NOT bool_or(page_kind = '{RELATED_PAGE}') AND bool_or(has_related) THEN '{RELATED_PAGE}' END"""
_IS_COMPLETE = "problem IS NULL AND awaited IS NULL"


class LawFeed(CatalogueFeed):
    """Merges law records, relations and files into the catalogue from a stream of fetched tabs.

    Each batch upserts the complete laws for which it contains a tab. Its rows take precedence over all earlier rows,
    and within a batch the most recently fetched law wins. As with any update, nothing is deleted: a later error page
    leaves the record in place, and a relation is retained even if a later fetch no longer includes it.

    The remaining laws are buffered in `held`, each with its error (`problem`) or missing tab (`awaited`). Spark's state
    store keeps the parsed result of each tab's latest fetch, never the HTML.
    """

    def __init__(self, catalogue: Catalogue, name: str = "fetched"):
        super().__init__(
            catalogue, LAW_INFO, f"{name}-law_pages", children=(LAW_RELATION, LAW_FILE)
        )
        schema = f"batch_id bigint, row_seq bigint, awaited string, {ASSEMBLED_SCHEMA}"
        self.held = UpsertTable(
            self.spark, f"{self.folder}/held", schema, ["url", "scope"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return flag_missing_ids(
            join_tabs(
                parse_tabs(stream_df),
                row_seq=F.max("fetch_id"),
                awaited=F.expr(_FIRST_MISSING_TAB),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_scope(scope: str) -> None:
            self._merge(
                scope,
                self._open_batch(scope, batch_id, RunPrecedence.ALONE),
                laws_df.where(_IS_COMPLETE),
            )

        with scratch_scope(self.spark):
            laws_df = materialize(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            run_concurrently(
                self.spark,
                lambda: map_concurrently(self.spark, merge_scope, LAW_SCOPES),
                lambda: self.held.write(
                    batch_id,
                    laws_df.where(f"NOT ({_IS_COMPLETE})"),
                    laws_df.where(_IS_COMPLETE),
                ),
            )

    def settle(self) -> None:
        """Flush the laws in `held` after the crawl ends, handling them as a batch update would. Stop the stream first.

        Laws with a usable full text are merged as is, and the rest are recorded in their scope's failure ledger for
        retry. A law is flushed only once unless another of its tabs arrives, so this method is idempotent.
        """
        with scratch_scope(self.spark):
            pending_df = materialize(self.held.read())
            # Collects only one row per scope.
            last_batches = pending_df.groupBy("scope").max("batch_id").collect()
            map_concurrently(
                self.spark, lambda row: self._settle(pending_df, *row), last_batches
            )

    def _settle(self, pending_df: DataFrame, scope: str, last_batch_id: int) -> None:
        flush_stream_id = f"{self._stream_id()}settled"
        next_batch_id = max(
            (
                run.batches.stop
                for run in self.catalogue.batch_runs(scope, flush_stream_id)
            ),
            default=0,
        )
        if last_batch_id >= next_batch_id:
            unflushed_df = pending_df.where(
                (F.col("scope") == scope) & (F.col("batch_id") >= next_batch_id)
            )
            record_failures(
                self.catalogue,
                scope,
                unflushed_df.where("problem IS NOT NULL"),
                "accumulate",
            )
            run = self.catalogue.open_batch(
                scope, flush_stream_id, last_batch_id, RunPrecedence.ALONE
            )
            self._merge(scope, run, unflushed_df.where("problem IS NULL"))

    def _merge(self, scope: str, run: Run, laws_df: DataFrame) -> None:
        scope_df = laws_df.where(F.col("scope") == scope)
        collector = COLLECTORS[scope]
        self._commit(
            scope,
            run,
            {
                table: collector.rows(scope_df, table, keep=["row_seq"])
                for table in self.tables
            },
        )
