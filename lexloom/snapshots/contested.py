"""Snapshot of a table with a deduplication rule.

The latest version of every key is stored, even if a duplicate outranks it, because it can become visible again when
that duplicate is replaced. Duplicates share a hash bucket and are stored with their match key and score. Upserting a
row therefore reads two buckets, those of its new and old versions, and never renormalizes stored text.
Only groups that gain or lose a row are re-ranked, and rows without duplicates skip ranking.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS
from lexloom.operators.dedup import mark_most_complete, with_completeness
from lexloom.session import materialize, scratch_scope
from lexloom.snapshots.indexed import IndexedSnapshot
from lexloom.sources.parts import BucketSelection, MultipartTable


class DeduplicatedSnapshot(IndexedSnapshot):
    """A snapshot that hides duplicates. `read` also returns `match_key`, the sort key for exports."""

    hashes = ("key_hash", "group_hash")

    def reserves(self) -> DataFrame:
        """Return the current records that are hidden by a higher-ranked duplicate."""
        return self._shown(self._open(), "NOT is_kept")

    def take_over(self, rows: DataFrame) -> None:
        default_exprs = (
            "CAST(NULL AS array<string>) AS match_key",
            "0 AS score",
            "0 AS len_hint",
            "key_hash AS group_hash",
        )
        with scratch_scope(self.spark):
            self._fill(self._hashed(rows).selectExpr("*", *default_exprs))

    @property
    def _schema(self) -> str:
        dedup_schema = "match_key array<string>, score int, len_hint int, group_hash bigint, is_kept boolean"
        return f"{super()._schema}, {dedup_schema}"

    def _shown(self, stored: MultipartTable, condition: str = "is_kept") -> DataFrame:
        return (
            stored.read()
            .where(condition)
            .select(*self.table.fields, *ARRIVAL_COLUMNS, "match_key")
        )

    def _described(self, hashed_df: DataFrame) -> DataFrame:
        computed_hash = F.expr("nvl2(match_key, xxhash64(match_key), key_hash)")
        # Index entries have no text to normalize, so reuse their stored group hash.
        group_hash = (
            F.coalesce("group_hash", computed_hash)
            if "group_hash" in hashed_df.columns
            else computed_hash
        )
        return with_completeness(hashed_df, self.table.duplicates).withColumn(
            "group_hash", group_hash
        )

    def _fill(self, rows: DataFrame, **notes: Any) -> None:
        candidates_df = materialize(rows)
        buckets = BucketSelection.touched_by(
            candidates_df, self._blank(), "group_hash", self.part_rows
        )
        buckets.write(self._decided(candidates_df, buckets.size), **notes)

    def _apply(
        self, stored: MultipartTable, changes_df: DataFrame, **notes: Any
    ) -> None:
        buckets = BucketSelection.touched_by(
            changes_df, stored, "group_hash", self.part_rows
        )
        maybe_affected = self._likely_in(changes_df, "group_hash", stored.row_count)
        candidates_df = self._after(
            changes_df, buckets.read().where(maybe_affected).drop("is_kept")
        )
        buckets.write(
            self._decided(candidates_df, buckets.size - stored.row_count),
            keeping=~maybe_affected,
            **notes,
        )

    def _decided(self, candidates_df: DataFrame, estimated_rows: int) -> DataFrame:
        """Add the `is_kept` flag to `candidates_df`, which must contain complete duplicate groups."""
        maybe_duplicate = self._likely_in(
            candidates_df.groupBy("group_hash").count().where("count > 1"),
            "group_hash",
            estimated_rows,
        )
        flagged_df = mark_most_complete(
            candidates_df.where(maybe_duplicate),
            [*ARRIVAL_COLUMNS, "key_hash"],
            "is_kept",
        )
        return flagged_df.unionByName(
            candidates_df.where(~maybe_duplicate).withColumn("is_kept", F.lit(True))
        )
