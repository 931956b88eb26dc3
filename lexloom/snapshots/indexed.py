"""Snapshots that aren't partitioned by key and need an index to find the rows that an upsert replaces.

The index is stored in `<snapshot>.keys`, hash-bucketed by key, and contains only columns copied from the snapshot.
Both are written with the same `edition`; if a job stops between the two writes, the index is rebuilt from the snapshot.
A snapshot that fits in one part needs no index, which would just be a single bucket with the same columns.
A delta with keys in every bucket also bypasses the index, to avoid reading and rewriting all of it. It reads those
columns from the snapshot instead, and the stale index is rebuilt by the next delta that benefits from it.
"""

import uuid
from abc import ABC, abstractmethod
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA
from lexloom.operators.compaction import get_latest_versions
from lexloom.operators.dedup import top_n_per_key
from lexloom.operators.joins import union_all, anti_join
from lexloom.session import materialize, scratch_scope, run_concurrently
from lexloom.snapshots.keyed import Snapshot
from lexloom.sources.parts import BucketSelection, MultipartTable


class IndexedSnapshot(Snapshot, ABC):
    """Base class that uses a key index to compute the rows to insert and delete. Subclasses apply the changes."""

    # Hash columns copied into the index.
    hashes: tuple[str, ...] = ("key_hash",)
    # SQL expressions for a row's location. Inserts and deletes shift locations, so the index can't store them.
    address: tuple[str, ...] = ()

    def rebuild(self, rows: DataFrame) -> None:
        with scratch_scope(self.spark):
            self._fill(
                self._described(
                    self._hashed(get_latest_versions(rows, self.table, ARRIVAL_COLUMNS))
                ),
                **_new_edition_metadata(),
            )

    def prepare(self) -> None:
        if self._index_buckets(stored := self._open()) > 1:
            self._new_index(stored)

    def merge(self, rows: DataFrame) -> None:
        stored = self._open()
        hashed_df = self._hashed(rows)
        num_buckets = self._index_buckets(stored)
        num_affected = _count_affected_buckets(hashed_df, num_buckets)
        if not num_affected:
            return
        maybe_affected = self._likely_in(hashed_df, "key_hash", stored.row_count)
        with scratch_scope(self.spark):
            if num_affected < num_buckets:
                self._merge_with_index(stored, hashed_df, maybe_affected)
            else:
                entries_df = self._entries(stored, *self.address).where(maybe_affected)
                self._apply(
                    stored,
                    self._changes(entries_df, hashed_df),
                    **_new_edition_metadata(),
                )

    def _merge_with_index(
        self, stored: MultipartTable, hashed_df: DataFrame, maybe_affected: Column
    ) -> None:
        index = BucketSelection.touched_by(
            hashed_df, self._index(stored), "key_hash", self.part_rows
        )
        entries_df = index.read().where(maybe_affected)
        notes = _new_edition_metadata()
        changes_df = self._changes(entries_df, hashed_df)
        run_concurrently(
            self.spark,
            lambda: self._apply(stored, changes_df, **notes),
            lambda: index.write(
                self._after(changes_df, entries_df), keeping=~maybe_affected, **notes
            ),
        )

    @abstractmethod
    def _fill(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the stored table with `rows`, which must be unique by key and have the `_described` columns."""

    @abstractmethod
    def _apply(
        self, stored: MultipartTable, changes_df: DataFrame, **notes: Any
    ) -> None:
        """Rewrite the parts affected by `changes_df`, the output of `_changes`."""

    def _described(self, hashed_df: DataFrame) -> DataFrame:
        """Add any derived columns that are stored in addition to the key hash."""
        return hashed_df

    def _changes(self, entries_df: DataFrame, hashed_df: DataFrame) -> DataFrame:
        """Materialize each key's latest incoming row (`is_added`) and the entry it replaces, skipping stale rows."""
        key_columns = ["key_hash", *self.table.key]
        latest_first = [F.desc(column) for column in ARRIVAL_COLUMNS]
        combined_df = union_all(
            [
                hashed_df.withColumn("is_added", F.lit(True)),
                entries_df.withColumn("is_added", F.lit(False)),
            ]
        )
        # A key has at most one index entry, so the top two rows include both it and the latest incoming row.
        candidates_df = top_n_per_key(
            combined_df, key_columns, ["is_added", *latest_first], 2
        ).drop("place")
        is_latest = (
            F.row_number().over(
                Window.partitionBy(*key_columns).orderBy(*latest_first, "is_added")
            )
            == 1
        )
        return materialize(
            self._described(
                candidates_df.withColumn("wins", is_latest)
                .where("wins = is_added")
                .drop("wins")
            )
        )

    def _after(self, changes_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Apply `changes_df` to the stored `rows`: drop the replaced rows and append all added rows."""
        unchanged_df = anti_join(rows, changes_df.where("NOT is_added"), self.table.key)
        return unchanged_df.unionByName(
            changes_df.where("is_added").select(*rows.columns)
        )

    def _index_buckets(self, stored: MultipartTable) -> int:
        return max(ceil(stored.row_count / self.part_rows), 1)

    def _entries(self, stored: MultipartTable, *extra_exprs: str) -> DataFrame:
        return stored.read().select(
            *self.table.key, *ARRIVAL_COLUMNS, *self.hashes, *map(F.expr, extra_exprs)
        )

    def _index(self, stored: MultipartTable) -> MultipartTable:
        index = MultipartTable.open(self.spark, f"{self.path}.keys", self._index_schema)
        return (
            index
            if index.notes.get("edition") == stored.notes["edition"]
            else self._new_index(stored)
        )

    def _new_index(self, stored: MultipartTable) -> MultipartTable:
        empty_index = MultipartTable.blank(
            self.spark, f"{self.path}.keys", self._index_schema
        )
        buckets = BucketSelection(
            empty_index, "key_hash", numbers=(), count=self._index_buckets(stored)
        )
        return buckets.write(self._entries(stored), edition=stored.notes["edition"])

    @property
    def _index_schema(self) -> str:
        key_fields = (f"{name} string" for name in self.table.key)
        hash_fields = (f"{name} bigint" for name in self.hashes)
        return ", ".join([*key_fields, ARRIVAL_SCHEMA, *hash_fields])


def _count_affected_buckets(hashed_df: DataFrame, num_buckets: int) -> int:
    """Count the distinct buckets that the keys in `hashed_df` map to."""
    buckets_df = hashed_df.select(F.pmod("key_hash", F.lit(num_buckets)))
    sample_size = 16 * num_buckets
    # Unless keys are heavily duplicated, the first rows suffice: they are the whole input or cover every bucket.
    sample = buckets_df.take(sample_size)
    if len(sample) < sample_size or len(set(sample)) == num_buckets:
        return len(set(sample))
    # Collects at most one row per bucket, regardless of input size.
    return len(buckets_df.distinct().collect())


def _new_edition_metadata() -> dict[str, Any]:
    return {"is_compacted": True, "edition": uuid.uuid4().hex}
