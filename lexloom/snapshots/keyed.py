"""Snapshot that keeps the latest row per key and serves as the base class for the other snapshot types."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, Table
from lexloom.operators.bloom import probably_among
from lexloom.operators.compaction import get_latest_versions
from lexloom.sources.damage import READ_ERRORS, is_corruption_error
from lexloom.sources.parts import PART_ROWS, BucketSelection, MultipartTable
from lexloom.sources.versioned import VersionedFolder

# Limit each Bloom filter to 8 MB, since all snapshots in a catalogue may be merging concurrently.
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class Snapshot:
    """The compacted `table` for one scope. Input and output rows have the table's fields and `ARRIVAL_COLUMNS`."""

    spark: SparkSession
    path: str
    table: Table
    part_rows: int = PART_ROWS

    def exists(self) -> bool:
        return VersionedFolder(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Return the current compacted rows, isolated from later writes. A missing snapshot reads as empty."""
        return self._shown(self._open())

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the same schema as `read`."""
        return self._shown(self._blank())

    def is_damaged(self, thorough: bool = False) -> bool:
        """Return whether a file is missing or corrupt; see `MultipartTable.check`. Possibly transient errors raise."""
        try:
            self._open().check(thorough)
        except READ_ERRORS as error:
            if is_corruption_error(error):
                return True
            raise
        return False

    def is_compacted(self) -> bool:
        """Return whether the snapshot is ready for `merge`: it exists and wasn't last written by `take_over`."""
        return self._open().notes.get("is_compacted", False)

    def rebuild(self, rows: DataFrame) -> None:
        """Compact `rows` and overwrite the snapshot with the result, regardless of its current state."""
        self._upsert(self._blank(), rows)

    def take_over(self, rows: DataFrame) -> None:
        """Overwrite the snapshot with `rows` as is, in arrival order, without compacting them."""
        hashed_df = self._hashed(rows)
        BucketSelection.touched_by(
            hashed_df, self._blank(), "key_hash", self.part_rows
        ).write(hashed_df)

    def prepare(self) -> None:
        """After a `rebuild`, run any setup that would otherwise be deferred to the first `merge`."""

    def merge(self, rows: DataFrame) -> None:
        """Upsert `rows` into the compacted snapshot. They may be out of order or already merged."""
        self._upsert(self._open(), rows)

    @property
    def _schema(self) -> str:
        return f"{self.table.saved_schema}, key_hash bigint"

    def _open(self) -> MultipartTable:
        return MultipartTable.open(self.spark, self.path, self._schema)

    def _blank(self) -> MultipartTable:
        return MultipartTable.blank(self.spark, self.path, self._schema)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self.table.fields,
            *ARRIVAL_COLUMNS,
            F.xxhash64(*self.table.key).alias("key_hash"),
        )

    def _shown(self, stored: MultipartTable) -> DataFrame:
        return stored.read().select(*self.table.fields, *ARRIVAL_COLUMNS)

    def _likely_in(
        self, rows: DataFrame, hash_column: str, target_row_count: int
    ) -> Column:
        """Return a Bloom filter predicate for `hash_column` values present in `rows`. False positives are possible.

        Only matches need a shuffle for the exact comparison. A small target table isn't worth filtering: all rows pass.
        """
        return (
            probably_among(rows, hash_column, _BLOOM_FILTER_WORDS)
            if target_row_count > self.part_rows // 5
            else F.lit(True)
        )

    def _upsert(self, stored: MultipartTable, rows: DataFrame) -> None:
        hashed_df = self._hashed(rows)
        buckets = BucketSelection.touched_by(
            hashed_df, stored, "key_hash", self.part_rows
        )
        if buckets.numbers or not stored.notes:
            maybe_affected = self._likely_in(hashed_df, "key_hash", stored.row_count)
            latest_df = get_latest_versions(
                buckets.read().where(maybe_affected).union(hashed_df),
                self.table,
                ARRIVAL_COLUMNS,
            )
            buckets.write(latest_df, keeping=~maybe_affected, is_compacted=True)
