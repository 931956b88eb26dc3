"""Per-period summaries for results that need a key's full history, without keeping it in a single state row.

The state store groups each key's rows by time period, and each batch emits a summary for every period it updated.
Summaries are stored in hash buckets by key. A hot key is therefore spread over as many state rows and tasks as it has
periods, and recomputing its result reads one summary per period instead of the raw rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.operators.joins import semi_join, anti_join
from lexloom.session import materialize
from lexloom.sources.parts import PART_ROWS, BucketSelection, MultipartTable

# A key's distinct rows within one period must fit in a single state row.
PERIOD_SECONDS = 60


@dataclass(frozen=True)
class PeriodSummaries:
    """The latest summary for each `key` and `period`, stored at `path`."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    part_rows: int = PART_ROWS

    def update(self, updates_df: DataFrame) -> DataFrame:
        """Upsert summaries and return all summaries for their keys. Only affected buckets are read and rewritten."""
        updates_df = materialize(
            updates_df.withColumn("key_hash", F.xxhash64(*self.key))
        )
        table = MultipartTable.open(
            self.spark, self.path, ", ".join(map(" ".join, updates_df.dtypes))
        )
        buckets = BucketSelection.touched_by(
            updates_df, table, "key_hash", self.part_rows
        )
        table = buckets.write(
            anti_join(buckets.read(), updates_df, [*self.key, "period"]).unionByName(
                updates_df
            )
        )
        return semi_join(table.read(table.last_written), updates_df, self.key)
