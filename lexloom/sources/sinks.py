"""Sinks for overwriting individual partitions and quarantining invalid rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.operators.joins import skew_join
from lexloom.sources import files
from lexloom.sources.tables import create_empty_df
from lexloom.sources.versioned import COMMIT_MARKER, VersionedTable, write_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by `columns`, whose partitions can be overwritten independently.

    Each write creates a new `write=<number>` folder and commits all its partitions with one marker file. A partition
    is read from the latest committed write that contains it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    columns: Sequence[str]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Small partitions get one file and large ones are split."""
        folder = f"{self.path}/write={max(self._writes(), default=0) + 1}"
        write_partitions(df.hint("rebalance", *self.columns), folder, self.columns)
        files.write_text(self.spark, f"{folder}/{COMMIT_MARKER}")

    def read(self) -> DataFrame:
        folders = (f"{self.path}/write={write_id}" for write_id in self._writes())
        committed_folders = [
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{COMMIT_MARKER}")
        ]
        if not committed_folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("write", "integer")
        )
        df = reader.option("basePath", self.path).parquet(*committed_folders)
        if len(committed_folders) > 1:
            latest_writes = df.groupBy(*self.columns).agg(F.max("write").alias("write"))
            df = skew_join(df, latest_writes, latest_writes.columns, "semi")
        return df.drop("write")

    def _writes(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return [
            int(name.removeprefix("write="))
            for name in names
            if name.startswith("write=")
        ]


class QuarantineResult(NamedTuple):
    """The stored accepted and quarantined rows. Every input row is in exactly one of the two."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_invalid_rows(
    df: DataFrame, is_invalid: Column, path: str
) -> QuarantineResult:
    """Write `df` in one pass to `verdict=accepted` and `verdict=quarantined`, and log the number of invalid rows."""
    observation = Observation()
    labeled_df = df.withColumn(
        "verdict", F.when(is_invalid, "quarantined").otherwise("accepted")
    )
    table = VersionedTable(df.sparkSession, path, labeled_df.schema)
    with table.new_version() as folder:
        observed_df = labeled_df.observe(
            observation, F.expr("count_if(verdict = 'quarantined') AS bad")
        )
        observed_df.write.partitionBy("verdict").parquet(folder)
    if observation.get["bad"]:
        log.warning(
            "%d rows are quarantined in %s/verdict=quarantined",
            observation.get["bad"],
            folder,
        )
    stored_df = table.read()
    return QuarantineResult(
        *(
            stored_df.where(f"verdict = '{verdict}'").drop("verdict")
            for verdict in QuarantineResult._fields
        )
    )
