"""A merge-on-read table that a stream can upsert into without reading existing data.

Each batch writes only its changed rows, to `changes/<batch id>`. Reads merge them with the latest `base/<batch id>`,
and `fold` compacts them into a new base as a maintenance step. Both are versioned tables, so each batch commits
atomically and a replayed batch overwrites its earlier output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.sources import files
from lexloom.sources.tables import create_empty_df
from lexloom.sources.versioned import VersionedFolder, VersionedTable


class UpsertTable:
    """A table with the given `schema`, in which each `key` resolves to the rows of the latest batch that wrote it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._stored_schema = f"{schema}, _batch bigint, _is_removal boolean"

    def write(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key, and delete the keys in `cleared` that aren't in `rows`."""
        if (
            batch_id <= _get_last_compacted_batch_id(self.spark, self.path)
            or self._part("changes", batch_id + 1).exists()
        ):
            raise RuntimeError(
                f"{self.path} is past batch {batch_id}; has the stream lost its checkpoint?"
            )
        changes = rows.withColumn("_is_removal", F.lit(False))
        if cleared is not None:
            tombstones = cleared.selectExpr(*self.key, "true AS _is_removal")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._part("changes", batch_id).write(
            changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._resolved(self._live_parts()).drop("_batch", "_is_removal")

    def fold(self) -> None:
        """Compact the table into a new base to speed up reads. The last batch is excluded, as it may be replayed."""
        parts_to_compact = dict(sorted(self._live_parts().items())[:-1])
        if len(parts_to_compact) > 1:
            self._part("base", max(parts_to_compact)).write(
                self._resolved(parts_to_compact)
            )

    def _live_parts(self) -> dict[int, str]:
        """Return the folders of the latest base and all later changes, keyed by batch ID."""
        base_id = _get_last_compacted_batch_id(self.spark, self.path)
        change_ids = (
            batch_id
            for batch_id in _list_batch_ids(self.spark, f"{self.path}/changes")
            if batch_id > base_id
        )
        parts = {base_id: self._part("base", base_id)} | {
            batch_id: self._part("changes", batch_id) for batch_id in change_ids
        }
        return {
            batch_id: folder
            for batch_id, part in parts.items()
            if (folder := part.location())
        }

    def _part(self, kind: str, batch_id: int) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{kind}/{batch_id}", self._stored_schema
        )

    def _resolved(self, parts: dict[int, str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._stored_schema)
        rows = self.spark.read.schema(self._stored_schema).parquet(*parts.values())
        latest_batches = rows.groupBy(*self.key).agg(F.max("_batch").alias("_batch"))
        return skew_join(
            rows.where("NOT _is_removal"),
            latest_batches,
            latest_batches.columns,
            "semi",
        )


def list_compacted_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folders of the upsert table at `path` that its latest base has superseded."""
    base_id = _get_last_compacted_batch_id(spark, path)
    old_bases = [
        f"{path}/base/{batch_id}"
        for batch_id in _list_batch_ids(spark, f"{path}/base")
        if batch_id < base_id
    ]
    return old_bases + [
        f"{path}/changes/{batch_id}"
        for batch_id in _list_batch_ids(spark, f"{path}/changes")
        if batch_id <= base_id
    ]


def _get_last_compacted_batch_id(spark: SparkSession, path: str) -> int:
    base_ids = _list_batch_ids(spark, f"{path}/base")
    return next(
        (
            base_id
            for base_id in base_ids
            if VersionedFolder(spark, f"{path}/base/{base_id}").exists()
        ),
        -1,
    )


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Return the batch IDs in `folder`, newest first."""
    return sorted(
        (int(name) for name in files.list_names(spark, folder) if name.isdigit()),
        reverse=True,
    )
