"""Versioned tables that are replaced atomically, so readers never see a missing or partially written table.

Each write goes to a new directory (`v000001`, `v000002` and so on) and finishes by adding a commit marker. Readers
use the latest committed version. Nothing is overwritten, so a job can replace a table it is reading, an interrupted
write leaves the previous version current, and no rename is needed on object stores.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.sources import files
from lexloom.sources.tables import create_empty_df

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMPLETE"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class VersionedFolder:
    """A set of files that is replaced atomically. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def location(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version_dirs = (
            f"{self.path}/{version}" for version in reversed(self.versions())
        )
        return next(
            (
                path
                for path in version_dirs
                if files.exists(self.spark, f"{path}/{COMMIT_MARKER}")
            ),
            None,
        )

    def exists(self) -> bool:
        return self.location() is not None

    def versions(self) -> list[str]:
        """List all version names, including uncommitted ones, oldest first."""
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if re.fullmatch(r"v\d{6}", name)
        ]

    def next_version(self) -> str:
        """Return an unused path for the next version, which becomes current once it contains `COMMIT_MARKER`."""
        versions = self.versions()
        return f"{self.path}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the directory for the next version, and commit it if the block exits without an error."""
        version_dir = self.next_version()
        yield version_dir
        files.write_text(self.spark, f"{version_dir}/{COMMIT_MARKER}")


class VersionedTable(VersionedFolder):
    """A versioned Parquet table, optionally partitioned by the column named in `filed_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        filed_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.filed_by = filed_by

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none. Later writes don't affect it."""
        location = self.location()
        return (
            self._load(location)
            if location
            else create_empty_df(self.spark, self.schema)
        )

    def write(self, rows: DataFrame) -> None:
        """Replace the table with `rows`."""
        with self.new_version() as version_dir:
            write_partitions(
                rows, version_dir, [self.filed_by] if self.filed_by else []
            )

    def computed_once(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, computing and writing it first if it doesn't exist."""
        if not self.exists():
            self.write(compute())
        return self.read()

    def partitions(self) -> list[str]:
        """List the current version's partition values as they appear in the directory names."""
        names = (
            files.list_names(self.spark, location)
            if (location := self.location())
            else []
        )
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{self.filed_by}=")
        ]

    def _load(self, version_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version_dir)


class CsvTable(VersionedTable):
    """A versioned UTF-8 CSV table. `headers` maps column names to CSV headers.

    Each task writes a part file with its own header row. If `file_name` is set, the table is written as a single file
    instead. That runs in one task, so it is intended for tables that will be opened in a desktop application.
    All values round-trip, except that empty strings are read back as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        headers: Mapping[str, str],
        file_name: str | None = None,
    ):
        self._types = {
            column: "bigint" if column == "id" else "string" for column in headers
        }
        super().__init__(
            spark,
            path,
            ", ".join(f"{column} {dtype}" for column, dtype in self._types.items()),
        )
        self.headers = headers
        self.file_name = file_name

    def write(self, rows: DataFrame) -> None:
        rows = rows.select(*self.headers).toDF(*self.headers.values())
        if self.file_name:
            indexed_df = rows.withColumn("_order", F.monotonically_increasing_id())
            rows = (
                indexed_df.repartition(1).sortWithinPartitions("_order").drop("_order")
            )
        with self.new_version() as version_dir:
            rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(version_dir)
            if self.file_name:
                (part_file,) = (
                    name
                    for name in files.list_names(self.spark, version_dir)
                    if name.startswith("part-")
                )
                files.rename(
                    self.spark,
                    f"{version_dir}/{part_file}",
                    f"{version_dir}/{self.file_name}",
                )

    def _load(self, version_dir: str) -> DataFrame:
        schema = ", ".join(
            f"`{header}` {self._types[column]}"
            for column, header in self.headers.items()
        )
        reader = self.spark.read.options(**_CSV_OPTIONS, multiLine=True)
        return reader.schema(schema).csv(version_dir).toDF(*self.headers)


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str | None = None,
) -> None:
    """Write `rows` as Parquet partitioned by `partition_cols`. `path` must be a new directory with no readers yet.

    Uses output committer v2 so each task commits its own files. By default the driver would move them all, one
    directory at a time.
    """
    writer = rows.write.partitionBy(*partition_cols).option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )
    writer.parquet(path, compression=compression)


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at `path` with `rows` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.write(rows)
    return table.read()


def write_report(rows: DataFrame, path: str) -> None:
    """Replace the human-readable CSV report at `path` with `rows`, using the column names as headers."""
    CsvTable(
        rows.sparkSession, path, {column: column for column in rows.columns}
    ).write(rows)
    log.info("Report written to %s", path)
