"""Parquet tables that support atomic rewrites of a subset of their parts.

As in `lexloom.sources.versioned`, every write creates a new version folder. Here that folder holds only the changed
parts, and its commit marker is a manifest listing the files of all parts, whichever version holds them. A read is a
plain scan of the files of the requested parts.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from math import ceil
from typing import Any, NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.sources import files
from lexloom.sources.damage import CorruptTableError, is_damaged
from lexloom.sources.tables import create_empty_df
from lexloom.sources.versioned import COMMIT_MARKER, VersionedFolder, write_partitions

# Target number of rows per part. Updating a single row rewrites about this many.
PART_ROWS = 250_000
# New rows add a file to a part. A part with more files than this is compacted on its next rewrite.
MAX_FILES = 8


class Part(NamedTuple):
    """Manifest entry: table-relative `files`, row count (`rows`), mtime (`written`) and maximum key, if any (`last`)."""

    files: list[str]
    rows: int
    written: int
    last: Any


@dataclass(frozen=True)
class MultipartTable:
    """A snapshot of a table taken when opened, with the last writer's metadata in `notes`. Rows have a `part` column."""

    folder: VersionedFolder
    schema: str
    location: str | None
    parts: Mapping[int, Part] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def blank(cls, spark: SparkSession, path: str, schema: str) -> Self:
        """Open the table at `path` as if it were empty, for a full overwrite."""
        folder = VersionedFolder(spark, path)
        return cls(folder, f"{schema}, part int", folder.location())

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: str) -> Self:
        """Open the current version. A missing table is treated as empty."""
        table = cls.blank(spark, path, schema)
        return (
            replace(table, **_read_manifest(spark, table.location))
            if table.location
            else table
        )

    @property
    def row_count(self) -> int:
        return sum(part.rows for part in self.parts.values())

    @property
    def last_written(self) -> list[int]:
        """The numbers of the parts stored in the current version's folder."""
        version_prefix = f"{self.location}/".removeprefix(f"{self.folder.path}/")
        return [
            number
            for number, part in self.parts.items()
            if part.files[0].startswith(version_prefix)
        ]

    def read(self, numbers: Collection[int] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default. No other files are opened."""
        selected = self.parts.keys() if numbers is None else self.parts.keys() & numbers
        if not (
            paths := [
                f"{self.folder.path}/{name}"
                for number in selected
                for name in self.parts[number].files
            ]
        ):
            return create_empty_df(self.folder.spark, self.schema)
        try:
            return self.folder.spark.read.schema(self.schema).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise CorruptTableError(
                    f"{self.folder.path} has lost a file"
                ) from error
            raise

    def carried_over(self, numbers: Collection[int]) -> DataFrame:
        """Read the given parts for rewriting. Only fragmented parts are shuffled, to compact their files."""
        fragmented = {
            number
            for number in self.parts.keys() & numbers
            if len(self.parts[number].files) > MAX_FILES
        }
        unfragmented_df = self.read(set(numbers) - fragmented)
        return (
            unfragmented_df.union(self.read(fragmented).hint("rebalance", "part"))
            if fragmented
            else unfragmented_df
        )

    def rewrite(
        self,
        numbers: Collection[int],
        rows: DataFrame,
        key: Column | None = None,
        known: Mapping[int, tuple[int, Any]] | None = None,
        **notes: Any,
    ) -> Self:
        """Drop the given parts and add those in `rows`. If `key` is given, record its maximum for each new part.

        New parts are read back for statistics, unless `known` provides their row count and maximum key.
        Raises RuntimeError if another job has modified the table since it was opened.
        """
        spark = self.folder.spark
        version_path = self.folder.next_version()
        write_partitions(
            rows.withColumn("of", F.col("part")),
            version_path,
            ["of"],
            compression="zstd",
        )
        parts = {
            number: part for number, part in self.parts.items() if number not in numbers
        }
        paths_to_scan = [version_path]
        if known:
            parts |= {
                number: _listed(spark, f"{version_path}/of={number}", *stats)
                for number, stats in known.items()
            }
            written_parts = {
                int(name[3:])
                for name in files.list_names(spark, version_path)
                if name.startswith("of=")
            }
            paths_to_scan = [
                f"{version_path}/of={number}" for number in written_parts - known.keys()
            ]
        if paths_to_scan:
            parts |= _describe(
                spark.read.schema(self.schema).parquet(*paths_to_scan), key
            )
        if self.folder.location() != self.location:
            raise RuntimeError(
                f"Another job has written {self.folder.path} meanwhile; run this one again"
            )
        files.write_text(
            spark,
            f"{version_path}/{COMMIT_MARKER}",
            json.dumps({"parts": parts, "notes": notes}),
        )
        return replace(self, location=version_path, parts=parts, notes=notes)

    def check(self, thorough: bool = False) -> None:
        """Raise an error matching `is_corruption_error` unless all files open and row counts match the manifest.

        Values are decoded only for parts whose modification time differs from the manifest, or for all if `thorough`.
        """
        stored = self.read()
        # Hashing forces the row-count scan to decode every value as well.
        actual_parts = (
            _describe(stored, F.xxhash64(*stored.columns) if thorough else None)
            if self.parts
            else {}
        )
        if {number: part.rows for number, part in actual_parts.items()} != {
            n: part.rows for n, part in self.parts.items()
        }:
            raise CorruptTableError(f"{self.folder.path} has lost rows")
        modified_parts = {
            number
            for number, part in actual_parts.items()
            if part.written != self.parts[number].written
        }
        if modified_parts and not thorough and is_damaged(self.read(modified_parts)):
            raise CorruptTableError(
                f"{self.folder.path} holds values that can't be read"
            )


@dataclass(frozen=True)
class BucketSelection:
    """A subset of the buckets of a table that is partitioned into `count` buckets by the column named in `hashed`.

    `size` is the number of existing rows plus the number of incoming rows.
    """

    table: MultipartTable
    hashed: str
    numbers: Collection[int]
    count: int
    size: int = 0

    @classmethod
    def touched_by(
        cls,
        rows: DataFrame,
        table: MultipartTable,
        hash_column: str,
        part_rows: int = PART_ROWS,
    ) -> Self:
        """Select the buckets that `rows` map to, or all buckets for rebucketing whenever the table has doubled."""
        num_buckets = table.notes.get("buckets", 1)
        # Collects at most one row per bucket, regardless of input size.
        incoming_counts = dict(
            rows.groupBy(F.pmod(hash_column, F.lit(num_buckets))).count().collect()
        )
        total_rows = table.row_count + sum(incoming_counts.values())
        if (required_buckets := ceil(total_rows / part_rows)) > 2 * num_buckets:
            return cls(
                table, hash_column, range(num_buckets), required_buckets, total_rows
            )
        return cls(table, hash_column, incoming_counts, num_buckets, total_rows)

    def read(self) -> DataFrame:
        return self.table.read(self.numbers).drop("part")

    def write(
        self, rows: DataFrame, keeping: Column | None = None, **notes: Any
    ) -> MultipartTable:
        """Overwrite the selected buckets with `rows`, which must all map to them. Large buckets get several files.

        Existing rows that match `keeping` are retained, and aren't shuffled unless the table is rebucketed.
        """
        if keeping is None:
            bucketed_df = self._dealt(rows)
        elif self.count == self.table.notes.get("buckets"):
            bucketed_df = self._dealt(rows).unionByName(
                self.table.carried_over(self.numbers).where(keeping)
            )
        else:
            bucketed_df = self._dealt(rows.unionByName(self.read().where(keeping)))
        return self.table.rewrite(
            self.numbers, bucketed_df, buckets=self.count, **notes
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "part", F.pmod(self.hashed, F.lit(self.count)).cast("int")
        ).hint("rebalance", "part")


def list_referenced_folders(spark: SparkSession, location: str) -> set[str]:
    """Return the '<version>/<part>' folders that a committed version references. Empty if it has no manifest."""
    parts = (
        _read_manifest(spark, location)["parts"]
        if files.read_text(spark, f"{location}/{COMMIT_MARKER}")
        else {}
    )
    return {name.rpartition("/")[0] for part in parts.values() for name in part.files}


def _read_manifest(spark: SparkSession, location: str) -> dict[str, Mapping]:
    try:
        manifest = json.loads(files.read_text(spark, f"{location}/{COMMIT_MARKER}"))
        return manifest | {
            "parts": {
                int(number): Part(*part) for number, part in manifest["parts"].items()
            }
        }
    except (ValueError, KeyError, TypeError) as error:
        raise CorruptTableError(
            f"The list of files in {location} can't be read"
        ) from error


def _listed(spark: SparkSession, folder: str, rows: int, last: Any) -> Part:
    """Build the manifest entry for the part in `folder` from a directory listing, without opening its files."""
    mtimes = files.get_modification_times(spark, folder)
    relative_path = "/".join(folder.split("/")[-2:])
    data_files = [name for name in mtimes if not name.startswith(("_", "."))]
    return Part(
        [f"{relative_path}/{name}" for name in data_files],
        rows,
        max(mtimes[name] for name in data_files),
        last,
    )


def _describe(stored: DataFrame, key: Column | None = None) -> dict[int, Part]:
    """Scan `stored` and return a manifest entry for each part. Collects one row per part."""
    stats_df = stored.groupBy("part").agg(
        F.expr("collect_set(substring_index(_metadata.file_path, '/', -3))"),
        F.count("*"),
        F.expr("unix_millis(max(_metadata.file_modification_time))"),
        F.lit(None) if key is None else F.max(key),
    )
    return {number: Part(*stats) for number, *stats in stats_df.collect()}
