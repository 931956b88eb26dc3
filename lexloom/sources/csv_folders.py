"""An archive stored as a directory tree of CSV files of any size; see `lexloom.sources.csv_splits`."""

import re
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.model import CENTRAL, DIRECTIVE, LOCAL
from lexloom.sources import files
from lexloom.sources.csv_archive import (
    FILE_KEY,
    FOLDER_TABLES,
    LEDGER_FILE,
    LEDGER_FOLDER,
    SNAPSHOT_FILE,
    Archive,
    split_fields,
    materialize_by_folder,
)
from lexloom.sources.csv_splits import read_csv_records
from lexloom.sources.tables import create_empty_df, create_local_df
from lexloom.sources.versioned import VersionedFolder

# Maps each scope to its top-level folder.
SCOPE_FOLDERS = {CENTRAL: "central_law", LOCAL: "local_law", DIRECTIVE: "directive"}

_FILES_SCHEMA = (
    "file_id bigint, scope string, folder string, file_name string, path string"
)
_RECORDS_SCHEMA = "file_id bigint, scope string, folder string, row_no int, fields array<string>, is_cut boolean"


@dataclass(frozen=True)
class FolderArchive(Archive):
    """An archive whose `files` each have a `path`. A multipart snapshot has one row per part file."""

    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, by_name: bool = False) -> Self:
        """Open the archive of CSV files in `<root>/{central_law,local_law,directive}/<folder>/`.

        Files are ordered by modification time. If a copy didn't preserve those times, pass `by_name` to order chunks
        before deltas and sort names in natural order. Once a folder has been merged, the latest committed result is
        used as its snapshot file.
        """
        root = files.qualify_path(spark, root)
        entries = sorted(
            (
                0 if by_name else mtime,
                _natural_sort_key(name),
                scope,
                folder,
                name,
                _natural_sort_key(path),
                path,
            )
            for scope, folder in FOLDER_TABLES
            for name, mtime, path in _list_files(spark, root, scope, folder)
        )
        logical_files = enumerate(
            groupby(entries, key=lambda entry: entry[2:5]), start=1
        )
        rows = [
            (file_id, *identity, part[-1])
            for file_id, (identity, parts) in logical_files
            for part in parts
        ]
        return cls(create_local_df(spark, rows, _FILES_SCHEMA), root)

    def ledgers(self) -> Self:
        spark = self.files.sparkSession
        paths = {
            scope: f"{self.root}/{name}/{LEDGER_FOLDER}/{LEDGER_FILE}"
            for scope, name in SCOPE_FOLDERS.items()
        }
        rows = [
            (file_id, scope, LEDGER_FOLDER, LEDGER_FILE, path)
            for file_id, (scope, path) in enumerate(paths.items())
        ]
        existing_rows = [row for row in rows if files.exists(spark, row[-1])]
        return replace(self, files=create_local_df(spark, existing_rows, _FILES_SCHEMA))

    def records(self) -> DataFrame:
        spark = self.files.sparkSession
        record_key = [*FILE_KEY, "row_no"]
        file_rows = sorted(
            self.files.select("file_id", "path").collect(),
            key=lambda row: (row[0], _natural_sort_key(row[1])),
        )
        if not file_rows:
            return create_empty_df(spark, _RECORDS_SCHEMA)
        part_paths = [
            [path for _, path in rows]
            for _, rows in groupby(file_rows, key=lambda row: row.file_id)
        ]
        raw_df = read_csv_records(spark, part_paths).join(self.files, "path")
        text = F.try_validate_utf8(F.col("text").cast("string"))
        is_complete = F.isnull("piece")
        parsed_cols = split_fields(F.when(is_complete, text))
        fragment = F.when(~is_complete, F.col("text")).alias("text")
        stored_df = materialize_by_folder(
            raw_df.select(*record_key, *parsed_cols, "piece", fragment)
        )

        # Reassemble records that span split boundaries. There is at most one per split.
        fragments_sql = (
            "sort_array(collect_list(struct(piece, string(text) AS text))).text"
        )
        merged_df = (
            stored_df.where(~is_complete)
            .groupBy(*record_key)
            .agg(F.expr(f"concat_ws('', {fragments_sql}) AS text"))
        )
        cross_split_df = merged_df.select(*record_key, *split_fields(text))
        return (
            stored_df.where(is_complete)
            .select(*cross_split_df.columns)
            .union(cross_split_df)
        )


def snapshot_path(root: str, scope: str, folder: str) -> str:
    """Return the path where a merge stores the folder's versioned snapshot."""
    return (
        f"{root}/{SCOPE_FOLDERS[scope]}/{folder}/{SNAPSHOT_FILE.removesuffix('.csv')}"
    )


def _list_files(
    spark: SparkSession, root: str, scope: str, folder: str
) -> list[tuple[str, int, str]]:
    """List (name, mtime, path) for a folder's CSV files, including the zero-length ones that Spark's readers skip."""
    path = f"{root}/{SCOPE_FOLDERS[scope]}/{folder}"
    entries = [
        (name, mtime, f"{path}/{name}")
        for name, mtime in files.get_modification_times(spark, path).items()
    ]
    if merged_path := VersionedFolder(
        spark, snapshot_path(root, scope, folder)
    ).location():
        entries = [entry for entry in entries if entry[0] != SNAPSHOT_FILE]
        entries += [
            (SNAPSHOT_FILE, 0, f"{merged_path}/{name}")
            for name in files.list_names(spark, merged_path)
        ]
    return [entry for entry in entries if entry[-1].endswith(".csv")]


def _natural_sort_key(name: str) -> tuple[bool, str]:
    return name.startswith("updated_result"), re.sub(
        "[0-9]+", lambda match: match[0].zfill(20), name
    )
