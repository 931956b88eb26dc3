"""Archives of CSV chunks, deltas and snapshots, whose files may be out of order, incomplete or corrupt.

An archive is either a table holding the text of each file or a directory tree (`lexloom.sources.csv_folders`). Both
are converted to one row per CSV record, and all further processing uses those rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    csv_value,
    has_open_quote,
)
from lexloom.model import TABLES, Table
from lexloom.operators.joins import union_all
from lexloom.operators.unnest import unnest
from lexloom.session import materialize, new_scratch_folder
from lexloom.sources.versioned import write_partitions

# Names of the special files in an archive.
SNAPSHOT_FILE = "merged_result.csv"
LEDGER_FOLDER = "log"
LEDGER_FILE = "failed_urls.csv"
NON_CHUNK_FILES = (SNAPSHOT_FILE, "updated_result.csv")

# Maps each (scope, folder) to the table stored there.
FOLDER_TABLES = {
    (scope, table.folder): table for table in TABLES for scope in table.scopes
}

FILE_KEY = ["file_id", "scope", "folder"]


@dataclass(frozen=True)
class ArchiveContents:
    """An archive's `files` with their validation status, and the `records` of all files.

    A file's `status` is 'ok', 'empty' or 'unreadable', and `reason` explains why it isn't 'ok'. A file is accepted or
    rejected as a whole, so its `header`, `row_count` and `short_rows` are null unless it is 'ok'.
    """

    files: DataFrame
    records: DataFrame

    def table_rows(self, table: Table, scope: str | None = None) -> DataFrame:
        """Return the data rows of `table` for one or all scopes: `file_id`, `row_no`, `scope` and each field as a string.

        If no file is readable, the result is an empty DataFrame with the full schema.
        """
        return self.rows(
            belongs_to_table(table)
            & (F.lit(True) if scope is None else F.col("scope") == scope),
            table.headers,
        )

    def rows(self, condition: Column, headers: Mapping[str, str]) -> DataFrame:
        """Select columns by header name. Missing columns, empty fields and a short row's trailing fields are null."""
        positions = F.array(
            *(
                F.nullifzero(F.array_position("header", name)).cast("int")
                for name in headers.values()
            )
        )
        readable_files = self.files.where(condition & (F.col("status") == "ok")).select(
            "file_id", positions.alias("places")
        )
        rows_df = self.records.where(condition & (F.col("row_no") > 0)).join(
            readable_files, "file_id"
        )
        values = F.transform(
            F.expr("transform(places, place -> try_element_at(fields, place))"),
            csv_value,
        )
        field_exprs = (
            f"values[{index}] AS {field}" for index, field in enumerate(headers)
        )
        return rows_df.withColumn("values", values).selectExpr(
            "file_id", "row_no", "scope", *field_exprs
        )


@dataclass(frozen=True)
class Archive(ABC):
    """Base archive. `files` has one row per file, with its `file_id` (write order), `scope`, `folder` and `file_name`."""

    files: DataFrame

    @abstractmethod
    def records(self) -> DataFrame:
        """Return each record's `FILE_KEY`, `row_no` and `split_fields`, via `materialize_by_folder`. The header is row 0."""

    def ledgers(self) -> Self | None:
        """Return the files that list failed URLs, or None if this archive type has none."""
        return None

    def where(self, condition: Column) -> Self:
        return replace(self, files=self.files.where(condition))

    def snapshots(self) -> Self:
        """Return the latest snapshot file of each folder."""
        snapshot_files = self.files.where(F.col("file_name") == SNAPSHOT_FILE)
        latest_ids = snapshot_files.groupBy("scope", "folder").agg(
            F.max("file_id").alias("file_id")
        )
        return replace(self, files=snapshot_files.join(latest_ids, "file_id", "semi"))

    def read(self) -> ArchiveContents:
        """Parse all files once and validate each of them."""
        records = self.records()
        return ArchiveContents(
            materialize(_classify_files(self.files, records)), records
        )


class StoredArchive(Archive):
    """An archive whose `files` hold the full text of each file in the `content` column."""

    def records(self) -> DataFrame:
        record_texts = F.when(
            ~F.is_valid_utf8("content"), F.array(F.lit(None))
        ).otherwise(split_csv_records("content"))
        num_partitions = int(
            self.files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = self.files.repartition(num_partitions, "file_id")
        records = unnest(
            repartitioned_df, record_texts, "text", keep=FILE_KEY
        ).withColumn("row_no", F.col("pos") - 1)
        return materialize_by_folder(
            records.select(*FILE_KEY, "row_no", *split_fields(F.col("text")))
        )


def split_fields(record: Column) -> list[Column]:
    """Return a record's `fields` and `is_cut` (unclosed quote) columns. A null record represents invalid UTF-8."""
    return [
        split_csv_fields(record).alias("fields"),
        has_open_quote(record).alias("is_cut"),
    ]


def materialize_by_folder(records: DataFrame) -> DataFrame:
    """Materialize `records` in scratch storage, partitioned so that each folder can be read independently."""
    write_partitions(
        records,
        scratch_path := new_scratch_folder(records.sparkSession, "records"),
        ["scope", "folder"],
    )
    return records.sparkSession.read.schema(records.schema).parquet(scratch_path)


def belongs_to_table(table: Table) -> Column:
    """Return a predicate that matches the archive files belonging to `table`."""
    return F.col("scope").isin(*table.scopes) & (F.col("folder") == table.folder)


def _classify_files(files: DataFrame, records: DataFrame) -> DataFrame:
    counts_by_width = records.groupBy(
        *FILE_KEY, F.array_size("fields").alias("width")
    ).agg(F.expr("count(*) AS records"), F.expr("any(is_cut) AS is_cut"))
    headers = records.where("row_no = 0").select(
        *FILE_KEY, F.transform("fields", csv_value).alias("header")
    )
    by_file = union_all(
        [files.select(*FILE_KEY, "file_name"), counts_by_width, headers]
    ).groupBy(*FILE_KEY)
    reason = """CASE WHEN sum(records) IS NULL THEN 'no header'
                     WHEN any(records > 0 AND width IS NULL) THEN 'not UTF-8'
                     WHEN any(is_cut) THEN 'a quote never closes'
                     WHEN max(width) > size(max(header)) THEN 'a row is longer than the header' END AS reason"""
    widths = "collect_list(struct(width, records)) FILTER (WHERE width > 0) AS widths"
    summary_df = by_file.agg(
        *map(
            F.expr,
            ["max(file_name) AS file_name", "max(header) AS header", reason, widths],
        )
    )
    readable_file_exprs = {
        "header": "header",
        "row_count": "aggregate(widths, 0L, (total, w) -> total + w.records) - 1",
        "short_rows": "aggregate(widths, 0L, (total, w) -> total + IF(w.width < size(header), w.records, 0))",
    }
    return summary_df.selectExpr(
        *FILE_KEY,
        "file_name",
        "CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'no header' THEN 'empty' ELSE 'unreadable' END AS status",
        "reason",
        *(
            f"IF(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in readable_file_exprs.items()
        ),
    )
