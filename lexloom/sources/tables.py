"""Read the crawler's Parquet tables with explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexloom.model import DIRECTIVE_INFO, LAW_FILE, LAW_INFO, LAW_RELATION
from lexloom.sources import files

DETAIL_PAGES_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, html string"

SCHEMAS = {
    "crawl_runs": "run_id bigint, scope string, run_kind string, started_at timestamp",
    "listing_pages": (
        "fetch_id bigint, scope string, region_code string, page_kind string, page_no int, url string,"
        " fetched_at timestamp, html string"
    ),
    "law_pages": (
        "fetch_id bigint, scope string, region_code string, page_kind string, doc_url string, url string,"
        " fetched_at timestamp, html string"
    ),
    "directive_pages": DETAIL_PAGES_SCHEMA,
    "law_records": (
        f"row_seq bigint, run_id bigint, scope string, page_no int, collected_at timestamp, {LAW_INFO.schema}"
    ),
    "law_relations": f"row_seq bigint, run_id bigint, scope string, {LAW_RELATION.schema}",
    "law_files": f"row_seq bigint, run_id bigint, scope string, {LAW_FILE.schema}",
    "directive_records": (
        f"row_seq bigint, run_id bigint, page_no int, collected_at timestamp, {DIRECTIVE_INFO.schema}"
    ),
    "chunk_files": "file_id bigint, scope string, folder string, file_name string, content string",
    "fetch_attempts": (
        "attempt_id bigint, run_id bigint, scope string, region_code string, url string, attempt_no int,"
        " ok boolean, error_kind string, elapsed_ms int, attempted_at timestamp"
    ),
    "failed_urls": "url string, scope string",
}

# Maps each catalogue table to the input table holding the rows saved by earlier runs.
SAVED_ROW_TABLES = {
    LAW_INFO: "law_records",
    LAW_RELATION: "law_relations",
    LAW_FILE: "law_files",
    DIRECTIVE_INFO: "directive_records",
}

# Beyond this many readers per split, the cost of another read cancels out the gain in parsing parallelism.
_MAX_READERS = 8


@dataclass(frozen=True)
class Inputs:
    """A folder with one `<name>.parquet` file or directory per input table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Unknown names are treated as another portal's detail pages."""
        return self.spark.read.schema(SCHEMAS.get(name, DETAIL_PAGES_SCHEMA)).parquet(
            self.path(name)
        )

    def read_optional(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist."""
        return read_parquet_or_empty(self.spark, self.path(name), SCHEMAS[name])

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table whose rows will all be parsed; see `parallelize_scan`."""
        return parallelize_scan(self.read(name))

    def check_schema(self, name: str) -> None:
        """Raise ValueError if a declared column is missing from the stored table or has a different type."""
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"{self.path(name)} doesn't match its schema: {'; '.join(mismatches)}"
            )


def parallelize_scan(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a file scan without a shuffle, so rows are parsed in the tasks that read them.

    Parsing is far more expensive than reading. When cores would otherwise be idle, several tasks read the same split
    and each keeps one shard of its rows, chosen by hashing the first column, which should be a unique ID.
    """
    cores_per_split = df.sparkSession.sparkContext.defaultParallelism // max(
        df.rdd.getNumPartitions(), 1
    )
    num_readers = min(max(cores_per_split, 1), _MAX_READERS)
    # Codegen inlines numeric literals but not strings, so comparing strings lets all readers share one compiled class.
    shard = F.pmod(F.hash(df.columns[0]), F.lit(num_readers)).cast("string")
    return reduce(
        lambda acc, shard_df: acc.union(shard_df),
        (df.where(shard == str(i)) for i in range(num_readers)),
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it doesn't exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. With Arrow, the optimizer knows its size and reading it needs no job."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it from any query plan."""
    return spark.createDataFrame([], schema).limit(0)
