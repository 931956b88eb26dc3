"""Write rows as partitions that can be read or overwritten independently: full-run chunks and update deltas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.dates import minute_stamp
from lexloom.model import LOCAL
from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint
from lexloom.sources.sinks import PartitionedTable

PAGES_PER_CHUNK = 10
# Delta names are this prefix followed by the run's start time, to the minute.
DELTA_PREFIX = "updated_result_"


def chunk_number(page_no_col: str, pages_per_chunk: int = PAGES_PER_CHUNK) -> Column:
    """Return the 1-based chunk number of a listing page."""
    return F.expr(f"({page_no_col} - 1) div {pages_per_chunk} + 1")


def write_page_chunks(
    records: DataFrame, path: str, pages_per_chunk: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Write the law records that came from a listing page, partitioned by run, scope, region and chunk.

    Returns one row per chunk stored under `path`, with its page range, name and stored row count.
    """
    # Region IDs are dirty, case-sensitive text in which null differs from ''. A hash prevents folder name collisions.
    region_slug = F.regexp_extract(F.lower("region_id"), "[a-z0-9]{1,32}", 0)
    region_folder = F.concat_ws("-", region_slug, F.hex(F.xxhash64("region_id")))
    chunked = records.where("page_no >= 1").withColumns(
        {
            "region": region_folder,
            "chunk_no": chunk_number("page_no", pages_per_chunk).cast("int"),
        }
    )
    stored = _overwrite_partitions(
        chunked, path, ["run_id", "scope", "region", "chunk_no"]
    )

    listing_keys = ["run_id", "scope", "region_id"]
    chunk_stats = checkpoint(
        stored.groupBy(*listing_keys, "chunk_no").agg(
            F.max("page_no").alias("top"), F.count("*").alias("row_count")
        )
    )
    last_pages = chunk_stats.groupBy(*listing_keys).agg(F.max("top").alias("last_page"))
    page_ranges = skew_join(chunk_stats, last_pages, listing_keys).selectExpr(
        "*",
        f"(chunk_no - 1) * {pages_per_chunk} + 1 AS start_page",
        f"CAST(least(chunk_no * {pages_per_chunk}L, last_page) AS int) AS end_page",
    )
    chunk_name = F.concat_ws(
        "_",
        F.when(F.col("scope") == LOCAL, F.col("region_id")),
        F.format_string("info_output_%03d_%03d", "start_page", "end_page"),
    )
    return page_ranges.select(
        *listing_keys,
        "chunk_no",
        "start_page",
        "end_page",
        chunk_name.alias("chunk_name"),
        "row_count",
    )


def write_run_deltas(df: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Write the rows of each update run in `runs` as that run's delta.

    Returns one row per such delta stored under `path`, with its run, name and stored row count.
    """
    update_runs = runs.where("run_kind = 'update'").select(
        "run_id",
        "scope",
        F.concat(F.lit(DELTA_PREFIX), minute_stamp("started_at")).alias("delta_name"),
    )
    delta_rows = df.join(update_runs.drop("scope"), "run_id")
    stored = _overwrite_partitions(delta_rows, path, ["run_id", "delta_name"])
    return update_runs.join(
        stored.groupBy("run_id").agg(F.count("*").alias("row_count")), "run_id"
    )


def _overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str]
) -> DataFrame:
    """Overwrite the partitions present in `df` and return the whole table at `path`."""
    table = PartitionedTable(df.sparkSession, path, df.schema, partition_cols)
    table.replace_partitions(df)
    return table.read()
