"""Streaming readers for the input tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lexloom.sources import files
from lexloom.sources.tables import SCHEMAS, Inputs
from lexloom.sources.versioned import VersionedTable

# Caps the micro-batch size, which also limits how many rows a single key can send to one task at a time.
FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, oldest first, using the schema of the input `table`.

    A file may not be splittable, and parsing a page costs far more than shuffling it. HTML pages are therefore
    repartitioned across all cores when `files_per_batch` is less than the number of cores.
    """
    df = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "fetch_id")
        if "html" in df.columns and files_per_batch < num_cores
        else df
    )


def replay_as_stream(
    inputs: Inputs, table: str, staging_path: str, num_batches: int = 3
) -> DataFrame:
    """Replay an existing table as a stream of roughly `num_batches` micro-batches, to backfill a job.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files in `staging_path`,
    which later calls reuse.
    """
    spark, path = inputs.spark, inputs.path(table)
    if _count_data_files(spark, path) < max(num_batches, 2):
        staging_table = VersionedTable(spark, staging_path, SCHEMAS[table])
        if not staging_table.exists():
            df = inputs.read(table)
            # Pages are parsed by the task that reads them, so each batch needs one file per core.
            file_count = num_batches * (
                spark.sparkContext.defaultParallelism if "html" in df.columns else 1
            )
            with staging_table.new_version() as version_dir:
                df.write.option(
                    "maxRecordsPerFile", ceil(df.count() / file_count)
                ).parquet(version_dir)
        path = staging_table.location()
    return read_file_stream(
        spark, path, table, max(ceil(_count_data_files(spark, path) / num_batches), 1)
    )


def _count_data_files(spark: SparkSession, path: str) -> int:
    return sum(
        not name.startswith(("_", ".")) for name in files.list_names(spark, path)
    )
