"""Queries that replay input tables through the streaming jobs in micro-batches and return the final stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.model import (
    ARRIVAL_COLUMNS,
    LAW_FILE,
    LAW_INFO,
    LAW_RELATION,
    LAW_TABLES,
    SCOPES,
    Table,
)
from lexloom.plans.publishing import publish, read_published_rows
from lexloom.plans.runs import update_scopes
from lexloom.plans.snapshots import record_failures, read_snapshot_rows
from lexloom.queries.collecting import known_urls
from lexloom.session import map_concurrently, new_scratch_folder
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import SAVED_ROW_TABLES, Inputs
from lexloom.streaming.arrivals import replay_as_stream
from lexloom.streaming.crawl import FetchHealth, NewUrlQueue, RetryQueue
from lexloom.streaming.job import StreamJob
from lexloom.streaming.law_feed import LawFeed
from lexloom.streaming.laws import LawAssembly, StatusChanges
from lexloom.streaming.publishing import publish_streams
from lexloom.streaming.snapshots import PortalSnapshot, TableSnapshot, merge_streams


def stream_new_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue each previously unknown URL exactly once as listing pages arrive."""
    return _replay_into_job(
        NewUrlQueue(spark, _create_stream_dir(spark)).knowing(
            known_urls(spark, folder)
        ),
        folder,
        "listing_pages",
    )


def stream_upsert_law_info(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming law records into the compacted law snapshot."""
    snapshot_df = _replay_into_job(
        TableSnapshot(Catalogue(spark, _create_stream_dir(spark)), LAW_INFO),
        folder,
        "law_records",
    )
    return snapshot_df.select("scope", "row_seq", *LAW_INFO.fields)


def stream_upsert_law_children(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming rows into the deduplicated relation and file snapshots, and return their union."""
    catalogue = Catalogue(spark, _create_stream_dir(spark))
    tables = (LAW_RELATION, LAW_FILE)
    merge_streams(
        catalogue, _create_input_streams(Inputs(spark, folder), catalogue.root, *tables)
    )
    return read_snapshot_rows(catalogue, tables).selectExpr(
        *("table_name", "scope", "id", "row_seq", "region_id", "item_id"),
        "coalesce(new_doc_code, doc_code) AS code",
        "coalesce(relation_item_id, download_url) AS target",
        "relation_type",
    )


def stream_publish_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a catalogue with rows from full runs, stream in the remaining rows, and return the published output."""
    inputs = Inputs(spark, folder)
    base_dir = _create_stream_dir(spark)
    full_runs_df = inputs.read("crawl_runs").where("run_kind = 'full'")
    seed_inputs = Inputs(spark, f"{base_dir}/starting")

    def write_seed_and_stream_rest(table_name: str) -> DataFrame:
        inputs.read(table_name).join(full_runs_df, "run_id", "semi").write.parquet(
            seed_inputs.path(table_name)
        )
        return replay_as_stream(
            inputs, table_name, f"{base_dir}/arrivals/{table_name}"
        ).join(full_runs_df, "run_id", "anti")

    streams = dict(
        zip(
            SAVED_ROW_TABLES,
            map_concurrently(
                spark, write_seed_and_stream_rest, SAVED_ROW_TABLES.values()
            ),
        )
    )
    catalogue = Catalogue(spark, f"{base_dir}/catalogue").adopt(seed_inputs)
    return read_published_rows(
        publish_streams(catalogue, streams, f"{base_dir}/published")
    )


def maintain_shared_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream full-run rows into one catalogue, apply a batch update, stream in the remaining rows, then publish."""
    inputs = Inputs(spark, folder)
    base_dir = _create_stream_dir(spark)
    catalogue = Catalogue(spark, f"{base_dir}/catalogue")
    streams = _create_input_streams(inputs, base_dir, *SAVED_ROW_TABLES)
    full_runs_df = inputs.read("crawl_runs").where("run_kind = 'full'")
    ledgers_df = inputs.read_optional("failed_urls")

    def merge_filtered_streams(name: str, join_type: str) -> None:
        merge_streams(
            catalogue,
            {
                table: df.join(full_runs_df, "run_id", join_type)
                for table, df in streams.items()
            },
            name,
        )

    def import_ledger(scope: str) -> None:
        record_failures(
            catalogue, scope, ledgers_df.where(F.col("scope") == scope), "replace"
        )

    map_concurrently(spark, import_ledger, SCOPES)
    merge_filtered_streams("full-runs", "semi")
    update_scopes(catalogue, inputs)
    merge_filtered_streams("other-runs", "anti")
    return read_published_rows(publish(catalogue, f"{base_dir}/published"))


def stream_directive_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Extract records from incoming directive pages and upsert them into the existing directive snapshot."""
    job = PortalSnapshot(
        Catalogue(spark, _create_stream_dir(spark)).adopt(Inputs(spark, folder))
    )
    return _replay_into_job(job, folder, "directive_pages")


def stream_law_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each law into the existing catalogue once all its tabs arrive, and flush the rest when the crawl ends.

    Returns the union of the record, relation and file snapshots.
    """
    inputs = Inputs(spark, folder)
    job = LawFeed(Catalogue(spark, _create_stream_dir(spark)).adopt(inputs))
    job.start(
        replay_as_stream(inputs, "law_pages", f"{job.folder}/arrivals")
    ).awaitTermination()
    job.settle()
    return read_snapshot_rows(job.catalogue, LAW_TABLES).drop(
        *ARRIVAL_COLUMNS, "match_key"
    )


def stream_assemble_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each law from its three tabs, which may arrive separately, late or more than once."""
    return _replay_into_job(
        LawAssembly(spark, _create_stream_dir(spark)), folder, "law_pages"
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly attempts, failures and latency per portal from the fetch attempt stream."""
    return _replay_into_job(
        FetchHealth(spark, _create_stream_dir(spark)), folder, "fetch_attempts"
    )


def stream_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a queue of failing URLs, each with its next retry time or a flag that retries are exhausted."""
    return _replay_into_job(
        RetryQueue(spark, _create_stream_dir(spark)), folder, "fetch_attempts"
    )


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each change in a law's validity status, correcting earlier output when records arrive late."""
    return _replay_into_job(
        StatusChanges(spark, _create_stream_dir(spark)), folder, "law_records"
    )


def _create_stream_dir(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "stream")


def _create_input_streams(
    inputs: Inputs, base_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    def create_stream(table: Table) -> DataFrame:
        return replay_as_stream(
            inputs, SAVED_ROW_TABLES[table], f"{base_dir}/arrivals/{table.name}"
        )

    return dict(zip(tables, map_concurrently(inputs.spark, create_stream, tables)))


def _replay_into_job(job: StreamJob, folder: str, table: str) -> DataFrame:
    return job.catch_up(
        replay_as_stream(Inputs(job.spark, folder), table, f"{job.folder}/arrivals")
    )
