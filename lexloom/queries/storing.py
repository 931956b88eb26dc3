"""Queries that compact, publish and partition the rows stored by earlier crawl runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.analytics.attempts import find_exhausted_urls
from lexloom.model import (
    DIRECTIVE_INFO,
    LAW_FILE,
    LAW_INFO,
    LAW_RELATION,
    SCOPES,
    TABLES,
    Table,
)
from lexloom.operators.compaction import explain_law_compaction
from lexloom.operators.joins import union_all
from lexloom.plans import chunks
from lexloom.plans.frontier import LEDGER_MODES
from lexloom.plans.publishing import Publication, manifest, publish, publish_table
from lexloom.plans.snapshots import (
    rebuild_snapshots,
    record_failures,
    write_sorted_copies,
)
from lexloom.session import checkpoint, map_concurrently, new_scratch_folder
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import SAVED_ROW_TABLES, Inputs


def compact_law_info(spark: SparkSession, folder: str) -> DataFrame:
    """Write each scope's law snapshot, keeping the latest version per law, then the most complete among duplicates."""
    return _snapshots(spark, folder, LAW_INFO).select(
        "scope", "position", "row_seq", *LAW_INFO.fields
    )


def compact_law_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Write each scope's deduplicated relations with sequential IDs starting at 1."""
    return _snapshots(spark, folder, LAW_RELATION).select(
        "scope", "id", "row_seq", *LAW_RELATION.fields
    )


def compact_law_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each scope's deduplicated attachment links with sequential IDs starting at 1."""
    return _snapshots(spark, folder, LAW_FILE).select(
        "scope", "id", "row_seq", *LAW_FILE.fields
    )


def compact_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directive snapshot, keeping the latest record for each directive."""
    return _snapshots(spark, folder, DIRECTIVE_INFO).select(
        "row_seq", *DIRECTIVE_INFO.fields
    )


def explain_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether compaction retains each law record, the reason, and the corresponding surviving row."""
    return explain_law_compaction(Inputs(spark, folder).read("law_records"))


def publish_law_info(spark: SparkSession, folder: str) -> DataFrame:
    """Export central and local law records as one CSV table. Local records take precedence on key conflicts."""
    return _compact_and_publish(spark, folder, LAW_INFO).rows.select(
        "scope", *LAW_INFO.fields
    )


def publish_law_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Export central, then local relations as one CSV table with new IDs, without deduplicating across scopes."""
    return _compact_and_publish(spark, folder, LAW_RELATION).rows.select(
        *LAW_RELATION.export_headers
    )


def publish_law_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export central, then local attachment links as one deduplicated CSV table with new IDs."""
    return _compact_and_publish(spark, folder, LAW_FILE).rows.select(
        *LAW_FILE.export_headers
    )


def publish_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Export the directive snapshot as CSV and return the rows read back from the exported files."""
    return _compact_and_publish(spark, folder, DIRECTIVE_INFO).read_back()


def publish_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all stored rows, export the four tables, and return a manifest of their row counts."""
    catalogue = _build_compacted_catalogue(spark, folder, *TABLES)
    return manifest(publish(catalogue, f"{catalogue.root}/published"))


def write_page_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Write law records from full runs in chunks of ten listing pages, and return one row per chunk."""
    return chunks.write_page_chunks(
        Inputs(spark, folder).read("law_records"), new_scratch_folder(spark, "chunks")
    )


def write_update_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Write each update run's rows as one delta per table, and return one row per delta."""
    inputs = Inputs(spark, folder)
    output_dir = new_scratch_folder(spark, "deltas")

    def write_table_deltas(table_name: str) -> DataFrame:
        deltas_df = chunks.write_run_deltas(
            inputs.read(table_name),
            inputs.read("crawl_runs"),
            f"{output_dir}/{table_name}",
        )
        return deltas_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(
        map_concurrently(spark, write_table_deltas, SAVED_ROW_TABLES.values())
    )


def update_failed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Update each scope's failed-URL ledger from the fetch attempt log, in both accumulate and replace modes."""
    inputs = Inputs(spark, folder)
    failures_df = checkpoint(find_exhausted_urls(inputs.read("fetch_attempts")))
    catalogues = {
        mode: Catalogue(spark, new_scratch_folder(spark, mode)).adopt(inputs)
        for mode in LEDGER_MODES
    }

    def update_ledger(mode_and_scope: tuple[str, str]) -> DataFrame:
        mode, scope = mode_and_scope
        record_failures(
            catalogues[mode], scope, failures_df.where(F.col("scope") == scope), mode
        )
        return (
            catalogues[mode]
            .failed_urls(scope)
            .selectExpr(f"'{mode}' AS mode", f"'{scope}' AS scope", "url")
        )

    ledgers_df = union_all(
        map_concurrently(
            spark,
            update_ledger,
            [(mode, scope) for mode in LEDGER_MODES for scope in SCOPES],
        )
    )
    old_ledger_df = (
        inputs.read("failed_urls").distinct().withColumn("was_listed", F.lit(True))
    )
    return ledgers_df.join(old_ledger_df, ["scope", "url"], "left").selectExpr(
        "mode", "scope", "url", "was_listed IS NOT NULL AS in_old_ledger"
    )


def _adopted(spark: SparkSession, folder: str) -> Catalogue:
    return Catalogue(spark, new_scratch_folder(spark, "catalogue")).adopt(
        Inputs(spark, folder)
    )


def _build_compacted_catalogue(
    spark: SparkSession, folder: str, *tables: Table
) -> Catalogue:
    catalogue = _adopted(spark, folder)
    rebuild_snapshots(catalogue, tables)
    return catalogue


def _snapshots(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    catalogue = _adopted(spark, folder)
    return write_sorted_copies(catalogue, table, f"{catalogue.root}/sorted")


def _compact_and_publish(spark: SparkSession, folder: str, table: Table) -> Publication:
    catalogue = _build_compacted_catalogue(spark, folder, table)
    return publish_table(catalogue, f"{catalogue.root}/published", table)
