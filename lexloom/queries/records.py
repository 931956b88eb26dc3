"""Data quality, history and analytics queries over the stored law records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.analytics import duplicates, history, issuance, quality
from lexloom.operators.dedup import keep_last
from lexloom.session import new_scratch_folder
from lexloom.sources.sinks import quarantine_invalid_rows
from lexloom.sources.tables import Inputs


def validate_law_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split law records into accepted and quarantined tables, and return one row per rule violation."""
    inputs = Inputs(spark, folder)
    inputs.check_schema("law_records")
    checked_df = quality.with_rule_violations(inputs.read_for_parsing("law_records"))
    result = quarantine_invalid_rows(
        checked_df, F.size("broken_rules") > 0, new_scratch_folder(spark, "validated")
    )
    return result.quarantined.select(
        "row_seq", F.explode("broken_rules").alias("rule"), "scope", "item_id"
    )


def normalize_law_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each law record's issue and effective dates, and flag unparseable values."""
    return quality.parse_law_dates(_records(spark, folder))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fill rate of each field by region, using the latest version of each law."""
    return quality.compute_fill_rates(
        keep_last(_records(spark, folder), ["item_id", "scope"])
    )


def cross_region_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find provincial laws that compaction drops only because another region has the same ID, or code and title."""
    return quality.find_region_collisions(_records(spark, folder))


def law_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each law's version history (SCD Type 2) from repeated crawls, with a validity period per version."""
    return history.versions(_records(spark, folder))


def catalogue_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between the last full run's snapshot and the current snapshot."""
    return history.diff_since_full_run(
        _records(spark, folder), Inputs(spark, folder).read("crawl_runs")
    )


def issuance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, in-force and expired laws by region, document type and issue year, with all subtotals."""
    return issuance.build_issuance_cube(_records(spark, folder))


def approx_effective_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of the lag from issue date to effective date, by document type."""
    return issuance.compute_effective_lag(_records(spark, folder))


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one cluster ID to all records of the same law, across item IDs, scopes and corrected titles."""
    return duplicates.cluster_by_identity(
        Inputs(spark, folder).read_for_parsing("law_records")
    )


def similar_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate laws that compaction misses because their titles differ by a typo or diacritics."""
    return duplicates.find_similar_titles(_records(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("law_records")
