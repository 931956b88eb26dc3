"""Reports on the crawler's fetch attempt log."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.analytics import attempts
from lexloom.operators.joins import union_all
from lexloom.session import new_scratch_folder
from lexloom.sources.tables import Inputs


def derive_url_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the region and document ID from each crawled URL, regardless of query string formatting."""
    return attempts.extract_url_keys(_read_fetch_attempts(spark, folder))


def attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether collection succeeded within the four allowed attempts, per run and URL."""
    return attempts.outcomes(_read_fetch_attempts(spark, folder))


def collection_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of attempted URLs that produced a saved record, per run."""
    inputs = Inputs(spark, folder)
    saved_df = union_all(
        inputs.read(name).select("run_id", "url")
        for name in ("law_records", "directive_records")
    )
    return attempts.compute_success_rates(
        inputs.read("crawl_runs"), _read_fetch_attempts(spark, folder), saved_df
    )


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of repeated fetch failures per portal, and count the documents affected by each outage."""
    return attempts.detect_outages(_read_fetch_attempts(spark, folder))


def approx_crawl_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct URLs attempted, per run and cumulatively.

    The estimates use one persisted sketch per run, so adding a run doesn't require rescanning old logs.
    """
    sketch_path = new_scratch_folder(spark, "url-sketches")
    attempts.append_url_sketches(_read_fetch_attempts(spark, folder), sketch_path)
    return attempts.estimate_distinct_urls(spark, sketch_path)


def _read_fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("fetch_attempts")
