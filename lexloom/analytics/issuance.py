"""Analytics on the issue dates, effective dates and validity periods of laws."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexloom.analytics.corpus import get_latest_laws, build_replacement_edges
from lexloom.functions.dates import iso_date
from lexloom.functions.text import fold, normalize_or_null
from lexloom.model import EXPIRED, IN_FORCE
from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint

UNKNOWN = "unknown"


def build_issuance_cube(records: DataFrame) -> DataFrame:
    """Build a cube of total, in-force and expired law counts by region, type and year. Rolled-up dimensions are null."""
    dimensions = {
        "region": normalize_or_null("region_id"),
        "doc_type": normalize_or_null("doc_type"),
        "issue_year": F.year(iso_date("issue_date")).cast("string"),
    }
    laws = get_latest_laws(records).select(
        *(
            F.coalesce(column, F.lit(UNKNOWN)).alias(name)
            for name, column in dimensions.items()
        ),
        fold("validity_status").alias("status"),
    )
    # Pre-aggregate, because the cube expands every input row into eight.
    counts = laws.groupBy(*dimensions).agg(
        F.count("*").alias("laws"),
        F.count_if(F.col("status") == IN_FORCE).alias("in_force"),
        F.count_if(F.col("status") == EXPIRED).alias("expired"),
    )
    return counts.cube(*dimensions).agg(
        *(F.sum(metric).alias(metric) for metric in ("laws", "in_force", "expired"))
    )


def compute_effective_lag(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute percentiles of days from issue to effective date per type, with rank error at most 1/`accuracy`."""
    lags = get_latest_laws(records).select(
        F.coalesce(normalize_or_null("doc_type"), F.lit(UNKNOWN)).alias("doc_type"),
        F.datediff(iso_date("effective_date"), iso_date("issue_date")).alias("lag"),
    )
    by_type = lags.where("lag IS NOT NULL").groupBy("doc_type")
    return by_type.agg(
        F.count("*").alias("laws"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("days"),
    ).selectExpr(
        "doc_type",
        "laws",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def compute_validity_periods(records: DataFrame, relations: DataFrame) -> DataFrame:
    """Compute each dated law's validity period, from its effective date to that of its earliest later replacement.

    `status_conflict` flags a law that has been replaced although the portal still reports it as in force.
    """
    laws = get_latest_laws(records).select(
        "item_id",
        F.coalesce(normalize_or_null("region_id"), F.lit(UNKNOWN)).alias("region"),
        iso_date("effective_date").alias("valid_from"),
        F.equal_null(fold("validity_status"), F.lit(IN_FORCE)).alias("called_in_force"),
    )
    dated = checkpoint(laws.where("valid_from IS NOT NULL"))
    edges = skew_join(
        build_replacement_edges(relations),
        dated.selectExpr("item_id AS target", "valid_from AS day"),
        ["target"],
    )
    successors = skew_join(
        edges, dated.selectExpr("item_id AS source", "valid_from"), ["source"]
    ).where("day > valid_from")
    end_dates = successors.groupBy(F.expr("source AS item_id")).agg(
        F.expr("min(struct(day, target)) AS ending")
    )
    return dated.join(end_dates, "item_id", "left").selectExpr(
        "item_id",
        "region",
        "valid_from",
        "ending.day AS valid_to",
        "ending.target AS ended_by",
        "ending IS NOT NULL AND called_in_force AS status_conflict",
    )


def count_valid_by_year(periods: DataFrame) -> DataFrame:
    """Count laws that took effect, ended and were valid at year end, for each region and year with a change."""
    events = periods.selectExpr(
        "region",
        "stack(2, year(valid_from), 1, 0, year(valid_to), 0, 1) AS (year, up, down)",
    )
    by_year = events.where("year IS NOT NULL").groupBy("region", "year")
    yearly_counts = by_year.agg(
        F.sum("up").alias("took_effect"), F.sum("down").alias("ended")
    )
    # Each window partition holds only one row per year.
    running_total = F.sum(F.expr("took_effect - ended")).over(
        Window.partitionBy("region").orderBy("year")
    )
    return yearly_counts.withColumn("valid_at_year_end", running_total)
