"""Diagnose the URLs that a full run would add to its failure ledger, without executing the run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.plans.collection import listed_urls, own_listings
from lexloom.plans.collectors import Collector
from lexloom.plans.outcomes import build_outcomes, parse_planned_fetches, plan_fetches
from lexloom.session import materialize
from lexloom.sources.tables import Inputs

# Problems that need the same crawler action map to one reason across portals. Others pass through unchanged.
_FAILURE_REASONS = {
    "not_fetched": "never_fetched",
    "no_full_text": "never_fetched",
    "no_tabs": "error_page",
    "no_details": "error_page",
}


def explain(crawl: Inputs, collector: Collector) -> DataFrame:
    """Return each listed `url` that yields no record, with its `scope`, `reason` and the failing page's `fetch_id`."""
    listings = materialize(own_listings(crawl.read("listing_pages"), collector))
    required_pages = collector.own_pages(crawl).where(collector.decides())
    planned_fetches = materialize(
        plan_fetches(listed_urls(listings, collector), required_pages, collector)
    )
    failures = build_outcomes(
        parse_planned_fetches(planned_fetches, required_pages, collector), collector
    ).where("problem IS NOT NULL")
    with_reasons = failures.withColumn("scope", F.lit(collector.scope)).replace(
        _FAILURE_REASONS, subset=["problem"]
    )
    return with_reasons.selectExpr("scope", "url", "problem AS reason", "fetch_id")
