"""Compute the URL frontier for incremental updates and maintain the ledger of failed URLs."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.listings import HOME_PAGE, explode_document_links, get_provinces
from lexloom.model import DIRECTIVE, DIRECTIVE_INFO, LAW_INFO, LOCAL
from lexloom.operators.compaction import deduplicate_rows
from lexloom.operators.joins import skew_join, union_all

# Number of pages that an update scans per listing. Page 1 holds the newest documents.
RECENT_PAGES = 20

LedgerMode = Literal["accumulate", "replace"]
LEDGER_MODES = get_args(LedgerMode)


def get_catalogued_urls(laws: DataFrame, directives: DataFrame) -> DataFrame:
    """Return the distinct `scope` and `url` pairs of the saved records that remain after compaction."""
    deduplicated_dfs = [
        deduplicate_rows(laws, LAW_INFO, within=["scope"]),
        deduplicate_rows(directives, DIRECTIVE_INFO).withColumn(
            "scope", F.lit(DIRECTIVE)
        ),
    ]
    return (
        union_all(df.select("scope", "url") for df in deduplicated_dfs)
        .where("url IS NOT NULL")
        .distinct()
    )


def is_front_page(recent_pages: int = RECENT_PAGES) -> Column:
    """Return a predicate matching home pages and the first `recent_pages` pages of each listing."""
    return F.col("page_no").between(1, recent_pages) | (
        F.col("page_kind") == HOME_PAGE.page_kind
    )


def filter_recent_listings(
    listings: DataFrame, recent_pages: int = RECENT_PAGES
) -> DataFrame:
    """Keep the fetches of the first `recent_pages` pages of each listing."""
    return listings.where(
        F.col("page_no").between(1, recent_pages)
        & (F.col("page_kind") != HOME_PAGE.page_kind)
    )


def filter_known_provinces(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Drop local-scope fetches whose region doesn't appear on any home page in `listings`."""
    flagged = skew_join(
        fetches,
        get_provinces(listings).withColumn("_named", F.lit(True)),
        ["region_code"],
        "left",
    )
    return flagged.where((F.col("scope") != LOCAL) | F.col("_named")).drop("_named")


def update_frontier(
    listings: DataFrame,
    known_urls: DataFrame,
    ledger: DataFrame,
    recent_pages: int = RECENT_PAGES,
) -> DataFrame:
    """Return each `scope` and `url` that is recently listed but not known (`is_new`), or in the ledger (`was_failed`).

    `known_urls` and `ledger` have the columns `scope` and `url`, and may contain duplicates. The three inputs are
    combined in one aggregation instead of two joins, so heavily duplicated URLs are reduced before the shuffle.
    """
    recent_links = explode_document_links(
        filter_known_provinces(filter_recent_listings(listings, recent_pages), listings)
    )
    urls_by_origin = {
        "listed": recent_links,
        "known": known_urls,
        "failed": ledger.where("url <> ''"),
    }
    tagged_urls = union_all(
        urls.selectExpr("scope", "url", f"'{origin}' AS origin")
        for origin, urls in urls_by_origin.items()
    )
    flagged = tagged_urls.groupBy("scope", "url").agg(
        F.expr("any(origin = 'listed') AND NOT any(origin = 'known') AS is_new"),
        F.expr("any(origin = 'failed') AS was_failed"),
    )
    return flagged.where("is_new OR was_failed")


def count_new_links(
    listings: DataFrame, known_urls: DataFrame, recent_pages: int = RECENT_PAGES
) -> DataFrame:
    """Count recently listed links and new links per listing, with per-scope totals flagged by `is_total`."""
    links = filter_recent_listings(listings, recent_pages).select(
        "scope", "region_code", F.explode_outer("links").alias("url")
    )
    link_counts = links.groupBy("scope", "region_code", "url").agg(
        F.count("url").alias("times")
    )
    distinct_known_urls = (
        known_urls.select("scope", "url").distinct().withColumn("is_known", F.lit(True))
    )
    return (
        skew_join(link_counts, distinct_known_urls, ["scope", "url"], "left")
        .groupingSets([["scope", "region_code"], ["scope"]], "scope", "region_code")
        .agg(
            F.expr("grouping(region_code) = 1 AS is_total"),
            F.expr("sum(times) AS listed_links"),
            F.expr("sum(IF(is_known, 0, times)) AS new_links"),
        )
    )


def build_next_ledger(
    ledger: DataFrame, failures: DataFrame, mode: LedgerMode
) -> DataFrame:
    """Return one scope's distinct, non-empty URLs to retry. `failures` extends or replaces `ledger`, per `mode`."""
    if mode not in LEDGER_MODES:
        raise ValueError(f"Unknown ledger mode: {mode!r}")
    dfs = [ledger, failures] if mode == "accumulate" else [failures]
    return union_all(df.select("url") for df in dfs).where("url <> ''").distinct()
