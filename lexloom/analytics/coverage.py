"""Crawl coverage: reconcile what the listings report with what was fetched and saved.

`listings` is the result of `lexloom.extraction.listings.parse_listings`. Most functions read it more than once,
so materialize or checkpoint it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.laws import ID_PARAMETER
from lexloom.extraction.listings import (
    LAW_LISTING,
    explode_document_links,
    get_law_totals,
)
from lexloom.functions.text import is_populated
from lexloom.functions.urls import query_id, url_region
from lexloom.model import LAW_INFO
from lexloom.operators.compaction import deduplicate_rows
from lexloom.operators.dedup import keep_last
from lexloom.operators.joins import skew_join
from lexloom.operators.ordering import OrderedGroups

_LISTING_KEY = ["scope", "region_code"]


def find_page_gaps(fetches: DataFrame, totals: DataFrame) -> DataFrame:
    """Find maximal ranges of expected pages that have yielded no links, and count the fetched pages in each.

    Gaps are derived from the fetched pages, so the cost doesn't depend on a listing's reported page count.
    """
    # A completed sentinel page just past the end closes the last gap.
    sentinels = totals.selectExpr(
        *_LISTING_KEY, "total_pages + 1 AS page_no", "true AS is_done"
    )
    pages = (
        _get_in_range_pages(fetches, totals)
        .select(*sentinels.columns)
        .unionByName(sentinels)
    )
    ordered = OrderedGroups.sort(pages, _LISTING_KEY, ["page_no"]).with_previous(
        "before", ["page_no"]
    )
    with_done_count = ordered.with_running_total(
        "done_so_far", F.expr("int(is_done)")
    ).rows()
    # Group each completed page with the failed pages immediately before it.
    gaps = with_done_count.groupBy(
        *_LISTING_KEY, F.expr("done_so_far - int(is_done)")
    ).agg(
        F.expr("min(coalesce(before.page_no, 0)) + 1 AS first_page"),
        F.expr("max(page_no) - 1 AS last_page"),
        F.expr("count_if(NOT is_done) AS fetched_pages"),
    )
    return gaps.where("first_page <= last_page").selectExpr(
        *_LISTING_KEY,
        "first_page",
        "last_page",
        "last_page - first_page + 1 AS page_count",
        "fetched_pages",
    )


def compute_listing_coverage(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each law listing's reported total with the distinct URLs listed, saved and retained by compaction."""
    fetches = filter_law_listings(listings).where("region_code IS NOT NULL")
    listed_urls = fetches.select(
        *_LISTING_KEY, F.explode_outer("links").alias("url")
    ).distinct()
    deduped = deduplicate_rows(records, LAW_INFO, within=["scope"]).selectExpr(
        "scope", "url", "true AS is_kept"
    )
    saved_urls = deduped.unionByName(
        records.selectExpr("scope", "url", "false AS is_kept")
    ).where("url IS NOT NULL")
    url_statuses = saved_urls.groupBy("scope", "url").agg(
        F.max("is_kept").alias("is_kept")
    )
    counts = (
        skew_join(listed_urls, url_statuses, ["scope", "url"], "left")
        .groupBy(*_LISTING_KEY)
        .agg(
            F.count("url").alias("listed_urls"),
            F.count("is_kept").alias("saved_urls"),
            F.count_if("is_kept").alias("kept_urls"),
        )
    )
    return counts.join(get_law_totals(listings), _LISTING_KEY, "left").selectExpr(
        *_LISTING_KEY,
        "total_docs AS announced_docs",
        "listed_urls",
        "saved_urls",
        "kept_urls",
        "try_divide(saved_urls, total_docs) AS coverage",
    )


def find_url_aliases(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Find listed URLs that match no record by URL, but match a saved law by region and id."""
    saved = records.where("url IS NOT NULL").withColumn("region", F.lower("region_id"))
    listed_urls = (
        explode_document_links(filter_law_listings(listings))
        .select("scope", "url")
        .distinct()
    )
    unmatched = listed_urls.join(
        saved.select("scope", "url").distinct(), ["scope", "url"], "anti"
    )
    keyed = unmatched.withColumns(
        {"region_id": url_region("url"), "item_id": query_id("url", ID_PARAMETER)}
    )
    law_keys = ["scope", "item_id", "region"]
    url_variants = saved.groupBy(*law_keys).agg(
        F.max_by("url", "row_seq").alias("saved_url"),
        F.count_distinct("url").alias("saved_spellings"),
    )
    candidates = keyed.where("item_id <> ''").withColumn("region", F.lower("region_id"))
    return skew_join(candidates, url_variants, law_keys).drop("region")


def find_delisted_laws(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Find saved laws missing from every listing in their scope, and flag whether their listing was fully crawled."""
    fetches = filter_law_listings(listings)
    totals = get_law_totals(listings)
    listed = (
        explode_document_links(fetches)
        .select(query_id("url", ID_PARAMETER).alias("item_id"), "scope")
        .distinct()
    )
    laws = keep_last(records.where(is_populated("item_id")), ["item_id", "scope"])
    counts = (
        _get_in_range_pages(fetches, totals)
        .groupBy(*_LISTING_KEY)
        .agg(F.count_if("is_done").alias("done_pages"))
    )
    progress = totals.join(counts, _LISTING_KEY, "left").selectExpr(
        "scope",
        "region_code AS region_id",
        "coalesce(done_pages, 0) = total_pages AS is_complete",
    )
    # Use a left join: an anti-join would be pushed down below `keep_last`, where the join key can be heavily skewed.
    flagged = laws.join(
        listed.withColumn("is_listed", F.lit(True)), ["item_id", "scope"], "left"
    )
    return skew_join(
        flagged.where("is_listed IS NULL"), progress, ["scope", "region_id"], "left"
    ).selectExpr(
        "scope",
        "item_id",
        "region_id",
        "url",
        "collected_at",
        "coalesce(is_complete, false) AS listing_complete",
    )


def filter_law_listings(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("page_kind") == LAW_LISTING.page_kind)


def _get_in_range_pages(fetches: DataFrame, totals: DataFrame) -> DataFrame:
    """Return fetched pages within their listing's reported range, flagging those where any fetch yielded a link."""
    pages = fetches.groupBy(*_LISTING_KEY, "page_no").agg(
        F.expr("any(size(links) > 0) AS is_done")
    )
    with_totals = skew_join(
        pages, totals.select(*_LISTING_KEY, "total_pages"), _LISTING_KEY
    )
    return with_totals.where("page_no BETWEEN 1 AND total_pages")
