"""Estimate the size of a crawl before it starts."""

from pyspark.sql import DataFrame

from lexloom.extraction.listings import (
    HOME_PAGE,
    LAW_LISTING,
    get_province_totals,
    parse_listings,
)
from lexloom.operators.joins import union_all
from lexloom.operators.unnest import explode_range
from lexloom.plans.chunks import PAGES_PER_CHUNK, chunk_number
from lexloom.plans.frontier import is_front_page
from lexloom.session import checkpoint
from lexloom.sources.versioned import write_report


def count_provinces(listing_pages_df: DataFrame, report_path: str) -> DataFrame:
    """Return each province's reported law and page counts, always with a grand total row flagged `is_total`.

    Provinces without a parseable count have null counts and are written to `report_path`.
    """
    front_pages_df = checkpoint(
        parse_listings(
            listing_pages_df.where(is_front_page(1)), [HOME_PAGE, LAW_LISTING]
        )
    )
    counts_df = checkpoint(get_province_totals(front_pages_df))
    write_report(
        counts_df.where("total_docs IS NULL").select("region_code"), report_path
    )
    provinces_df = counts_df.selectExpr(
        "region_code", "false AS is_total", "total_docs", "total_pages"
    )
    grand_total_df = counts_df.selectExpr(
        "true AS is_total",
        "coalesce(sum(total_docs), 0) AS total_docs",
        "coalesce(sum(total_pages), 0) AS total_pages",
    )
    return union_all([provinces_df, grand_total_df])


def build_page_plan(
    totals_df: DataFrame, page_size: int, pages_per_chunk: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Return one row per listing page with its chunk number, an end-of-chunk flag and its expected document count."""
    pages_df = explode_range(totals_df, "total_pages", "page_no")
    return pages_df.withColumn(
        "chunk_no", chunk_number("page_no", pages_per_chunk)
    ).selectExpr(
        "scope",
        "region_code",
        "page_no",
        "chunk_no",
        f"page_no % {pages_per_chunk} = 0 OR page_no = total_pages AS closes_chunk",
        f"int(least({page_size}, total_docs - {page_size} * (page_no - 1))) AS expected_docs",
    )
