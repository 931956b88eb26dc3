"""Queries that extract and analyse data from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.analytics import coverage, quality, staleness
from lexloom.extraction import assembly, laws, listings, portals
from lexloom.extraction.laws import FULLTEXT_PAGE, PROPERTIES_PAGE, RELATED_PAGE
from lexloom.extraction.listings import (
    DIRECTIVE_LISTING,
    HOME_PAGE,
    LAW_LISTING,
    ListingLayout,
)
from lexloom.model import DIRECTIVE, LAW_INFO
from lexloom.plans import sizing
from lexloom.session import checkpoint, new_scratch_folder
from lexloom.sources.sinks import quarantine_invalid_rows
from lexloom.sources.tables import Inputs


def extract_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the provincial portals linked from each fetched home page, in page order."""
    return listings.regions(_load_listings(spark, folder, HOME_PAGE))


def extract_law_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the absolute URL of every item on each fetched law listing page, in page order."""
    links_df = listings.explode_document_links(
        _load_listings(spark, folder, LAW_LISTING)
    )
    return links_df.select("fetch_id", "pos", "scope", "region_code", "page_no", "url")


def extract_directive_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the absolute URL of every result row on each fetched directive listing page, in page order."""
    links_df = listings.explode_document_links(
        _load_listings(spark, folder, DIRECTIVE_LISTING)
    )
    return links_df.select("fetch_id", "pos", "page_no", "url")


def law_listing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's reported law count and the resulting page count."""
    return listings.get_law_totals(
        _load_listings(spark, folder, LAW_LISTING, only="page_no = 1")
    )


def directive_listing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directive and page counts reported by each fetched listing page, or zero if they can't be parsed."""
    return _load_listings(spark, folder, DIRECTIVE_LISTING).select(
        "fetch_id",
        "page_no",
        *(
            F.zeroifnull(column).alias(column)
            for column in ("total_docs", "total_pages")
        )
    )


def extract_pager_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the pagination links from each fetched directive listing page."""
    return listings.pager_links(Inputs(spark, folder).read_for_parsing("listing_pages"))


def count_local_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Return each province's reported law and page counts, plus a grand total, to size a crawl.

    Provinces without a parseable count have null counts and are also written to a report.
    """
    listing_pages_df = Inputs(spark, folder).read_for_parsing("listing_pages")
    return sizing.count_provinces(
        listing_pages_df, new_scratch_folder(spark, "uncounted-provinces")
    )


def plan_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crawler's work list: every law listing page with its chunk and expected document count."""
    return sizing.build_page_plan(
        law_listing_totals(spark, folder), LAW_LISTING.page_size
    )


def plan_directive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crawler's work list for the directive listing, which has 50 documents per page."""
    total_df = listings.get_portal_total(
        _load_listings(spark, folder, DIRECTIVE_LISTING, only="page_no = 1")
    )
    return sizing.build_page_plan(total_df, DIRECTIVE_LISTING.page_size).drop(
        "scope", "region_code"
    )


def listing_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of law listing pages that an interrupted or failing crawl has yet to fetch."""
    fetches_df = checkpoint(_load_listings(spark, folder, LAW_LISTING))
    return coverage.find_page_gaps(fetches_df, listings.get_law_totals(fetches_df))


def directive_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing directive listing page ranges, treating all fetches as one listing regardless of URL or region."""
    listing_key = {"scope": F.lit(DIRECTIVE), "region_code": F.lit("")}
    fetches_df = checkpoint(
        _load_listings(spark, folder, DIRECTIVE_LISTING).withColumns(listing_key)
    )
    return coverage.find_page_gaps(
        fetches_df, listings.get_portal_total(fetches_df)
    ).drop(*listing_key)


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each law listing's reported total with the number of URLs listed, saved and retained."""
    fetches_df = checkpoint(_load_listings(spark, folder, LAW_LISTING))
    return coverage.compute_listing_coverage(
        fetches_df, Inputs(spark, folder).read("law_records")
    )


def respelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed links that an update would treat as new but that are URL aliases of saved laws."""
    return coverage.find_url_aliases(
        _load_listings(spark, folder, LAW_LISTING),
        Inputs(spark, folder).read("law_records"),
    )


def delisted_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalogued laws that are no longer in any listing. Updates never delete, so nothing else detects them."""
    fetches_df = checkpoint(_load_listings(spark, folder, LAW_LISTING))
    return coverage.find_delisted_laws(
        fetches_df, Inputs(spark, folder).read("law_records")
    )


def resolve_law_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the properties and relations tab URLs on each fetched full-text page, so they can be fetched next."""
    return laws.extract_tab_links(_law_pages(spark, folder))


def unfetched_law_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Find tabs linked from a law's latest full-text page that were never fetched, leaving its record incomplete."""
    return assembly.find_unfetched_tabs(Inputs(spark, folder).read("law_pages"))


def extract_law_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one record from the label and value cells of each fetched properties page."""
    return laws.properties(_law_pages(spark, folder))


def extract_law_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the code, status and effective date from each full-text page, as a fallback for missing properties."""
    return laws.extract_fallback_details(_law_pages(spark, folder))


def extract_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the downloadable files from each fetched law page, flagging those in the preferred format."""
    return laws.attachments(_law_pages(spark, folder))


def extract_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the links to other laws, with their relation types, from each fetched relations page."""
    return laws.relations(_law_pages(spark, folder))


def page_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize properties page labels by region, to detect when a portal renames one that extraction depends on."""
    return quality.summarize_label_usage(
        laws.extract_property_labels(_law_pages(spark, folder))
    )


def extract_directive_info(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one record per fetched directive page. Fetches that yield no record are quarantined and counted."""
    documents_df = portals.read_documents(
        Inputs(spark, folder).read_for_parsing("directive_pages")
    )
    result = quarantine_invalid_rows(
        documents_df,
        F.col("problem") == "no_details",
        new_scratch_folder(spark, "directives"),
    )
    return result.accepted.drop("problem")


def assemble_law_records(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble one record per law from its latest tabs. Laws that yield no record are quarantined with the reason."""
    assembled_df = _load_assembled_laws(
        spark, folder, FULLTEXT_PAGE, PROPERTIES_PAGE
    ).drop("relations", "files")
    result = quarantine_invalid_rows(
        assembled_df, F.isnotnull("problem"), new_scratch_folder(spark, "laws")
    )
    return result.accepted.select("scope", "fetch_id", "source", *LAW_INFO.fields)


def assemble_law_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relations of each assembled law, with the keys and codes used in the relation table."""
    assembled_df = _load_assembled_laws(
        spark, folder, FULLTEXT_PAGE, PROPERTIES_PAGE, RELATED_PAGE
    ).withColumnRenamed("url", "doc_url")
    return assembly.relation_rows(assembled_df, keep=["scope", "doc_url"])


def assemble_law_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the download links of each assembled law, in the best available format."""
    assembled_df = _load_assembled_laws(
        spark, folder, FULLTEXT_PAGE, PROPERTIES_PAGE
    ).withColumnRenamed("url", "doc_url")
    return assembly.file_rows(assembled_df, keep=["scope", "doc_url"])


def stale_catalogue_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields that are changed or newly populated on the latest pages. Updates never refresh a known URL."""
    read = Inputs(spark, folder).read
    stale_directives_df = staleness.find_stale_directives(
        read("directive_pages"), read("directive_records")
    )
    return staleness.find_stale_laws(read("law_pages"), read("law_records")).union(
        stale_directives_df
    )


def _load_listings(
    spark: SparkSession, folder: str, layout: ListingLayout, only: str = "true"
) -> DataFrame:
    return listings.parse_listings(
        Inputs(spark, folder).read_for_parsing("listing_pages").where(only), [layout]
    )


def _load_assembled_laws(spark: SparkSession, folder: str, *tabs: str) -> DataFrame:
    return assembly.assemble_laws(
        assembly.get_latest_tabs(Inputs(spark, folder).read("law_pages"), tabs)
    )


def _law_pages(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read_for_parsing("law_pages")
