"""Source-specific configuration and parsing logic for the collection jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction import assembly
from lexloom.extraction.laws import FULLTEXT_PAGE, TAB_VALUES_SCHEMA, parse_tabs
from lexloom.extraction.listings import (
    HOME_PAGE,
    LAW_LISTING,
    ListingLayout,
    get_law_totals,
    get_portal_total,
    get_province_totals,
)
from lexloom.extraction.portals import DIRECTIVE_PORTAL, Portal, read_documents
from lexloom.model import (
    CENTRAL,
    LAW_DETAIL_FIELDS,
    LAW_FILE,
    LAW_RELATION,
    LAW_SCOPES,
    LAW_TABLES,
    LOCAL,
    Table,
)
from lexloom.operators.joins import skew_join
from lexloom.plans.frontier import LedgerMode, filter_known_provinces
from lexloom.sources.tables import Inputs


class Collector(ABC):
    """Base class that defines how one scope's documents are collected.

    Attributes:
        scope: the catalogue scope that the documents are written to.
        tables: the output tables; the first holds one record per document.
        layouts: the layouts of the listing pages that link to the documents.
        pages_table: the input table of document pages.
        page_key: the columns of `pages_table` that identify a page across fetches; the first is the URL as listed.
        values_schema: the output schema of `read_pages`.
        schema: the output schema of `documents`.
        details: the record fields parsed from a document's pages rather than derived from its URL.
        full_run_ledger: the ledger write mode for a full run. An update always replaces the ledger.
    """

    scope: str
    tables: tuple[Table, ...]
    layouts: tuple[ListingLayout, ...]
    pages_table: str
    page_key: tuple[str, ...]
    values_schema: str
    schema: str
    details: Sequence[str]
    full_run_ledger: LedgerMode

    @abstractmethod
    def owns_listing(self) -> Column:
        """Return a predicate matching the listing pages that belong to this collector."""

    @abstractmethod
    def due_fetches(self, listings: DataFrame) -> DataFrame:
        """Return the listing fetches that a full run extracts links from."""

    @abstractmethod
    def read_pages(self, pages: DataFrame) -> DataFrame:
        """Parse each fetch without a shuffle, returning its values with the `fetch_id` and the listed `url`."""

    @abstractmethod
    def documents(self, parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Assemble each `url`'s document from one parsed fetch per page, or set `problem` to the failure reason.

        The `keep` columns must be the same for all pages of a document, and are passed through.
        """

    def decides(self) -> Column:
        """Return a predicate matching the pages that are sufficient to determine whether a document has a `problem`."""
        return F.lit(True)

    def own_pages(self, crawl: Inputs) -> DataFrame:
        """Read the rows of `pages_table` that belong to this collector."""
        return crawl.read(self.pages_table)

    def rows(self, documents: DataFrame, table: Table, keep: list[str]) -> DataFrame:
        """Convert `documents` to rows of `table`, with the `keep` columns and each row's `pos` in its document."""
        return documents.selectExpr(*keep, "0 AS pos", *table.fields)

    def skipped_listings(self, listings: DataFrame) -> DataFrame | None:
        """Return the listings that a full run must skip, or None if this collector never skips any."""
        return None


class LawCollector(Collector):
    """Collector for central or provincial laws."""

    tables = LAW_TABLES
    layouts = (HOME_PAGE, LAW_LISTING)
    pages_table = "law_pages"
    page_key = assembly.TAB_KEY
    values_schema = f"url string, {TAB_VALUES_SCHEMA}"
    schema = assembly.ASSEMBLED_SCHEMA
    details = LAW_DETAIL_FIELDS
    full_run_ledger = "accumulate"

    def __init__(self, scope: str):
        if scope not in LAW_SCOPES:
            raise ValueError(f"Laws are in the scopes {LAW_SCOPES}, not in {scope!r}")
        self.scope = scope

    def owns_listing(self) -> Column:
        is_scope_listing = (F.col("page_kind") == LAW_LISTING.page_kind) & (
            F.col("scope") == self.scope
        )
        return (
            is_scope_listing | (F.col("page_kind") == HOME_PAGE.page_kind)
            if self.scope == LOCAL
            else is_scope_listing
        )

    def due_fetches(self, listings: DataFrame) -> DataFrame:
        page_counts = get_law_totals(listings).selectExpr(
            "scope", "region_code", "total_pages AS last_page"
        )
        eligible_listings = (
            filter_known_provinces(page_counts, listings)
            if self.scope == LOCAL
            else page_counts
        )
        return skew_join(listings, eligible_listings, ["scope", "region_code"]).where(
            "page_no BETWEEN 1 AND last_page"
        )

    def own_pages(self, crawl: Inputs) -> DataFrame:
        return super().own_pages(crawl).where(F.col("scope") == self.scope)

    def decides(self) -> Column:
        return F.col("page_kind") == FULLTEXT_PAGE

    def read_pages(self, pages: DataFrame) -> DataFrame:
        return parse_tabs(pages).withColumnRenamed("doc_url", "url")

    def documents(self, parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
        return assembly.flag_missing_ids(
            assembly.join_tabs(parsed_pages.withColumnRenamed("url", "doc_url"), keep)
        )

    def rows(self, documents: DataFrame, table: Table, keep: list[str]) -> DataFrame:
        if table is LAW_RELATION:
            return assembly.relation_rows(documents, keep)
        if table is LAW_FILE:
            return assembly.file_rows(documents, keep)
        return super().rows(documents, table, keep)

    def skipped_listings(self, listings: DataFrame) -> DataFrame | None:
        if self.scope != LOCAL:
            return None
        return (
            get_province_totals(listings)
            .where("total_docs IS NULL")
            .select("region_code")
        )


class PortalCollector(Collector):
    """Collector for the documents of a `Portal`, which has a single listing."""

    page_key = ("url",)
    full_run_ledger = "replace"

    def __init__(self, portal: Portal):
        self.portal = portal
        (self.scope,) = portal.table.scopes
        self.tables = (portal.table,)
        self.layouts = (portal.listing,)
        self.pages_table = portal.detail_pages
        self.values_schema = self.schema = (
            f"fetch_id bigint, problem string, {portal.table.schema}"
        )
        self.details = list(portal.fields)

    def owns_listing(self) -> Column:
        return F.col("page_kind") == self.portal.listing.page_kind

    def due_fetches(self, listings: DataFrame) -> DataFrame:
        last_page = get_portal_total(listings).agg(F.max("total_pages")).scalar()
        return listings.where(F.col("page_no").between(1, last_page)).withColumn(
            "region_code", F.expr("string(NULL)")
        )

    def read_pages(self, pages: DataFrame) -> DataFrame:
        return read_documents(pages, self.portal)

    def documents(self, parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
        return parsed_pages.select(
            *keep, "fetch_id", "problem", *self.portal.table.fields
        )


# The built-in collectors, by scope.
COLLECTORS: dict[str, Collector] = {
    collector.scope: collector
    for collector in (
        LawCollector(CENTRAL),
        LawCollector(LOCAL),
        PortalCollector(DIRECTIVE_PORTAL),
    )
}
