"""Extract provinces, listing totals and document links from home and listing pages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.capture import (
    HREF,
    LINK,
    TEXT,
    Capture,
    every,
    first,
    parse_pages,
    parse_pages_by_kind,
    capture_struct,
)
from lexloom.functions.text import whole_number
from lexloom.functions.urls import resolve_url, url_path
from lexloom.model import LOCAL
from lexloom.operators.dedup import keep_last
from lexloom.operators.unnest import unnest


@dataclass(frozen=True)
class ListingLayout:
    """Configuration for extracting the links and document count from one kind of listing page.

    Attributes:
        page_kind: the kind of page this layout applies to.
        hrefs: captures an array with the href of each item, null for an item without one.
        skip: number of leading and trailing non-document items to drop, such as header and pager rows.
        counter: CSS selector for the element that shows the document count.
        counter_noise: regex for the text to strip from that element, leaving only the number.
        page_size: number of documents on a full page.
    """

    page_kind: str
    hrefs: Capture
    skip: tuple[int, int] = (0, 0)
    counter: str | None = None
    counter_noise: str = "[^0-9]"
    page_size: int = 1

    def captures(self) -> dict[str, Capture]:
        return {"hrefs": self.hrefs} | (
            {"counter": first(self.counter, TEXT)} if self.counter else {}
        )


# The selectors below must match the markup of the two portals.
HOME_PAGE = ListingLayout(
    "home", every("div.list-diaphuong div.container tr:nth-child(2) li", LINK)
)
LAW_LISTING = ListingLayout(
    page_kind="law_list",
    hrefs=every("ul.listLaw > li", LINK),
    counter="div#grid_vanban div.box-container div#tabVB_lv1 div.header ul li a.selected b",
    counter_noise="[.,]",
    page_size=30,
)
DIRECTIVE_LISTING = ListingLayout(
    page_kind="directive_list",
    hrefs=first(
        "div.document-content table.table.search-result", every("tr", first("td", LINK))
    ),
    # Skip the header row at the start, and the pager row and its nested table's row at the end.
    skip=(1, 2),
    counter="tr.grid-pager th.th-detail span",
    counter_noise=r"(?s)^.*\|",
    page_size=50,
)
_PAGER_CELL_SELECTOR = "table.table.search-result tr.grid-pager td table tr td"

LISTINGS_SCHEMA = (
    "fetch_id bigint, scope string, region_code string, page_kind string, page_no int,"
    " links array<string>, total_docs bigint, total_pages bigint"
)
_TOTALS_COLUMNS = ["scope", "region_code", "fetch_id", "total_docs", "total_pages"]


def parse_listings(
    pages_df: DataFrame,
    layouts: Sequence[ListingLayout] = (HOME_PAGE, LAW_LISTING, DIRECTIVE_LISTING),
    also: Sequence[str] = (),
) -> DataFrame:
    """Parse each fetched page that matches a layout into a `LISTINGS_SCHEMA` row, plus the columns named in `also`.

    `links` are absolute and in page order. The totals are null if the page's counter can't be parsed. The other
    functions in this module take these compact rows as input, so a job that calls several parses the HTML only once.
    """
    passthrough_columns = [
        "fetch_id",
        "scope",
        "region_code",
        "page_kind",
        "page_no",
        *also,
    ]
    parsed_df = parse_pages_by_kind(
        pages_df.select(*passthrough_columns, "url", "html"),
        {layout.page_kind: layout.captures() for layout in layouts},
    )
    hrefs = F.col("hrefs")
    total_docs = F.lit(None).cast("bigint")
    page_size = F.lit(1)
    for layout in layouts:
        matches_layout = F.col("page_kind") == layout.page_kind
        if any(layout.skip):
            length = F.greatest(F.array_size("hrefs") - sum(layout.skip), F.lit(0))
            hrefs = F.when(
                matches_layout, F.slice("hrefs", layout.skip[0] + 1, length)
            ).otherwise(hrefs)
        if layout.counter:
            reported_total = whole_number(
                F.regexp_replace("counter", layout.counter_noise, "")
            )
            total_docs = F.when(matches_layout, reported_total).otherwise(total_docs)
            page_size = F.when(matches_layout, layout.page_size).otherwise(page_size)
    links = F.transform(F.array_compact(hrefs), lambda href: resolve_url("url", href))
    listings_df = parsed_df.select(
        *passthrough_columns,
        F.coalesce(links, F.array()).alias("links"),
        total_docs.alias("total_docs"),
        page_size.alias("page_size"),
    )
    return listings_df.withColumn(
        "total_pages", F.expr("(total_docs + page_size - 1) div page_size")
    ).drop("page_size")


def regions(listings_df: DataFrame) -> DataFrame:
    """Return the provincial portals linked from each home page, including duplicates."""

    def is_province(url: Column) -> Column:
        return ~F.lower(url_path(url)).isin("", "tw")

    home_pages_df = listings_df.where(F.col("page_kind") == HOME_PAGE.page_kind)
    regions_df = unnest(
        home_pages_df, F.filter("links", is_province), "region_url", keep=["fetch_id"]
    )
    return regions_df.select(
        "fetch_id", "pos", url_path("region_url").alias("region_code"), "region_url"
    )


def get_provinces(listings_df: DataFrame) -> DataFrame:
    """Return the distinct `region_code` values across all home pages."""
    return regions(listings_df).select("region_code").distinct()


def explode_document_links(listings_df: DataFrame) -> DataFrame:
    """Return one row per document link, with its `fetch_id` and its `pos` on the page. Duplicates are kept."""
    list_pages_df = listings_df.where(F.col("page_kind") != HOME_PAGE.page_kind)
    return unnest(
        list_pages_df,
        F.col("links"),
        "url",
        keep=["fetch_id", "scope", "region_code", "page_no"],
    )


def get_law_totals(listings_df: DataFrame) -> DataFrame:
    """Return each law listing's totals from the latest fetch of its first page that has a valid count."""
    valid_df = listings_df.where(F.col("page_kind") == LAW_LISTING.page_kind).where(
        "page_no = 1 AND region_code IS NOT NULL AND total_docs IS NOT NULL"
    )
    return keep_last(
        valid_df.select(*_TOTALS_COLUMNS), ["region_code", "scope"], ["fetch_id"]
    )


def get_portal_total(fetches_df: DataFrame) -> DataFrame:
    """Return the totals of a portal's only listing from the latest fetch of its first page with a positive count."""
    valid_df = fetches_df.where("page_no = 1 AND total_docs > 0")
    return valid_df.orderBy(F.desc("fetch_id")).limit(1).select(*_TOTALS_COLUMNS)


def get_province_totals(listings_df: DataFrame) -> DataFrame:
    """Return each province on a home page with its listing totals, which are null if there is no valid count."""
    totals_df = (
        get_law_totals(listings_df)
        .where(F.col("scope") == LOCAL)
        .select("region_code", "total_docs", "total_pages")
    )
    return get_provinces(listings_df).join(totals_df, "region_code", "left")


def pager_links(pages_df: DataFrame) -> DataFrame:
    """Extract the numbered pagination links from each directive listing page."""

    def extract_page_number(button: Column) -> Column:
        return F.regexp_substr(button["href"], F.lit(r"(?<=Page\$)[0-9]+"))

    list_pages_df = pages_df.where(
        F.col("page_kind") == DIRECTIVE_LISTING.page_kind
    ).select("fetch_id", "page_no", "html")
    parsed_df = parse_pages(
        list_pages_df,
        buttons=every(
            _PAGER_CELL_SELECTOR, first("a", capture_struct(label=TEXT, href=HREF))
        ),
    )
    numbered_buttons = F.filter(
        "buttons", lambda button: F.isnotnull(extract_page_number(button))
    )
    buttons_df = unnest(
        parsed_df, numbered_buttons, "button", keep=["fetch_id", "page_no"]
    )
    target_page = extract_page_number(F.col("button")).try_cast("bigint")
    return buttons_df.select(
        "fetch_id", "pos", "page_no", "button.label", target_page.alias("target_page")
    )
