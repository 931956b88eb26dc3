"""Extraction for portals that show each document on a single page, as a table of labels and values.

The directive portal is one example. To add another, define a `Portal` for it; the jobs in
`lexloom.plans.collection` then collect, compact and update it like the built-in ones.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.capture import LINK, PRESENT, TEXT, first, parse_pages
from lexloom.extraction.grid import capture_labelled_rows
from lexloom.extraction.listings import DIRECTIVE_LISTING, ListingLayout
from lexloom.functions.dates import day_first_date
from lexloom.functions.urls import link_id, resolve_url
from lexloom.model import MISSING_VALUE, DIRECTIVE_INFO, Table


@dataclass(frozen=True)
class LabelledField:
    """A field that is read from the last row whose first cell is exactly `label`.

    `read` receives the text of the row's second cell and the href of the row's first link. A null result becomes '-'.
    """

    label: str
    read: Callable[[Column, Column], Column] = lambda text, href: text


def date_field(label: str, separator: str = "/") -> LabelledField:
    """Define a field that parses a day-first date and stores it as yyyy-MM-dd."""
    return LabelledField(
        label, lambda text, href: day_first_date(text, separator).cast("string")
    )


def link_field(label: str) -> LabelledField:
    """Define a field that resolves the row's first link to an absolute URL."""
    return LabelledField(label, lambda text, href: resolve_url("url", href))


@dataclass(frozen=True)
class Portal:
    """Portal-specific extraction configuration.

    Attributes:
        table: the output table, which must have exactly one scope. Its fields must be `id_field`, `url` and
            the keys of `fields`.
        listing: the layout of the portal's listing pages.
        detail_pages: the input table of detail pages, with `fetch_id`, `url`, `fetched_at` and `html`.
        id_field: the field that holds the document ID.
        id_parameter: the URL query parameter that holds the document ID.
        marker: CSS selector for an element present on every valid detail page and absent from error pages.
        sheets: CSS selectors for the label-value table, tried in order.
        fields: how to extract each remaining field from that table.
    """

    table: Table
    listing: ListingLayout
    detail_pages: str
    id_field: str
    id_parameter: str
    marker: str
    sheets: tuple[str, ...]
    fields: Mapping[str, LabelledField]

    def __post_init__(self) -> None:
        if len(self.table.scopes) != 1:
            raise ValueError(
                f"The table of a portal needs exactly one scope, not {self.table.scopes}"
            )
        if mismatched_fields := {self.id_field, "url", *self.fields} ^ set(
            self.table.fields
        ):
            raise ValueError(
                f"The portal and its table {self.table.name} disagree on {sorted(mismatched_fields)}"
            )


# The selectors and labels must match the directive portal's markup.
DIRECTIVE_PORTAL = Portal(
    table=DIRECTIVE_INFO,
    listing=DIRECTIVE_LISTING,
    detail_pages="directive_pages",
    id_field="doc_id",
    id_parameter="docid",
    marker="#ctrl_190596_91_Content",
    sheets=(
        "div#ctrl_190596_91_Content table",
        "div#block_detail table:nth-of-type(2)",
    ),
    fields={
        "doc_code": LabelledField("Số ký hiệu"),
        "issue_date": date_field("Ngày ban hành", "-"),
        "effective_date": date_field("Ngày có hiệu lực", "-"),
        "doc_type": LabelledField("Loại văn bản"),
        "issuer": LabelledField("Cơ quan ban hành"),
        "signer": LabelledField("Người ký"),
        "subject": LabelledField("Trích yếu"),
        "download_url": link_field("Tài liệu đính kèm"),
    },
)


def read_documents(pages: DataFrame, portal: Portal = DIRECTIVE_PORTAL) -> DataFrame:
    """Parse detail pages into one row per fetch, with `fetch_id`, `problem` and the fields of the portal's table.

    `problem` is 'no_details' if the page yields no record, 'no_id' if its URL has no document ID, and null otherwise.
    """
    rows_capture = capture_labelled_rows(
        [field.label for field in portal.fields.values()], value=TEXT, whole=LINK
    )
    table_captures = {
        f"sheet_{index}": first(selector, rows_capture)
        for index, selector in enumerate(portal.sheets)
    }
    parsed_df = parse_pages(
        pages.select("fetch_id", "url", "html"),
        marked=first(portal.marker, PRESENT),
        **table_captures,
    )
    keyed_df = parsed_df.select(
        "fetch_id",
        "url",
        link_id("url", portal.id_parameter).alias(portal.id_field),
        F.when(F.col("marked"), F.coalesce(*table_captures)).alias("sheet"),
    )
    problem = F.when(F.isnull("sheet"), "no_details").when(
        F.col(portal.id_field) == MISSING_VALUE, "no_id"
    )
    values = {
        name: _extract_field_value(field, F.get("sheet", index))
        for index, (name, field) in enumerate(portal.fields.items())
    }
    return keyed_df.withColumns({"problem": problem, **values}).select(
        "fetch_id", "problem", *portal.table.fields
    )


def _extract_field_value(field: LabelledField, row: Column) -> Column:
    return F.coalesce(field.read(row["value"], row["whole"]), F.lit(MISSING_VALUE))
