"""Extract data from a law's three tabs: full text, properties and relations to other laws."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.capture import (
    HREF,
    LINK,
    MARKUP,
    TEXT,
    every,
    first,
    select_outermost,
    parse_pages_by_kind,
    capture_struct,
)
from lexloom.extraction.dom import Element
from lexloom.extraction.grid import capture_after_labels, capture_lists_with_headings
from lexloom.functions.dates import day_first_to_iso
from lexloom.functions.text import after_label, trim
from lexloom.functions.urls import link_id, resolve_url, site_root
from lexloom.model import MISSING_VALUE, LAW_DETAIL_FIELDS
from lexloom.operators.unnest import unnest
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

FULLTEXT_PAGE = "law_fulltext"
PROPERTIES_PAGE = "law_properties"
RELATED_PAGE = "law_related"
ID_PARAMETER = "itemid"

_DETAILS_TYPE = (
    f"struct<{', '.join(f'{field}: string' for field in LAW_DETAIL_FIELDS)}>"
)
# Output schema of `parse_tabs`, excluding `doc_url`.
TAB_VALUES_SCHEMA = (
    "scope string, page_kind string, fetch_id bigint, has_tabs boolean, has_properties boolean, has_related boolean,"
    f" details {_DETAILS_TYPE}, files array<struct<file_path: string, download_url: string, priority: int>>,"
    " relations array<struct<relation_item_id: string, relation_type: string>>"
)

# Label text as it appears on the portal. A label matches the first phrase it contains, and the cells that follow
# it populate the mapped fields.
LABEL_TO_FIELDS = {
    "Số ký hiệu": ("doc_code",),
    "Loại văn bản": ("doc_type",),
    "Cơ quan ban hành/ Chức danh / Người ký": ("issuer", "signer_title", "signer"),
    "Ngày ban hành": ("issue_date",),
    "Ngày có hiệu lực": ("effective_date",),
    "Phạm vi": ("coverage",),
}
_PROPERTIES_TAB = "Thuộc tính"
_PROPERTIES_ICON = "properties"
_RELATED_TAB = "VB liên quan"
_CODE_LABEL = "Số: "

# The JavaScript call in a download link, and the supported file formats. The lowest priority number is preferred.
_DOWNLOAD_CALL_PATTERN = r"(?dU)downloadfile\('.*?',\s*'(.*?)'\)"
FORMAT_PRIORITY = {"doc": 1, "docx": 1, "pdf": 2, "zip": 3, "rar": 4}


def _is_label(cell: Element) -> bool:
    return "label" in (cell.attribute("class") or "")


_CELL_CAPTURE = capture_struct(text=TEXT, item=first("li", TEXT))
_PROPERTIES_TABLE_SELECTOR = "div.vbProperties table"
_PROPERTIES_CAPTURE = capture_after_labels(
    _is_label,
    {
        phrase: dict.fromkeys(fields, _CELL_CAPTURE)
        for phrase, fields in LABEL_TO_FIELDS.items()
    },
)

# Captures for the portal's markup, keyed by output column name.
_CAPTURES = {
    # A tab is the first anchor that contains a given phrase, so nested anchors can be skipped.
    "tabs": select_outermost(
        "div.header ul li a", capture_struct(text=TEXT, markup=MARKUP, href=HREF)
    ),
    "status_line": first("div.vbInfo ul li:nth-child(1)", TEXT),
    "effect_line": first("div.vbInfo ul li:nth-child(2)", TEXT),
    "code_line": first("div", TEXT, opening_with="Số:"),
    "sheet": first(
        _PROPERTIES_TABLE_SELECTOR,
        capture_struct(title=first(".title", TEXT), stated=_PROPERTIES_CAPTURE),
    ),
    "labels": first(_PROPERTIES_TABLE_SELECTOR, every("td", TEXT, where=_is_label)),
    "downloads": first(
        "#divShowDialogDownload", every("ul.fileAttack a.show_hide", HREF)
    ),
    "relation_rows": first(
        "div.vbLienQuan div.content table tbody",
        capture_lists_with_headings(
            TEXT, every("ul.listVB > li", first("div > p:nth-of-type(1)", LINK))
        ),
    ),
}


def extract_tab_links(pages_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return whether each fetched full-text page has properties and relations tabs, along with their URLs.

    The columns of `pages_df` named in `also` are passed through.
    """
    tabs_df = _parse_captures(pages_df, {FULLTEXT_PAGE: ["tabs"]}, also)
    return tabs_df.withColumns(
        {"properties": _properties_tab(), "related": _related_tab()}
    ).select(
        "fetch_id",
        "doc_url",
        *also,
        F.isnotnull("properties").alias("has_properties"),
        resolve_url("url", F.col("properties.href")).alias("properties_url"),
        F.isnotnull("related").alias("has_related"),
        resolve_url("url", F.col("related.href")).alias("related_url"),
    )


def properties(pages_df: DataFrame) -> DataFrame:
    """Extract the ten detail fields from each fetched properties page that has a properties table."""
    parsed_df = _parse_captures(
        pages_df, {PROPERTIES_PAGE: ["sheet", "status_line"]}
    ).where("sheet IS NOT NULL")
    return parsed_df.withColumn("details", _properties_details()).select(
        "fetch_id", "doc_url", "details.*"
    )


def extract_property_labels(pages_df: DataFrame) -> DataFrame:
    """Extract the distinct `labels` from each fetched properties page that has a properties table."""
    parsed_df = _parse_captures(
        pages_df, {PROPERTIES_PAGE: ["labels"]}, also=["region_code", "fetched_at"]
    ).where("labels IS NOT NULL")
    return parsed_df.selectExpr(
        "fetch_id", "region_code", "fetched_at", "array_distinct(labels) AS labels"
    )


def extract_fallback_details(pages_df: DataFrame) -> DataFrame:
    """Extract the document code, validity status and effective date from each fetched full-text page."""
    parsed_df = _parse_captures(
        pages_df, {FULLTEXT_PAGE: ["code_line", "status_line", "effect_line"]}
    )
    return parsed_df.withColumn("details", _fulltext_details()).select(
        "fetch_id",
        "doc_url",
        "details.doc_code",
        "details.validity_status",
        "details.effective_date",
    )


def attachments(pages_df: DataFrame) -> DataFrame:
    """Return one row per file on a full-text or properties page. `is_best` flags the page's preferred format."""
    files_df = _parse_captures(
        pages_df, {FULLTEXT_PAGE: ["downloads"], PROPERTIES_PAGE: ["downloads"]}
    ).withColumn("files", _extract_files())
    ranked_df = files_df.withColumn("best", F.array_min("files.priority"))
    return unnest(
        ranked_df, F.col("files"), "file", keep=["fetch_id", "doc_url", "best"]
    ).selectExpr(
        "fetch_id",
        "pos",
        "doc_url",
        "file.*",
        "coalesce(file.priority = best, false) AS is_best",
    )


def relations(pages_df: DataFrame) -> DataFrame:
    """Extract the typed links from each fetched relations page. Items without a law ID get the target '-'."""
    links_df = unnest(
        _parse_captures(pages_df, {RELATED_PAGE: ["relation_rows"]}),
        _extract_relations(),
        "link",
        keep=["fetch_id", "doc_url"],
    )
    return links_df.select("fetch_id", "pos", "doc_url", "link.*")


def parse_tabs(pages_df: DataFrame) -> DataFrame:
    """Extract all values needed for assembly from each fetched tab, in a single pass over the HTML."""
    parsed_df = _parse_captures(
        pages_df,
        {
            FULLTEXT_PAGE: [
                "tabs",
                "code_line",
                "status_line",
                "effect_line",
                "downloads",
            ],
            PROPERTIES_PAGE: ["tabs", "sheet", "status_line", "downloads"],
            RELATED_PAGE: ["relation_rows"],
        },
        also=["scope"],
    )
    id_columns = ["scope", "doc_url", "page_kind", "fetch_id"]
    return parsed_df.select(*id_columns, *_tab_value_columns())


@cache
def _tab_value_columns() -> tuple[Column, ...]:
    """Build the value columns of `parse_tabs`.

    Cached because building them takes thousands of JVM calls and every part of a run needs them.
    """
    details = F.when(F.isnotnull("sheet"), _properties_details()).when(
        F.col("page_kind") == FULLTEXT_PAGE, _fulltext_details()
    )
    return (
        (F.size("tabs") > 0).alias("has_tabs"),
        F.isnotnull(_properties_tab()).alias("has_properties"),
        F.isnotnull(_related_tab()).alias("has_related"),
        details.alias("details"),
        _extract_files().alias("files"),
        _extract_relations().alias("relations"),
    )


def _parse_captures(
    pages_df: DataFrame,
    captures_by_kind: dict[str, list[str]],
    also: Sequence[str] = (),
) -> DataFrame:
    selected_df = pages_df.select(
        "fetch_id", "doc_url", "page_kind", "url", *also, "html"
    )
    return parse_pages_by_kind(
        selected_df,
        {
            kind: {name: _CAPTURES[name] for name in names}
            for kind, names in captures_by_kind.items()
        },
    )


def _properties_tab() -> Column:
    predicate = f"contains(tab.text, '{_PROPERTIES_TAB}') OR contains(tab.markup, '{_PROPERTIES_ICON}')"
    return F.expr(f"get(filter(tabs, tab -> {predicate}), 0)")


def _related_tab() -> Column:
    return F.expr(f"get(filter(tabs, tab -> contains(tab.text, '{_RELATED_TAB}')), 0)")


def _properties_details() -> Column:
    values = {
        field: F.col(f"sheet.stated.{field}.text")
        for fields in LABEL_TO_FIELDS.values()
        for field in fields
    }
    for field in ("issue_date", "effective_date"):
        values[field] = day_first_to_iso(values[field], otherwise=values[field])
    values["coverage"] = F.coalesce("sheet.stated.coverage.item", values["coverage"])
    return _details_struct(
        title="sheet.title", validity_status=after_label("status_line"), **values
    )


def _fulltext_details() -> Column:
    # A page without a document code isn't a law's full text, so ignore its other values.
    status_line, effect_line = (
        F.expr(f"nvl2(code_line, {line}, NULL)")
        for line in ("status_line", "effect_line")
    )
    return _details_struct(
        doc_code=F.array_join(F.split("code_line", _CODE_LABEL, 2), ""),
        validity_status=after_label(status_line),
        effective_date=day_first_to_iso(
            after_label(effect_line), otherwise=effect_line
        ),
    )


def _details_struct(**values: Column | str) -> Column:
    placeholder = F.lit(MISSING_VALUE)
    fields = {
        field: (
            F.coalesce(values[field], placeholder) if field in values else placeholder
        )
        for field in LAW_DETAIL_FIELDS
    }
    return F.named_struct(
        *(arg for field, value in fields.items() for arg in (F.lit(field), value))
    )


def _extract_files() -> Column:
    priorities = F.create_map(
        *(F.lit(item) for pair in FORMAT_PRIORITY.items() for item in pair)
    )

    def to_file_struct(path: Column) -> Column:
        return F.struct(
            path.alias("file_path"),
            resolve_url(site_root("url"), path).alias("download_url"),
            F.try_element_at(
                priorities, F.lower(F.substring_index(path, ".", -1))
            ).alias("priority"),
        )

    download_calls = F.filter(
        "downloads", lambda href: href.rlike(_DOWNLOAD_CALL_PATTERN)
    )
    return F.transform(
        F.transform(
            download_calls,
            lambda call: trim(F.regexp_extract(call, _DOWNLOAD_CALL_PATTERN, 1)),
        ),
        to_file_struct,
    )


def _extract_relations() -> Column:
    def extract_row_relations(row: Column) -> Column:
        def to_relation_struct(target_url: Column) -> Column:
            return F.struct(
                link_id(target_url, ID_PARAMETER).alias("relation_item_id"),
                row["heading"].alias("relation_type"),
            )

        return F.transform(
            F.transform(row["items"], lambda href: resolve_url("url", href)),
            to_relation_struct,
        )

    return F.flatten(F.transform("relation_rows", extract_row_relations))
