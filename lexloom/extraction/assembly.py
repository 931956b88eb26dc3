"""Assemble law records from their tabs, which are fetched separately and possibly more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.fetches import prefilter_latest_fetches, parse_latest_fetches
from lexloom.extraction.laws import (
    FULLTEXT_PAGE,
    ID_PARAMETER,
    PROPERTIES_PAGE,
    RELATED_PAGE,
    parse_tabs,
    extract_tab_links,
)
from lexloom.functions.urls import query_id, url_region
from lexloom.model import MISSING_VALUE, LAW_INFO
from lexloom.operators.unnest import unnest

# Key columns that identify a tab across repeated fetches.
TAB_KEY = ("doc_url", "scope", "page_kind")

ASSEMBLED_SCHEMA = (
    f"scope string, fetch_id bigint, problem string, source string, {LAW_INFO.schema},"
    " relations array<struct<relation_item_id: string, relation_type: string>>,"
    " files array<struct<pos: int, download_url: string>>"
)


def get_latest_tabs(
    pages: DataFrame,
    page_kinds: Sequence[str] = (FULLTEXT_PAGE, PROPERTIES_PAGE, RELATED_PAGE),
) -> DataFrame:
    """Prefilter pages for `assemble_laws` to the latest fetch of each requested tab. A few older fetches may remain."""
    return prefilter_latest_fetches(
        pages.where(F.col("page_kind").isin(*page_kinds)), TAB_KEY
    )


def assemble_laws(pages: DataFrame) -> DataFrame:
    """Return one `ASSEMBLED_SCHEMA` row per scope and listed URL, using the latest fetch of each tab.

    A law is valid only if its full-text page shows a properties tab; otherwise `problem` holds the reason.
    `source` is the properties page if it contains the details table, falling back to the full-text page. The source
    page supplies the fields and files, and relations are included only if it shows the relations tab.

    Pages are parsed before the only shuffle. This also works on a stream in update mode. Every input page is
    parsed, so batch jobs should prefilter with `get_latest_tabs`.
    """
    return join_tabs(parse_tabs(pages))


def join_tabs(
    parsed_tabs: DataFrame, keep: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Combine the output of `parse_tabs` into one row per law, as described in `assemble_laws`.

    The `keep` columns are passed through and must be the same for all tabs of a law. The `aggregations` are
    computed over all of the law's fetches.
    """
    validation_columns = ("fetch_id", "has_tabs", "has_properties")
    content_columns = ("details", "has_related", "files")
    latest = parsed_tabs.groupBy("doc_url", "scope", *keep).agg(
        *(
            _latest_tab_value(FULLTEXT_PAGE, column, f"text_{column}")
            for column in (*validation_columns, *content_columns)
        ),
        *(
            _latest_tab_value(PROPERTIES_PAGE, column, f"sheet_{column}")
            for column in content_columns
        ),
        _latest_tab_value(RELATED_PAGE, "relations", "relations"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )
    resolved = latest.selectExpr(
        *keep,
        *aggregations,
        "scope",
        "doc_url AS url",
        "text_fetch_id AS fetch_id",
        """CASE WHEN text_fetch_id IS NULL THEN 'no_full_text'
                WHEN NOT text_has_tabs THEN 'no_tabs'
                WHEN NOT text_has_properties THEN 'no_properties_tab' END AS problem""",
        "nvl2(sheet_details, 'properties', 'fulltext') AS source",
        *(
            f"nvl2(sheet_details, sheet_{column}, text_{column}) AS {column}"
            for column in content_columns
        ),
        "relations",
    )
    return resolved.withColumn("best_priority", F.array_min("files.priority")).select(
        *keep,
        *aggregations,
        "scope",
        "fetch_id",
        "problem",
        "source",
        url_region("url").alias("region_id"),
        query_id("url", ID_PARAMETER).alias("item_id"),
        "details.*",
        "url",
        F.expr("coalesce(IF(has_related, relations, NULL), array()) AS relations"),
        F.coalesce(
            F.array_compact(F.transform("files", _preferred_file_or_null)), F.array()
        ).alias("files"),
    )


def flag_missing_ids(laws: DataFrame) -> DataFrame:
    """Set `problem` for laws without an id, which would otherwise share one catalogue key and overwrite each other."""
    return laws.withColumn(
        "problem", F.expr("coalesce(problem, IF(item_id = '', 'no_id', NULL))")
    )


def relation_rows(laws: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode valid assembled laws into relation table rows, with each link's position in `pos`."""
    new_doc_code = F.when(F.col("doc_code") == "", MISSING_VALUE).otherwise(
        F.translate("doc_code", " ", "_")
    )
    valid_laws = laws.where("problem IS NULL").withColumn("new_doc_code", new_doc_code)
    columns = ["region_id", "item_id", "new_doc_code"]
    return unnest(
        valid_laws, F.col("relations"), "link", keep=[*keep, *columns]
    ).select(*keep, "pos", *columns, "link.*")


def file_rows(laws: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode valid assembled laws into file table rows, with each file's position in `pos`."""
    columns = ["region_id", "item_id", "doc_code"]
    files = laws.where("problem IS NULL").select(
        *keep, *columns, F.inline_outer("files")
    )
    return files.where("pos IS NOT NULL").select(*keep, "pos", *columns, "download_url")


def find_unfetched_tabs(pages: DataFrame) -> DataFrame:
    """Return `scope`, `doc_url`, `page_kind` and `url` for unfetched tabs linked from the latest full-text pages."""
    fulltext_pages = pages.where(F.col("page_kind") == FULLTEXT_PAGE)
    linked_tabs = parse_latest_fetches(
        fulltext_pages,
        ["doc_url", "scope"],
        lambda latest: extract_tab_links(latest, also=["scope"]),
    ).selectExpr(
        "scope",
        "doc_url",
        f"stack(2, '{PROPERTIES_PAGE}', properties_url, '{RELATED_PAGE}', related_url) AS (page_kind, url)",
    )
    join_keys = ["scope", "doc_url", "page_kind"]
    return linked_tabs.where("url IS NOT NULL").join(
        pages.select(*join_keys).distinct(), join_keys, "anti"
    )


def _latest_tab_value(page_kind: str, column: str, alias: str) -> Column:
    return F.expr(
        f"max_by({column}, IF(page_kind = '{page_kind}', fetch_id, NULL)) AS {alias}"
    )


def _preferred_file_or_null(file: Column, index: Column) -> Column:
    file_struct = F.struct(
        (index + 1).alias("pos"), file["download_url"].alias("download_url")
    )
    return F.when(file["priority"] == F.col("best_priority"), file_struct)
