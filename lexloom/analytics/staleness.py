"""Detect stale catalogue records by comparing them with the latest fetched pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.assembly import assemble_laws, get_latest_tabs
from lexloom.extraction.fetches import parse_latest_fetches
from lexloom.extraction.laws import FULLTEXT_PAGE, PROPERTIES_PAGE
from lexloom.extraction.portals import DIRECTIVE_PORTAL, read_documents
from lexloom.functions.text import fold, is_populated
from lexloom.model import DIRECTIVE, DIRECTIVE_INFO, LAW_DETAIL_FIELDS, LAW_INFO
from lexloom.operators.compaction import deduplicate_rows
from lexloom.operators.dedup import keep_last

_DOCUMENT_KEY = ["scope", "url"]


def find_stale_laws(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Run `find_stale_fields` on the deduplicated law records."""
    fresh = assemble_laws(
        get_latest_tabs(pages, [FULLTEXT_PAGE, PROPERTIES_PAGE])
    ).where("problem IS NULL")
    return find_stale_fields(
        deduplicate_rows(records, LAW_INFO, within=["scope"]), fresh, LAW_DETAIL_FIELDS
    )


def find_stale_directives(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Run `find_stale_fields` on the deduplicated directive records."""
    fresh = parse_latest_fetches(pages, ["url"], read_documents).where(
        "problem IS DISTINCT FROM 'no_details'"
    )
    scoped_dfs = (
        df.withColumn("scope", F.lit(DIRECTIVE))
        for df in (deduplicate_rows(records, DIRECTIVE_INFO), fresh)
    )
    return find_stale_fields(*scoped_dfs, list(DIRECTIVE_PORTAL.fields))


def find_stale_fields(
    saved: DataFrame,
    fresh: DataFrame,
    fields: Sequence[str],
    order_by: Sequence[str] = ("row_seq",),
) -> DataFrame:
    """Return one row per field whose fresh value differs from the latest saved record for that scope and URL.

    Values are normalized before comparison, except for download URLs, which are case-sensitive. A field that is
    missing from the fresh record is not considered stale.
    """
    latest_saved = keep_last(
        saved.select(*_DOCUMENT_KEY, *order_by, F.struct(*fields).alias("saved")),
        _DOCUMENT_KEY,
        order_by,
    )
    joined = latest_saved.join(
        fresh.select(*_DOCUMENT_KEY, "fetch_id", F.struct(*fields).alias("fresh")),
        _DOCUMENT_KEY,
    )
    stack_args = ", ".join(
        f"'{field}', saved.{field}, fresh.{field}" for field in fields
    )
    unpivoted = joined.selectExpr(
        *_DOCUMENT_KEY,
        f"stack({len(fields)}, {stack_args}) AS (field, saved_value, fresh_value)",
        "row_seq",
        "fetch_id",
    )
    old_value, new_value = (
        F.when(F.col("field") == "download_url", F.col(column)).otherwise(fold(column))
        for column in ("saved_value", "fresh_value")
    )
    return unpivoted.where(
        is_populated("fresh_value") & ~old_value.eqNullSafe(new_value)
    )
