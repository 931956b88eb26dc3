"""Compaction: reduce the full history of saved rows to one row per document, relation or file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.text import normalize_or_null
from lexloom.model import LAW_INFO, Table
from lexloom.operators.dedup import (
    keep_last,
    keep_most_complete,
    match_key,
    with_completeness,
)
from lexloom.operators.joins import skew_join
from lexloom.operators.ordering import number_rows


def compact(
    df: DataFrame, table: Table, order: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Build the snapshot for one scope. `order` determines which row is latest and must have no ties."""
    return sort_and_number(deduplicate_rows(df, table, order), table, order)


def deduplicate_rows(
    df: DataFrame,
    table: Table,
    order: Sequence[str] = ("row_seq",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that compaction keeps, without the cost of sorting and numbering them.

    Rows are deduplicated separately for each combination of the `within` columns, such as the scope.
    """
    return resolve_duplicates(
        get_latest_versions(df, table, order, within), table, order, within
    )


def resolve_duplicates(
    df: DataFrame, table: Table, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Apply the table's duplicate rule, if any, to the output of `get_latest_versions`."""
    if table.duplicates is None:
        return df
    return keep_most_complete(
        with_completeness(df, table.duplicates), order, within
    ).select(*df.columns)


def get_latest_versions(
    df: DataFrame, table: Table, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. Table fields missing from `df` are added as null columns."""
    existing_cols = df.columns
    missing_cols = {
        field: F.lit(None).cast("string")
        for field in table.fields
        if field not in existing_cols
    }
    return keep_last(
        df.withColumns(missing_cols) if missing_cols else df,
        [*table.key, *within],
        order,
    )


def sort_and_number(df: DataFrame, table: Table, order: Sequence[str]) -> DataFrame:
    """Sort and number the output of `deduplicate_rows` according to the table definition.

    With a duplicate rule, rows that have a match key come first, sorted by it. All other rows are in arrival order.
    """
    if table.duplicates is None:
        return (
            number_rows(df, order, table.number_column) if table.number_column else df
        )
    # Sorting by the key's first element before the full array lets Spark use prefix comparison.
    match_order = [F.asc_nulls_last(F.get("match_key", 0)), "match_key"]
    keyed = df.withColumn("match_key", match_key(table.duplicates))
    return number_rows(keyed, [*match_order, *order], table.number_column).drop(
        "match_key"
    )


def explain_law_compaction(records: DataFrame) -> DataFrame:
    """Report each saved law row's compaction outcome, including the reason and the retained row that represents it."""
    scored = with_completeness(records, LAW_INFO.duplicates)
    latest = keep_last(scored, ["item_id", "scope"]).select(
        "scope", "item_id", "row_seq", "match_key", "score", "len_hint"
    )
    most_complete = keep_most_complete(
        latest.where("match_key IS NOT NULL"), within=["scope"]
    ).selectExpr("scope", "match_key", "struct(score, len_hint, row_seq) AS winner")
    outcomes = skew_join(
        latest, most_complete, ["scope", "match_key"], "left"
    ).selectExpr(
        "scope",
        "item_id",
        "row_seq AS last_row_seq",
        "coalesce(winner.row_seq, row_seq) AS kept_row_seq",
        """CASE WHEN match_key IS NULL THEN 'unmatchable'
                WHEN row_seq = winner.row_seq THEN 'winner'
                WHEN score < winner.score THEN 'lower_score'
                WHEN len_hint < winner.len_hint THEN 'shorter'
                ELSE 'older' END AS verdict""",
    )
    metrics = scored.select(
        "row_seq",
        "scope",
        "item_id",
        normalize_or_null("doc_code").alias("code_norm"),
        normalize_or_null("title").alias("title_norm"),
        "score",
        "len_hint",
    )
    return skew_join(metrics, outcomes, ["scope", "item_id"]).selectExpr(
        *metrics.columns,
        "IF(row_seq = last_row_seq, verdict, 'superseded') AS outcome",
        "kept_row_seq"
    )
