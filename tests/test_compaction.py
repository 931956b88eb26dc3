from dataclasses import replace

from lexloom.model import LAW_FILE, LAW_INFO, LAW_RELATION
from lexloom.operators.compaction import (
    compact,
    explain_law_compaction,
    deduplicate_rows,
)
from lexloom.operators.publication import combine_scopes
from tests.made_up import law, generate_row_tables
from tests.support import assert_same_rows, collect_dicts, create_df, tuples

CONFLICTING_RECORDS = [
    law(0, "2", "Z/9", "An old version"),
    law(1, "1", "B/1", "Law x", issuer="M"),
    law(2, "2", " b/1", "LAW\xa0 X", signer="S"),
    law(3, "3", "A/2", "Law y", issuer="Longer"),
    law(4, "4", "A/2", "Law y", issuer="M"),
    law(5, "5", "A/2", "Law z", issuer="M"),
    law(6, "6", "A/2", "Law z", issuer="N"),
    law(7, "7", "-", "Law z"),
    law(8, None, "None", "Law z"),
    law(9, None, "None", "Law z"),
]


def test_compact_orders_by_code_and_title_with_unmatchable_rows_last(spark):
    snapshot_df = compact(
        create_df(spark, "law_records", CONFLICTING_RECORDS), LAW_INFO
    )
    assert tuples(snapshot_df, "position", "row_seq") == [
        (1, 3),
        (2, 6),
        (3, 1),
        (4, 7),
        (5, 9),
    ]


def test_explain_compaction_reports_outcome_for_every_row(spark):
    outcomes_df = explain_law_compaction(
        create_df(spark, "law_records", CONFLICTING_RECORDS)
    )
    assert tuples(outcomes_df, "row_seq", "outcome", "kept_row_seq") == [
        (0, "superseded", 1),
        (1, "winner", 1),
        (2, "lower_score", 1),
        (3, "winner", 3),
        (4, "shorter", 3),
        (5, "older", 6),
        (6, "winner", 6),
        (7, "unmatchable", 7),
        (8, "superseded", 9),
        (9, "unmatchable", 9),
    ]


def test_deduplication_handles_missing_columns(spark):
    rows = [(1, "1", "A"), (2, "2", "B"), (3, "2", "B, revised")]
    deduped_df = deduplicate_rows(
        create_df(spark, "row_seq int, item_id string, title string", rows), LAW_INFO
    )
    assert tuples(deduped_df, "item_id", "title", "issuer") == [
        ("1", "A", None),
        ("2", "B, revised", None),
    ]


def test_deduplicates_across_regions_unless_key_includes_region(spark):
    df = create_df(
        spark,
        "law_records",
        [law(1, "1", region_id="north"), law(2, "1", region_id="south")],
    )
    assert deduplicate_rows(df, LAW_INFO).count() == 1
    assert (
        deduplicate_rows(df, replace(LAW_INFO, key=("item_id", "region_id"))).count()
        == 2
    )


def test_deduplication_is_idempotent(spark):
    deduped_df = deduplicate_rows(
        create_df(spark, "law_records", generate_row_tables()["law_records"]), LAW_INFO
    )
    assert_same_rows(deduplicate_rows(deduped_df, LAW_INFO), collect_dicts(deduped_df))


def test_combine_scopes_drops_central_duplicates_for_files_but_not_relations(spark):
    def make_snapshots(table):
        items = {"central": ["1", "2", "3"], "local": ["4", "1"]}
        rows = {
            scope: [{"id": n, "item_id": item} for n, item in enumerate(ids, 1)]
            for scope, ids in items.items()
        }
        return {
            scope: create_df(spark, f"id bigint, {table.schema}", rows[scope])
            for scope in rows
        }

    files_df, relations_df = (
        combine_scopes(make_snapshots(table), table)
        for table in (LAW_FILE, LAW_RELATION)
    )
    assert tuples(files_df, "id", "item_id") == list(enumerate("2341", 1))
    assert tuples(relations_df, "id", "item_id") == list(enumerate("12341", 1))
