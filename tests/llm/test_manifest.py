import random
import re
from dataclasses import replace
from pathlib import Path

import pytest

from lexloom.llm.manifest import ManifestLayout, Manifest
from lexloom.llm.merkle_forest import MerkleForest
from tests.llm import plain_merkle
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df, get_physical_plan, tuples

SCHEMA = "doc_id bigint, source string, text string"
FIELDS = ("doc_id", "source", "text")


def rows_of(source_sizes):
    """Generate the given number of rows per source, with random IDs and some edge-case texts."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-(10**6), 10**6), len(sources))
    texts = [*EDGE_CASE_TEXTS, *(f"Text {n}" for n in ids)]
    return [dict(zip(FIELDS, row)) for row in zip(ids, sources, texts)]


@pytest.mark.parametrize(("fanout", "stride"), [(16, 2), (3, 3)])
def test_roots_and_proofs_match_in_memory_reference(
    spark, scattered, tmp_path, fanout, stride
):
    source_sizes = {
        None: 1,
        "": 2,
        "a": 15,
        "b": 16,
        "c": 17,
        "\uffff": 256,
        "😀": 257,
        "hot": 600,
    }
    rows = rows_of(source_sizes | {f"small {n}": 1 for n in range(25)})
    rows += [
        rows[0],
        *[rows[40]] * 20,
        rows[40] | {"text": "Same id"},
        rows[40] | {"doc_id": None},
    ]
    documents_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS tree", "2 AS id", "3 AS digest", "4 AS place"
    )
    Manifest.write(
        documents_df,
        str(tmp_path),
        ManifestLayout(FIELDS, fanout=fanout, stride=stride),
    )

    manifest, (root, expected) = Manifest.open(
        spark, str(tmp_path)
    ), plain_merkle.manifest(rows, FIELDS, fanout)
    assert manifest.root == root
    assert_same_rows(
        manifest.verify(documents_df),
        [row | {"folded_root": root, "verified": True} for row in expected],
    )


def test_stores_every_second_level_and_does_not_shuffle_leaf_proofs(
    spark, scattered, tmp_path
):
    documents_df = spark.range(16**3 + 1).selectExpr(
        "id AS doc_id", "'one' AS source", "'Text' AS text"
    )
    manifest = Manifest.write(documents_df, str(tmp_path), ManifestLayout(FIELDS))
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in Path(manifest.folder, "groups").iterdir()
    }
    assert row_counts == {"level-0": 4097, "level-2": 17, "level-4": 1}

    operators = re.findall(
        "Generate posexplode|Exchange", get_physical_plan(manifest.proofs())
    )
    assert operators[0] == "Generate posexplode"
    assert tuples(manifest.proofs().selectExpr("size(proof)").distinct()) == [(4,)]


def test_proofs_for_requested_ids_use_only_subtrees_on_their_paths(
    spark, tmp_path, monkeypatch
):
    rows = rows_of({None: 1, "hot": 200} | {f"small {n}": 2 for n in range(20)})
    rows += [rows[77], rows[5] | {"doc_id": None}]
    manifest = Manifest.write(
        create_df(spark, SCHEMA, rows), str(tmp_path), ManifestLayout(FIELDS, fanout=3)
    )
    ids = [rows[0]["doc_id"], rows[77]["doc_id"], rows[77]["doc_id"], None, 10**7]
    requested_df = create_df(
        spark, "doc_id int, place int", [(doc_id, 0) for doc_id in ids]
    )

    original_subtrees = MerkleForest._subtrees
    captured_nodes = []
    monkeypatch.setattr(
        MerkleForest,
        "_subtrees",
        lambda forest, nodes: captured_nodes.append(nodes)
        or original_subtrees(forest, nodes),
    )
    expected = [
        row
        for row in plain_merkle.manifest(rows, FIELDS, fanout=3)[1]
        if row["id"] in ids
    ]
    assert_same_rows(manifest.proofs_of(requested_df), expected)
    assert len(expected) == 4 and captured_nodes[-1].count() <= 1 + 3 * 9
    assert tuples(manifest.proofs_of(requested_df.limit(0))) == []


def test_detects_changed_missing_and_added_rows(spark, tmp_path):
    before_rows = [
        (1, "a", "Kept"),
        (2, "a", None),
        (3, "a", "Gone"),
        (4, "b", "Moved"),
        (5, "b", "ab"),
    ]
    after_df = create_df(
        spark,
        SCHEMA,
        [
            before_rows[0],
            (2, "a", ""),
            (4, "a", "Moved"),
            (5, "ba", "b"),
            (6, "b", "Added"),
        ],
    )
    manifest = Manifest.write(
        create_df(spark, SCHEMA, before_rows), str(tmp_path), ManifestLayout(FIELDS)
    )

    result_df = manifest.verify(after_df).selectExpr(
        "id", "verified", "folded_root IS NULL"
    )
    assert tuples(result_df) == [(n, n == 1, n == 3) for n in range(1, 6)]
    assert tuples(manifest.unlisted(after_df), "id") == [(2,), (4,), (5,), (6,)]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.open(spark, str(tmp_path))
    documents_df = create_df(spark, SCHEMA, [(-7, None, "é")])
    single_leaf = Manifest.write(documents_df, str(tmp_path), ManifestLayout(FIELDS))
    assert single_leaf.root == plain_merkle.digest("2:-7-2:é")
    assert (tuples(single_leaf.subroots()), tuples(single_leaf.proofs(), "proof")) == (
        [(None, single_leaf.root)],
        [([],)],
    )

    Manifest.write(documents_df.limit(0), str(tmp_path), ManifestLayout(FIELDS))
    empty = Manifest.open(spark, str(tmp_path))
    assert (
        empty.root,
        tuples(empty.verify(documents_df)),
        empty.unlisted(documents_df).count(),
    ) == (None, [], 1)


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark, tmp_path):
    unchanged_rows = [(n, "steady", "Text") for n in range(100, 140)]
    before_rows = [
        (1, "a", "Kept"),
        (2, "a", None),
        (3, "gone", "x"),
        (4, "a", "Moved"),
        (5, None, "Once"),
        (None, "a", ""),
    ]
    upserts = [
        (2, "a", ""),
        (4, "b", "Moved"),
        (5, None, "Once"),
        (5, None, "Once"),
        (6, "b", "long " * 50_000),
        unchanged_rows[0],
    ]
    original = Manifest.write(
        create_df(spark, SCHEMA, unchanged_rows + before_rows),
        str(tmp_path),
        ManifestLayout(FIELDS),
    )

    deletes_df = create_df(
        spark,
        "doc_id int, id string",
        [(doc_id, "Other") for doc_id in (3, 3, None, 6, 999)],
    )
    revised = original.revise(
        str(tmp_path),
        create_df(spark, SCHEMA, upserts).selectExpr("*", "0 AS tree"),
        deletes_df,
    )
    after_rows = [
        dict(zip(FIELDS, row))
        for row in [*unchanged_rows[1:], before_rows[0], *upserts]
    ]
    assert (
        Manifest.open(spark, str(tmp_path)).root
        == revised.root
        == plain_merkle.manifest(after_rows, FIELDS, 16)[0]
    )
    assert tuples(Manifest.open(spark, str(tmp_path)).changes_since(original)) == [
        (None, 5, "changed"),
        ("a", None, "removed"),
        ("a", 2, "changed"),
        ("a", 4, "removed"),
        ("b", 4, "added"),
        ("b", 6, "added"),
        ("gone", 3, "removed"),
    ]
    assert tuples(original.changes_since(original)) == []


def test_deleting_all_rows_clears_root_and_diffing_different_layouts_raises(
    spark, tmp_path
):
    documents_df = create_df(spark, SCHEMA, [(1, "a", "Text")])
    manifest = Manifest.write(documents_df, str(tmp_path), ManifestLayout(FIELDS))
    empty = manifest.revise(str(tmp_path), withdrawn=documents_df)
    assert (empty.root, tuples(empty.changes_since(manifest))) == (
        None,
        [("a", 1, "removed")],
    )
    with pytest.raises(ValueError, match="compared"):
        manifest.changes_since(replace(manifest, layout=ManifestLayout(FIELDS[:2])))
