"""Test incremental merges into snapshots with many small parts against a full compaction."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexloom.model import DIRECTIVE_INFO, LAW_FILE, LAW_INFO
from lexloom.operators import renumbering
from lexloom.snapshots import indexed, numbered
from lexloom.sources import parts
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.parts import MultipartTable
from lexloom.sources.retention import find_superseded_folders
from tests.brute_force.values import compact_laws, get_latest_by_key
from tests.made_up import CORRUPTION_MODES, corrupt_files, law
from tests.support import (
    create_df,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    tuples,
)

parametrize_tables = pytest.mark.parametrize(
    "table", [LAW_INFO, LAW_FILE, DIRECTIVE_INFO], ids=lambda table: table.name
)


def saved(row_seq, key, code="-", **fields):
    """Build a row compatible with the schema of every table under test."""
    row = dict.fromkeys([*LAW_INFO.fields, "download_url"]) | law(
        row_seq, key, code, "T", **fields
    )
    return row | {"doc_id": key, "run_no": 0, "pos": 0}


def assert_matches_compacted_history(history, snapshot):
    table = snapshot.table
    compacted = (
        compact_laws(history)
        if table.duplicates
        else get_latest_by_key(history, table.key)
    )
    expected_seqs = sorted(row["row_seq"] for row in compacted)
    if table.numbered:
        assert tuples(snapshot.read(), "id", "row_seq") == list(
            enumerate(expected_seqs, start=1)
        )
    else:
        assert tuples(snapshot.read(), "row_seq") == [
            (row_seq,) for row_seq in expected_seqs
        ]


@pytest.fixture
def snapshot(spark, tmp_path, table):
    return Catalogue(spark, str(tmp_path), part_rows=8).snapshot("local", table)


@pytest.fixture
def rows(spark, table):
    return lambda delta: create_df(spark, table.saved_schema, delta)


@parametrize_tables
def test_incremental_merge_matches_full_compaction_despite_write_failures(
    snapshot, rows, monkeypatch
):
    rng = random.Random(1)
    original_rewrite = MultipartTable.rewrite

    def make_random_rows(row_seqs, num_keys):
        choices = [None, *map(str, range(num_keys))], "AaBCDEFGHIJ-", ["-", "M"]
        return [
            saved(n, key, code, issuer=issuer)
            for n in row_seqs
            for key, code, issuer in [map(rng.choice, choices)]
        ]

    def inject_write_failure(path):
        def failing_rewrite(table, *args, **kwargs):
            return (
                1 / 0
                if table.folder.path == path
                else original_rewrite(table, *args, **kwargs)
            )

        monkeypatch.setattr(MultipartTable, "rewrite", failing_rewrite)

    snapshot.rebuild(rows(history := make_random_rows(range(0, 600, 10), num_keys=40)))
    initial_part_count = len(snapshot._open().parts)
    in_order_delta = make_random_rows(range(600, 720, 10), num_keys=45)
    late_delta = make_random_rows([-5, 305, 306, 595, 900], num_keys=90) + history[-3:]
    for delta, failure_path in [
        (in_order_delta, snapshot.path),
        (late_delta, None),
        (make_random_rows(range(1000, 1200), num_keys=150), None),
    ]:
        if failure_path:
            inject_write_failure(failure_path)
            with pytest.raises(ZeroDivisionError):
                snapshot.merge(rows(delta))
            assert_matches_compacted_history(history, snapshot)
            inject_write_failure(None)
        snapshot.merge(rows(delta))
        assert_matches_compacted_history(history := history + delta, snapshot)
    assert len(
        snapshot._open().parts
    ) > initial_part_count and "Exchange" not in get_physical_plan(snapshot.read())


@parametrize_tables
def test_merge_reads_and_rewrites_only_affected_parts(
    spark, snapshot, rows, monkeypatch
):
    snapshot.rebuild(
        rows(history := [saved(n, str(n), f"Code {n // 2}") for n in range(160)])
    )
    snapshot.prepare()
    original_read = MultipartTable.read
    read_dirs = set()
    sorted_row_counts = []
    original_number_rows = numbered.number_rows

    def spy_read(table, numbers=None):
        read_dirs.update(
            Path(file).parent for file in original_read(table, numbers).inputFiles()
        )
        return original_read(table, numbers)

    def spy_number_rows(df, *args):
        sorted_row_counts.append(df.count())
        return original_number_rows(df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(MultipartTable, "read", spy_read)
        patch.setattr(numbered, "number_rows", spy_number_rows)
        snapshot.merge(rows(delta := [saved(200, "21", "Code 3")]))
    assert_matches_compacted_history(history + delta, snapshot)

    stored_table = snapshot._open()
    assert (
        len(stored_table.parts) > 15
        and len(stored_table.last_written) <= 2
        and len(read_dirs) <= 3
    )
    assert sorted_row_counts == ([1] if snapshot.table.numbered else [])
    replaced_dirs = {
        f"{snapshot.path}/v000001/of={part_id}" for part_id in stored_table.last_written
    }
    assert set(find_superseded_folders(spark, snapshot.path)) == replaced_dirs


@pytest.mark.parametrize("table", [LAW_INFO, LAW_FILE], ids=lambda table: table.name)
def test_index_is_built_once_snapshot_exceeds_one_part(snapshot, rows):
    snapshot.rebuild(
        rows(history := [saved(n, str(n), f"Code {n // 2}") for n in range(4)])
    )
    snapshot.prepare()
    snapshot.merge(rows([]))
    assert snapshot._open().location.endswith("v000001")

    large_delta = [
        saved(-1, "0", "Too old"),
        *(saved(n + 10, str(n), f"Code {n // 3}") for n in range(3, 30)),
    ]
    for delta, is_indexed in [
        (large_delta, False),
        ([saved(50, "1", "Code 2"), saved(51, "29")], True),
    ]:
        snapshot.merge(rows(delta))
        assert_matches_compacted_history(history := history + delta, snapshot)
        assert Path(f"{snapshot.path}.keys").exists() == is_indexed


@parametrize_tables
def test_merge_across_all_parts_shuffles_only_affected_rows(
    spark, tmp_path, table, rows
):
    snapshot = Catalogue(spark, str(tmp_path), part_rows=1500).snapshot("local", table)
    snapshot.rebuild(
        rows(history := [saved(n, str(n), f"Code {n // 2}") for n in range(6000)])
    )
    snapshot.prepare()
    delta = [saved(6000 + n, str(n), f"Code {n // 3}") for n in range(0, 7000, 140)]
    assert (
        0
        < count_shuffled_rows(spark, lambda: snapshot.merge(rows(delta)))
        < len(history) / 4
    )
    assert not Path(f"{snapshot.path}.keys/v000002").exists()
    assert_matches_compacted_history(history := history + delta, snapshot)

    snapshot.merge(rows(delta := [saved(20_000, "140", "Code 7"), saved(5, "6860")]))
    assert_matches_compacted_history(history + delta, snapshot)


@pytest.mark.parametrize(
    "table, moment, passes", [(LAW_FILE, 9000, 3), (LAW_FILE, 501, 4)]
)
def test_merge_does_not_rescan_for_replaced_rows(
    spark, tmp_path, table, rows, moment, passes
):
    snapshot = Catalogue(spark, str(tmp_path), part_rows=2000).snapshot("local", table)
    snapshot.rebuild(rows(history := [saved(2 * n, str(n)) for n in range(1000)]))
    delta = [saved(moment, "7")]
    assert count_scanned_rows(spark, lambda: snapshot.merge(rows(delta))) < (
        passes + 0.5
    ) * len(history)
    assert_matches_compacted_history(history + delta, snapshot)


@pytest.mark.parametrize("table, limit", [(LAW_FILE, 0), (LAW_FILE, 10**6)])
def test_merge_upserts_late_rows_with_null_empty_and_duplicate_keys(
    snapshot, rows, monkeypatch, limit
):
    monkeypatch.setattr(renumbering, "_BROADCAST_STRETCHES", limit)
    keys = [None, "", *map(str, range(18))]
    snapshot.rebuild(
        rows(
            history := [
                saved(100 * n, key, f"Code {n // 2}") for n, key in enumerate(keys)
            ]
        )
    )
    delta = [
        saved(901 + n, key, None) for n, key in enumerate([*keys[:12], None, "new"])
    ]
    snapshot.merge(rows(delta * 2))
    assert_matches_compacted_history(history + delta, snapshot)


@pytest.mark.parametrize(
    "hashes, reached", [([], 0), ([1, 4], 1), (range(200), 3), ([1] * 999 + [2], 2)]
)
def test_counts_all_affected_buckets_despite_key_skew(spark, hashes, reached):
    assert (
        indexed._count_affected_buckets(
            create_df(spark, "key_hash bigint", zip(hashes)), 3
        )
        == reached
    )


@pytest.mark.parametrize(
    "table", [LAW_FILE, DIRECTIVE_INFO], ids=lambda table: table.name
)
def test_merge_compacts_part_with_too_many_files(snapshot, rows, monkeypatch):
    monkeypatch.setattr(parts, "MAX_FILES", 1)
    snapshot.rebuild(rows(history := [saved(n, str(n)) for n in range(3)]))
    for n in range(3, 6):
        snapshot.merge(rows(delta := [saved(n, str(n))]))
        history += delta
    assert [len(part.files) for part in snapshot._open().parts.values()] in ([1], [2])
    assert_matches_compacted_history(history, snapshot)


def test_close_gaps_avoids_shuffle_join_for_dense_gaps_in_large_parts(
    spark, monkeypatch
):
    monkeypatch.setattr(renumbering, "_BROADCAST_STRETCHES", 100)
    positions = [(part, pos, pos) for part in range(2) for pos in range(1, 6001)]
    gaps = {
        *random.Random(0).sample(positions[:2000], 900),
        *positions[4094:4097],
        positions[5999],
        *positions[8046:8200],
    }
    input_dfs = (
        create_df(spark, "part int, place bigint, old int", data)
        for data in (positions, gaps)
    )
    renumbered_df = renumbering.close_gaps(
        *input_dfs, parts=2, longest=6000, gap_count=len(gaps)
    )

    remaining = [
        [row[2] for row in positions if row[0] == part and row not in gaps]
        for part in range(2)
    ]
    assert tuples(renumbered_df) == [
        (part, *row)
        for part, old_positions in enumerate(remaining)
        for row in enumerate(old_positions, start=1)
    ]
    assert "ShuffledHashJoin" not in get_physical_plan(renumbered_df)


def test_drop_gaps_preserves_positions_of_remaining_rows(spark):
    positions = [(part, pos) for part in range(2) for pos in range(1, 3001)]
    gaps = {
        *random.Random(0).sample(positions[:2000], 900),
        (1, 63),
        (1, 64),
        (1, 1023),
        (1, 1024),
    }
    remaining_df = renumbering.drop_gaps(
        *(
            create_df(spark, "part int, place bigint", data)
            for data in (positions, gaps)
        )
    )
    assert tuples(remaining_df) == [row for row in positions if row not in gaps]


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_close_gaps_renumbers_without_sorting_rows(
    spark, scattered, monkeypatch, limit
):
    monkeypatch.setattr(renumbering, "_BROADCAST_STRETCHES", limit)
    positions = [
        (part, pos, pos)
        for part, size in enumerate([50, 300, 7, 40])
        for pos in range(1, size + 1)
    ]
    gaps = {
        *random.Random(0).sample(positions[:350], 30),
        *positions[100:120],
        positions[0],
        *positions[349:357],
    }
    input_dfs = (
        create_df(spark, "part int, place bigint, old int", data)
        for data in (positions, gaps)
    )
    renumbered_df = renumbering.close_gaps(
        *input_dfs, parts=4, longest=300, gap_count=len(gaps)
    )

    remaining = [
        [row[2] for row in positions if row[0] == part and row not in gaps]
        for part in range(4)
    ]
    assert tuples(renumbered_df) == [
        (part, *row)
        for part, old_positions in enumerate(remaining)
        for row in enumerate(old_positions, start=1)
    ]
    assert "SortMergeJoin" not in get_physical_plan(
        renumbered_df
    ) and "NestedLoop" not in get_physical_plan(renumbered_df)


@pytest.mark.parametrize("table", [DIRECTIVE_INFO])
@pytest.mark.parametrize(
    "damage", [*CORRUPTION_MODES, "lost", "emptied", "list of files"]
)
def test_corruption_is_detected_and_repaired_by_rebuild(snapshot, rows, damage):
    snapshot.rebuild(rows([saved(1, "1")]))
    assert not snapshot.is_damaged()
    (file,) = Path(snapshot.path).rglob("part-*")
    if damage in CORRUPTION_MODES:
        corrupt_files(snapshot.path, damage)
    elif damage == "lost":
        file.unlink()
    else:
        (
            file if damage == "emptied" else file.parent.with_name("_COMPLETE")
        ).write_bytes(b"")
    assert snapshot.is_damaged()
    snapshot.rebuild(rows([saved(1, "1")]))
    assert not snapshot.is_damaged()


@parametrize_tables
def test_thorough_check_scans_once_and_detects_silent_corruption(spark, snapshot, rows):
    snapshot.rebuild(
        rows(
            history := [
                saved(n, key, None) for n, key in enumerate([None, "", *"abcdef"])
            ]
        )
    )
    assert count_scanned_rows(
        spark, lambda: snapshot._open().check(thorough=True)
    ) == len(history)

    (file,) = Path(snapshot.path).rglob("part-*")
    original_stat = file.stat()
    data = bytearray(file.read_bytes())
    row_group = pq.read_metadata(file).row_group(0)
    # Deliberately corrupt the first string column.
    column = next(
        c
        for c in map(row_group.column, range(row_group.num_columns))
        if c.physical_type == "BYTE_ARRAY"
    )
    data[column.data_page_offset : column.data_page_offset + 8] = b"\xff" * 8
    file.write_bytes(data)
    file.with_name(f".{file.name}.crc").unlink()
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert not snapshot.is_damaged() and snapshot.is_damaged(thorough=True)


@pytest.mark.parametrize("table", [LAW_FILE])
def test_merge_records_correct_range_metadata_without_rereading_parts(
    snapshot, rows, monkeypatch
):
    keys = [None, "", *map(str, range(2, 20))]
    snapshot.rebuild(
        rows(history := [saved(10 * n, key) for n, key in enumerate(keys)])
    )
    last_row_updates = [saved(200, "7"), saved(201, "19")]
    old_boundary_updates = [saved(65, None), saved(75, "")]
    part_emptying_updates = [saved(151 + n, keys[n]) for n in (0, 2, 3, 4, 5, 6)]
    duplicate_updates = [saved(300, "19")] * 2
    original_describe = parts._describe

    def describe_buckets_only(written_df, key):
        assert key is None, "A range was read back"
        return original_describe(written_df)

    for delta in (
        last_row_updates,
        old_boundary_updates,
        part_emptying_updates,
        duplicate_updates,
    ):
        with monkeypatch.context() as patch:
            patch.setattr(parts, "_describe", describe_buckets_only)
            snapshot.merge(rows(delta))
        assert_matches_compacted_history(history := history + delta, snapshot)
        stored_table = snapshot._open()
        parts_on_disk = original_describe(stored_table.read(), numbered._order_key())
        assert parts_on_disk.keys() == stored_table.parts.keys()
        for part_id, (
            file_names,
            row_count,
            written,
            last_key,
        ) in stored_table.parts.items():
            actual = parts_on_disk[part_id]
            assert (set(actual.files), actual.rows, actual.written) == (
                set(file_names),
                row_count,
                written,
            ) and actual.last <= last_key


def test_stale_writer_cannot_commit_after_concurrent_write(spark, tmp_path):
    first_writer, stale_writer = (
        MultipartTable.open(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.rewrite([], spark.range(1).selectExpr("id", "0 AS part"))
    with pytest.raises(RuntimeError, match="Another job"):
        stale_writer.rewrite([], spark.range(2).selectExpr("id", "1 AS part"))
    assert tuples(MultipartTable.open(spark, str(tmp_path), "id bigint").read()) == [
        (0, 0)
    ]
