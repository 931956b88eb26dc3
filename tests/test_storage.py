import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from lexloom.model import DIRECTIVE_INFO, LAW_FILE, LAW_INFO
from lexloom.plans.chunks import write_page_chunks, write_run_deltas
from lexloom.plans.publishing import manifest, publish, publish_table
from lexloom.plans.snapshots import rebuild_snapshots, record_failures
from lexloom.session import (
    map_concurrently,
    materialize,
    materialize_and_cleanup,
    scratch_scope,
    get_shared_folder,
)
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.damage import is_damaged
from lexloom.sources.files import list_names
from lexloom.sources.retention import find_superseded_folders
from lexloom.sources.sinks import quarantine_invalid_rows
from lexloom.sources.tables import Inputs
from lexloom.sources.upserts import UpsertTable
from lexloom.sources.versioned import CsvTable, VersionedTable
from tests.made_up import CORRUPTION_MODES, corrupt_files, law
from tests.support import timestamp_at, create_df, tuples, write_tables


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert tuples(table.read()) == []
    table.write(spark.range(1))
    with pytest.raises(InterruptedError), table.new_version() as folder:
        spark.range(5).write.parquet(folder)
        raise InterruptedError
    previous_df = table.read()
    table.write(previous_df.selectExpr("id + 1 AS id"))
    assert (tuples(previous_df), tuples(table.read())) == ([(0,)], [(1,)])
    assert list(find_superseded_folders(spark, str(tmp_path))) == [
        f"{tmp_path}/v000001",
        f"{tmp_path}/v000002",
    ]


def test_list_names_preserves_special_characters(spark, tmp_path):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, f"{tmp_path}/absent")
        == []
    )
    names = sorted(["a, b", " [c] ", "d%2Fe=f", "line\nbreak", "표#?.csv", "𠮟"])
    for name in names:
        (tmp_path / name).mkdir()
    assert list_names(spark, str(tmp_path)) == names


@pytest.mark.parametrize("columns", ["a", "abc"])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path, columns):
    # Synthetic text covering quoting, whitespace and Unicode edge cases.
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\xa0",
        "#",
        "None",
        "e\N{COMBINING ACUTE ACCENT}",
        "𠮟",
        "\t",
    ]
    rng = random.Random(0)
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in columns)
        for _ in range(3000)
    ]
    table = CsvTable(
        spark, str(tmp_path), {column: f"머리 {column}" for column in columns}, "표.csv"
    )
    table.write(create_df(spark, table.schema, rows))

    assert tuples(table.read()) == sorted(rows)
    with open(f"{table.location()}/표.csv", encoding="utf-8", newline="") as file:
        assert list(map(tuple, csv.reader(file))) == [
            tuple(table.headers.values()),
            *rows,
        ]


def test_upsert_table_handles_batch_replay_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])

    def write_batch(batch_id, rows, deleted_keys):
        table.write(
            batch_id,
            create_df(spark, "key string, value int", rows),
            create_df(spark, "key string", deleted_keys),
        )

    write_batch(0, [("a", 1), ("a", 2), ("b", 1), (None, 1)], [])
    write_batch(1, [("a", 3)], ["a", "b"])
    write_batch(2, [("c", 1)], [])
    write_batch(3, [("lost", 1)], ["c"])
    table.fold()
    write_batch(3, [(None, 2)], [])
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        write_batch(0, [], [])
    assert tuples(table.read()) == [(None, 2), ("a", 3), ("c", 1)]
    superseded = {
        path.removeprefix(f"{tmp_path}/changes/")
        for path in find_superseded_folders(spark, str(tmp_path))
    }
    assert superseded == {"0", "1", "2", "3/v000001"}


def test_rewriting_chunk_preserves_other_chunks(spark, tmp_path):
    region_pages = [
        ("a", 1),
        ("a", 10),
        ("a", 12),
        ("A", 3),
        (None, 1),
        ("", 1),
        ("a", None),
    ]
    rows = [
        law(n, "1", scope="local", region_id=region, page_no=page)
        for n, (region, page) in enumerate(region_pages)
    ]
    initial_counts = tuples(
        write_page_chunks(create_df(spark, "law_records", rows), str(tmp_path)),
        "chunk_name",
        "row_count",
    )
    rewritten_counts = tuples(
        write_page_chunks(create_df(spark, "law_records", rows[2:5]), str(tmp_path)),
        "chunk_name",
        "row_count",
    )
    assert rewritten_counts == initial_counts
    assert dict(initial_counts) == {
        "a_info_output_001_010": 2,
        "a_info_output_011_012": 1,
        "A_info_output_001_003": 1,
        "info_output_001_001": 1,
        "_info_output_001_001": 1,
    }


def test_replaying_delta_preserves_other_deltas(spark, tmp_path):
    runs_df = create_df(
        spark,
        "crawl_runs",
        [(run_id, "central", "update", timestamp_at(run_id)) for run_id in (1, 2, 3)],
    )
    rows = [law(1, "1"), law(2, "2", run_id=2), law(3, "3", run_id=2)]
    write_run_deltas(create_df(spark, "law_records", rows), runs_df, str(tmp_path))
    deltas_df = write_run_deltas(
        create_df(spark, "law_records", rows[1:]), runs_df, str(tmp_path)
    )
    row_counts = dict(tuples(deltas_df, "delta_name", "row_count"))
    assert row_counts == {
        "updated_result_202407010001": 1,
        "updated_result_202407010002": 2,
    }


def test_quarantine_splits_rows_without_data_loss(spark, tmp_path):
    df = create_df(spark, "n int", [(1,), (2,), (2,), (None,)])
    assert list(map(tuples, quarantine_invalid_rows(df, df.n > 1, str(tmp_path)))) == [
        [(None,), (1,)],
        [(2,), (2,)],
    ]


def test_record_failures_accumulates_replaces_or_keeps_failed_urls(spark, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    steps = [
        ("accumulate", "aa", "a"),
        ("accumulate", "b", "ab"),
        ("replace", ["", None], "ab"),
        ("replace", " ", " "),
    ]
    for mode, failures, expected in steps:
        record_failures(
            catalogue,
            "local",
            create_df(spark, "url string", [(url,) for url in failures]),
            mode,
        )
        assert tuples(catalogue.failed_urls("local")) == [(url,) for url in expected]


@pytest.mark.parametrize("damage", CORRUPTION_MODES)
def test_missing_empty_and_corrupt_snapshots_publish_as_empty(spark, tmp_path, damage):
    input_dir = write_tables(
        tmp_path / "saved", law_records=[law(1, "1"), law(2, "2", scope="local")]
    )
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue").adopt(
        Inputs(spark, input_dir)
    )
    rebuild_snapshots(catalogue, [LAW_INFO, DIRECTIVE_INFO])
    corrupt_files(catalogue.snapshot("central", LAW_INFO).path, damage)

    assert tuples(manifest(publish(catalogue, f"{tmp_path}/out"))) == [
        ("directive_info", 0, False),
        ("law_file", 0, False),
        ("law_info", 1, True),
        ("law_relation", 0, False),
    ]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["law_info"]


def test_unavailable_file_raises_instead_of_reporting_corruption(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    assert not is_damaged(df)
    next((tmp_path / "table").glob("part-*")).unlink()
    with pytest.raises(Py4JJavaError):
        is_damaged(df)


def test_single_file_export_has_expected_name_headers_and_row_order(
    spark, scattered, tmp_path
):
    file_rows = [
        {"row_seq": n, "scope": ("local", "central")[n % 2], "item_id": f"0{n}"}
        for n in range(60)
    ]
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue").adopt(
        Inputs(spark, write_tables(tmp_path, law_files=file_rows))
    )
    rebuild_snapshots(catalogue, [LAW_FILE])
    export = publish_table(
        catalogue, f"{tmp_path}/out", LAW_FILE, single_file=True
    ).export

    header, *lines = (
        Path(export.location(), "베트남_법령_파일링크.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert header == "id,regionID,itemID,문서코드,다운로드 링크"
    assert lines == [
        f"{row_id},,0{n},,"
        for row_id, n in enumerate([*range(1, 60, 2), *range(0, 60, 2)], start=1)
    ]


def test_check_schema_rejects_wrong_types_and_missing_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS url").write.parquet(f"{tmp_path}/failed_urls.parquet")
    with pytest.raises(
        ValueError,
        match="url should be string but is int; scope should be string but is absent",
    ):
        Inputs(spark, str(tmp_path)).check_schema("failed_urls")


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    assert get_shared_folder(session) == get_shared_folder(session)
    assert get_shared_folder(session).startswith(f"file:{tmp_path}/")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    def materialize_and_union():
        intermediate_dfs.extend(
            map_concurrently(spark, materialize, [outer_df, outer_df])
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    outer_df = materialize(spark.range(1))
    intermediate_dfs = []
    with scratch_scope(spark):
        result_df = materialize_and_cleanup(spark, materialize_and_union)
        assert (result_df.count(), list(map(input_files_exist, intermediate_dfs))) == (
            2,
            [False, False],
        )
    assert input_files_exist(outer_df) and not input_files_exist(result_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rebuilt_snapshot_uses_zstd_compression(spark, tmp_path):
    input_tables = Inputs(
        spark,
        write_tables(
            tmp_path / "saved", directive_records=[{"row_seq": 1, "doc_id": "1"}]
        ),
    )
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue").adopt(input_tables)
    rebuild_snapshots(catalogue, [DIRECTIVE_INFO])
    (file,) = Path(catalogue.root).rglob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
