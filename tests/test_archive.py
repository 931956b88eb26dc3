"""Tests for jobs that read CSV folders on disk. The files are synthetic, and some are intentionally malformed."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexloom.cli import main
from lexloom.model import LAW_FILE, LAW_INFO, LAW_RELATION
from lexloom.plans.archive import merge_folders, get_snapshot_states
from lexloom.plans.publishing import get_published_table
from lexloom.plans.snapshots import known_urls
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.csv_folders import FolderArchive
from tests.brute_force.archive import parse_csv
from tests.support import tuples

# Ordered by modification time, oldest first.
FILES = {
    "central_law/info/chunk 10.csv": "itemID,문서코드,법령명,발급기관\n1,D1,Law A,Office\n2,D2,Law B,-\n03,D3,Law C\n",
    "central_law/info/chunk 9.csv": '\N{BYTE ORDER MARK}법령명,extra,itemID\r\n\r\n"Law ""B"",\nrevised",x,2\r\n',
    "central_law/info/empty.csv": "",
    "central_law/info/cut.csv": 'itemID,법령명\n7,Law G\n8,"Law',
    "central_law/info/wide.csv": "itemID\n7\n8,\n",
    "central_law/info/latin.csv": "itemID\né\n".encode("latin-1"),
    "central_law/info/merged_result.csv": "itemID,url\n99,stale\n",
    "central_law/info/updated_result.csv": "itemID\n4\n",
    "central_law/info/notes.txt": "itemID\n5\n",
    "central_law/log/failed_urls.csv": "url\nhttps://laws.example/6\n",
    "local_law/info/merged_result.csv": "regionID,itemID,문서코드,법령명,url\nb,1,D,T,old\na,1,D,T,a1\nb,1,D,T,b1\n",
    "local_law/download_link/merged_result.csv": "id,문서코드\n9,keyless\n8,keyless too\n",
    "directive/info/merged_result.csv": 'docid\n"1',
    "local_law/relation/a.csv": "id,itemID,relation_itemID\n7,1,2\n8,1,3\n9,1,2\n",
}


def write_files(tmp_path, contents):
    for mtime, (name, content) in enumerate(contents.items(), start=1):
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (mtime, mtime))
    return f"{tmp_path}/archive"


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path, FILES)


def read_merged_snapshots(spark, root):
    return FolderArchive.open(spark, root).snapshots().read()


def test_files_split_across_partitions_match_csv_module(
    spark, tmp_path, scattered, settings
):
    rng = random.Random(0)
    values = [
        "x",
        "",
        'a"b',
        '"a,b"',
        '"one\n\ntwo"',
        '"""\r\n"""',
        '"\n,"',
        '"a\rb"',
        "\\",
    ]
    lines = [
        ",".join(rng.choices(values, k=n % 3 + 1)) + rng.choice(["\n", "\r\n"])
        for n in range(3000)
    ]
    fuzzed = [
        "a,b,c\n"
        + "".join(rng.choices(['"', '"', ",", "x", "\n", "\r\n", "\r"], k=n % 14))
        for n in range(40)
    ]
    texts = ["a,b,c\n" + "".join(lines), 'a\n"' + "never closed\n" * 999, *fuzzed]
    root = write_files(
        tmp_path,
        {f"directive/info/[{n}] a+b%.csv": text for n, text in enumerate(texts)},
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    contents = FolderArchive.open(spark, root).read()
    expected = list(enumerate(map(parse_csv, texts), start=1))
    assert tuples(contents.files, "file_id", "status") == [
        (n, status) for n, (status, _, _) in expected
    ]
    assert tuples(
        contents.rows(F.lit(True), {name: name for name in "abc"}).drop("scope")
    ) == [
        (n, row_no, *(value or None for value in [*row, "", ""][:3]))
        for n, (_, _, rows) in expected
        for row_no, row in enumerate(rows, start=1)
    ]


def test_in_place_merge_is_idempotent(spark, root, scattered):
    for _ in range(2):
        summary_df = merge_folders(FolderArchive.open(spark, root), root).where(
            "files_read > 0"
        )
        assert tuples(summary_df) == [
            ("central", "info", 2, 4, 4, 3),
            ("local", "relation", 1, 0, 3, 2),
        ]
    snapshots = read_merged_snapshots(spark, root)
    titles = tuples(snapshots.table_rows(LAW_INFO, "central"), "item_id", "title")
    assert titles == [("03", "Law C"), ("1", "Law A"), ("2", 'Law "B",\nrevised')]
    assert tuples(snapshots.table_rows(LAW_RELATION), "row_no", "relation_item_id") == [
        (1, "3"),
        (2, "2"),
    ]
    assert tuples(
        snapshots.rows(F.col("folder") == "relation", {"id": "id"}), "row_no", "id"
    ) == [(1, "1"), (2, "2")]


def test_merge_preserves_snapshot_when_no_file_is_readable(spark, root):
    main(["merge-archive", root, root, "--by-name", "--single-file"])
    assert ("2", "Law B") in tuples(
        read_merged_snapshots(spark, root).table_rows(LAW_INFO), "item_id", "title"
    )
    Path(root, "local_law/relation/a.csv").write_text('"')
    assert ("local", "relation", 0, 1, 0, 0) in tuples(
        merge_folders(FolderArchive.open(spark, root), root)
    )
    assert read_merged_snapshots(spark, root).table_rows(LAW_RELATION).count() == 2


def test_skipped_files_are_reported_by_name(spark, root, tmp_path):
    main(["import-archive", root, f"{tmp_path}/out", "--ignore"])
    assert spark.read.parquet(f"{tmp_path}/out/law_info/*").count() == 9
    assert tuples(
        spark.read.csv(f"{tmp_path}/out/skipped_files/*", header=True),
        "file_name",
        "reason",
    ) == [
        ("cut.csv", "a quote never closes"),
        ("empty.csv", "no header"),
        ("latin.csv", "not UTF-8"),
        ("wide.csv", "a row is longer than the header"),
    ]


def test_audit_reports_unreadable_files(spark, root, tmp_path):
    main(["audit-archive", root, f"{tmp_path}/out"])
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable/*")
    assert tuples(unreadable_df, "file_name") == [
        ("cut.csv",),
        ("latin.csv",),
        ("merged_result.csv",),
        ("wide.csv",),
    ]


def test_unreadable_snapshots_count_as_empty(spark, root):
    states = tuples(get_snapshot_states(FolderArchive.open(spark, root)))
    assert [state[2:] for state in states if state[1] == "info"] == [
        ("ok", 1, 1),
        ("unreadable", 0, 0),
        ("ok", 3, 3),
    ]
    assert ("central", "relation", "absent", 0, 0) in states


def test_publish_bootstraps_catalogue_from_snapshots_only(spark, root, tmp_path):
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue")
    output = f"{tmp_path}/out"
    main(["publish-archive", root, catalogue.root, output])
    assert tuples(get_published_table(spark, output, LAW_INFO).read(), "url") == [
        ("a1",),
        ("b1",),
        ("stale",),
    ]
    files_df = get_published_table(spark, output, LAW_FILE).read()
    assert tuples(files_df, "id", "doc_code") == [(1, "keyless"), (2, "keyless too")]
    assert sorted(os.listdir(output)) == ["law_file", "law_info"]
    assert tuples(known_urls(catalogue, "local", LAW_INFO), "url") == [("a1",), ("b1",)]
    assert tuples(
        spark.read.csv(f"{catalogue.root}/skipped_snapshots/*", header=True), "scope"
    ) == [("directive",)]


def test_migration_imports_undated_delta_failed_urls_and_standalone_snapshots(
    spark, root, tmp_path
):
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue")
    for _ in range(2):
        main(["migrate-archive", root, catalogue.root])
    assert tuples(catalogue.snapshot("central", LAW_INFO).read(), "item_id") == [
        ("03",),
        ("1",),
        ("2",),
        ("4",),
    ]
    assert catalogue.saved_rows("central", LAW_INFO).count() == 5
    assert tuples(catalogue.failed_urls("central")) == [("https://laws.example/6",)]
    assert catalogue.saved_rows("local", LAW_INFO).count() == 3
