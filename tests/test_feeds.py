"""Tests for streaming law pages into a catalogue one tab at a time, and for compacting a feed's runs."""

from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexloom.cli import main
from lexloom.model import (
    ARRIVAL_COLUMNS,
    DIRECTIVE_INFO,
    LAW_FILE,
    LAW_RELATION,
    LAW_SCOPES,
    LAW_TABLES,
)
from lexloom.plans.snapshots import rebuild_snapshots
from lexloom.sources.catalogue import Catalogue, RunPrecedence, Run
from lexloom.sources.retention import find_superseded_folders
from lexloom.sources.tables import SCHEMAS, Inputs
from lexloom.streaming.arrivals import read_file_stream
from lexloom.streaming.gathering import gather_batches, count_runs_to_keep
from lexloom.streaming.law_feed import LawFeed
from lexloom.streaming.snapshots import TableSnapshot
from tests.brute_force.feeds import compute_expected_snapshots
from tests.made_up import (
    ERROR_PAGE,
    PageTablesBuilder,
    make_full_text_page,
    law,
    make_law_url,
    make_properties_page,
    make_relations_page,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    read_rows,
    tuples,
    write_tables,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that writes a table's rows to one Parquet file and returns a stream of all files written."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_batch(table, rows):
        pq.write_table(
            create_arrow_table(SCHEMAS[table], rows),
            input_dir / f"{next(file_ids)}.parquet",
        )
        return read_file_stream(spark, str(input_dir), table, files_per_batch=1)

    return write_batch


@pytest.fixture
def catalogue(spark, tmp_path):
    return Catalogue(spark, f"{tmp_path}/catalogue")


def test_law_is_buffered_until_all_tabs_arrive_and_survives_crash(
    spark, catalogue, inbox, tmp_path
):
    saved_dir = write_tables(
        tmp_path / "saved", law_records=[law(1, "1", "A", "Saved")]
    )
    job = LawFeed(catalogue.adopt(Inputs(spark, saved_dir)))
    fetches = PageTablesBuilder()
    fetches.law(
        "central",
        make_law_url(1),
        properties=make_properties_page("A", "Fetched", "/sheet.pdf"),
    )
    fetches.law(
        "central",
        make_law_url(1),
        related=make_relations_page("Cites", 7, 8),
        fulltext=make_full_text_page("A", "/text.pdf"),
    )
    properties, related, fulltext = fetches.tables["law_pages"]

    assert tuples(job.catch_up(inbox("law_pages", [fulltext, related])), "title") == [
        ("Saved",)
    ]
    assert tuples(job.held.read(), "url", "awaited") == [
        (make_law_url(1), "law_properties")
    ]

    stream = inbox("law_pages", [properties, fulltext])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivision"
    ):
        patch.setattr(Run, "mark_merged", lambda run: 1 / 0)
        job.catch_up(stream)
    assert tuples(job.catch_up(stream), "title") == [("Fetched",)]
    assert tuples(
        catalogue.snapshot("central", LAW_RELATION).read(), "id", "relation_item_id"
    ) == [(1, "7"), (2, "8")]
    ((url,),) = tuples(catalogue.snapshot("central", LAW_FILE).read(), "download_url")
    assert url.endswith("/sheet.pdf") and tuples(job.held.read()) == []


def test_streamed_snapshots_match_brute_force_replay_after_settle(
    spark, sample, catalogue, inbox
):
    pages = sorted(read_rows(sample, "law_pages"), key=lambda page: page["fetch_id"])
    batches = [
        [page for n, page in enumerate(pages) if (n % 7 == 0) == is_late]
        for is_late in (False, True)
    ]
    job = LawFeed(catalogue.adopt(Inputs(spark, sample)))
    for batch in batches:
        job.catch_up(inbox("law_pages", batch))
    main(["settle", catalogue.root])

    expected = compute_expected_snapshots(
        sample, [{page["fetch_id"] for page in batch} for batch in batches]
    )
    for scope in LAW_SCOPES:
        for table in LAW_TABLES:
            snapshot_df = (
                catalogue.snapshot(scope, table)
                .read()
                .drop(*ARRIVAL_COLUMNS, "match_key")
            )
            assert_same_rows(snapshot_df, expected[scope, table.name])


def test_settle_falls_back_to_full_text_records_failures_and_is_idempotent(
    catalogue, inbox
):
    job = LawFeed(catalogue)
    fetches = PageTablesBuilder()
    url_without_id = make_law_url("")
    job.settle()
    for url, html in (
        (make_law_url(1), make_full_text_page("A")),
        (make_law_url(2), ERROR_PAGE),
        (url_without_id, make_full_text_page("B")),
    ):
        fetches.law("local", url, fulltext=html)
    assert tuples(job.catch_up(inbox("law_pages", fetches.tables["law_pages"]))) == []

    job.settle()
    assert tuples(job.read(), "item_id", "doc_code", "title") == [("1", "A", "-")]
    assert tuples(catalogue.failed_urls("local")) == sorted(
        [(make_law_url(2),), (url_without_id,)]
    )
    paths_before = set(Path(catalogue.root).rglob("*"))
    job.settle()
    assert set(Path(catalogue.root).rglob("*")) == paths_before


def test_large_batches_do_not_build_key_index_for_initial_catalogue(
    spark, inbox, tmp_path
):
    rows = [{"row_seq": n, "scope": "local", "item_id": str(n % 50)} for n in range(60)]
    saved_tables = Inputs(spark, write_tables(tmp_path / "saved", law_files=rows[:20]))
    catalogue = Catalogue(spark, f"{tmp_path}/catalogue", part_rows=8).adopt(
        saved_tables
    )
    merged_df = TableSnapshot(catalogue, LAW_FILE).catch_up(
        inbox("law_files", rows[20:])
    )
    assert tuples(merged_df, "id", "row_seq") == list(enumerate(range(10, 60), start=1))
    assert not list(Path(catalogue.root).rglob("*.keys"))


def test_running_feed_compacts_runs_without_losing_rows(spark, catalogue, inbox):
    for n in range(4):
        stream = inbox("directive_records", [{"row_seq": n, "doc_id": str(n % 2)}])
    job = TableSnapshot(catalogue, DIRECTIVE_INFO)
    job.start(stream, fold_every=4).awaitTermination()

    assert [run.batches for run in catalogue.runs("directive")] == [
        range(3),
        range(3, 4),
    ]
    saved_df = catalogue.saved_rows("directive", DIRECTIVE_INFO)
    superseded = list(
        find_superseded_folders(spark, f"{catalogue.root}/directive/runs")
    )
    assert len(superseded) == 3 and not any(
        f"{path}/" in file for path in superseded for file in saved_df.inputFiles()
    )
    assert tuples(saved_df, "row_seq") == [(0,), (1,), (2,), (3,)]
    rebuild_snapshots(catalogue, [DIRECTIVE_INFO])
    assert tuples(job.read(), "row_seq") == [(2,), (3,)]


def test_interrupted_run_compaction_preserves_rows_and_run_numbering(spark, catalogue):
    for stream_id, batch_id in [("one", 0), ("other", 0), ("one", 1), ("one", 2)]:
        run = catalogue.open_batch(
            "directive", stream_id, batch_id, RunPrecedence.ALONE
        )
        run.save(
            DIRECTIVE_INFO,
            create_df(spark, DIRECTIVE_INFO.saved_schema, [{"run_no": run.number}]),
        )
        run.mark_merged()

    def get_state():
        merged_count = sum(run.is_merged() for run in catalogue.runs("directive"))
        return merged_count, tuples(
            catalogue.saved_rows("directive", DIRECTIVE_INFO), "run_no"
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "mark_merged", lambda run: 1 / 0)
        gather_batches(catalogue, "directive", "one", [DIRECTIVE_INFO])
    assert get_state() == (4, [(1,), (2,), (3,), (4,)])
    gather_batches(catalogue, "directive", "one", [DIRECTIVE_INFO])
    assert get_state() == (3, [(1,), (2,), (3,), (4,)])
    assert catalogue.open_batch("directive", "one", 2, RunPrecedence.ALONE).is_merged()
    assert catalogue.open_batch("directive", "one", 3, RunPrecedence.ALONE).number == 5


@pytest.mark.parametrize("fold_every", [1, 7, 100])
def test_run_count_and_write_amplification_grow_logarithmically(fold_every):
    run_sizes, num_rewritten, num_batches = [], 0, 70_000
    for _ in range(num_batches // fold_every):
        run_sizes += [1] * fold_every
        num_kept = count_runs_to_keep(run_sizes)
        num_rewritten += (
            sum(run_sizes[num_kept:]) if len(run_sizes) - num_kept > 1 else 0
        )
        run_sizes[num_kept:] = [sum(run_sizes[num_kept:])]
        assert all(larger >= 2 * smaller for larger, smaller in pairwise(run_sizes))
    assert (
        sum(run_sizes) == num_batches
        and num_rewritten < num_batches.bit_length() * num_batches
    )
