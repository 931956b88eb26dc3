"""Jobs that audit, load and compact a CSV archive, or migrate it into a catalogue."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, SCOPES, TABLES, Table
from lexloom.operators.compaction import compact
from lexloom.operators.dedup import keep_last
from lexloom.operators.joins import union_all
from lexloom.plans.snapshots import merge_into_snapshot, record_failures
from lexloom.session import map_concurrently, run_concurrently
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.csv_archive import (
    FOLDER_TABLES,
    NON_CHUNK_FILES,
    SNAPSHOT_FILE,
    Archive,
    ArchiveContents,
    belongs_to_table,
)
from lexloom.sources.csv_folders import snapshot_path
from lexloom.sources.versioned import CsvTable, materialize, write_report

IMPORT = "import"


def audit_files(archive: Archive, quarantine_path: str) -> DataFrame:
    """Validate each file's header against the expected columns for its folder.

    Unreadable files are written to the table at `quarantine_path` with the reason and either their text or their path.
    """
    files = archive.read().files
    materialize(
        archive.files.join(
            files.where("status = 'unreadable'").select("file_id", "reason"), "file_id"
        ),
        quarantine_path,
    )
    expected_columns = F.coalesce(
        *(
            F.when(belongs_to_table(table), F.lit(list(table.headers.values())))
            for table in TABLES
        )
    )
    with_expected = files.withColumns(
        {
            "expected": expected_columns,
            "header": F.expr("transform(header, name -> coalesce(name, ''))"),
        }
    )
    return with_expected.selectExpr(
        "file_id",
        "status",
        "row_count",
        "short_rows",
        "array_except(expected, header) AS absent_columns",
        "filter(header, name -> name <> 'id' AND NOT array_contains(expected, name)) AS unknown_columns",
    )


def import_chunks(
    archive: Archive,
    table: Table,
    report: str,
    excluded_files: Sequence[str] = NON_CHUNK_FILES,
) -> DataFrame:
    """Load all rows from a table's readable chunks and deltas. Skipped files are listed at `report`."""
    return _read_and_report(
        _exclude_files(archive, excluded_files).where(belongs_to_table(table)), report
    ).table_rows(table)


def merge_folders(
    archive: Archive,
    output_path: str,
    excluded_files: Sequence[str] = NON_CHUNK_FILES,
    single_file: bool = False,
) -> DataFrame:
    """Compact each folder's files into `<output_path>/<scope folder>/<folder>/merged_result`, as CSV.

    `output_path` may be the archive root, in which case all readers treat the result as the folder's snapshot. A folder
    with no readable files keeps its existing snapshot. Skipped files are listed in `<output_path>/skipped_files`.
    Returns read and write counts per folder.
    """
    spark = archive.files.sparkSession
    contents = _read_and_report(
        _exclude_files(archive, excluded_files), f"{output_path}/skipped_files"
    )

    def merge_folder(folder_key: tuple[str, str]) -> DataFrame:
        scope, folder = folder_key
        table = FOLDER_TABLES[folder_key]
        file_name = SNAPSHOT_FILE if single_file else None
        snapshot = CsvTable(
            spark,
            snapshot_path(output_path, scope, folder),
            table.export_headers,
            file_name,
        )
        snapshot.write(
            compact(contents.table_rows(table, scope), table, ["file_id", "row_no"])
        )
        return snapshot.read().selectExpr(
            f"'{scope}' AS scope", f"'{folder}' AS folder", "true AS is_written"
        )

    read_stats = contents.files.selectExpr(
        "scope", "folder", "status", "row_count", "false AS is_written"
    )
    return (
        union_all(
            [
                archive.files.select("scope", "folder"),
                read_stats,
                *map_concurrently(
                    spark, merge_folder, _find_matching_folders(contents)
                ),
            ]
        )
        .groupBy("scope", "folder")
        .agg(
            F.expr("count_if(status = 'ok') AS files_read"),
            F.expr("count_if(status <> 'ok') AS files_skipped"),
            F.expr("coalesce(sum(row_count), 0) AS rows_read"),
            F.expr("count_if(is_written) AS rows_written"),
        )
    )


def get_snapshot_states(archive: Archive) -> DataFrame:
    """Return the snapshot file status, row count and distinct URL count for each of the seven folders."""
    contents = archive.snapshots().read()
    values_sql = ", ".join(
        f"('{scope}', '{folder}')" for scope, folder in FOLDER_TABLES
    )
    dfs = [
        archive.files.sparkSession.sql(
            f"SELECT *, true AS is_expected FROM VALUES {values_sql} AS folders(scope, folder)"
        ),
        contents.files.select("scope", "folder", "status"),
        *(
            contents.table_rows(table).withColumn("folder", F.lit(table.folder))
            for table in TABLES
        ),
    ]
    by_folder = union_all(dfs).groupBy("scope", "folder")
    return (
        by_folder.agg(
            F.expr("any(is_expected) AS is_expected"),
            F.expr("coalesce(max(status), 'absent') AS status"),
            F.expr("count(row_no) AS row_count"),
            F.expr("count(DISTINCT url) AS known_urls"),
        )
        .where("is_expected")
        .drop("is_expected")
    )


def migrate(archive: Archive, catalogue: Catalogue) -> None:
    """Bootstrap a catalogue from an archive's chunks, deltas and ledgers, so incremental updates can continue from it.

    Unlike `merge_folders`, this includes the delta without a timestamp, whose rows would otherwise be lost. A folder
    with no readable chunks falls back to its snapshot. Rerunning the job resumes an interrupted migration.
    """
    chunks, snapshots = run_concurrently(
        catalogue.spark,
        partial(
            _read_and_report,
            _exclude_files(archive, [SNAPSHOT_FILE]),
            f"{catalogue.root}/skipped_files",
        ),
        partial(
            _read_and_report, archive.snapshots(), f"{catalogue.root}/skipped_snapshots"
        ),
    )
    folders_with_chunks = _find_matching_folders(
        chunks, "NOT startswith(file_name, 'updated_result')"
    )

    def read_rows(scope: str, table: Table) -> DataFrame:
        chunk_rows = chunks.table_rows(table, scope)
        snapshot_rows = snapshots.table_rows(table, scope).withColumn(
            "file_id", F.lit(-(1 << 63))
        )
        return (
            chunk_rows
            if (scope, table.folder) in folders_with_chunks
            else chunk_rows.union(snapshot_rows)
        )

    _bootstrap_catalogue(
        archive, catalogue, read_rows, partial(merge_into_snapshot, catalogue)
    )


def take_over(archive: Archive, catalogue: Catalogue) -> list[Table]:
    """Bootstrap a catalogue from only an archive's snapshots and ledgers, and return the tables to publish.

    Snapshots are assumed to be compacted: rows keep their order and are deduplicated only by publication key. If no
    file has any of the key columns, all rows are kept and the table is returned with an empty publication key.
    """
    contents = _read_and_report(
        archive.snapshots(), f"{catalogue.root}/skipped_snapshots"
    )
    key_headers = {
        table: [table.headers[field] for field in table.publication_key]
        for table in TABLES
    }
    key_checks = (
        F.bool_or(belongs_to_table(table) & F.arrays_overlap("header", F.lit(key)))
        for table, key in key_headers.items()
    )
    has_key_by_table = dict(
        zip(key_headers, contents.files.where("row_count > 0").agg(*key_checks).first())
    )

    def write_snapshot(scope: str, table: Table, df: DataFrame) -> None:
        deduplicated = (
            keep_last(df, table.publication_key, ARRIVAL_COLUMNS)
            if has_key_by_table[table]
            else df
        )
        catalogue.snapshot(scope, table).take_over(deduplicated)

    _bootstrap_catalogue(
        archive,
        catalogue,
        lambda scope, table: contents.table_rows(table, scope),
        write_snapshot,
    )
    return [
        table if has_key else replace(table, publication_key=())
        for table, has_key in has_key_by_table.items()
    ]


def _bootstrap_catalogue(
    archive: Archive,
    catalogue: Catalogue,
    read_rows: Callable[[str, Table], DataFrame],
    write_snapshot: Callable[[str, Table, DataFrame], None],
) -> None:
    """Save an archive's rows as each scope's first run, skipping scopes that are already imported."""
    runs = {scope: catalogue.open_run(scope, IMPORT, "0", "0") for scope in SCOPES}
    if scopes_with_runs := [scope for scope, run in runs.items() if run.number > 1]:
        raise ValueError(
            f"The scopes {scopes_with_runs} of {catalogue.root} have runs already; an archive must come first"
        )
    pending_runs = {scope: run for scope, run in runs.items() if not run.is_merged()}

    def load_folder(folder_key: tuple[str, str]) -> None:
        scope = folder_key[0]
        table = FOLDER_TABLES[folder_key]
        run = pending_runs[scope]
        arrival_exprs = f"{run.number} AS run_no", "file_id AS row_seq", "row_no AS pos"
        run.save(
            table,
            read_rows(scope, table).selectExpr(
                *table.fields, *arrival_exprs, "'archive' AS origin"
            ),
            "origin",
        )
        write_snapshot(scope, table, run.rows(table))

    map_concurrently(
        catalogue.spark,
        load_folder,
        [folder_key for folder_key in FOLDER_TABLES if folder_key[0] in pending_runs],
    )
    if pending_runs and (ledgers := archive.ledgers()):
        ledger_contents = ledgers.read()
        for scope in pending_runs:
            record_failures(
                catalogue,
                scope,
                ledger_contents.rows(F.col("scope") == scope, {"url": "url"}),
                "replace",
            )
    for run in pending_runs.values():
        run.mark_merged()


def _exclude_files(archive: Archive, file_names: Sequence[str]) -> Archive:
    return archive.where(~F.col("file_name").isin(*file_names))


def _find_matching_folders(
    contents: ArchiveContents, condition: str = "true"
) -> list[tuple[str, str]]:
    """Return the known folders that have a readable file matching `condition`."""
    match_exprs = (
        f"any(scope = '{scope}' AND folder = '{folder}')"
        for scope, folder in FOLDER_TABLES
    )
    matches = (
        contents.files.where(f"status = 'ok' AND {condition}")
        .selectExpr(*match_exprs)
        .first()
    )
    return [
        folder_key for folder_key, has_match in zip(FOLDER_TABLES, matches) if has_match
    ]


def _read_and_report(archive: Archive, report: str) -> ArchiveContents:
    contents = archive.read()
    skipped_files = contents.files.where("status <> 'ok'")
    write_report(
        skipped_files.select("scope", "folder", "file_name", "status", "reason"), report
    )
    return contents
