"""Storage layout of a catalogue.

<root>/<scope>/runs/<number>-<kind>-<stamp>-<fingerprint>/   output of one run or streaming micro-batch
<root>/<scope>/runs/<number>-stream-<last>-<stream>_<first>/ consolidated output of several micro-batches
<root>/<scope>/snapshots/<table>/                            the compacted table; see `lexloom.snapshots`
<root>/<scope>/failed_urls/                                  CSV ledger of URLs to retry
<root>/streams/<name>/                                       progress of each stream
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, SCOPES, Table
from lexloom.operators.joins import union_all
from lexloom.snapshots.contested import DeduplicatedSnapshot
from lexloom.snapshots.keyed import Snapshot
from lexloom.snapshots.numbered import NumberedSnapshot
from lexloom.sources import files
from lexloom.sources.parts import PART_ROWS
from lexloom.sources.tables import SAVED_ROW_TABLES, Inputs, create_empty_df
from lexloom.sources.versioned import CsvTable, VersionedTable

# Run kind for streaming micro-batches.
STREAM = "stream"


class RunPrecedence(Enum):
    """How a run's number is assigned. Rows that share a run number are ordered by `row_seq` alone."""

    # Share run number 0 with the adopted rows, before all of the catalogue's own runs.
    WITH_ADOPTED = auto()
    # After all existing runs, but sharing the number of any immediately preceding micro-batches.
    WITH_BATCHES = auto()
    # After all existing runs.
    ALONE = auto()


@dataclass(frozen=True)
class Run:
    """A collection, update, refresh or import for one scope, or a range of streaming micro-batches.

    `stamp` is the input timestamp, as yyyyMMddHHmm in UTC, or the id of the last batch.
    """

    spark: SparkSession
    path: str
    number: int
    kind: str
    stamp: str

    @property
    def stream_id(self) -> str | None:
        return (
            self.path.rpartition("-")[2].partition("_")[0]
            if self.kind == STREAM
            else None
        )

    @property
    def batches(self) -> range:
        """The batch ids covered by a streaming run."""
        first_batch_id = self.path.rpartition("-")[2].partition("_")[2]
        return range(int(first_batch_id or self.stamp), int(self.stamp) + 1)

    def reaching_back_to(self, first_run: "Run") -> "Run":
        """Return the consolidated run covering this stream's batches from `first_run` through this run."""
        return replace(
            self,
            path=f"{self.path.rpartition('-')[0]}-{self.stream_id}_{first_run.batches.start}",
        )

    def rows_path(self, table: Table) -> str:
        return f"{self.path}/rows/{table.folder}"

    def saved(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, self.rows_path(table), table.saved_schema)

    def rows(self, table: Table) -> DataFrame:
        """Read the rows that this run saved for `table`."""
        return self.saved(table).read().select(*table.fields, *ARRIVAL_COLUMNS)

    def save(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write all of this run's rows for `table`, optionally partitioned by the `partition_by` column."""
        VersionedTable(
            self.spark, self.rows_path(table), df.schema, partition_by
        ).write(df)

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}"

    def note_damage(self, table: Table) -> None:
        """Record that this run found the table's snapshot unreadable."""
        if table.name not in self.damaged_tables():
            files.write_text(
                self.spark, f"{self.report_path('damaged_snapshots')}/{table.name}"
            )

    def damaged_tables(self) -> tuple[str, ...]:
        return tuple(
            files.list_names(self.spark, self.report_path("damaged_snapshots"))
        )

    def is_merged(self) -> bool:
        """Return whether this run's output has been fully merged into the snapshots and the failed URL ledger."""
        return files.exists(self.spark, f"{self.path}/_MERGED")

    def mark_merged(self) -> None:
        files.write_text(self.spark, f"{self.path}/_MERGED")


@dataclass(frozen=True)
class Catalogue:
    """A catalogue stored under `root`, which need not exist yet. Run only one job per scope and table at a time.

    `part_rows` is the target row count for each independently rewritten part of a snapshot.
    """

    spark: SparkSession
    root: str
    part_rows: int = PART_ROWS

    def adopt(self, input_tables: Inputs) -> "Catalogue":
        """Register the saved rows and failed URL ledger in `input_tables` as the baseline preceding the first run.

        The tables are referenced by path and never copied or modified. Missing tables are treated as empty.
        """
        folder = files.qualify_path(self.spark, input_tables.folder)
        if not files.exists(self.spark, folder):
            raise FileNotFoundError(folder)
        if self._adopted() == Inputs(self.spark, folder):
            return self
        if {"_ADOPTED", *SCOPES}.intersection(files.list_names(self.spark, self.root)):
            raise ValueError(
                f"The catalogue in {self.root} has begun already, so it can't adopt {folder}"
            )
        files.write_text(self.spark, f"{self.root}/_ADOPTED", folder)
        return self

    def snapshot(self, scope: str, table: Table) -> Snapshot:
        snapshot_cls = (
            DeduplicatedSnapshot
            if table.duplicates
            else NumberedSnapshot if table.numbered else Snapshot
        )
        return snapshot_cls(
            self.spark,
            f"{self.root}/{scope}/snapshots/{table.folder}",
            table,
            self.part_rows,
        )

    def ledger(self, scope: str) -> CsvTable:
        return CsvTable(self.spark, f"{self.root}/{scope}/failed_urls", {"url": "url"})

    def failed_urls(self, scope: str) -> DataFrame:
        """Return the distinct `url`s in the scope's ledger, falling back to the adopted ledger if it has none yet."""
        adopted = self._adopted()
        if adopted is None or self.ledger(scope).exists():
            return self.ledger(scope).read()
        failed_df = adopted.read_optional("failed_urls").where(F.col("scope") == scope)
        return failed_df.select("url").where("url <> ''").distinct()

    def has_saved_rows(self, scope: str, table: Table) -> bool:
        """Return whether any data was adopted or saved for `table`. That data may be empty."""
        return self._adopted() is not None or bool(self._saved_folders(scope, table))

    def saved_rows(self, scope: str, table: Table) -> DataFrame:
        """Return all adopted rows and all rows saved by merged runs or batches, with their `ARRIVAL_COLUMNS`."""
        dfs = []
        if folders := self._saved_folders(scope, table):
            dfs.append(
                self.spark.read.schema(table.saved_schema).parquet(
                    *folders, recursiveFileLookup=True
                )
            )
        if (adopted := self._adopted()) and table in SAVED_ROW_TABLES:
            adopted_df = adopted.read_optional(SAVED_ROW_TABLES[table])
            scoped_df = (
                adopted_df.where(F.col("scope") == scope)
                if len(table.scopes) > 1
                else adopted_df
            )
            dfs.append(
                scoped_df.selectExpr(
                    *table.fields, "0 AS run_no", "row_seq", "0 AS pos"
                )
            )
        return (
            union_all(dfs) if dfs else create_empty_df(self.spark, table.saved_schema)
        )

    def runs(self, scope: str) -> list[Run]:
        """List the scope's runs, oldest first, excluding those superseded by a consolidated run."""
        runs = list_runs(self.spark, f"{self.root}/{scope}/runs")
        superseded_paths = find_merged_run_paths(runs)
        return [run for run in runs if run.path not in superseded_paths]

    def open_run(
        self,
        scope: str,
        kind: str,
        stamp: str,
        fingerprint: str,
        precedence: RunPrecedence = RunPrecedence.ALONE,
    ) -> Run:
        """Return the existing run for this exact input so it can be resumed, or a new run if there is none."""
        if precedence is RunPrecedence.WITH_ADOPTED:
            return self._run(scope, 0, kind, stamp, fingerprint)
        runs = self.runs(scope)
        path_suffix = f"-{kind}-{stamp}-{fingerprint}"
        reuse_number = (
            precedence is RunPrecedence.WITH_BATCHES
            and bool(runs)
            and runs[-1].kind == STREAM
            and runs[-1].number > 0
        )
        new_run = self._run(
            scope,
            (runs[-1].number if runs else 0) + (not reuse_number),
            kind,
            stamp,
            fingerprint,
        )
        return next((run for run in runs if run.path.endswith(path_suffix)), new_run)

    def open_batch(
        self, scope: str, stream_id: str, batch_id: int, precedence: RunPrecedence
    ) -> Run:
        """Return the run for a streaming micro-batch."""
        return self.open_run(scope, STREAM, f"{batch_id:09d}", stream_id, precedence)

    def batch_runs(self, scope: str, stream_id: str) -> list[Run]:
        """List a stream's merged runs in batch order."""
        stream_runs = (
            run
            for run in self.runs(scope)
            if run.stream_id == stream_id and run.is_merged()
        )
        return sorted(stream_runs, key=lambda run: run.batches.start)

    def _run(
        self, scope: str, number: int, kind: str, stamp: str, fingerprint: str
    ) -> Run:
        path = f"{self.root}/{scope}/runs/{number:06d}-{kind}-{stamp}-{fingerprint}"
        return Run(self.spark, path, number, kind, stamp)

    def _saved_folders(self, scope: str, table: Table) -> list[str]:
        return [
            folder
            for run in self.runs(scope)
            if run.is_merged() and (folder := run.saved(table).location())
        ]

    def _adopted(self) -> Inputs | None:
        marker_path = f"{self.root}/_ADOPTED"
        return (
            Inputs(self.spark, files.read_text(self.spark, marker_path))
            if files.exists(self.spark, marker_path)
            else None
        )


def list_runs(spark: SparkSession, folder: str) -> list[Run]:
    """List all runs in a folder, oldest first."""
    matches = (
        re.fullmatch(r"(\d{6,})-(\w+)-(\d+)-\w+", name)
        for name in files.list_names(spark, folder)
    )
    runs = (
        Run(spark, f"{folder}/{match[0]}", int(match[1]), match[2], match[3])
        for match in matches
        if match
    )
    return sorted(runs, key=lambda run: run.number)


def find_merged_run_paths(runs: Iterable[Run]) -> set[str]:
    """Return the paths of runs whose batches are all covered by a merged, consolidated run of the same stream."""
    superseded_paths, covered_until = set(), {}
    for run in sorted(
        (run for run in runs if run.stream_id),
        key=lambda run: (run.batches.start, -run.batches.stop),
    ):
        if run.batches.stop <= covered_until.get(run.stream_id, 0):
            superseded_paths.add(run.path)
        elif len(run.batches) > 1 and run.is_merged():
            covered_until[run.stream_id] = run.batches.stop
    return superseded_paths
