"""Shared lifecycle of a single-scope run, from identifying the run to merging its rows.

A run is identified by its input pages and persists the result of each step. When restarted on the same pages, it
resumes after the last persisted step, or is a no-op if it had already finished.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.dates import minute_stamp
from lexloom.model import Table
from lexloom.operators.joins import union_all
from lexloom.plans.chunks import DELTA_PREFIX
from lexloom.plans.collectors import Collector
from lexloom.plans.outcomes import ExtractionOutcomes
from lexloom.plans.snapshots import (
    merge_into_snapshot,
    record_failures,
    restore_snapshot,
)
from lexloom.session import map_concurrently, run_concurrently
from lexloom.sources.catalogue import STREAM, Catalogue, Run

log = logging.getLogger(__name__)

FULL = "full"
UPDATE = "update"
REFRESH = "refresh"


@dataclass(frozen=True)
class RunReport:
    """Counts of the URLs a run attempted and collected, and the tables found to have corrupt snapshots (`damaged`)."""

    scope: str
    run: Run
    attempted: int
    collected: int
    damaged: tuple[str, ...] = ()

    @property
    def success_pct(self) -> float | None:
        return 100 * self.collected / self.attempted if self.attempted else None

    def __str__(self) -> str:
        pct_suffix = "" if self.success_pct is None else f" ({self.success_pct:.1f}%)"
        rebuild_notes = "".join(
            f"; rebuilt the unreadable snapshot of {table}" for table in self.damaged
        )
        name = f"{self.scope} {self.run.kind} run {self.run.number}"
        return f"{name}: collected {self.collected} of {self.attempted} URLs{pct_suffix}{rebuild_notes}"


@dataclass(frozen=True)
class ScopeRun:
    """A run of one collector against a catalogue."""

    catalogue: Catalogue
    collector: Collector
    run: Run

    @classmethod
    def open(
        cls, catalogue: Catalogue, collector: Collector, kind: str, *page_dfs: DataFrame
    ) -> Self:
        """Start or resume the run for these pages, and finish any earlier runs interrupted after extraction."""
        current = cls(
            catalogue,
            collector,
            catalogue.open_run(collector.scope, kind, *_fingerprint_crawl(page_dfs)),
        )
        for other_run in catalogue.runs(collector.scope):
            if (
                other_run.kind != STREAM
                and other_run != current.run
                and not other_run.is_merged()
            ):
                if (
                    interrupted := replace(current, run=other_run)
                ).outcomes.is_complete():
                    interrupted.finish()
        return current

    @property
    def outcomes(self) -> ExtractionOutcomes:
        return ExtractionOutcomes(self.run.spark, self.run.path, self.collector)

    def restore_snapshots(
        self, tables: Sequence[Table], thorough: bool = False
    ) -> None:
        """Rebuild missing or corrupt snapshots. Corruption is recorded first so the record survives an interruption."""
        restore = partial(
            restore_snapshot, on_damage=self.run.note_damage, thorough=thorough
        )
        map_concurrently(
            self.run.spark,
            partial(restore, self.catalogue, self.collector.scope),
            tables,
        )

    def finish(self) -> RunReport:
        """Save and merge the run's rows. Every step is derived from the completed outcomes and is idempotent."""
        outcomes_df = self.outcomes.read()
        is_merged = self.run.is_merged()
        steps = [outcomes_df.selectExpr("count(*)", "count_if(problem IS NULL)").first]
        if not is_merged:
            steps += [
                partial(self._merge, outcomes_df, table)
                for table in self.collector.tables
            ]
            steps.append(partial(self._update_ledger, outcomes_df))
        counts, *_ = run_concurrently(self.run.spark, *steps)
        if not is_merged:
            self.run.mark_merged()
        report = RunReport(
            self.collector.scope, self.run, *counts, self.run.damaged_tables()
        )
        log.info("%s", report)
        return report

    def _merge(self, outcomes_df: DataFrame, table: Table) -> None:
        collected_df = outcomes_df.where("problem IS NULL")
        sequenced_df = collected_df.selectExpr(
            "*", f"{self.run.number} AS run_no", "fetch_id AS row_seq"
        )
        _save_run_rows(
            self.run,
            table,
            self.collector.rows(
                sequenced_df, table, keep=["run_no", "row_seq", "chunk_no"]
            ),
        )
        merge_into_snapshot(
            self.catalogue,
            self.collector.scope,
            table,
            self.run.rows(table),
            self.run.note_damage,
        )

    def _update_ledger(self, outcomes_df: DataFrame) -> None:
        mode = {
            FULL: self.collector.full_run_ledger,
            UPDATE: "replace",
            REFRESH: "accumulate",
        }[self.run.kind]
        record_failures(
            self.catalogue,
            self.collector.scope,
            outcomes_df.where("problem IS NOT NULL"),
            mode,
        )


def with_null_chunks(urls_df: DataFrame) -> DataFrame:
    """Build the work list for a delta run: each `url` with a null `region_code` and `chunk_no`."""
    return urls_df.selectExpr(
        "url", "string(NULL) AS region_code", "int(NULL) AS chunk_no"
    )


def _fingerprint_crawl(page_dfs: tuple[DataFrame, ...]) -> tuple[str, str]:
    """Return the latest fetch timestamp, to the minute, and a hash of the fetches and their source file names."""
    fetches_df = union_all(
        df.select("fetch_id", "fetched_at", "url", "_metadata.file_name")
        for df in page_dfs
    )
    stamp, fingerprint = fetches_df.agg(
        minute_stamp(F.max("fetched_at")), F.expr("hex(bit_xor(xxhash64(*)))")
    ).first()
    return stamp or "0", fingerprint or "0"


def _save_run_rows(run: Run, table: Table, df: DataFrame) -> None:
    if run.kind == FULL:
        # A chunk spans the same page range of all the scope's listings. Per-province chunks would be only a few KB.
        run.save(table, df.hint("rebalance", "chunk_no"), "chunk_no")
    else:
        run.save(
            table,
            df.drop("chunk_no").withColumn(
                "delta_name", F.lit(DELTA_PREFIX + run.stamp)
            ),
            "delta_name",
        )
