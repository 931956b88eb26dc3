"""Run consolidation, which keeps a feed's run count logarithmic in its batch count.

A feed saves each batch as a run, and rebuilding a snapshot reads every run. Older runs are therefore consolidated:
all their rows are copied unchanged into a single larger run. That run supersedes them as soon as it is marked as
merged, after which `lexloom.sources.retention` lists them for cleanup.
"""

from collections.abc import Sequence

from lexloom.model import Table
from lexloom.session import map_concurrently
from lexloom.sources.catalogue import Catalogue


def gather_batches(
    catalogue: Catalogue, scope: str, stream_id: str, tables: Sequence[Table]
) -> None:
    """Consolidate a stream's recent runs in one scope. The last run is excluded because it may be replayed."""
    committed_runs = catalogue.batch_runs(scope, stream_id)[:-1]
    source_runs = committed_runs[
        count_runs_to_keep([len(run.batches) for run in committed_runs]) :
    ]
    if len(source_runs) < 2:
        return
    target_run = source_runs[-1].reaching_back_to(source_runs[0])

    def copy_table(table: Table) -> None:
        if paths := [
            path for run in source_runs if (path := run.saved(table).location())
        ]:
            target_run.save(
                table,
                catalogue.spark.read.schema(table.saved_schema)
                .parquet(*paths)
                .hint("rebalance"),
            )

    map_concurrently(catalogue.spark, copy_table, tables)
    target_run.mark_merged()


def count_runs_to_keep(batch_counts: Sequence[int]) -> int:
    """Return how many of the oldest runs to leave unconsolidated, given the number of batches in each run.

    Runs are kept up to and including the last one that is at least twice as large as all later runs combined. Each run
    is then at most half the size of the previous one, and a consolidated row is rewritten only when its run grows by
    at least half.
    """
    later_batches = 0
    for keep_count in range(len(batch_counts), 0, -1):
        if later_batches and batch_counts[keep_count - 1] >= 2 * later_batches:
            return keep_count
        later_batches += batch_counts[keep_count - 1]
    return 0
