"""Maintain a catalogue's snapshots and failure ledgers.

Snapshots are derived from the catalogue's saved rows, so a missing or corrupt one is rebuilt by compacting those rows.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, TABLES, Table
from lexloom.operators.compaction import compact
from lexloom.operators.joins import union_all
from lexloom.plans.frontier import LedgerMode, build_next_ledger
from lexloom.session import map_concurrently
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.damage import READ_ERRORS, is_corruption_error
from lexloom.sources.versioned import materialize

log = logging.getLogger(__name__)

# Callback invoked with the table of a corrupt snapshot before the snapshot is rebuilt.
DamageListener = Callable[[Table], None]


def rebuild_snapshots(catalogue: Catalogue, tables: Sequence[Table] = TABLES) -> None:
    """Recompact all saved rows of `tables` and overwrite their snapshots in every scope."""

    def rebuild(target: tuple[str, Table]) -> None:
        catalogue.snapshot(*target).rebuild(catalogue.saved_rows(*target))

    map_concurrently(
        catalogue.spark,
        rebuild,
        [(scope, table) for table in tables for scope in table.scopes],
    )


def restore_snapshot(
    catalogue: Catalogue,
    scope: str,
    table: Table,
    on_damage: DamageListener | None = None,
    thorough: bool = False,
) -> None:
    """Rebuild a missing or corrupt snapshot from the saved rows. A healthy snapshot is left unchanged."""
    snapshot = catalogue.snapshot(scope, table)
    if snapshot.exists():
        if not snapshot.is_damaged(thorough):
            return
        _notify_corruption(scope, table, on_damage)
    elif not catalogue.has_saved_rows(scope, table):
        return
    snapshot.rebuild(catalogue.saved_rows(scope, table))


def merge_into_snapshot(
    catalogue: Catalogue,
    scope: str,
    table: Table,
    new_rows: DataFrame,
    on_damage: DamageListener | None = None,
) -> None:
    """Merge `new_rows` into a snapshot. The merge is idempotent.

    Only the affected parts of the snapshot are read and rewritten; see `lexloom.snapshots`.
    """
    snapshot = catalogue.snapshot(scope, table)
    try:
        if snapshot.is_compacted():
            return snapshot.merge(new_rows)
    except READ_ERRORS as error:
        if not is_corruption_error(error):
            raise
        _notify_corruption(scope, table, on_damage)
    snapshot.rebuild(catalogue.saved_rows(scope, table).unionByName(new_rows))


def write_sorted_copies(catalogue: Catalogue, table: Table, output: str) -> DataFrame:
    """Overwrite `<output>/<scope>/<table>` with each scope's compacted rows, sorted and with a leading row number.

    The copies are plain Parquet tables, readable without this library. Returns the written rows with their `scope`.
    """

    def write_scope(scope: str) -> DataFrame:
        compacted_df = compact(
            catalogue.saved_rows(scope, table), table, ARRIVAL_COLUMNS
        )
        return materialize(compacted_df, f"{output}/{scope}/{table.folder}").withColumn(
            "scope", F.lit(scope)
        )

    return union_all(map_concurrently(catalogue.spark, write_scope, table.scopes))


def read_snapshot_rows(
    catalogue: Catalogue, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Union all snapshots of `tables`, with `scope` and `table_name` first. Missing columns are filled with nulls."""
    return union_all(
        catalogue.snapshot(scope, table)
        .read()
        .selectExpr(f"'{scope}' AS scope", f"'{table.name}' AS table_name", "*")
        for table in tables
        for scope in table.scopes
    )


def known_urls(catalogue: Catalogue, scope: str, table: Table) -> DataFrame:
    """Return the `scope` and `url` of every record in a snapshot."""
    return (
        catalogue.snapshot(scope, table)
        .read()
        .select(F.lit(scope).alias("scope"), "url")
    )


def record_failures(
    catalogue: Catalogue, scope: str, failures_df: DataFrame, mode: LedgerMode
) -> None:
    """Update a scope's failure ledger with the failed URLs. The ledger is left unchanged if there are none."""
    failures_df = failures_df.where("url <> ''")
    if not failures_df.isEmpty():
        catalogue.ledger(scope).write(
            build_next_ledger(catalogue.failed_urls(scope), failures_df, mode)
        )
        log.info("%s: URLs to try again are in %s", scope, catalogue.ledger(scope).path)


def _notify_corruption(
    scope: str, table: Table, listener: DamageListener | None
) -> None:
    log.error(
        "The snapshot of %s %s is damaged, and is rebuilt from the saved rows",
        scope,
        table.name,
    )
    if listener:
        listener(table)
