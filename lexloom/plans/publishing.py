"""Export a catalogue's snapshots as CSV tables for downstream consumers."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.model import ARRIVAL_COLUMNS, TABLES, Table
from lexloom.operators.joins import union_all
from lexloom.operators.publication import combine_scopes
from lexloom.session import map_concurrently
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.damage import READ_ERRORS, is_corruption_error
from lexloom.sources.tables import create_empty_df
from lexloom.sources.versioned import CsvTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Result of publishing a table: the input `rows`, the target `export`, and whether it was written (`produced`)."""

    table: Table
    rows: DataFrame
    export: CsvTable
    produced: bool

    def read_back(self) -> DataFrame:
        """Read the exported files, or return an empty DataFrame if nothing was written."""
        return (
            self.export.read()
            if self.produced
            else create_empty_df(self.export.spark, self.export.schema)
        )


def get_published_table(
    spark: SparkSession, output: str, table: Table, single_file: bool = False
) -> CsvTable:
    """Return the CSV export target for `table` under `output`."""
    return CsvTable(
        spark,
        f"{output}/{table.name}",
        table.export_headers,
        table.file_name if single_file else None,
    )


def publish_table(
    catalogue: Catalogue, output: str, table: Table, single_file: bool = False
) -> Publication:
    """Combine a table's snapshots and overwrite its export.

    A snapshot with a corrupt file is treated as empty. Any other error may be transient, so it is re-raised to avoid
    publishing the table with a scope missing.
    """
    export = get_published_table(catalogue.spark, output, table, single_file)
    snapshots = {scope: catalogue.snapshot(scope, table) for scope in table.scopes}
    try:
        return export_snapshots(
            {scope: snapshot.read() for scope, snapshot in snapshots.items()},
            table,
            export,
        )
    except READ_ERRORS as error:
        if not is_corruption_error(error):
            raise
    readable_dfs = {}
    for scope, snapshot in snapshots.items():
        if is_corrupt := snapshot.is_damaged(thorough=True):
            log.error(
                "The snapshot of %s %s is damaged and counts as empty",
                scope,
                table.name,
            )
        readable_dfs[scope] = snapshot.no_rows() if is_corrupt else snapshot.read()
    return export_snapshots(readable_dfs, table, export)


def export_snapshots(
    snapshots: Mapping[str, DataFrame], table: Table, export: CsvTable
) -> Publication:
    """Overwrite `export` with the combined snapshots of all scopes. Skip the write if all of them are empty.

    Multi-file output is unordered. Single-file output is sorted by scope, then by each snapshot's row order.
    """
    non_empty_dfs = {scope: df for scope, df in snapshots.items() if not df.isEmpty()}
    combined_df = combine_scopes(
        non_empty_dfs or {table.scopes[0]: snapshots[table.scopes[0]]}, table
    )
    if non_empty_dfs:
        sort_keys = (
            [F.asc_nulls_last("match_key"), *ARRIVAL_COLUMNS]
            if table.duplicates
            else ARRIVAL_COLUMNS
        )
        scope_order = F.array_position(F.lit(list(table.scopes)), F.col("scope"))
        export.write(
            combined_df.orderBy(scope_order, *sort_keys)
            if export.file_name
            else combined_df
        )
        log.info("Published %s in %s", table.name, export.path)
    else:
        log.warning("%s has no rows and isn't published", table.name)
    return Publication(table, combined_df, export, produced=bool(non_empty_dfs))


def publish(
    catalogue: Catalogue,
    output: str,
    tables: Sequence[Table] = TABLES,
    single_file: bool = False,
) -> list[Publication]:
    """Publish each table to its own folder under `output`."""
    return map_concurrently(
        catalogue.spark,
        lambda table: publish_table(catalogue, output, table, single_file),
        tables,
    )


def manifest(publications: Iterable[Publication]) -> DataFrame:
    """Return one row per table with the row count of its exported files and whether it was written."""
    return union_all(
        publication.read_back().select(
            F.lit(publication.table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(publication.produced).alias("produced"),
        )
        for publication in publications
    )


def read_published_rows(publications: Iterable[Publication]) -> DataFrame:
    """Read and union the exported tables, with `table_name` and `id` first. Missing columns are filled with nulls."""
    df = union_all(
        pub.read_back().withColumn("table_name", F.lit(pub.table.name))
        for pub in publications
    )
    return df.selectExpr("table_name", "id", "* EXCEPT (table_name, id)")
