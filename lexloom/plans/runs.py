"""Entry points for scheduled jobs: full build, crawl extraction ahead of a build, incremental update and refresh."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.model import TABLES
from lexloom.operators.joins import union_all
from lexloom.plans.chunks import PAGES_PER_CHUNK
from lexloom.plans.collection import collect, extract, update
from lexloom.plans.collectors import COLLECTORS, Collector
from lexloom.plans.frontier import RECENT_PAGES
from lexloom.plans.outcomes import Pace
from lexloom.plans.publishing import Publication, manifest, publish
from lexloom.plans.refresh import refresh
from lexloom.plans.scope_run import RunReport
from lexloom.plans.snapshots import read_snapshot_rows
from lexloom.session import map_concurrently
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import Inputs


@dataclass(frozen=True)
class CatalogueReport:
    """The run report for each scope and the publication result for each table."""

    runs: list[RunReport]
    publications: list[Publication]

    def manifest(self) -> DataFrame:
        """Return each table's exported `row_count`, the `new_rows` from these runs, and its `produced` flag."""
        new_counts_df = union_all(
            publication.rows.where(_is_from_runs(self.runs)).select(
                F.lit(publication.table.name).alias("table_name"),
                F.count("*").alias("new_rows"),
            )
            for publication in self.publications
        )
        by_table = union_all([manifest(self.publications), new_counts_df]).groupBy(
            "table_name"
        )
        return by_table.agg(
            *(
                F.max(column).alias(column)
                for column in ("row_count", "new_rows", "produced")
            )
        )


def build_catalogue(
    catalogue: Catalogue,
    crawl: Inputs,
    output: str,
    collectors: Iterable[Collector] = COLLECTORS.values(),
    pages_per_chunk: int = PAGES_PER_CHUNK,
    pace: Pace = Pace(),
) -> CatalogueReport:
    """Run a full collection of every scope, then publish to `output`. Rerun to resume after an interruption."""
    job = partial(collect, catalogue, crawl, pages_per_chunk=pages_per_chunk, pace=pace)
    return _run_and_publish(catalogue, job, collectors, output)


def extract_crawl(
    catalogue: Catalogue,
    crawl: Inputs,
    pages_per_chunk: int = PAGES_PER_CHUNK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Extract every scope without compacting, and return per-chunk counts. Rerun to resume after an interruption.

    A later `build_catalogue` on the same crawl reuses the saved results.
    """
    job = partial(extract, catalogue, crawl, pages_per_chunk=pages_per_chunk, pace=pace)
    return union_all(
        run.outcomes.chunk_counts()
        for run in map_concurrently(catalogue.spark, job, COLLECTORS.values())
    )


def update_catalogue(
    catalogue: Catalogue,
    crawl: Inputs,
    output: str,
    collectors: Iterable[Collector] = COLLECTORS.values(),
    recent_pages: int = RECENT_PAGES,
) -> CatalogueReport:
    """Update every scope from the latest crawl, then publish to `output`. Rerun to resume after an interruption."""
    job = partial(update, catalogue, crawl, recent_pages=recent_pages)
    return _run_and_publish(catalogue, job, collectors, output)


def update_scopes(
    catalogue: Catalogue,
    crawl: Inputs,
    collectors: Iterable[Collector] = COLLECTORS.values(),
) -> list[RunReport]:
    """Update every scope from the latest crawl, without publishing."""
    return map_concurrently(
        catalogue.spark, partial(update, catalogue, crawl), collectors
    )


def refresh_scopes(
    catalogue: Catalogue,
    crawl: Inputs,
    collectors: Iterable[Collector] = COLLECTORS.values(),
    pace: Pace = Pace(),
) -> list[RunReport]:
    """Replace the stale records in every scope using the crawl's pages, without publishing."""
    return map_concurrently(
        catalogue.spark, partial(refresh, catalogue, crawl, pace=pace), collectors
    )


def read_catalogue_rows(
    catalogue: Catalogue, reports: Iterable[RunReport]
) -> DataFrame:
    """Read all snapshot rows with their `scope`, `table_name` and `id`. `is_new` flags rows from the given runs."""
    fields = dict.fromkeys(field for table in TABLES for field in table.fields)
    return read_snapshot_rows(catalogue).select(
        "scope", "table_name", "id", *fields, _is_from_runs(reports).alias("is_new")
    )


def _is_from_runs(reports: Iterable[RunReport]) -> Column:
    run_keys = [
        F.struct(F.lit(report.scope), F.lit(report.run.number)) for report in reports
    ]
    return F.struct("scope", "run_no").isin(run_keys)


def _run_and_publish(
    catalogue: Catalogue,
    job: Callable[[Collector], RunReport],
    collectors: Iterable[Collector],
    output: str,
) -> CatalogueReport:
    collectors = list(collectors)
    # Scopes are independent until publishing, so they can run concurrently.
    reports = map_concurrently(catalogue.spark, job, collectors)
    tables = list(
        dict.fromkeys(table for collector in collectors for table in collector.tables)
    )
    return CatalogueReport(reports, publish(catalogue, output, tables))
