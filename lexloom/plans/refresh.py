"""Re-collect known documents whose pages have changed. Incremental updates never do this."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.staleness import find_stale_fields
from lexloom.model import ARRIVAL_COLUMNS
from lexloom.operators.joins import semi_join
from lexloom.plans.collectors import Collector
from lexloom.plans.outcomes import ExtractionOutcomes, Pace
from lexloom.plans.scope_run import REFRESH, RunReport, ScopeRun, with_null_chunks
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import Inputs
from lexloom.sources.versioned import materialize, write_report


def refresh(
    catalogue: Catalogue, crawl: Inputs, collector: Collector, pace: Pace = Pace()
) -> RunReport:
    """Replace records with changed or newly populated fields on the latest pages, and add their child rows.

    Records are checked whether or not they are still listed. Staleness is evaluated once, against the snapshot at the
    start of the run. Each stale record is replaced in full, but relations and files that no longer appear on its
    pages are retained. Stale URLs count as attempted, and those that fail are added to the failure ledger.

    Writes two reports: `stale_fields`, with the old and new values, and `not_collected`.
    """
    pages_df = collector.own_pages(crawl)
    job = ScopeRun.open(catalogue, collector, REFRESH, pages_df)
    job.restore_snapshots(collector.tables)
    if not job.outcomes.is_complete():
        job.outcomes.save(_find_stale_documents(job, pages_df, pace))
        failed_df = job.outcomes.read().where("problem IS NOT NULL")
        write_report(
            failed_df.select("url", "problem"), job.run.report_path("not_collected")
        )
        job.outcomes.mark_complete()
    return job.finish()


def _find_stale_documents(job: ScopeRun, pages_df: DataFrame, pace: Pace) -> DataFrame:
    """Extract each known document with fetched pages once, and return those that differ from the snapshot."""
    collector = job.collector
    scope = F.lit(job.collector.scope)
    snapshot_df = (
        job.catalogue.snapshot(collector.scope, collector.tables[0])
        .read()
        .withColumn("scope", scope)
    )
    fetched_urls_df = pages_df.selectExpr(f"{collector.page_key[0]} AS url").distinct()
    outcomes = ExtractionOutcomes(job.run.spark, f"{job.run.path}/known", collector)
    outcomes.attempt(
        lambda: with_null_chunks(semi_join(fetched_urls_df, snapshot_df, ["url"])),
        pages_df,
        pace,
    )

    latest_df = outcomes.read().where("problem IS NULL OR problem = 'no_id'")
    diff_df = find_stale_fields(
        snapshot_df,
        latest_df.withColumn("scope", scope),
        collector.details,
        ARRIVAL_COLUMNS,
    )
    return semi_join(
        latest_df, materialize(diff_df, job.run.report_path("stale_fields")), ["url"]
    )
