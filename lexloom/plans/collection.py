"""From a crawl's pages to one scope's snapshots: the full collection and the incremental update.

Both take the same steps and differ only in the work list and in how the rows are saved:

    listing pages -> listings -> work list -> outcomes -> chunks or delta -> snapshots and ledger

After a stop, run either again; see `lexloom.plans.scope_run` and `lexloom.plans.outcomes`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.extraction.listings import (
    LISTINGS_SCHEMA,
    explode_document_links,
    parse_listings,
)
from lexloom.plans.chunks import PAGES_PER_CHUNK, chunk_number
from lexloom.plans.collectors import Collector
from lexloom.plans.frontier import (
    RECENT_PAGES,
    is_front_page,
    count_new_links,
    update_frontier,
)
from lexloom.plans.outcomes import Pace
from lexloom.plans.scope_run import FULL, UPDATE, RunReport, ScopeRun, with_null_chunks
from lexloom.plans.snapshots import known_urls
from lexloom.session import run_concurrently
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.damage import READ_ERRORS, is_corruption_error
from lexloom.sources.tables import Inputs, parallelize_scan
from lexloom.sources.versioned import VersionedTable, write_report


def collect(
    catalogue: Catalogue,
    crawl: Inputs,
    collector: Collector,
    pages_per_chunk: int = PAGES_PER_CHUNK,
    pace: Pace = Pace(),
) -> RunReport:
    """`extract` whatever isn't saved yet, and merge it all into the scope's snapshots and ledger."""
    job = extract(catalogue, crawl, collector, pages_per_chunk, pace)
    job.restore_snapshots(collector.tables)
    return job.finish()


def extract(
    catalogue: Catalogue,
    crawl: Inputs,
    collector: Collector,
    pages_per_chunk: int = PAGES_PER_CHUNK,
    pace: Pace = Pace(),
) -> ScopeRun:
    """Extract every document on the pages that the scope's listings announce, saving chunks as they are finished.

    Provinces without a readable count are left out and named in the run's report `skipped_listings`.
    """
    job, listing_pages, pages = _open(catalogue, crawl, collector, FULL, F.lit(True))
    if not job.outcomes.is_complete():
        listings = _materialize_listings(job, listing_pages)
        steps = [
            partial(
                job.outcomes.attempt,
                partial(listed_urls, listings, collector, pages_per_chunk),
                pages,
                pace,
            )
        ]
        if (skipped := collector.skipped_listings(listings)) is not None:
            steps.append(
                partial(write_report, skipped, job.run.report_path("skipped_listings"))
            )
        run_concurrently(catalogue.spark, *steps)
        job.outcomes.mark_complete()
    return job


def listed_urls(
    listings: DataFrame, collector: Collector, pages_per_chunk: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Each `url` that a full run attempts, with the `region_code` and `chunk_no` of its first link."""
    chunk = F.struct(
        "region_code",
        chunk_number("page_no", pages_per_chunk).cast("int").alias("chunk_no"),
    )
    links = explode_document_links(collector.due_fetches(listings))
    return (
        links.groupBy("url").agg(F.min(chunk).alias("chunk")).select("url", "chunk.*")
    )


def own_listings(listing_pages: DataFrame, collector: Collector) -> DataFrame:
    """What the listing pages that concern a collector say."""
    own = parallelize_scan(listing_pages.where(collector.owns_listing()))
    return parse_listings(
        own.withColumn("scope", F.lit(collector.scope)), collector.layouts
    )


def update(
    catalogue: Catalogue,
    crawl: Inputs,
    collector: Collector,
    recent_pages: int = RECENT_PAGES,
) -> RunReport:
    """Collect the documents that are newly listed or failed before. Known documents aren't refreshed.

    The run's report `new_urls` counts the new links of each listing. A damaged snapshot is reported and rebuilt from
    the saved rows. If it is that of the records, no URL is trusted to be known, and all listed ones are collected.
    """
    job, listing_pages, pages = _open(
        catalogue, crawl, collector, UPDATE, is_front_page(recent_pages)
    )
    records, *children = collector.tables
    # Only the records say which URLs are known, so extraction needn't wait for the other snapshots.
    extraction = partial(
        _extract_new_documents, job, listing_pages, pages, recent_pages
    )
    absent = [
        table
        for table in children
        if not catalogue.snapshot(collector.scope, table).exists()
    ]
    run_concurrently(
        catalogue.spark, extraction, partial(job.restore_snapshots, absent)
    )
    # What has damaged one snapshot may have reached those beside it without leaving a trace. So they are checked
    # once it is known how thoroughly.
    thorough = records.name in job.run.damaged_tables() and not job.run.is_merged()
    job.restore_snapshots(
        [table for table in children if table not in absent], thorough
    )
    return job.finish()


def _extract_new_documents(
    job: ScopeRun, listing_pages: DataFrame, pages: DataFrame, recent_pages: int
) -> None:
    restore_records = partial(job.restore_snapshots, job.collector.tables[:1])
    listings, _ = run_concurrently(
        job.run.spark,
        partial(_materialize_listings, job, listing_pages),
        restore_records,
    )
    if not job.outcomes.is_complete():
        try:
            _process_frontier(job, listings, pages, recent_pages)
        except READ_ERRORS as error:
            if not is_corruption_error(error):
                raise
            # Bytes that decay on the disk leave a file's time unchanged, so the quick check has missed them.
            restore_records(thorough=True)
            _process_frontier(job, listings, pages, recent_pages)
        job.outcomes.mark_complete()


def _process_frontier(
    job: ScopeRun, listings: DataFrame, pages: DataFrame, recent_pages: int
) -> None:
    catalogue = job.catalogue
    scope = job.collector.scope
    records = job.collector.tables[0]
    known = known_urls(catalogue, scope, records).where(
        F.lit(records.name not in job.run.damaged_tables())
    )
    ledger = catalogue.failed_urls(scope).withColumn("scope", F.lit(scope))
    work_list = with_null_chunks(update_frontier(listings, known, ledger, recent_pages))
    run_concurrently(
        catalogue.spark,
        partial(job.outcomes.attempt, lambda: work_list, pages),
        partial(
            write_report,
            count_new_links(listings, known, recent_pages),
            job.run.report_path("new_urls"),
        ),
    )


def _open(
    catalogue: Catalogue,
    crawl: Inputs,
    collector: Collector,
    kind: str,
    reads_listing: Column,
) -> tuple[ScopeRun, DataFrame, DataFrame]:
    """The run, its listing pages and its documents' pages."""
    listing_pages = crawl.read("listing_pages").where(
        collector.owns_listing() & reads_listing
    )
    pages = collector.own_pages(crawl)
    return (
        ScopeRun.open(catalogue, collector, kind, listing_pages, pages),
        listing_pages,
        pages,
    )


def _materialize_listings(job: ScopeRun, listing_pages: DataFrame) -> DataFrame:
    stored = VersionedTable(job.run.spark, f"{job.run.path}/listings", LISTINGS_SCHEMA)
    return stored.computed_once(partial(own_listings, listing_pages, job.collector))
