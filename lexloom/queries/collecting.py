"""End-to-end runs: full loads into an empty catalogue, and incremental updates to one seeded from saved rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.extraction.listings import parse_listings
from lexloom.extraction.portals import (
    DIRECTIVE_PORTAL,
    LabelledField,
    date_field,
    link_field,
)
from lexloom.model import CENTRAL, DIRECTIVE, LOCAL, SCOPES, DuplicateRule, Table
from lexloom.operators.joins import union_all
from lexloom.plans import failures, frontier, runs
from lexloom.plans.collection import collect, update
from lexloom.plans.collectors import COLLECTORS, Collector, PortalCollector
from lexloom.plans.outcomes import Pace
from lexloom.plans.publishing import manifest
from lexloom.session import checkpoint, map_concurrently, new_scratch_folder
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import Inputs

# A custom document type: a register of who signed each directive. It defines its own labels, headers and
# deduplication rule. Entries with the same code, authority and signing date are duplicates regardless of their IDs.
SIGNATURE_REGISTER = replace(
    DIRECTIVE_PORTAL,
    table=Table(
        name="signature_register",
        folder="entries",
        scopes=("signatures",),
        headers={
            name: name
            for name in (
                "entry_id",
                "code",
                "authority",
                "signed_by",
                "signed_on",
                "scan_url",
                "url",
            )
        },
        key=("entry_id",),
        duplicates=DuplicateRule(
            match_on=("code", "authority", "signed_on"),
            weights={"signed_by": 2, "scan_url": 1},
        ),
    ),
    id_field="entry_id",
    fields={
        "code": LabelledField("Số ký hiệu"),
        "authority": LabelledField("Cơ quan ban hành"),
        "signed_by": LabelledField("Người ký"),
        "signed_on": date_field("Ngày ban hành", "-"),
        "scan_url": link_field("Tài liệu đính kèm"),
    },
)


def build_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Collect and publish all three scopes. Returns row counts for each table and for the failure ledgers."""
    catalogue = _create_catalogue(spark)
    report = runs.build_catalogue(
        catalogue, Inputs(spark, folder), f"{catalogue.root}/published"
    )
    ledger_summary_df = union_all(
        catalogue.failed_urls(scope) for scope in SCOPES
    ).selectExpr(
        "'failure_ledger' AS table_name",
        "count(*) AS row_count",
        "count(*) > 0 AS produced",
    )
    return manifest(report.publications).unionByName(ledger_summary_df)


def collect_central_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full collection of the central listing, and return the snapshot of its records."""
    return _collected(spark, folder, COLLECTORS[CENTRAL])


def collect_local_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full collection of every province linked from a home page, and return the combined snapshot."""
    return _collected(spark, folder, COLLECTORS[LOCAL])


def collect_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full collection of the directive listing, and return its snapshot."""
    return _collected(spark, folder, COLLECTORS[DIRECTIVE])


def collect_custom_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Collect a document type defined purely by configuration, using the standard chunks, snapshot and ledger."""
    return _collected(spark, folder, PortalCollector(SIGNATURE_REGISTER))


def checkpoint_crawl_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a full crawl with incremental checkpoints, and return URL, row and failure counts per chunk."""
    return runs.extract_crawl(
        _create_catalogue(spark), Inputs(spark, folder), pace=Pace(min_steps=3)
    )


def collection_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed URL that a full run fails to collect, with the failure reason and the relevant fetch."""
    return union_all(
        map_concurrently(
            spark, partial(failures.explain, Inputs(spark, folder)), COLLECTORS.values()
        )
    )


def update_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Update and republish all three scopes. Returns the total and new row counts for each table."""
    inputs = Inputs(spark, folder)
    catalogue = _create_catalogue(spark).adopt(inputs)
    return runs.update_catalogue(
        catalogue, inputs, f"{catalogue.root}/published"
    ).manifest()


def update_central_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Collect newly listed and previously failed central laws, and return the snapshot with new rows flagged."""
    return _run_scope_update(spark, folder, COLLECTORS[CENTRAL])


def update_local_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Collect newly listed and previously failed provincial laws, and return the snapshot with new rows flagged."""
    return _run_scope_update(spark, folder, COLLECTORS[LOCAL])


def update_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Collect newly listed and previously failed directives, and return the snapshot with new rows flagged."""
    return _run_scope_update(spark, folder, COLLECTORS[DIRECTIVE])


def refresh_stale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Re-collect known documents whose pages have changed, and return all snapshots with new rows flagged."""
    inputs = Inputs(spark, folder)
    catalogue = _create_catalogue(spark).adopt(inputs)
    return runs.read_catalogue_rows(catalogue, runs.refresh_scopes(catalogue, inputs))


def build_update_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs for the next update: those recently listed but not yet known, plus previous failures."""
    inputs = Inputs(spark, folder)
    pages_df = inputs.read_for_parsing("listing_pages")
    listings_df = checkpoint(parse_listings(pages_df.where(frontier.is_front_page())))
    return frontier.update_frontier(
        listings_df, known_urls(spark, folder), inputs.read_optional("failed_urls")
    )


def new_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recently listed links that are new, per listing and per scope."""
    pages_df = frontier.filter_recent_listings(
        Inputs(spark, folder).read_for_parsing("listing_pages")
    )
    return frontier.count_new_links(parse_listings(pages_df), known_urls(spark, folder))


def known_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs that an update skips because they still have a saved record after compaction."""
    inputs = Inputs(spark, folder)
    return frontier.get_catalogued_urls(
        inputs.read_optional("law_records"), inputs.read_optional("directive_records")
    )


def _create_catalogue(spark: SparkSession) -> Catalogue:
    return Catalogue(spark, new_scratch_folder(spark, "catalogue"))


def _collected(spark: SparkSession, folder: str, collector: Collector) -> DataFrame:
    catalogue = _create_catalogue(spark)
    table = collector.tables[0]
    collect(catalogue, Inputs(spark, folder), collector)
    return catalogue.snapshot(collector.scope, table).read().select(*table.fields)


def _run_scope_update(
    spark: SparkSession, folder: str, collector: Collector
) -> DataFrame:
    inputs = Inputs(spark, folder)
    table = collector.tables[0]
    catalogue = _create_catalogue(spark).adopt(inputs)
    is_new = F.col("run_no") == update(catalogue, inputs, collector).run.number
    return (
        catalogue.snapshot(collector.scope, table)
        .read()
        .select(*table.fields, is_new.alias("is_new"))
    )
