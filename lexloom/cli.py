"""Command-line interface. Paths may be on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexloom.model import SCOPES, TABLES
from lexloom.plans import archive, collection, runs, sizing
from lexloom.plans.chunks import PAGES_PER_CHUNK
from lexloom.plans.collectors import COLLECTORS
from lexloom.plans.frontier import RECENT_PAGES
from lexloom.plans.outcomes import Pace
from lexloom.plans.publishing import Publication, manifest, publish
from lexloom.plans.snapshots import rebuild_snapshots, write_sorted_copies
from lexloom.queries import (
    archives,
    collecting,
    crawl_log,
    pages,
    predictions,
    records,
    relations,
    storing,
    streams,
)
from lexloom.session import create_session, new_scratch_folder
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.csv_archive import NON_CHUNK_FILES
from lexloom.sources.csv_folders import FolderArchive
from lexloom.sources.retention import find_superseded_folders
from lexloom.sources.tables import SAVED_ROW_TABLES, Inputs
from lexloom.sources.versioned import materialize
from lexloom.streaming.arrivals import FILES_PER_BATCH, read_file_stream
from lexloom.streaming.crawl import FetchHealth, NewUrlQueue, RetryQueue
from lexloom.streaming.job import COMPACTION_INTERVAL, StreamJob
from lexloom.streaming.law_feed import LawFeed
from lexloom.streaming.laws import LawAssembly, StatusChanges
from lexloom.streaming.publishing import publish_streams
from lexloom.streaming.snapshots import PortalSnapshot, TableSnapshot

QUERIES = {
    name: function
    for module in (
        collecting,
        storing,
        pages,
        archives,
        records,
        relations,
        crawl_log,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each streaming job name to its class and input table.
STREAMS = {
    "new-urls": (NewUrlQueue, "listing_pages"),
    "laws": (LawAssembly, "law_pages"),
    "status-changes": (StatusChanges, "law_records"),
    "fetch-health": (FetchHealth, "fetch_attempts"),
    "retry-queue": (RetryQueue, "fetch_attempts"),
}
# Maps each streamable input table to the job that ingests it into a catalogue.
FEEDS = {
    name: partial(TableSnapshot, table=table)
    for table, name in SAVED_ROW_TABLES.items()
}
FEEDS |= {"directive_pages": PortalSnapshot, "law_pages": LawFeed}

_TABLES = {table.name: table for table in TABLES}

_ARGUMENTS = {
    "scope": {"choices": SCOPES},
    "tables": {"help": "folder with the input tables, each as <name>.parquet"},
    "catalogue": {"help": "folder of the catalogue"},
    "output": {"help": "folder to write to"},
    "archive": {"help": "folder with central_law/, local_law/ and directive/"},
    "job": {"choices": STREAMS},
    "rows": {"choices": FEEDS, "help": "the input table whose rows arrive"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "folder": {"help": "a catalogue, an output or a stream's folder"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--pages-per-chunk": {"type": int, "default": PAGES_PER_CHUNK},
    "--files-per-step": {
        "type": int,
        "default": Pace.files_per_step,
        "help": "files to extract between two saves",
    },
    "--min-steps": {
        "type": int,
        "default": Pace.min_steps,
        "help": "save at least so often, by scanning files again",
    },
    "--sorted-copy": {
        "metavar": "PATH",
        "help": "also write each snapshot there as one plain, sorted Parquet table",
    },
    "--recent-pages": {
        "type": int,
        "default": RECENT_PAGES,
        "help": "how far to look into each listing",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write each table as one CSV file, in one task",
    },
    "--table": {"choices": _TABLES, "default": "law_info"},
    "--ignore": {
        "nargs": "*",
        "default": NON_CHUNK_FILES,
        "metavar": "FILE",
        "help": "names of files to leave out",
    },
    "--by-name": {
        "action": "store_true",
        "help": "order files by name instead of by time of writing",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every INTERVAL, such as '5 minutes'",
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--catalogue": {"help": "for new-urls: the catalogue whose URLs are known"},
    "--forget-after": {
        "metavar": "INTERVAL",
        "help": "for new-urls: bound the state to a span such as '30 days'",
    },
    "--fold-every": {
        "type": int,
        "default": COMPACTION_INTERVAL,
        "help": "gather the changes of so many batches into one",
    },
    "--save": {"metavar": "PATH", "help": "store the whole result as Parquet"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lexloom").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or create_session(settings=dict(options.conf)),
        options,
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full load of all scopes, then publish."""
    catalogue = Catalogue(spark, options.catalogue)
    input_tables = Inputs(spark, options.tables)
    report = runs.build_catalogue(
        catalogue, input_tables, options.output, **_get_chunking_options(options)
    )
    _show_report(report)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract all scopes and save their chunks for a later build to compact."""
    _show(
        runs.extract_crawl(
            Catalogue(spark, options.catalogue),
            Inputs(spark, options.tables),
            **_get_chunking_options(options),
        )
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new and previously failed documents for all scopes, then publish."""
    catalogue = Catalogue(spark, options.catalogue)
    input_tables = Inputs(spark, options.tables)
    _show_report(
        runs.update_catalogue(
            catalogue, input_tables, options.output, recent_pages=options.recent_pages
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess existing documents whose pages have changed."""
    print(
        *runs.refresh_scopes(
            Catalogue(spark, options.catalogue), Inputs(spark, options.tables)
        ),
        sep="\n",
    )


def _collect_scope(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full load of one scope."""
    catalogue = Catalogue(spark, options.catalogue)
    input_tables = Inputs(spark, options.tables)
    print(
        collection.collect(
            catalogue,
            input_tables,
            COLLECTORS[options.scope],
            **_get_chunking_options(options),
        )
    )


def _update_scope(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new and previously failed documents for one scope."""
    catalogue = Catalogue(spark, options.catalogue)
    input_tables = Inputs(spark, options.tables)
    print(
        collection.update(
            catalogue, input_tables, COLLECTORS[options.scope], options.recent_pages
        )
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a catalogue from tables saved by earlier runs."""
    rebuild_snapshots(
        Catalogue(spark, options.catalogue).adopt(Inputs(spark, options.tables))
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all snapshots from the saved rows."""
    rebuild_snapshots(catalogue := Catalogue(spark, options.catalogue))
    for table in TABLES if options.sorted_copy else ():
        write_sorted_copies(catalogue, table, options.sorted_copy)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the snapshots as four CSV tables."""
    _show_published(
        publish(
            Catalogue(spark, options.catalogue),
            options.output,
            single_file=options.single_file,
        )
    )


def _publish_streams(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new rows from the four input table folders into a catalogue, then publish."""
    table_path = Inputs(spark, options.tables).path
    streams_by_table = {
        table: read_file_stream(spark, table_path(name), name, options.files_per_batch)
        for table, name in SAVED_ROW_TABLES.items()
    }
    _show_published(
        publish_streams(
            Catalogue(spark, options.catalogue), streams_by_table, options.output
        )
    )


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the law count reported by each province's listing."""
    listing_pages = Inputs(spark, options.tables).read_for_parsing("listing_pages")
    province_counts = sizing.count_provinces(
        listing_pages, new_scratch_folder(spark, "uncounted-provinces")
    )
    _show(province_counts.orderBy("is_total", "total_docs", ascending=False))


def _audit_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate every CSV file in an archive and list the unreadable ones."""
    csv_archive = FolderArchive.open(spark, options.archive)
    audit = csv_archive.files.join(
        archive.audit_files(csv_archive, f"{options.output}/unreadable"), "file_id"
    )
    _show(materialize(audit, f"{options.output}/audit").groupBy("status").count())
    _show(archive.get_snapshot_states(csv_archive).orderBy("scope", "folder"))


def _import_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all chunks of one table into Parquet, without compacting them."""
    csv_archive = FolderArchive.open(spark, options.archive, options.by_name)
    df = archive.import_chunks(
        csv_archive,
        _TABLES[options.table],
        f"{options.output}/skipped_files",
        options.ignore,
    )
    print(materialize(df, f"{options.output}/{options.table}").count(), "rows")


def _merge_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge each folder of an archive into a CSV snapshot."""
    csv_archive = FolderArchive.open(spark, options.archive, options.by_name)
    _show(
        archive.merge_folders(
            csv_archive, options.output, options.ignore, options.single_file
        ).orderBy("scope", "folder")
    )


def _migrate_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a catalogue from an archive."""
    archive.migrate(
        FolderArchive.open(spark, options.archive, options.by_name),
        Catalogue(spark, options.catalogue),
    )


def _publish_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a catalogue from only the snapshots in an archive, then publish."""
    catalogue = Catalogue(spark, options.catalogue)
    tables = archive.take_over(FolderArchive.open(spark, options.archive), catalogue)
    _show_published(publish(catalogue, options.output, tables, options.single_file))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_class, table = STREAMS[options.job]
    if options.forget_after and job_class is not NewUrlQueue:
        raise SystemExit(
            "Only new-urls can forget: the other jobs count rows however late they are."
        )
    job = job_class(
        spark,
        options.output,
        **({"forget_after": options.forget_after} if options.forget_after else {}),
    )
    if options.catalogue:
        job.continue_from(Catalogue(spark, options.catalogue))
    _run_streaming_job(job, table, options)


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the files that arrive in a folder into a catalogue in micro-batches."""
    _run_streaming_job(
        FEEDS[options.rows](Catalogue(spark, options.catalogue)), options.rows, options
    )


def _settle(spark: SparkSession, options: argparse.Namespace) -> None:
    """After a crawl, merge streamed laws that are still waiting for a tab and record failures in the ledger."""
    LawFeed(Catalogue(spark, options.catalogue)).settle()


def _run_streaming_job(job: StreamJob, table: str, options: argparse.Namespace) -> None:
    stream = read_file_stream(job.spark, options.inbox, table, options.files_per_batch)
    job.start(stream, options.every, options.fold_every).awaitTermination()
    _show(job.read(), limit=20)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or report from lexloom.queries on a folder of input tables."""
    result = QUERIES[options.name](spark, options.tables)
    _show(materialize(result, options.save) if options.save else result, limit=20)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders superseded by newer versions, for a retention job to delete."""
    for path in find_superseded_folders(spark, options.folder):
        print(path)


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], str] = {
    _build: "build tables catalogue output --pages-per-chunk --files-per-step --min-steps",
    _extract: "extract tables catalogue --pages-per-chunk --files-per-step --min-steps",
    _update: "update tables catalogue output --recent-pages",
    _refresh: "refresh tables catalogue",
    _collect_scope: "collect-scope scope tables catalogue --pages-per-chunk --files-per-step --min-steps",
    _update_scope: "update-scope scope tables catalogue --recent-pages",
    _adopt: "adopt tables catalogue",
    _compact: "compact catalogue --sorted-copy",
    _publish: "publish catalogue output --single-file",
    _publish_streams: "publish-streams tables catalogue output --files-per-batch",
    _count: "count tables",
    _audit_archive: "audit-archive archive output",
    _import_archive: "import-archive archive output --table --ignore --by-name",
    _merge_archive: "merge-archive archive output --ignore --by-name --single-file",
    _migrate_archive: "migrate-archive archive catalogue --by-name",
    _publish_archive: "publish-archive archive catalogue output --single-file",
    _stream: "stream job inbox output --every --files-per-batch --catalogue --forget-after --fold-every",
    _feed: "feed rows inbox catalogue --every --files-per-batch --fold-every",
    _settle: "settle catalogue",
    _query: "query name tables --save",
    _superseded: "superseded folder",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexloom", description="Build and maintain a catalogue of legal documents."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting, which may override one of lexloom.session.SETTINGS",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, usage in _COMMANDS.items():
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_chunking_options(options: argparse.Namespace) -> dict[str, int | Pace]:
    return {
        "pages_per_chunk": options.pages_per_chunk,
        "pace": Pace(options.files_per_step, options.min_steps),
    }


def _show_published(publications: Sequence[Publication]) -> None:
    _show(manifest(publications))
    _show_locations(publications)


def _show_report(report: runs.CatalogueReport) -> None:
    print(*report.runs, sep="\n")
    _show(report.manifest())
    _show_locations(report.publications)


def _show_locations(publications: Sequence[Publication]) -> None:
    for publication in publications:
        print(
            f"{publication.table.name}: {publication.export.location() if publication.produced else 'not produced'}"
        )


def _show(df: DataFrame, limit: int = 100) -> None:
    df.show(limit, truncate=60)
