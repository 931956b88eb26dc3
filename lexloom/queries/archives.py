"""Queries over a legacy installation's CSV archive, stored in the `chunk_files` table."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.model import LAW_INFO
from lexloom.plans import archive
from lexloom.plans.publishing import manifest, publish, read_published_rows
from lexloom.session import new_scratch_folder
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.csv_archive import Archive, StoredArchive
from lexloom.sources.tables import Inputs


def audit_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every archived file against its expected columns, and quarantine unreadable files."""
    return archive.audit_files(
        _load_archive(spark, folder), new_scratch_folder(spark, "unreadable-files")
    )


def import_law_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Load all readable chunks of law records into one table, regardless of column order."""
    return archive.import_chunks(
        _load_archive(spark, folder),
        LAW_INFO,
        new_scratch_folder(spark, "skipped-files"),
    )


def merge_chunk_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each folder's chunks and deltas into a CSV snapshot, and return file and row counts."""
    return archive.merge_folders(
        _load_archive(spark, folder), new_scratch_folder(spark, "merged")
    )


def read_saved_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of the archive's seven expected snapshots. Missing or corrupt ones are treated as empty."""
    return archive.get_snapshot_states(_load_archive(spark, folder))


def migrate_chunk_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Create a catalogue from all archived chunks and deltas, publish it, and return each table's row count."""
    catalogue = Catalogue(spark, new_scratch_folder(spark, "catalogue"))
    archive.migrate(_load_archive(spark, folder), catalogue)
    return manifest(publish(catalogue, f"{catalogue.root}/published"))


def publish_from_csv_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Create a catalogue from the archived snapshots only, publish it, and return the rows of all four tables."""
    catalogue = Catalogue(spark, new_scratch_folder(spark, "catalogue"))
    tables = archive.take_over(_load_archive(spark, folder), catalogue)
    return read_published_rows(
        publish(catalogue, f"{catalogue.root}/published", tables)
    )


def _load_archive(spark: SparkSession, folder: str) -> Archive:
    return StoredArchive(Inputs(spark, folder).read("chunk_files"))
