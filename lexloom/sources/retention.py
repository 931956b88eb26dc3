"""Find obsolete folders. The library never deletes them itself, because readers may still be using them."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from lexloom.sources import files
from lexloom.sources.catalogue import find_merged_run_paths, list_runs
from lexloom.sources.parts import list_referenced_folders
from lexloom.sources.upserts import list_compacted_folders
from lexloom.sources.versioned import VersionedFolder


def find_superseded_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the folders under `folder` that newer versions have superseded and that no future job will read."""
    table = VersionedFolder(spark, folder)
    if versions := table.versions():
        if current_path := table.location():
            referenced = list_referenced_folders(spark, current_path)
            for version in (
                version for version in versions if f"{folder}/{version}" < current_path
            ):
                yield from (
                    f"{folder}/{name}"
                    for name in _find_unreferenced_folders(
                        spark, folder, version, referenced
                    )
                )
        return
    compacted = list_compacted_folders(spark, folder)
    merged_runs = find_merged_run_paths(list_runs(spark, folder))
    yield from (*compacted, *sorted(merged_runs))
    for name in sorted(
        set(files.list_names(spark, folder))
        - set(files.get_modification_times(spark, folder))
    ):
        # Chunk and delta partitions such as 'chunk_no=1' are the catalogue's history and must be retained.
        if "=" not in name and f"{folder}/{name}" not in merged_runs:
            yield from (
                path
                for path in find_superseded_folders(spark, f"{folder}/{name}")
                if path.rpartition("/")[0] not in compacted
            )


def _find_unreferenced_folders(
    spark: SparkSession, folder: str, version: str, referenced: set[str]
) -> list[str]:
    """An old version as a whole or, if the current one still reads some of its parts, the others."""
    parts = {
        f"{version}/{name}"
        for name in files.list_names(spark, f"{folder}/{version}")
        if "=" in name
    }
    return sorted(parts - referenced) if parts & referenced else [version]
