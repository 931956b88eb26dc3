"""Spark session setup, shared scratch storage and concurrent job execution."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lexloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that can be applied to a running session; see `apply_tuning`.
TUNING_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete shuffle files after each query, so a multi-query job only needs enough disk for its largest query.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SESSION_CONFIG = {
    **TUNING_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to handle skew; see lexloom.operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_folder_lock = threading.Lock()
# The folder of the innermost active `scratch_scope`.
_scratch_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("lexloom").config(
        map={**SESSION_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` to an existing session without overriding explicit settings. Call at the start of a job."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle code from these modules by value, so executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python exits.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_folder_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir:
            if not (current_dir or "").startswith(
                f"{files.qualify_path(spark, configured_dir)}/"
            ):
                context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="lexloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back. Row order is not preserved.

    Unlike a checkpoint, the copy supports column pruning and gives the optimizer its actual size, not an estimate.
    Iterative algorithms need this: each self-join squares the estimate, until planning takes longer than execution.
    The copy is deleted when the enclosing `scratch_scope`, if any, exits.
    """
    return _write_and_reload(rows, _new_table_folder(rows.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this block, including those from concurrent jobs."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    folder = _new_table_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently, so one job's straggler tasks don't leave the cluster idle.

    Results are returned in the order of `items`. If a job fails, the others finish before its error is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group, tags and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently; see `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def _new_table_folder(spark: SparkSession) -> str:
    return (
        f"{_scratch_scope.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    )


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
