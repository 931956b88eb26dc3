"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexloom.sources.tables import SCHEMAS

# Disable partition coalescing and automatic broadcast joins so that tiny inputs execute like large ones.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(minutes: float) -> datetime:
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples in column order or from dicts, where missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(folder, **tables) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns) if columns else rows)
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of records its jobs read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for each stage of its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def run_cases_concurrently(
    request, test_fn, spark, folder: str
) -> dict[Callable, Future]:
    """Return a future with the result rows for the `query` of each selected case of `test_fn`. Queries run concurrently because a single one leaves most cores idle."""
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_fn
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, folder)), query
            )
            for query in queries
        }


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that two multisets of rows are equal, matching columns by name."""
    actual_counts = Counter(
        map(
            _normalize_value,
            collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} rows too many: {unexpected[:3]}\n{len(missing)} rows too few: {missing[:3]}"
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_value(item)) for key, item in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.11g}" if isinstance(value, float) else value
