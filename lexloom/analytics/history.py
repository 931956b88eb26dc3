"""Change history of laws across crawls: versions, status changes and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.dates import period_start
from lexloom.functions.text import all_populated, fold, is_populated
from lexloom.model import LAW_DETAIL_FIELDS, LAW_INFO
from lexloom.operators.compaction import deduplicate_rows
from lexloom.operators.ordering import OrderedGroups

_LAW = ["item_id", "scope"]
_TIME_ORDER = ["collected_at", "row_seq"]


def versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval in which a law's ten detail fields were unchanged."""
    observations = records.where(is_populated("item_id")).select(
        *_LAW, *_TIME_ORDER, F.struct(*LAW_DETAIL_FIELDS).alias("details")
    )
    is_new_version = F.expr("before IS NULL OR details <> before.details")
    ordered = OrderedGroups.sort(observations, _LAW, _TIME_ORDER).with_previous(
        "before", ["details"]
    )
    versioned = ordered.with_running_total(
        "version_no", is_new_version.cast("int")
    ).rows()
    version_start = F.struct(
        "row_seq",
        "collected_at",
        _changed_fields("before.details", "details", LAW_DETAIL_FIELDS),
    )
    # The first row of each version also emits a row that sets `valid_to` on the previous version.
    version_events = versioned.withColumn(
        "opening", F.when(is_new_version, version_start)
    ).selectExpr(
        *_LAW,
        """stack(2, version_no, 1, opening, NULL,
                    nvl2(opening, version_no - 1, 0), 0, NULL, collected_at)
           AS (version_no, sightings, opening, valid_to)""",
    )
    aggregated = (
        version_events.where("version_no > 0")
        .groupBy(*_LAW, "version_no")
        .agg(
            F.first("opening", ignorenulls=True).alias("opening"),
            F.max("valid_to").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
    return aggregated.selectExpr(
        "scope",
        "item_id",
        "int(version_no) AS version_no",
        "opening.row_seq",
        "opening.collected_at AS valid_from",
        "valid_to",
        "sightings",
        "opening.changed_fields",
    )


def compute_period_statuses(records: DataFrame, period_seconds: int) -> DataFrame:
    """Collect the first observation and each status change into `turns`, per law with an id and `period`.

    Statuses are normalized. Supports streaming in update mode, where the state holds a period's distinct observations.
    """
    observation = F.struct(*_TIME_ORDER, fold("validity_status").alias("status"))
    period = period_start("collected_at", period_seconds).alias("period")
    by_period = records.where(all_populated("item_id", "validity_status")).groupBy(
        *_LAW, period
    )
    changes = "filter(seen, (sighting, n) -> NOT sighting.status <=> get(seen, n - 1).status) AS turns"
    return by_period.agg(
        F.sort_array(F.collect_set(observation)).alias("seen")
    ).selectExpr(*_LAW, "period", changes)


def detect_status_changes(periods: DataFrame) -> DataFrame:
    """Return each observation whose status differs from the previous one.

    `periods` must contain all `compute_period_statuses` rows for the laws it covers.
    """
    last_status = F.expr("element_at(turns, -1).status")
    prev_status = F.lag(last_status).over(Window.partitionBy(*_LAW).orderBy("period"))
    # Only each period's last status is shuffled to a single task per law; `turns` stays partitioned by period.
    prev_statuses = periods.select(*_LAW, "period", prev_status.alias("before"))
    changes = """transform(turns, (turn, n) -> struct(
        turn.row_seq AS row_seq, turn.collected_at AS changed_at,
        coalesce(get(turns, n - 1).status, before) AS old_status, turn.status AS new_status))"""
    transitions = periods.join(prev_statuses, [*_LAW, "period"]).selectExpr(
        *_LAW, f"inline_outer({changes})"
    )
    return transitions.where("old_status <> new_status")


def diff_since_full_run(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Diff each scope's current snapshot against its snapshot as of the last full run."""
    full_runs = (
        records.select("scope", "run_id")
        .distinct()
        .join(runs.where("run_kind = 'full'"), "run_id", "semi")
    )
    base_runs = full_runs.groupBy("scope").agg(F.max("run_id").alias("base_run_id"))
    # `base_runs` has one row per scope, so it is safe to broadcast.
    base_records = records.join(F.broadcast(base_runs), "scope").where(
        "run_id <= base_run_id"
    )
    return diff_snapshots(
        *(
            deduplicate_rows(df, LAW_INFO, within=["scope"])
            for df in (base_records, records)
        )
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two law snapshots, keyed by scope and id."""
    record = F.struct("row_seq", *LAW_INFO.fields)
    unioned = old_df.select(*_LAW, record.alias("old")).unionByName(
        new_df.select(*_LAW, record.alias("new")), True
    )
    pairs = unioned.groupBy(*_LAW).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    )
    return pairs.select(
        "scope",
        "item_id",
        F.expr(
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
        ),
        F.expr("old.row_seq AS old_row_seq"),
        F.expr("new.row_seq AS new_row_seq"),
        _changed_fields("old", "new", LAW_INFO.fields),
    ).where("change <> 'update' OR size(changed_fields) > 0")


def _changed_fields(old: str, new: str, fields: Sequence[str]) -> Column:
    """Return `changed_fields`, the names of the fields that differ between two structs; empty if either is null."""
    diffs = ", ".join(
        f"IF({old}.{field} <=> {new}.{field}, NULL, '{field}')" for field in fields
    )
    return F.expr(
        f"IF({old} IS NULL OR {new} IS NULL, array(), array_compact(array({diffs})))"
    ).alias("changed_fields")
