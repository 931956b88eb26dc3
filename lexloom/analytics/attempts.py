"""Analytics on the crawler's attempt log: outcomes, success rates, outages and distinct URL counts.

The log may contain duplicate rows. An attempt with a null `ok` counts as a failure.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexloom.extraction.laws import ID_PARAMETER
from lexloom.extraction.portals import DIRECTIVE_PORTAL
from lexloom.functions.dates import period_start
from lexloom.functions.urls import link_id, query_id, url_region
from lexloom.model import DIRECTIVE
from lexloom.operators.joins import skew_join

# The crawler's retry policy: the attempt limit, the default backoff, and the backoff before the final attempt.
MAX_ATTEMPTS = 4
BACKOFF_SECONDS = 60
MAX_BACKOFF_SECONDS = 1800

# 2^14 registers take 8 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def extract_url_keys(attempts: DataFrame) -> DataFrame:
    """Extract the region and document id from each distinct URL in a scope."""
    is_directive = F.col("scope") == DIRECTIVE
    id_columns = {
        name: F.when(
            is_directive, parse("url", DIRECTIVE_PORTAL.id_parameter)
        ).otherwise(parse("url", ID_PARAMETER))
        for name, parse in (("query_id", query_id), ("link_id", link_id))
    }
    return (
        attempts.select("scope", "url")
        .distinct()
        .withColumns({"region_id": url_region("url"), **id_columns})
    )


def outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Report per run and URL whether an attempt succeeded within `max_attempts`, and the preceding failures."""
    keys = ["run_id", "scope", "url"]
    in_limit = attempts.where(F.col("attempt_no").between(1, max_attempts))
    deduped = in_limit.selectExpr(
        *keys, "attempt_no", "attempt_id", "ok IS TRUE AS ok", "error_kind"
    ).distinct()
    failure_aggs_sql = ", ".join(
        f"""struct(count_if(attempt_no = {attempt_no} AND NOT ok) AS tries,
                   max_by(error_kind, attempt_id) FILTER (WHERE attempt_no = {attempt_no} AND NOT ok) AS error_kind)"""
        for attempt_no in range(1, max_attempts + 1)
    )
    url_stats = deduped.groupBy(*keys).agg(
        F.expr("min(attempt_no) FILTER (WHERE ok) AS first_success_no"),
        F.expr(f"array({failure_aggs_sql}) AS failures"),
    )
    prior_failures = f"filter(slice(failures, 1, coalesce(first_success_no - 1, {max_attempts})), f -> f.tries > 0)"
    return url_stats.withColumn("failures", F.expr(prior_failures)).selectExpr(
        *keys,
        "first_success_no IS NOT NULL AS succeeded",
        "first_success_no",
        "int(aggregate(failures, 0L, (total, f) -> total + f.tries)) AS failed_tries",
        "try_element_at(failures, -1).error_kind AS last_error",
    )


def find_exhausted_urls(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each `scope` and `url` with no success within `max_attempts` in the latest run that attempted it."""
    last_success_run = (
        f"max(run_id) FILTER (WHERE ok AND attempt_no BETWEEN 1 AND {max_attempts})"
    )
    statuses = attempts.groupBy("scope", "url").agg(
        F.expr(f"max(run_id) <=> {last_success_run} AS is_collected")
    )
    return statuses.where("NOT is_collected").select("scope", "url")


def compute_success_rates(
    runs: DataFrame, attempts: DataFrame, records: DataFrame
) -> DataFrame:
    """Count the distinct URLs attempted per run, and how many of them have a row in `records` for that run."""
    events = attempts.selectExpr("run_id", "url", "true AS is_try").unionByName(
        records.selectExpr("run_id", "url", "false AS is_try")
    )
    urls = events.groupBy("run_id", "url").agg(
        F.expr("any(is_try) AS tried"), F.expr("any(NOT is_try) AS saved")
    )
    counts = (
        urls.where("tried")
        .groupBy("run_id")
        .agg(F.count("*").alias("tried"), F.count_if("saved").alias("saved"))
    )
    return runs.join(counts, "run_id", "left").selectExpr(
        "run_id",
        "scope",
        "run_kind",
        "coalesce(tried, 0) AS attempted",
        "coalesce(saved, 0) AS collected",
        "100 * saved / tried AS success_pct",
    )


def detect_outages(
    attempts: DataFrame, gap_minutes: int = 35, min_failures: int = 4
) -> DataFrame:
    """Sessionize each portal's failures into outages, where consecutive failures are at most `gap_minutes` apart.

    The default gap covers the crawler's maximum backoff. Failures are pre-aggregated into periods of that length,
    since failures in one period always belong to the same outage. The window then runs over periods, so its
    size depends on the time range rather than on a region's row count.
    """
    portal_keys = ["scope", "region_code"]
    failures = (
        attempts.where("ok IS NOT TRUE")
        .select(*portal_keys, "attempt_id", "url", "attempted_at")
        .distinct()
    )
    failures = failures.withColumn(
        "period", period_start("attempted_at", gap_minutes * 60)
    )
    periods = failures.groupBy(*portal_keys, "period").agg(
        F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at")
    )
    window = Window.partitionBy(*portal_keys).orderBy("period")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    flagged = periods.withColumn(
        "starts_episode", gap_micros > gap_minutes * 60_000_000
    )
    episodes = flagged.select(
        *portal_keys,
        "period",
        F.count_if("starts_episode").over(window).alias("episode"),
    )
    return (
        skew_join(failures, episodes, [*portal_keys, "period"])
        .groupBy(*portal_keys, "episode")
        .agg(
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("url").alias("urls"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("episode")
    )


def compute_hourly_health(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, retries and mean duration per scope and UTC hour. Streams in update mode."""
    events = attempts.select(
        "attempt_id", "scope", "attempt_no", "ok", "elapsed_ms", "attempted_at"
    )
    return (
        events.dropDuplicates(["attempt_id"])
        .groupBy("scope", period_start("attempted_at", 3600).alias("hour_start"))
        .agg(
            F.expr("count(*) AS tries"),
            F.expr("count_if(ok IS NOT TRUE) AS failures"),
            F.expr("count_if(attempt_no > 1) AS retries"),
            F.expr("count_if(ok IS NOT TRUE) / count(*) AS failure_rate"),
            F.expr("avg(elapsed_ms) AS mean_elapsed_ms"),
        )
    )


def compute_period_streaks(attempts: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the trailing failure streak per URL and `period`.

    `succeeded` flags any success, and `failures` counts the failures after the last one, from `earliest` to `latest`.
    Supports streaming in update mode. A late-arriving success may fall anywhere in a period, so the state holds all of
    the period's distinct failures.
    """
    events = attempts.selectExpr(
        "*", "struct(attempted_at, attempt_id, attempt_no) AS moment"
    )
    periods = events.groupBy(
        "scope", "url", period_start("attempted_at", period_seconds).alias("period")
    ).agg(
        F.expr("max(IF(ok, moment, NULL)) AS last_success"),
        F.expr("collect_set(IF(ok, NULL, moment)) AS failed"),
    )
    streak = F.expr(
        "filter(failed, moment -> last_success IS NULL OR moment > last_success)"
    )
    return periods.withColumn("streak", streak).selectExpr(
        *("scope", "url", "period"),
        "last_success IS NOT NULL AS succeeded",
        "size(streak) AS failures",
        "array_min(streak) AS earliest",
        "array_max(streak) AS latest",
    )


def compute_failure_streaks(periods: DataFrame) -> DataFrame:
    """Compute each URL's `failures` since its last success, and its next retry time.

    `periods` must contain all `compute_period_streaks` rows for the URLs it covers.
    """
    keys = ["scope", "url"]
    last_success = F.max(F.when(F.col("succeeded"), F.col("period"))).over(
        Window.partitionBy(*keys)
    )
    streak_periods = periods.withColumn("since", last_success).where(
        "since IS NULL OR period >= since"
    )
    streaks = streak_periods.groupBy(*keys).agg(
        F.sum("failures").alias("failures"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    backoff = f"IF(latest.attempt_no = {MAX_ATTEMPTS - 1}, {MAX_BACKOFF_SECONDS}L, {BACKOFF_SECONDS}L) * 1000000"
    return streaks.withColumn(
        "exhausted", F.col("latest.attempt_no") >= MAX_ATTEMPTS
    ).selectExpr(
        *keys,
        "failures",
        "earliest.attempted_at AS failing_since",
        "latest.attempted_at AS last_tried_at",
        "exhausted",
        f"IF(exhausted, NULL, timestamp_micros(unix_micros(latest.attempted_at) + {backoff})) AS next_try_at",
    )


def append_url_sketches(attempts: DataFrame, path: str) -> None:
    """Append a HyperLogLog sketch of the URLs of each scope and run in `attempts` to the table at `path`.

    Sketches merge without double counting, so it is safe to append late-arriving rows or replay a whole run.
    """
    # Hashing also ensures the empty string is counted; the sketch would otherwise ignore it.
    sketch = F.hll_sketch_agg(F.xxhash64("url"), _HLL_LG_CONFIG_K).alias("sketch")
    attempts.groupBy("scope", "run_id").agg(sketch).write.parquet(path, mode="append")


def estimate_distinct_urls(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct URL counts per run and cumulatively per scope, using only the stored sketches."""
    sketches = spark.read.schema("scope string, run_id bigint, sketch binary").parquet(
        path
    )
    per_run = sketches.groupBy("scope", "run_id").agg(
        F.hll_union_agg("sketch").alias("own")
    )
    merged = per_run.withColumn(
        "so_far",
        F.hll_union_agg("own").over(Window.partitionBy("scope").orderBy("run_id")),
    )
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    # itself switches to the order-independent estimator.
    return merged.selectExpr(
        "scope",
        "run_id",
        "hll_sketch_estimate(hll_union(own, own)) AS run_urls",
        "hll_sketch_estimate(hll_union(so_far, so_far)) AS urls_so_far",
    )
