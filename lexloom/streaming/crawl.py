"""Streaming jobs that supply and monitor the crawler: new URL queue, retry queue and portal health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.analytics.attempts import (
    compute_failure_streaks,
    compute_hourly_health,
    compute_period_streaks,
)
from lexloom.extraction.listings import parse_listings
from lexloom.operators.joins import union_all
from lexloom.operators.unnest import unnest
from lexloom.plans.collectors import COLLECTORS
from lexloom.plans.frontier import RECENT_PAGES, filter_recent_listings
from lexloom.plans.snapshots import known_urls, restore_snapshot
from lexloom.session import materialize, scratch_scope
from lexloom.sources.catalogue import Catalogue
from lexloom.sources.tables import read_parquet_or_empty
from lexloom.sources.upserts import UpsertTable
from lexloom.sources.versioned import VersionedTable
from lexloom.streaming.job import StreamJob
from lexloom.streaming.periods import PERIOD_SECONDS, PeriodSummaries


class NewUrlQueue(StreamJob):
    """Enqueues each new, recently listed URL exactly once, from a stream of listing pages.

    Each batch adds one partition to the queue. The state store retains every URL, since a URL can be listed again at
    any time. The known URLs are loaded into state with the first batch.

    `forget_after` sets a watermark delay, such as '30 days', which limits state to the URLs from about twice that
    interval of `fetched_at`. The trade-offs are that a URL still listed after the interval is enqueued again, pages
    behind the watermark are dropped, and every batch is joined with the known URLs. An existing queue cannot switch
    between the two modes.
    """

    _SCHEMA = "scope string, url string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recent_pages: int = RECENT_PAGES,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder)
        self.forget_after = forget_after
        self.recent_pages = recent_pages
        self.known = VersionedTable(spark, f"{folder}/known", self._SCHEMA)
        self.queue_path = f"{folder}/queue"

    def knowing(self, known_urls_df: DataFrame) -> "NewUrlQueue":
        """Seed the known URLs with the `scope` and `url` of catalogued documents. No-op once seeded or started."""
        if not self.known.exists():
            self.known.write(known_urls_df.select("scope", "url"))
        return self

    def continue_from(self, catalogue: Catalogue) -> None:
        tables = {scope: collector.tables[0] for scope, collector in COLLECTORS.items()}
        for scope, table in tables.items():
            restore_snapshot(catalogue, scope, table)
        self.knowing(
            union_all(
                known_urls(catalogue, scope, table) for scope, table in tables.items()
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        listings_df = parse_listings(
            filter_recent_listings(stream_df, self.recent_pages), also=["fetched_at"]
        )
        urls_df = unnest(
            listings_df, F.col("links"), "url", keep=["scope", "fetched_at"]
        )
        self.knowing(self.known.read())
        return (
            self._new_of_late(urls_df)
            if self.forget_after
            else self._new_of_all_time(urls_df)
        )

    def _new_of_late(self, urls_df: DataFrame) -> DataFrame:
        deduped_df = urls_df.withWatermark(
            "fetched_at", self.forget_after
        ).dropDuplicatesWithinWatermark(["scope", "url"])
        return deduped_df.join(self.known.read(), ["scope", "url"], "anti").withColumn(
            "is_new", F.lit(True)
        )

    def _new_of_all_time(self, urls_df: DataFrame) -> DataFrame:
        known_df = self.spark.readStream.schema(self._SCHEMA).parquet(
            self.known.location()
        )
        # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
        listed_df = urls_df.selectExpr(
            "scope", "url", "current_timestamp() AS batch", "false AS is_known"
        )
        by_url = union_all(
            [listed_df, known_df.withColumn("is_known", F.lit(True))]
        ).groupBy("scope", "url")
        return by_url.agg(
            F.expr("NOT any(is_known) AND min(batch) = max(batch) AS is_new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = (
            batch_df.where("is_new")
            .select("scope", "url", F.lit(batch_id).alias("batch_id"))
            .write
        )
        writer.partitionBy("batch_id").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.queue_path, "overwrite")

    def batches(self) -> DataFrame:
        """Read the queue with the `batch_id` that added each URL, which a crawler can use as its offset."""
        return read_parquet_or_empty(
            self.spark, self.queue_path, f"{self._SCHEMA}, batch_id bigint"
        )

    def read(self) -> DataFrame:
        return self.batches().drop("batch_id")


class FetchHealth(StreamJob):
    """Aggregates fetch attempts, failures and latency per scope and hour. Late data is never dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "scope string, hour_start timestamp, tries bigint, failures bigint, retries bigint,"
            " failure_rate double, mean_elapsed_ms double"
        )
        self.hours = UpsertTable(
            spark, f"{folder}/hours", schema, ["hour_start", "scope"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_hourly_health(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.hours.read()


class RetryQueue(StreamJob):
    """Tracks the URLs whose latest fetch attempt failed, from the stream of logged attempts.

    A late-arriving success can split a failure streak at any point, so failure timestamps are retained; see
    `lexloom.streaming.periods`. Each batch re-evaluates only the URLs it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period_seconds: int = PERIOD_SECONDS
    ):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds
        self.periods = PeriodSummaries(spark, f"{folder}/periods", ["url", "scope"])
        schema = (
            "scope string, url string, failures bigint, failing_since timestamp, last_tried_at timestamp,"
            " exhausted boolean, next_try_at timestamp"
        )
        self.queue = UpsertTable(spark, f"{folder}/queue", schema, ["url", "scope"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_period_streaks(stream_df, self.period_seconds)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            streaks_df = materialize(
                compute_failure_streaks(self.periods.update(batch_df))
            )
            self.queue.write(
                batch_id,
                streaks_df.where("failures > 0"),
                cleared=streaks_df.where("failures = 0"),
            )

    def read(self) -> DataFrame:
        return self.queue.read()
