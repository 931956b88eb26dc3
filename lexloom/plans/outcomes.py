"""Process a work list of URLs in checkpointed steps and persist the outcome of each URL.

    <folder>/plan/step=<n>/       the fetches to parse in each step, and the URLs that were never fetched
    <folder>/values/<n>/part=<m>/ the values parsed in step n, partitioned by the step m that completes their chunk
    <folder>/outcomes/<m>/        the documents of the chunks completed in step m

Each step scans one batch of crawl files, parses the planned pages in the scan stage, and saves their values. HTML is
never shuffled or copied, and an interruption loses only the step in progress.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.lookup import count_less_than
from lexloom.operators.bloom import probably_among
from lexloom.operators.dedup import keep_last
from lexloom.operators.joins import skew_join, union_all
from lexloom.plans.collectors import Collector
from lexloom.session import run_concurrently
from lexloom.sources import files
from lexloom.sources.tables import create_empty_df, parallelize_scan
from lexloom.sources.versioned import COMMIT_MARKER, VersionedTable

# A work list has one row per `url`, with these columns. They are null in runs that have no chunks.
CHUNK_KEYS = ("region_code", "chunk_no")

_PLAN_SCHEMA = "url string, region_code string, chunk_no int, fetch_id bigint, file_name string, part int, step int"


@dataclass(frozen=True)
class Pace:
    """Controls how often extraction checkpoints its progress.

    Attributes:
        files_per_step: the number of page files scanned per step. Should be large enough to keep the cluster busy.
        min_steps: if there are fewer file batches than this, each is scanned in several passes, each covering a
            subset of the chunks.
    """

    files_per_step: int = 4000
    min_steps: int = 1


@dataclass(frozen=True)
class ExtractionOutcomes:
    """Stores each processed URL with its chunk and either its document or the `problem` that made it fail."""

    spark: SparkSession
    folder: str
    collector: Collector

    def attempt(
        self,
        get_work_list: Callable[[], DataFrame],
        pages: DataFrame,
        pace: Pace = Pace(),
    ) -> None:
        """Run the steps that aren't saved yet. `get_work_list` and `pace` are used only when the plan is first built."""
        plan_table = VersionedTable(
            self.spark, f"{self.folder}/plan", _PLAN_SCHEMA, filed_by="step"
        )
        planned_fetches = plan_table.computed_once(
            lambda: _assign_steps(
                plan_fetches(get_work_list(), pages, self.collector), pages, pace
            )
        )
        pending_paths = defaultdict(list)
        for step in sorted(map(int, plan_table.partitions())):
            values_table = VersionedTable(
                self.spark,
                f"{self.folder}/values/{step}",
                self._values_schema,
                filed_by="part",
            )
            if not values_table.exists():
                values_table.write(
                    parse_planned_fetches(
                        planned_fetches.where(F.col("step") == step).drop("step"),
                        pages,
                        self.collector,
                    )
                )
            for part in values_table.partitions():
                pending_paths[int(part)].append(
                    f"{values_table.location()}/part={part}"
                )
            if (ready_paths := pending_paths.pop(step, None)) and not self._part(
                step
            ).exists():
                self.save(
                    build_outcomes(
                        self.spark.read.schema(values_table.schema).parquet(
                            *ready_paths
                        ),
                        self.collector,
                    ),
                    step,
                )

    def save(self, outcomes: DataFrame, part: int = 0) -> None:
        """Write one part atomically."""
        self._part(part).write(outcomes)

    def is_complete(self) -> bool:
        return files.exists(self.spark, f"{self._path}/{COMMIT_MARKER}")

    def mark_complete(self) -> None:
        files.write_text(self.spark, f"{self._path}/{COMMIT_MARKER}")

    def read(self) -> DataFrame:
        """Read all parts committed so far."""
        spark = self.spark
        parts = (
            self._part(int(name))
            for name in files.list_names(spark, self._path)
            if name.isdigit()
        )
        paths = [path for part in parts if (path := part.location())]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def chunk_counts(self) -> DataFrame:
        """Count the URLs, records, relations, files and failures in each saved chunk."""
        outcomes = self.read().withColumn("scope", F.lit(self.collector.scope))
        size_exprs = {
            name: f"size({name}s)" if f"{name}s" in outcomes.columns else "0"
            for name in ("relation", "file")
        }
        return outcomes.groupBy("scope", *CHUNK_KEYS).agg(
            F.expr("count(*) AS url_count"),
            F.expr("count_if(problem IS NULL) AS record_rows"),
            *(
                F.expr(f"sum(IF(problem IS NULL, {size_expr}, 0)) AS {name}_rows")
                for name, size_expr in size_exprs.items()
            ),
            F.expr("count(problem) AS failed_count"),
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/outcomes"

    @property
    def _schema(self) -> str:
        return f"region_code string, chunk_no int, {self.collector.schema}"

    @property
    def _values_schema(self) -> str:
        return f"region_code string, chunk_no int, {self.collector.values_schema}"

    def _part(self, part_no: int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self._path}/{part_no}", self._schema)


def plan_fetches(
    work_list: DataFrame, pages: DataFrame, collector: Collector
) -> DataFrame:
    """Join each URL to the latest `fetch_id` and `file_name` of each of its pages, or to nulls if it has none."""
    fetches = pages.select(*collector.page_key, "fetch_id", "_metadata.file_name")
    latest_fetches = keep_last(
        fetches, [F.xxhash64(*collector.page_key), *collector.page_key], ["fetch_id"]
    )
    return work_list.join(
        latest_fetches.selectExpr(
            f"{collector.page_key[0]} AS url", "fetch_id", "file_name"
        ),
        "url",
        "left",
    )


def parse_planned_fetches(
    planned_fetches: DataFrame, pages: DataFrame, collector: Collector
) -> DataFrame:
    """Add the parsed page values to the materialized output of `plan_fetches`.

    Only files that contain a planned fetch are scanned. A Bloom filter prefilters their pages, and joining the parsed
    values back to the plan removes the false positives.
    """
    fetched = planned_fetches.where("fetch_id IS NOT NULL")
    # The collected names are a subset of the file listing that Spark already holds on the driver.
    file_names, bloom_predicate = run_concurrently(
        pages.sparkSession,
        fetched.select("file_name").distinct().collect,
        partial(probably_among, fetched, "fetch_id"),
    )
    candidate_pages = pages.where(
        F.col("_metadata.file_name").isin([name for (name,) in file_names])
    )
    parsed_pages = collector.read_pages(
        parallelize_scan(candidate_pages).where(bloom_predicate)
    )
    matched = parsed_pages.join(fetched.drop("url"), "fetch_id")
    return union_all([matched, planned_fetches.where("fetch_id IS NULL")]).drop(
        "file_name"
    )


def build_outcomes(parsed_pages: DataFrame, collector: Collector) -> DataFrame:
    """Return each URL from `parse_planned_fetches` with its chunk and either its assembled document or a `problem`."""
    unfetched = parsed_pages.where("fetch_id IS NULL").selectExpr(
        "url", *CHUNK_KEYS, "'not_fetched' AS problem"
    )
    return union_all(
        [
            collector.documents(
                parsed_pages.where("fetch_id IS NOT NULL"), keep=CHUNK_KEYS
            ),
            unfetched,
        ]
    )


def _assign_steps(
    planned_fetches: DataFrame, pages: DataFrame, pace: Pace
) -> DataFrame:
    """Add `step`, the step that reads each fetch, and `part`, the last step that its chunk depends on."""
    file_names = sorted({path.rpartition("/")[2] for path in pages.inputFiles()})
    batch_boundaries = file_names[pace.files_per_step - 1 : -1 : pace.files_per_step]
    num_passes = ceil(pace.min_steps / (len(batch_boundaries) + 1))
    if num_passes == 1 and not batch_boundaries:
        return planned_fetches.selectExpr("*", "0 AS part", "0 AS step")
    step = count_less_than(
        batch_boundaries, F.col("file_name"), "string"
    ) * num_passes + F.pmod(F.hash(*CHUNK_KEYS), F.lit(num_passes))
    with_steps = planned_fetches.withColumn("step", step)
    return skew_join(
        with_steps,
        with_steps.groupBy(*CHUNK_KEYS).agg(F.max("step").alias("part")),
        CHUNK_KEYS,
    )
