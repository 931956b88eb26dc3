"""Streaming jobs that assemble laws from their tabs and track their status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.analytics.history import compute_period_statuses, detect_status_changes
from lexloom.extraction.assembly import assemble_laws, file_rows, relation_rows
from lexloom.model import LAW_FILE, LAW_INFO, LAW_RELATION
from lexloom.session import checkpoint, map_concurrently, scratch_scope
from lexloom.sources.upserts import UpsertTable
from lexloom.streaming.job import StreamJob
from lexloom.streaming.periods import PERIOD_SECONDS, PeriodSummaries


class LawAssembly(StreamJob):
    """Maintains the `records`, `relations` and `files` of laws whose tabs arrive separately, late or more than once.

    Spark's state store keeps the parsed result of each tab's latest fetch, never the HTML. Each batch rewrites rows
    only for the laws that received a tab in that batch.
    """

    _LAW = ["url", "scope"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        law_schema = "scope string, source string"
        child_schema = "url string, scope string, pos int"
        self.records = UpsertTable(
            spark, f"{folder}/records", f"{law_schema}, {LAW_INFO.schema}", self._LAW
        )
        self.relations = UpsertTable(
            spark,
            f"{folder}/relations",
            f"{child_schema}, {LAW_RELATION.schema}",
            self._LAW,
        )
        self.files = UpsertTable(
            spark, f"{folder}/files", f"{child_schema}, {LAW_FILE.schema}", self._LAW
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return assemble_laws(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        laws_df = checkpoint(batch_df)
        updates = {
            self.records: laws_df.where("problem IS NULL").select(
                "scope", "source", *LAW_INFO.fields
            ),
            self.relations: relation_rows(laws_df, self._LAW),
            self.files: file_rows(laws_df, self._LAW),
        }
        map_concurrently(
            self.spark,
            lambda table: table.write(batch_id, updates[table], cleared=laws_df),
            updates,
        )

    def read(self) -> DataFrame:
        """Read the law records with their relation and file counts."""
        laws_df = self.records.read()
        columns = laws_df.columns
        for name, child_table in (
            ("relation_rows", self.relations),
            ("file_rows", self.files),
        ):
            laws_df = laws_df.join(
                child_table.read().groupBy(*self._LAW).agg(F.count("*").alias(name)),
                self._LAW,
                "left",
            )
            columns.append(F.zeroifnull(name).alias(name))
        return laws_df.select(*columns)


class StatusChanges(StreamJob):
    """Tracks every change in a law's validity status, from a stream of saved records.

    A late row can fall between any two earlier rows, so all observations are retained; see `lexloom.streaming.periods`.
    Each batch replaces the status changes of the laws it contains. A law that has changed always retains at least one
    change, so no explicit deletes are needed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period_seconds: int = PERIOD_SECONDS
    ):
        super().__init__(spark, folder)
        self.period_seconds = period_seconds
        self.periods = PeriodSummaries(spark, f"{folder}/periods", ["item_id", "scope"])
        base_schema = "scope string, item_id string, row_seq bigint"
        change_schema = (
            f"{base_schema}, changed_at timestamp, old_status string, new_status string"
        )
        self.changes = UpsertTable(
            spark, f"{folder}/status_changes", change_schema, ["item_id", "scope"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_period_statuses(stream_df, self.period_seconds)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.changes.write(
                batch_id, detect_status_changes(self.periods.update(batch_df))
            )

    def read(self) -> DataFrame:
        return self.changes.read()
