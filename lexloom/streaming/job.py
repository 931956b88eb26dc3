"""Base class for streaming jobs, covering the output directory, checkpoint and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexloom.sources.catalogue import Catalogue
from lexloom.sources.upserts import UpsertTable

# Batches between compactions. Bounds how many deltas a reader must merge and sets how often the result is rewritten.
COMPACTION_INTERVAL = 100


class StreamJob(ABC):
    """A streaming query that maintains a stored result, with its checkpoint and output in `folder`.

    When restarted on the same folder, a job resumes after its last committed batch. An interrupted batch is replayed
    with the same rows and overwrites its partial output. A batch gets historical data from Spark's state store by key,
    or from the hash buckets containing its keys, and never scans a whole table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint_path = f"{folder}/checkpoint"

    def continue_from(self, catalogue: Catalogue) -> None:
        """Bootstrap this job from the contents of an existing catalogue."""
        raise ValueError(
            f"{type(self).__name__} builds its result from its stream alone"
        )

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running with a trigger `interval` such as '5 minutes'.

        Compaction (`fold`) runs every `fold_every` batches, counted across restarts. Pass 0 to disable it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            if fold_every and (batch_id + 1) % fold_every == 0:
                self.fold()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def fold(self) -> None:
        """Compact the deltas from previous batches to keep reads fast."""
        for table in vars(self).values():
            if isinstance(table, UpsertTable):
                table.fold()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. For aggregations, each batch contains only the updated groups."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored result. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch. Safe to call while the stream is running."""
