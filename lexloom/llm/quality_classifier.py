"""Document quality scoring with a byte-level convolutional network."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.lookup import bigint_array_literal
from lexloom.llm import byte_cnn
from lexloom.llm.batches import vectorized, sanitize_text
from lexloom.llm.sampling import sample_labelled_documents
from lexloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. Its few thousand weights are serialized with each task."""

    network: byte_cnn.Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, assuming balanced classes. Null is scored as an empty string.

        Texts are never truncated. Scoring does not require a shuffle.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(texts.to_pylist()).round(9))

        return vectorized(score_batch, "double")(sanitize_text(text).cast("binary"))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on `documents` joined on `doc_id` to `labels`, which marks them as good (1) or bad.

    Training runs in the calling process on at most `max_examples` full texts totalling at most `max_bytes`. Examples
    are sampled by id hash, so the model doesn't depend on partitioning; any that exceed the remaining byte budget are
    skipped. With examples of only one class, every text scores as that class; with no examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, label, max_examples)
    examples = materialize(
        sample.select(
            F.xxhash64("doc_id").alias("draw"),
            "good",
            sanitize_text("text").cast("binary").alias("text"),
        )
    )
    remaining_bytes, skipped_hashes = max_bytes, []
    for id_hash, size in sorted(examples.select("draw", F.length("text")).collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_hashes.append(id_hash)
    table = (
        examples.where(
            ~F.array_contains(bigint_array_literal(skipped_hashes), F.col("draw"))
        )
        .toArrow()
        .sort_by("draw")
    )
    return QualityClassifier(
        byte_cnn.train(table["text"].to_pylist(), table["good"].to_numpy(), steps, seed)
    )
