"""Sampling of labelled examples for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `doc_id`, `text` and a `good` flag.

    `good` is true when `label_col` is 1. Null labels are ignored, and conflicting labels resolve to the minimum.
    Duplicate ids in `documents` are reduced to one example with the lexicographically greatest text. The corpus is
    scanned but not shuffled.
    """
    resolved_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.min(label_col) == 1).alias("good"))
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    examples_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples_df.groupBy("doc_id", "good").agg(F.max("text").alias("text"))
