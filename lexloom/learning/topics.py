"""Cluster documents into topics using spherical k-means on the TF-IDF vectors of their titles."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.corpus import get_latest_directives, get_latest_laws
from lexloom.functions.text import fold, is_populated, tokenize_words
from lexloom.operators.dedup import top_n_per_key
from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint

# Document type names. These are stripped from the start of a title because they carry no topic information.
_DOC_TYPE_PATTERN = (
    "quyết định|nghị quyết|nghị định|chỉ thị|thông tư|thông báo|công văn|công điện|luật"
)

# Vocabulary words are hashed into this many features, which fixes the size of the centroids.
_NUM_FEATURES = 1 << 15
_WORDS_PER_LABEL = 5


def get_document_titles(records: DataFrame, directives: DataFrame) -> DataFrame:
    """Return `doc_kind`, `doc_id` and `title` for each law and directive that has an id and a title or subject."""
    laws = get_latest_laws(records).selectExpr(
        "'law' AS doc_kind", "item_id AS doc_id", "title"
    )
    subjects = get_latest_directives(directives).selectExpr(
        "'directive' AS doc_kind", "doc_id", "subject AS title"
    )
    return laws.unionByName(subjects).where(is_populated("title"))


def assign_topics(
    documents: DataFrame, topics: int = 24, max_doc_freq: float = 0.5, seed: int = 0
) -> DataFrame:
    """Cluster documents by `title`, adding `topic_id` and a `topic_label` of the topic's most distinctive words.

    The vocabulary is limited to words that occur in at least two titles and in at most a `max_doc_freq` fraction of
    all titles. A document with no vocabulary words gets a null topic.
    """
    subject = F.regexp_replace(fold("title"), f"^(?:{_DOC_TYPE_PATTERN}) ", "")
    indexed = checkpoint(
        documents.withColumn("document", F.monotonically_increasing_id())
    )
    doc_words = indexed.select(
        "document", F.explode(F.array_distinct(tokenize_words(subject))).alias("word")
    )
    n_docs = indexed.count()
    vocab = (
        doc_words.groupBy("word")
        .count()
        .where(F.col("count").between(2, max_doc_freq * n_docs))
    )
    tokenized = (
        skew_join(doc_words, vocab, ["word"])
        .groupBy("document")
        .agg(F.collect_list("word").alias("words"))
    )
    hashed = checkpoint(
        HashingTF(
            inputCol="words", outputCol="hashed", numFeatures=_NUM_FEATURES
        ).transform(tokenized)
    )
    if hashed.isEmpty():
        return documents.selectExpr(
            "*", "int(NULL) AS topic_id", "string(NULL) AS topic_label"
        )

    # IDF is fitted on titles with vocabulary words, then rescaled to the full corpus so that no weight is 0.
    idf_model = IDF(inputCol="hashed").fit(hashed)
    idf_weights = Vectors.dense(
        idf_model.idf.toArray() + np.log((n_docs + 2) / (idf_model.numDocs + 1))
    )
    vectors = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="hashed", outputCol="features"
    ).transform(hashed)
    model = KMeans(
        k=topics,
        distanceMeasure="cosine",
        predictionCol="topic_id",
        tol=1e-3,
        seed=seed,
    ).fit(vectors)
    assignments = checkpoint(
        model.transform(vectors).select("document", "words", "topic_id")
    )
    # Safe to broadcast: there is only one label per topic.
    labelled = assignments.drop("words").join(
        F.broadcast(_build_topic_labels(assignments)), "topic_id"
    )
    return indexed.join(labelled, "document", "left").drop("document")


def _build_topic_labels(assignments: DataFrame) -> DataFrame:
    """Label each topic with the words that are frequent in it and rare in other topics."""
    counts = (
        assignments.select("topic_id", F.explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    scored = counts.withColumn(
        "telling", F.expr("count * (count / sum(count) OVER (PARTITION BY word))")
    )
    top_words = top_n_per_key(
        scored, ["topic_id"], [F.desc("telling"), "word"], _WORDS_PER_LABEL
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word"))).word
    return top_words.groupBy("topic_id").agg(
        F.array_join(sorted_words, ", ").alias("topic_label")
    )
