"""Queries that train ML models on the input tables and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.learning import doc_types, link_suggestions, retries, topics
from lexloom.learning.models import ModelStore
from lexloom.session import new_scratch_folder
from lexloom.sources.tables import Inputs


def predict_doc_type(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on titles and issuers to predict the document types missing from the portal."""
    model_store = ModelStore(spark, new_scratch_folder(spark, "doc-type-model"))
    return doc_types.train_and_predict_types(
        Inputs(spark, folder).read("law_records"), model_store
    )


def predict_retry_success(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which failed fetches will succeed on retry, so the crawler can avoid long backoff delays."""
    model_store = ModelStore(spark, new_scratch_folder(spark, "retry-model"))
    return retries.train_and_predict_recovery(
        Inputs(spark, folder).read("fetch_attempts"), model_store
    )


def suggest_relation_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to five candidate targets per unlinked relation, each with its score and supporting evidence."""
    inputs = Inputs(spark, folder)
    return link_suggestions.suggest_targets(
        inputs.read("law_relations"), inputs.read("law_records")
    )


def cluster_law_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster laws and directives by title and assign each a topic for browsing."""
    inputs = Inputs(spark, folder)
    return topics.assign_topics(
        topics.get_document_titles(
            inputs.read("law_records"), inputs.read("directive_records")
        )
    )
