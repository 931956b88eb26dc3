"""Predict whether a failed first attempt will succeed on retry."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.attempts import MAX_ATTEMPTS
from lexloom.learning.models import ModelStore
from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint

# All features are categorical. Durations are bucketed on a log scale, and times of day into six-hour intervals.
_FEATURES = {
    "scope": "scope",
    "region": "coalesce(region_code, '')",
    "error": "coalesce(error_kind, '')",
    "duration": "string(floor(log2(elapsed_ms)))",
    "time_of_day": "string(pmod(unix_seconds(attempted_at), 86400) div 21600)",
}


def train_and_predict_recovery(
    attempts: DataFrame, model_store: ModelStore
) -> DataFrame:
    """Train on the 'train' split, save the model, and score every failed first attempt with the saved model.

    The ROC AUC on the 'test' split is recorded alongside the model.
    """
    failures = checkpoint(build_examples(attempts))
    train(failures.where("split = 'train'"), model_store)
    scored = predict(failures, model_store)
    held_out = scored.where("split = 'test'").selectExpr(
        "double(recovered) AS label", "probability"
    )
    n_rows, n_classes = held_out.selectExpr("count(*)", "count(DISTINCT label)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    model_store.record_scores(
        {
            "test_rows": n_rows,
            "roc_auc": evaluator.evaluate(held_out) if n_classes == 2 else None,
        }
    )
    return scored


def build_examples(attempts: DataFrame) -> DataFrame:
    """Return each failed first attempt with its features, `split`, and whether it `recovered` within MAX_ATTEMPTS."""
    keys = ["run_id", "scope", "url"]
    features = (f"{expression} AS {name}" for name, expression in _FEATURES.items())
    failures = attempts.where("attempt_no = 1 AND ok IS NOT TRUE").selectExpr(
        "attempt_id", "run_id", "url", *features
    )
    recoveries = attempts.where(
        f"ok AND attempt_no BETWEEN 2 AND {MAX_ATTEMPTS}"
    ).selectExpr(*keys, "ok AS recovered")
    return skew_join(
        failures.distinct(), recoveries.distinct(), keys, "left"
    ).withColumns(
        {
            "recovered": F.isnotnull("recovered"),
            "split": F.expr("IF(attempt_id % 5 = 0, 'test', 'train')"),
        }
    )


def train(failures: DataFrame, model_store: ModelStore) -> None:
    """Fit and save a logistic regression on rows from `build_examples`.

    Identical examples are first aggregated into one weighted row, so the cost per iteration doesn't grow with the log.
    """
    counts = failures.groupBy(*_FEATURES, F.expr("double(recovered) AS label")).count()
    # One featureless example per class acts as a prior and keeps the fit well-defined on any input.
    prior = failures.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    weighted = checkpoint(
        counts.unionByName(prior, allowMissingColumns=True).orderBy(*_FEATURES, "label")
    )
    (total,) = weighted.agg(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    # Regularization acts as a fixed prior: it shrinks the weights of rare regions and weakens as the log grows.
    regression = LogisticRegression(
        weightCol="count", regParam=4 / total, standardization=False, tol=1e-4
    )
    model_store.save(Pipeline(stages=[hasher, regression]).fit(weighted))


def predict(failures: DataFrame, model_store: ModelStore) -> DataFrame:
    """Return the saved model's recovery `probability` for rows from `build_examples`."""
    # Round for reproducibility: further digits depend on task completion order during training.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6).alias(
        "probability"
    )
    return (
        model_store.load()
        .transform(failures)
        .select("attempt_id", "url", "split", "recovered", probability)
    )
