"""Predict a law's document type from its title and issuer.

The naive Bayes model is stored as a table with one row per token and type, so it scales to any number of either.
Weights are integers, which makes sums, and therefore predictions, independent of partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.corpus import get_latest_laws
from lexloom.functions.text import normalize_or_null, is_populated, tokenize_words
from lexloom.learning.models import ModelStore
from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint

# Additive smoothing terms for each token count and for a type's total token count.
_SMOOTHING, _TOTAL_SMOOTHING = 0.05, 1600
# Fixed-point scale factor: weights are natural logarithms multiplied by this value.
_SCALE = 1_000_000


def train_and_predict_types(
    records_df: DataFrame, model_store: ModelStore
) -> DataFrame:
    """Train on the 'train' split, save the model, and use the saved model to predict the type of every titled law.

    Accuracy on the 'test' split is recorded with the model, along with that of a majority-class baseline.
    If the training split is empty, no model is saved and the predictions are null.
    """
    examples_df = checkpoint(build_examples(records_df))
    majority_type = train(examples_df.where("split = 'train'"), model_store)
    if majority_type is None:
        return examples_df.drop("tokens").selectExpr(
            "*", "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )
    predictions_df = checkpoint(predict(examples_df, model_store))
    metrics_df = predictions_df.where("split = 'test'").agg(
        F.count("*").alias("test_laws"),
        F.expr("avg(int(predicted_type = doc_type)) AS accuracy"),
        F.avg((F.col("doc_type") == majority_type).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    model_store.record_scores(metrics_df.first().asDict())
    return predictions_df


def build_examples(records_df: DataFrame) -> DataFrame:
    """Return each titled law with its `split`, normalized `doc_type` and feature `tokens`.

    Laws whose ID ends in 0 or 5 are held out for testing. Besides the title's words, the tokens include title and
    issuer prefixes, because a title often starts with the document type and an issuer with its kind of organization.
    """
    titled_df = get_latest_laws(records_df).where(is_populated("title"))
    tokenized_df = titled_df.select(
        "item_id",
        normalize_or_null("doc_type").alias("doc_type"),
        tokenize_words("title").alias("title"),
        tokenize_words(normalize_or_null("issuer")).alias("issuer"),
    )
    return tokenized_df.selectExpr(
        "item_id",
        """CASE WHEN doc_type IS NULL THEN 'unlabelled'
                WHEN right(item_id, 1) IN ('0', '5') THEN 'test'
                ELSE 'train' END AS split""",
        "doc_type",
        """concat(title, array(concat_ws(' ', 'opens:', slice(title, 1, 1)),
                               concat_ws(' ', 'opens:', slice(title, 1, 2)),
                               concat_ws(' ', 'body:', slice(issuer, 1, 1)),
                               concat_ws(' ', 'issuer:', issuer))) AS tokens""",
    )


def train(train_df: DataFrame, model_store: ModelStore) -> str | None:
    """Fit and save a model on rows from `build_examples`. Return the most frequent type, or None if there are no rows.

    Each model row holds the type's log `prior`, its log-likelihood for an unseen token (`miss`), and the `gain`
    over that baseline for the row's `token`.
    """
    tokenized_df = train_df.select(
        "doc_type", F.array_distinct("tokens").alias("tokens")
    )
    type_counts_df = tokenized_df.groupBy("doc_type").agg(
        F.count("*").alias("laws"), F.sum(F.size("tokens")).alias("total")
    )
    majority_row = type_counts_df.orderBy(F.desc("laws"), "doc_type").first()
    if majority_row is None:
        return None
    token_counts_df = (
        tokenized_df.select("doc_type", F.explode("tokens").alias("token"))
        .groupBy("doc_type", "token")
        .count()
    )
    # `predict` appends the empty token to every law, so the majority type is a candidate even if no other token matches.
    fallback_df = train_df.sparkSession.range(1).select(
        F.lit(majority_row.doc_type), F.lit(""), F.lit(0)
    )
    weights_df = skew_join(
        token_counts_df.union(fallback_df), type_counts_df, ["doc_type"]
    ).selectExpr(
        "token",
        "doc_type AS candidate",
        f"bigint({_SCALE} * ln(laws)) AS prior",
        f"bigint({_SCALE} * ln({_SMOOTHING}D / (total + {_TOTAL_SMOOTHING}))) AS miss",
        f"bigint({_SCALE} * ln(1 + count / {_SMOOTHING}D)) AS gain",
    )
    model_store.save_table(weights_df)
    return majority_row.doc_type


def predict(examples_df: DataFrame, model_store: ModelStore) -> DataFrame:
    """Use the saved model to compute `predicted_type` for rows from `build_examples`.

    The candidates for a law are the types that share a token with it. `confidence` is the predicted type's
    probability among those candidates.
    """
    key_columns = ["item_id", "split", "doc_type"]
    distinct_tokens_df = examples_df.withColumn(
        "tokens", F.array_distinct("tokens")
    ).repartition("item_id")
    tokens_df = distinct_tokens_df.selectExpr(
        *key_columns,
        "size(tokens) AS length",
        "explode(array_append(tokens, '')) AS token",
    )
    grouped_weights = skew_join(tokens_df, model_store.load_table(), ["token"]).groupBy(
        *key_columns, "candidate"
    )
    scored_df = grouped_weights.agg(
        F.expr("max(prior + length * miss) + sum(gain) AS score")
    )
    ranked_df = scored_df.groupBy(*key_columns).agg(
        F.expr("sort_array(collect_list(struct(score, candidate)), false) AS ranked")
    )
    softmax_denominator = f"aggregate(ranked, 0D, (total, rival) -> total + exp((rival.score - ranked[0].score) / {_SCALE}))"
    return ranked_df.selectExpr(
        *key_columns,
        "ranked[0].candidate AS predicted_type",
        f"1 / {softmax_denominator} AS confidence",
    )
