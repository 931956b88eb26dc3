"""Document filtering with an interpretable list of threshold rules, learned from labelled text statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_decision_list,
)
from lexloom.llm.rows import computed_once, unwrap_rows, wrap_rows
from lexloom.llm.sampling import sample_labelled_documents
from lexloom.llm.text_statistics import text_statistics
from lexloom.session import materialize

# Features available to rules in addition to `n_words`, as (numerator, denominator) fields of `text_statistics`.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}

BASE_RULES = (
    Rule((Condition("n_words", "<", 50),)),
    Rule((Condition("repeat_word_share", ">", 0.5),)),
)


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    initial_rules: Sequence[Rule] = BASE_RULES,
    max_examples: int = 20_000,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Return `initial_rules` followed by rules learned to reject the remaining bad `documents` (label other than 1).

    `labels` is joined on `doc_id`, and at most `max_examples` labelled documents are sampled by id hash. No rules are
    added if there are no bad examples. See `learn_decision_list` for tie-breaking and for the `min_support` and
    `min_precision` stopping criteria.
    """
    sample = sample_labelled_documents(documents, labels, label, max_examples)
    is_holdout = (F.pmod(F.hash("row.doc_id"), F.lit(3)) == 0).alias("held_back")
    features = ["n_words", *RATIOS]
    examples = materialize(
        _with_features(sample, "text").select("row.good", is_holdout, *features)
    )
    return learn_decision_list(
        examples, features, initial_rules, min_support, min_precision
    )


def apply_rules(
    documents: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add `statistics` and `rejected_by` to `documents`. `rejected_by` is the first matching rule, or null if none.

    Existing columns with those names are overwritten. Rows are evaluated independently, without a shuffle. Null or
    empty text has no words, and its ratios are 0.
    """
    return unwrap_rows(
        _with_features(documents, text),
        statistics=F.col("statistics"),
        rejected_by=first_matching_rule(rules),
    )


def keep_passing(
    documents: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Return the rows of `documents` that no rule rejects, unchanged."""
    return (
        _with_features(documents, text)
        .where(first_matching_rule(rules).isNull())
        .select("row.*")
    )


def _with_features(documents: DataFrame, text: str) -> DataFrame:
    """Wrap each input row in a `row` struct and add its `statistics` and feature columns."""
    with_stats = wrap_rows(documents, statistics=computed_once(text_statistics(text)))
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return with_stats.select("*", "statistics.*").withColumns(ratios)
