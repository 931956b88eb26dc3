"""Deduplication: keep the latest row per key, or the most complete row among duplicates."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.text import all_populated, fold, is_populated
from lexloom.model import DuplicateRule
from lexloom.operators.joins import skew_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `place`. Null keys compare equal.

    Spark plans this as a window group limit before and after the shuffle. Each input partition emits at most
    `limit` rows per key, so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {limit}")


def keep_last(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Return the row with the highest `order` per key. Like `top_n_per_key`, this prunes rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


@cache
def match_key(rule: DuplicateRule) -> Column:
    """Return the array of normalised fields used to match duplicates, or null if any of them is missing."""
    return F.when(all_populated(*rule.match_on), F.array(*map(fold, rule.match_on)))


def with_completeness(df: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Add `match_key` and the columns used to rank duplicates.

    `score` is the weighted count of populated fields, and `len_hint` is the raw text length used as a tie-breaker.
    """
    return df.withColumns(_build_completeness_columns(rule))


@cache
def _build_completeness_columns(rule: DuplicateRule) -> dict[str, Column]:
    scores = (
        F.when(is_populated(field), weight).otherwise(0)
        for field, weight in rule.weights.items()
    )
    lengths = (F.zeroifnull(F.length(field)) for field in rule.length_of)
    return {
        "match_key": match_key(rule),
        "score": sum(scores, F.lit(0)),
        "len_hint": sum(lengths, F.lit(0)),
    }


def keep_most_complete(
    scored: DataFrame, order: Sequence[str] = ("row_seq",), within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the output of `with_completeness` on `match_key`, ranking by score, length, then `order`.

    Rows with a null match key are all kept. Each is salted into its own group to avoid skew on the null key.
    """
    salt = F.when(F.isnull("match_key"), F.struct(*order))
    # Put the hash first because Spark sorts numbers much faster than string arrays.
    return keep_last(
        scored,
        [F.xxhash64("match_key"), "match_key", salt, *within],
        ["score", "len_hint", *order],
    )


def mark_most_complete(scored: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a boolean column `name` that flags the rows `keep_most_complete` would keep. Reads the input twice."""
    priority = F.struct("score", "len_hint", *order)
    best = (
        scored.where("match_key IS NOT NULL")
        .groupBy(F.xxhash64("match_key"), "match_key")
        .agg(F.max(priority))
    )
    joined = skew_join(
        scored,
        best.toDF("_group", "match_key", "_best").drop("_group"),
        ["match_key"],
        "left",
    )
    return joined.withColumn(
        name, F.isnull("_best") | (priority == F.col("_best"))
    ).drop("_best")
