"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be arbitrarily skewed, to `other` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come
    directly from a shuffle. A side that was just aggregated on the join keys is already partitioned and is not
    shuffled again, so the hot key silently ends up in one task. Adding a hash of the keys to the join condition
    forces a shuffle on both sides, so the split always applies. Sorting on the hash is also faster than on URLs,
    which share a common prefix. A side that turns out to be small at runtime is still broadcast. If the split
    would add a shuffle downstream, Spark applies it only with `lexloom.session.TUNING_CONFIG`.

    `how` is 'inner', 'left', 'semi' or 'anti'. The key columns in the result come from `df`.
    """
    if mismatched_keys := set(keys).intersection(
        name for name, _ in set(df.dtypes) ^ set(other.dtypes)
    ):
        raise TypeError(
            f"Keys must be on both sides, with the same type, to hash alike: {sorted(mismatched_keys)}"
        )
    key_hash = F.xxhash64(*keys)
    right = other.withColumn("_other_hash", key_hash).withColumnsRenamed(
        {key: f"_other_{key}" for key in keys}
    )
    condition = " AND ".join(
        ["_hash = _other_hash", *(f"{key} <=> _other_{key}" for key in keys)]
    )
    joined = df.withColumn("_hash", key_hash).join(right, F.expr(condition), how)
    return joined.drop("_hash", "_other_hash", *(f"_other_{key}" for key in keys))


def shuffled_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` as a sort-merge join, so that a side whose size is underestimated is never broadcast.

    Spark estimates exploded rows from their count before the explode, and a stored table from the size of its
    compressed files. A broadcast based on those estimates could collect millions of rows on the driver.
    """
    return skew_join(df, other.hint("merge"), keys, how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys exist in `other`. Either side may have any number of rows per key."""
    return skew_join(df, other.select(*keys).distinct(), keys, "semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys are not in `other`. Assumes `other` has few rows per key."""
    return skew_join(df, other.select(*keys), keys, "anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
