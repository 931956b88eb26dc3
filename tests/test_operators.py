"""Test the ordering, join and ranking operators for correctness and handling of skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexloom.operators.dedup import keep_last, top_n_per_key
from lexloom.operators.joins import skew_join, union_all
from lexloom.operators.ordering import OrderedGroups, number_rows
from lexloom.operators.unnest import explode_range
from tests.support import assert_same_rows, create_df, tuples


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which 90% of the rows have key 0."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "id AS seq", "IF(id % 10 = 0, id, 0) AS key"
    )


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_number_rows_overwrites_id_with_consecutive_numbers(spark, scattered, size):
    values = random.Random(size).sample(range(-(10**18), 10**18), size)
    numbered_df = number_rows(
        create_df(spark, "value bigint, id int", [(value, 0) for value in values]),
        ["value"],
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(values), start=1)
    )


def test_lag_and_running_total_span_partitions(spark, scattered):
    choice = random.Random(0).choice
    keys = ["hot"] * 5 + [None, None, "a"]
    rows = [
        {"key": choice([*keys, str(n)]), "seq": n, "value": choice([None, 1, 5])}
        for n in range(300)
    ]
    expected, last_by_key = [], {}
    for row in rows:
        previous = last_by_key.get(row["key"])
        total = (previous["total"] if previous else 0) + (row["value"] or 0)
        last_by_key[row["key"]] = row | {
            "before": previous and {"value": previous["value"]},
            "total": total,
        }
        expected.append(last_by_key[row["key"]])

    groups = OrderedGroups.sort(
        create_df(spark, "key string, seq int, value int", rows), ["key"], ["seq"]
    )
    actual = groups.with_previous("before", ["value"]).with_running_total(
        "total", F.zeroifnull("value")
    )
    assert_same_rows(actual.rows(), expected)


def test_ordered_groups_spread_hot_key_across_partitions(settings, scattered, lopsided):
    settings({"spark.sql.shuffle.partitions": "32"})
    assert (
        get_max_partition_fraction(
            OrderedGroups.sort(lopsided, ["key"], ["seq"])
            .with_previous("before", ["seq"])
            .rows()
        )
        < 0.25
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    settings, scattered, lopsided
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    counts_df = lopsided.groupBy("key").count()
    assert get_max_partition_fraction(lopsided.join(counts_df, "key")) > 0.9
    assert get_max_partition_fraction(skew_join(lopsided, counts_df, ["key"])) < 0.2


def test_skew_join_is_null_safe(spark):
    left_df = create_df(
        spark, "a string, b string", [(None, "x"), ("x", None), ("", "x")]
    )
    right_df = create_df(spark, "a string, b string, found int", [(None, "x", 1)])
    assert tuples(skew_join(left_df, right_df, ["a", "b"], "left")) == [
        (None, "x", 1),
        ("", "x", None),
        ("x", None, None),
    ]
    assert tuples(skew_join(left_df, right_df, ["a", "b"], "anti")) == [
        ("", "x"),
        ("x", None),
    ]


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        skew_join(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), ["key"]
        )


def test_ranking_reduces_rows_before_shuffle(lopsided, capsys):
    for ranked_df in (
        keep_last(lopsided, ["key"], ["seq"]),
        top_n_per_key(lopsided, ["key"], ["seq"], 10),
    ):
        ranked_df.explain()
        pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_union_aligns_columns_by_name(spark):
    input_dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert tuples(union_all(input_dfs)) == [(1, 2, None), (4, None, 3)]


def test_explode_range_emits_all_values_and_partitions_large_ranges(spark):
    exploded_df = explode_range(
        create_df(spark, "last bigint", [(None,), (0,), (2,), (1_000_001,)]),
        "last",
        "n",
    )
    grouped = exploded_df.withColumn("task", F.spark_partition_id()).groupBy("last")
    summary_df = grouped.agg(F.count("*"), F.sum("n"), F.count_distinct("task") > 1)
    assert tuples(summary_df) == [
        (2, 2, 3, False),
        (1_000_001, 1_000_001, sum(range(1_000_002)), True),
    ]
