import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest

from lexloom.llm import sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA
from tests.support import create_df, get_physical_plan, tuples


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_bounded_load_hashing(
    spark, scattered, slack
):
    # Skewed input: a third of the rows share one hot key, and some keys are null.
    rows = [
        (n, "hot" if n % 3 == 0 else None if n % 50 == 1 else f"key {n}")
        for n in range(1003)
    ]
    keyed_df = create_df(spark, "doc_id bigint, source string", rows).repartition(5)
    ring_positions, node_shards = zip(*sharding.build_hash_ring(spark, 5, 4))
    capacities = [
        math.ceil(1.1 * 1003 / 5) if slack else 200 + (shard < 3) for shard in range(5)
    ]

    hashed_rows = tuples(
        keyed_df.selectExpr("xxhash64(source)", "pmod(hash(doc_id), 8)", "doc_id")
    )
    loads, expected = Counter(), []
    for start_node, _, doc_id in sorted(
        (bisect_left(ring_positions, key_hash) % 20, salt, n)
        for key_hash, salt, n in hashed_rows
    ):
        shard = next(
            node_shards[node % 20]
            for node in count(start_node)
            if loads[node_shards[node % 20]] < capacities[node_shards[node % 20]]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1

    sharded_df = sharding.assign_shards(
        keyed_df, 5, key="source", virtual_nodes=4, slack=slack, lanes=8
    )
    assert tuples(sharded_df, "doc_id", "shard", "slot") == sorted(expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(sharded_df))


def test_adding_shard_preserves_balance_and_moves_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    shards_before, shards_after = (
        dict(tuples(sharding.assign_shards(df, n), "doc_id", "shard")) for n in (8, 9)
    )
    assert set(Counter(shards_before.values()).values()) == {2500}
    assert set(Counter(shards_after.values()).values()) == {2222, 2223}
    assert sum(
        shards_before[doc_id] != shards_after[doc_id] for doc_id in shards_before
    ) < 0.17 * len(shards_before)


def test_write_shards_preserves_edge_cases_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    conflicting_columns = ["row", "id", "arc", "lane", "count", "turn", "position"]
    documents = create_df(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "'old' AS shard", *(f"7 AS `{name}`" for name in conflicting_columns)
    )
    written_df = sharding.write_shards(
        sharding.assign_shards(documents, 3), f"{tmp_path}/shards"
    )
    assert Counter(
        tuples(written_df, "doc_id", "text", *conflicting_columns)
    ) == Counter((*row, *[7] * 7) for row in rows)
    assert tuples(written_df, "shard", "slot") == [
        (shard, slot) for shard in range(3) for slot in range(4)
    ]


def test_rejects_empty_hash_ring(spark):
    with pytest.raises(ValueError, match="points"):
        sharding.assign_shards(create_df(spark, TEXT_SCHEMA, []), 0)
