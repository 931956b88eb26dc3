"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (SODA 2018). Each shard owns many
virtual nodes, which split the ring into arcs. A row is assigned to the first node clockwise from its key's hash whose
shard has spare capacity. Rows are assigned in arc order, so the allocation depends only on the row count of each arc.
It is planned from those counts, and each row needs only its global index in that order (`turn`) to look up its shard.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexloom.functions.lookup import count_less_than, bigint_array_literal
from lexloom.llm.rows import unwrap_rows, wrap_rows
from lexloom.session import materialize

# The ring is embedded in the query plan, so its size is capped.
MAX_RING_POINTS = 1 << 20


class _SlotRange(NamedTuple):
    """A range of consecutive global row indices mapped to consecutive slots in one shard."""

    last_turn: int
    shard: int
    last_slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    lanes: int = 4096,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it, replacing existing columns of those names.

    Each shard holds at most the mean row count times 1 + `slack`, rounded up. With no slack, shard sizes differ by at
    most one row. Adding a shard reassigns about 1 / (`num_shards` + 1) of the rows, and more slack brings that
    fraction closer to the minimum.

    Rows with the same `key` are co-located until their shard is full. Each arc is salted into `lanes` buckets by
    `row_id`, which spreads a hot key across many tasks. Null is treated as a regular key, and duplicate rows each get
    their own slot. The result is independent of input partitioning. `df` must be deterministic, because it is
    evaluated once to count keys and again for a single shuffle. Shards are balanced by row count regardless of text
    length, and empty input produces empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_POINTS} points, and the slack can't be negative."
        )
    node_hashes, node_shards = zip(
        *build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    )
    bucketed_df = wrap_rows(df, position=F.xxhash64(key), id=F.col(row_id)).withColumns(
        {
            "arc": count_less_than(node_hashes, F.col("position")) % len(node_hashes),
            "lane": F.pmod(F.hash("id"), F.lit(lanes)),
        }
    )

    bucket_counts_df = materialize(bucketed_df.groupBy("arc", "lane").count())
    counts_by_arc = dict(bucket_counts_df.groupBy("arc").sum("count").collect())
    arc_sizes = [counts_by_arc.get(arc, 0) for arc in range(len(node_hashes))]
    arc_offset = bigint_array_literal(accumulate(arc_sizes, initial=0))[F.col("arc")]
    offset_in_arc = F.sum("count").over(
        Window.partitionBy("arc").orderBy("lane")
    ) - F.col("count")
    bucket_offsets_df = bucket_counts_df.select(
        "arc", "lane", (arc_offset + offset_in_arc).alias("first_turn")
    )

    bucket_window = Window.partitionBy("arc", "lane").orderBy("id", "position")
    ranked_df = bucketed_df.withColumn("place", F.row_number().over(bucket_window))
    indexed_df = ranked_df.join(bucket_offsets_df, ["arc", "lane"]).selectExpr(
        "row", "first_turn + place - 1 AS turn"
    )
    slot_ranges = list(
        _allocate_slot_ranges(
            arc_sizes,
            node_shards,
            _compute_shard_capacities(sum(arc_sizes), num_shards, slack),
        )
    )
    assigned_df = indexed_df.withColumn(
        "stretch", count_less_than([r.last_turn for r in slot_ranges], F.col("turn"))
    )
    return unwrap_rows(
        assigned_df,
        shard=bigint_array_literal(r.shard for r in slot_ranges)[F.col("stretch")].cast(
            "int"
        ),
        slot=bigint_array_literal(r.last_slot - r.last_turn for r in slot_ranges)[
            F.col("stretch")
        ]
        + F.col("turn"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new `folder`, partitioned by shard with each file sorted by slot, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the virtual nodes as (hash, shard) pairs in ring order. A shard's hashes don't depend on other shards."""
    nodes_df = spark.range(num_shards, numPartitions=1).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes)))
    )
    return sorted(map(tuple, nodes_df.select(F.xxhash64("id", "col"), "id").collect()))


def _compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slot_ranges(
    arc_sizes: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[_SlotRange]:
    """Allocate each arc's rows to the shard that owns its end node, overflowing to the next shards clockwise."""
    loads = [0] * len(capacities)
    total_assigned = 0
    node_index = 0
    for arc, remaining in enumerate(arc_sizes):
        # Nodes skipped by earlier rows belong to full shards, so there is no need to revisit them.
        node_index = max(node_index, arc)
        while remaining:
            shard = node_shards[node_index % len(node_shards)]
            if num_rows := min(remaining, capacities[shard] - loads[shard]):
                remaining, total_assigned, loads[shard] = (
                    remaining - num_rows,
                    total_assigned + num_rows,
                    loads[shard] + num_rows,
                )
                yield _SlotRange(total_assigned - 1, shard, loads[shard] - 1)
            else:
                node_index += 1
