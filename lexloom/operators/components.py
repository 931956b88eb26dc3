"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). At each level, every
node gets a random rank and is merged into its lowest-ranked neighbour. This removes a constant fraction of the nodes
regardless of graph shape, so even a long chain needs only O(log n) levels. In addition, each task merges all nodes
that are connected within its own partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of Arrow edge batches that a task merges at a time.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `source`-`target` edges with its `component`, identified by a member node."""
    levels = []
    while not levels or not edges.isEmpty():
        merged = checkpoint(_merge_within_partitions(edges, seed=len(levels)))
        levels.append(merged.selectExpr("node", "roots[0] AS component"))
        # If different tasks assigned a node to different roots, connect those roots at the next level.
        edges = merged.selectExpr(
            "roots[0] AS source", "explode(slice(roots, 2, size(roots))) AS target"
        )
    labels = levels.pop()
    for level in reversed(levels):
        relabelled = skew_join(
            level, labels.toDF("component", "coarser"), ["component"], "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(coarser, component) AS component"
        )
    return labels


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, but identify each `component` by its minimum node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def merge_roots(roots: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Add edges in place to a union-find forest, where `roots[node]` is the minimum node connected to `node`."""
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `roots`, collected from every partition that contains one of its edges."""
    ranked = edges.selectExpr(
        "source",
        "target",
        f"xxhash64({seed}, source) AS source_rank",
        f"xxhash64({seed}, target) AS target_rank",
    )
    # Rebalancing co-locates a node's edges to lower-ranked neighbours, but splits a hub's edges across tasks.
    rebalanced = ranked.withColumn(
        "owner", F.greatest("source_rank", "target_rank")
    ).hint("rebalance", "owner")
    node_type = edges.schema["source"].dataType.simpleString()
    # Sort for determinism, so a task retried after executor loss merges the same edges together.
    sorted_edges = rebalanced.sortWithinPartitions(
        "owner", "source_rank", "target_rank"
    ).drop("owner")
    local_roots = sorted_edges.mapInArrow(
        _find_roots, f"node {node_type}, root {node_type}"
    )
    return local_roots.groupBy("node").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        yield _compute_roots(pa.Table.from_batches(chunk))


def _compute_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node connected to it by `edges`."""
    endpoints = (
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate(
        [edges["source_rank"], edges["target_rank"]]
    )
    rank_order = np.argsort(ranks)
    roots = np.arange(len(rank_order))
    merge_roots(roots, *np.split(np.argsort(rank_order)[endpoints.indices], 2))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])
