"""Strongly connected components (SCCs): sets of mutually reachable nodes.

A cycle never spans weakly connected components, so a component that fits in one task is solved locally. Larger ones
are split first. Nodes in the same SCC share their minimum descendant and minimum ancestor, so an edge can be dropped
if its endpoints differ in either. If a node's minimum descendant is also its minimum ancestor, they share an SCC.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.operators.components import connected_components
from lexloom.operators.joins import skew_join, union_all
from lexloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def strongly_connected_components(
    edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each `node` on a cycle of `source`-`target` edges with its SCC's minimum node (`component`) and `size`."""
    node_type = edges.schema["source"].dataType.simpleString()
    results = []
    for seed in count():
        labelled = skew_join(
            edges, connected_components(edges).toDF("source", "part"), ["source"]
        )
        with_counts = materialize(
            skew_join(
                labelled, labelled.groupBy("part").count().where("count > 1"), ["part"]
            )
        )
        small, large = (
            with_counts.where(f"count {op} {edges_per_task}") for op in ("<=", ">")
        )
        results.append(
            small.groupBy("part").applyInArrow(
                _run_kosaraju, f"node {node_type}, root {node_type}"
            )
        )
        if large.isEmpty():
            break
        min_reachable = _find_min_reachable_nodes(large, seed)
        results.append(
            min_reachable.where("descendant = ancestor").selectExpr(
                "node", "ancestor AS root"
            )
        )
        pending = min_reachable.where("descendant <> ancestor")
        outgoing = skew_join(
            large, pending.withColumnRenamed("node", "source"), ["source"]
        )
        pruned = skew_join(
            outgoing,
            pending.withColumnRenamed("node", "target"),
            ["target", "descendant", "ancestor"],
        )
        edges = materialize(pruned.select("source", "target"))
    members = materialize(union_all(results))
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, components.where("size > 1"), ["root"]).drop("root")


def _find_min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its minimum `descendant` and `ancestor`, including itself, under a random node order.

    Each node takes labels from its neighbours and from its current minimum (pointer jumping), so long chains are fast.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (asker, node, forward)"
    )
    nodes = adjacency.select("node").distinct()
    labels = nodes.selectExpr(
        "node",
        "explode(array(true, false)) AS forward",
        "node AS lowest",
        "true AS is_new",
    )
    while not labels.where("is_new").isEmpty():
        lookups = adjacency.union(labels.select("node", "lowest", "forward"))
        messages = skew_join(lookups, labels, ["node", "forward"]).selectExpr(
            "asker", "forward", "lowest", "true"
        )
        min_label = F.min(
            F.struct(F.xxhash64(F.lit(seed), "lowest"), "lowest", "is_new")
        ).alias("best")
        updated = (
            labels.withColumn("is_new", F.lit(False))
            .union(messages)
            .groupBy("node", "forward")
            .agg(min_label)
        )
        labels = materialize(
            updated.select("node", "forward", "best.lowest", "best.is_new")
        )
    return labels.groupBy("node").agg(
        F.max_by("lowest", "forward").alias("descendant"),
        F.min_by("lowest", "forward").alias("ancestor"),
    )


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Run Kosaraju's algorithm: in reverse postorder, each unassigned node and its unassigned ancestors form an SCC."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        successors[source].append(target)
        predecessors[target].append(source)
    visited, assigned = set(), set()
    postorder = [
        node
        for start in list(successors)
        for node in _dfs_postorder(start, successors, visited)
    ]
    pairs = [
        (node, root)
        for root in reversed(postorder)
        for node in _dfs_postorder(root, predecessors, assigned)
    ]
    return pa.table(
        [pa.array(column, edges["source"].type) for column in zip(*pairs)],
        names=["node", "root"],
    )


def _dfs_postorder(
    start: Hashable, neighbours: Mapping[Hashable, list], visited: set
) -> Iterator[Hashable]:
    """Yield the unvisited nodes reachable from `start` in depth-first postorder, adding them to `visited`."""
    stack = [] if start in visited else [(start, iter(neighbours[start]))]
    while stack:
        node, neighbour_iter = stack[-1]
        visited.add(node)
        next_node = next(
            (neighbour for neighbour in neighbour_iter if neighbour not in visited),
            None,
        )
        if next_node is None:
            yield stack.pop()[0]
        else:
            stack.append((next_node, iter(neighbours[next_node])))
