"""PageRank with a guaranteed relative error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint

# Iterations in the same query plan reuse a single shuffle of the edges.
_STEPS_PER_CHECKPOINT = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each `node` of the distinct `source`-`target` edges with its `in_links`, `out_links` and `rank`.

    Dangling nodes (no outgoing links) distribute their rank over all nodes. This only rescales the solution of
    x = 1 + damping * Px, so that system is solved instead and normalised once at the end.

    Each node starts with one unit of mass and propagates what it receives. Once no node receives more than
    `tolerance` in an iteration, all further iterations would add at most that fraction to any node's total.
    """
    edges = edges.select("source", "target").distinct()
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, enters, leaves)"
    )
    nodes = checkpoint(
        endpoints.groupBy("node").agg(
            F.sum("enters").alias("in_links"), F.sum("leaves").alias("out_links")
        )
    )
    source_weights = nodes.where("out_links > 0").selectExpr(
        "node AS source", f"{damping}D / out_links AS share"
    )
    weighted_edges = checkpoint(skew_join(edges, source_weights, ["source"]))

    inflow = weighted_edges.groupBy("target").agg(
        F.sum("share").alias("received"), F.sum("share").alias("latest")
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            inflow = _propagate_rank(weighted_edges, inflow)
        inflow = checkpoint(inflow)
        if inflow.where(F.col("latest") > tolerance).isEmpty():
            break

    total_mass = nodes.count() + (inflow.agg(F.sum("received")).first()[0] or 0.0)
    ranked = nodes.join(inflow.withColumnRenamed("target", "node"), "node", "left")
    return ranked.select(
        *nodes.columns, ((1 + F.zeroifnull("received")) / total_mass).alias("rank")
    )


def _propagate_rank(weighted_edges: DataFrame, inflow: DataFrame) -> DataFrame:
    contributions = skew_join(
        weighted_edges, inflow.withColumnRenamed("target", "source"), ["source"], "left"
    )
    return contributions.groupBy("target").agg(
        F.expr("sum(share * (1 + coalesce(received, 0))) AS received"),
        F.expr("sum(share * coalesce(latest, 0)) AS latest"),
    )
