"""Shortest paths from every node to a set of goal nodes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.session import materialize

# Hop limit. Only a route stuck in a cycle gets this long.
_ENDLESS = 2**31


def distances_to_goals(
    edges: DataFrame, goals: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return the minimum `hops` along `source`-`target` edges from each `source` to each reachable goal (`target`).

    `goals` has one row per `node`. A path ends at the first goal it reaches, so goals never appear as sources. With
    `nearest_only`, each source keeps only its nearest goal, with ties broken by the lowest goal.

    Each iteration propagates a node's reachable goals to its predecessors, as in Bellman-Ford. It also applies
    pointer jumping over nodes with a single open route. The jumps double in length, so chains and trees take
    O(log n) iterations, and unlike squaring the graph they never increase the number of open routes.
    """
    goal_flags = goals.selectExpr("node AS target", "true AS is_goal")
    non_goal_edges = skew_join(
        edges.where("source <> target"),
        goals.selectExpr("node AS source"),
        ["source"],
        "anti",
    )
    routes = skew_join(non_goal_edges, goal_flags, ["target"], "left").selectExpr(
        "source",
        "target",
        "1L AS hops",
        "is_goal IS NOT NULL AS arrived",
        "true AS is_new",
    )
    for max_exact_hops in count(1):
        routes = materialize(
            _nearest(routes) if nearest_only else _keep_shortest_routes(routes)
        )
        if not routes.selectExpr(
            "any(arrived AND is_new) AND any(NOT arrived)"
        ).first()[0]:
            break
        routes = _extend_routes(
            routes, settled_within=max_exact_hops if nearest_only else 0
        )
    return routes.where("arrived").selectExpr("source", "target", "int(hops) AS hops")


def _extend_routes(routes: DataFrame, settled_within: int) -> DataFrame:
    """Return the completed routes, plus each open route extended by the routes from its end node."""
    source_stats = routes.groupBy("source").agg(
        F.expr("count_if(NOT arrived) AS ways"),
        F.expr("min(struct(target, hops)) FILTER (WHERE NOT arrived) AS way"),
        F.expr(f"any(arrived AND hops <= {settled_within}) AS is_settled"),
    )
    # A route stops advancing at a branching node, so it keeps receiving the goals found downstream.
    jumps = source_stats.where("ways > 0 AND NOT is_settled").selectExpr(
        "source",
        "IF(ways = 1, way.target, source) AS target",
        "IF(ways = 1, way.hops, 0) AS hops",
        "false AS arrived",
        "true AS is_new",
    )
    # A route that just advanced joins with all of its end node's extensions; a stationary one only with new ones.
    extensions = jumps.unionByName(routes.where("arrived")).selectExpr(
        "source AS via",
        "explode(IF(is_new, array(true, false), array(true))) AS has_moved",
        "target",
        "hops AS more",
        "arrived",
    )
    open_routes = routes.where("NOT arrived").selectExpr(
        "source", "target AS via", "is_new AS has_moved", "hops"
    )
    extended = skew_join(open_routes, extensions, ["via", "has_moved"]).selectExpr(
        "source", "target", "hops + more AS hops", "arrived", "more > 0 AS is_new"
    )
    completed = routes.where("arrived").withColumn("is_new", F.lit(False))
    return completed.unionByName(
        extended.where(f"source <> target AND hops < {_ENDLESS}")
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep the shortest route per source and target, marking it new only if it is shorter than all existing ones."""
    return routes.groupBy("source", "target", "arrived").agg(
        F.expr("min(hops) AS hops"),
        F.expr("NOT min(hops) <=> min(hops) FILTER (WHERE NOT is_new) AS is_new"),
    )


def _nearest(routes: DataFrame) -> DataFrame:
    """Like `_keep_shortest_routes`, but keep only one completed route per source: the one to its nearest goal."""
    grouped = routes.groupBy("source", "arrived", F.expr("IF(arrived, NULL, target)"))
    return grouped.agg(F.expr("min(struct(hops, target, is_new)) AS best")).select(
        "source", "arrived", "best.*"
    )
