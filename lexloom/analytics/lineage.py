"""Graph analytics on relations: amendment families, PageRank, successors and expired dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.citations import INVERSE_TYPES
from lexloom.analytics.corpus import (
    get_latest_laws,
    build_edges,
    build_replacement_edges,
)
from lexloom.functions.text import fold
from lexloom.model import BASED_ON, CITES, EXPIRED, GUIDES, IN_FORCE
from lexloom.operators.components import connected_components
from lexloom.operators.cycles import strongly_connected_components
from lexloom.operators.joins import skew_join
from lexloom.operators.pagerank import page_rank
from lexloom.operators.paths import distances_to_goals
from lexloom.session import checkpoint


def find_law_families(relations: DataFrame) -> DataFrame:
    """Find the connected components of the amendment and replacement graph, each identified by its smallest id."""
    components = connected_components(
        build_edges(relations, list(INVERSE_TYPES)).distinct()
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_join(components, families, ["component"]).selectExpr(
        "node AS item_id", "family_id", "family_size"
    )


def compute_law_pagerank(relations: DataFrame) -> DataFrame:
    """Compute each law's PageRank over the `BASED_ON`, `CITES` and `GUIDES` links."""
    ranks = page_rank(build_edges(relations, [BASED_ON, CITES, GUIDES]))
    return ranks.withColumnsRenamed({"node": "item_id", "rank": "authority"})


def find_final_successors(relations: DataFrame) -> DataFrame:
    """Find the unreplaced laws reachable from each replaced law in the replacement graph, with hop counts.

    A law whose replacements lead only to cycles gets one row with a null successor and hop count.
    """
    edges = checkpoint(build_replacement_edges(relations))
    replaced = edges.select("source").distinct()
    sink_nodes = (
        edges.selectExpr("target AS node")
        .distinct()
        .join(replaced.toDF("node"), "node", "anti")
    )
    distances = distances_to_goals(edges, sink_nodes)
    unresolved = replaced.join(distances.select("source").distinct(), "source", "anti")
    return distances.unionByName(unresolved, allowMissingColumns=True).toDF(
        "item_id", "current_item_id", "hops"
    )


def find_replacement_cycles(relations: DataFrame) -> DataFrame:
    """Find laws in replacement cycles, with the laws each directly `replaces` in its strongly connected component."""
    edges = checkpoint(build_replacement_edges(relations))
    components = checkpoint(strongly_connected_components(edges))
    labelled_edges = skew_join(
        edges, components.selectExpr("node AS source", "component"), ["source"]
    )
    cycle_edges = skew_join(
        labelled_edges,
        components.withColumnRenamed("node", "target"),
        ["target", "component"],
    )
    cycle_members = cycle_edges.groupBy("target", "component", "size").agg(
        F.sort_array(F.collect_list("source"))
    )
    return cycle_members.toDF("item_id", "group_id", "group_size", "replaces")


def find_expired_dependencies(records: DataFrame, relations: DataFrame) -> DataFrame:
    """Find in-force laws transitively based on an expired law, with the nearest such law and its hop count."""
    statuses = checkpoint(
        get_latest_laws(records)
        .select("item_id", fold("validity_status"))
        .toDF("node", "status")
    )
    expired = statuses.where(F.col("status") == EXPIRED)
    nearest_expired = distances_to_goals(
        build_edges(relations, [BASED_ON]), expired, nearest_only=True
    )
    in_force = statuses.where(F.col("status") == IN_FORCE).selectExpr("node AS source")
    return nearest_expired.join(in_force, "source").selectExpr(
        "source AS item_id", "hops", "target AS expired_item_id"
    )
