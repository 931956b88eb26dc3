"""Detection of duplicates that compaction misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.corpus import get_latest_laws
from lexloom.functions.text import all_populated, fold, is_populated, is_missing
from lexloom.operators.components import connected_components
from lexloom.operators.joins import skew_join
from lexloom.operators.similarity import find_similar_pairs, strip_accents
from lexloom.session import checkpoint


def cluster_by_identity(records: DataFrame) -> DataFrame:
    """Cluster records within a region that are transitively connected by a shared id or name.

    A name is a (code, title) pair. The graph has a node per id and per name and an edge where a row has both,
    so its size doesn't grow with the number of rows per key. The cluster id is the cluster's lowest `row_seq`.
    """
    # Give each row without a region a unique region key, so it matches no other row.
    region_key = (
        fold("region_id"),
        F.when(is_missing("region_id"), F.expr("string(row_seq)")),
    )
    id_key = F.when(is_populated("item_id"), _hash_key(*region_key, "item_id"))
    name_key = F.when(
        all_populated("doc_code", "title"),
        _hash_key(*region_key, fold("doc_code"), fold("title")),
    )
    keyed = checkpoint(
        records.select("row_seq", id_key.alias("source"), name_key.alias("target"))
    )
    components = connected_components(
        keyed.select("source", "target").dropna().distinct()
    )

    # A row with neither an id nor a name becomes an isolated node.
    row_nodes = keyed.withColumn(
        "node", F.coalesce("source", "target", _hash_key("row_seq"))
    )
    labelled = skew_join(row_nodes, components, ["node"], "left").selectExpr(
        "row_seq", "source", "coalesce(component, node) AS cluster"
    )
    cluster_stats = labelled.groupBy("cluster").agg(
        F.min("row_seq").alias("cluster_id"),
        F.count("*").alias("cluster_rows"),
        F.count_distinct("source").alias("cluster_items"),
    )
    return skew_join(labelled.drop("source"), cluster_stats, ["cluster"]).drop(
        "cluster"
    )


def find_similar_titles(records: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of laws in the same region whose distinct titles are near duplicates after stripping accents.

    Laws that share a title are represented by their smallest id.
    """
    titled_laws = get_latest_laws(records).where(all_populated("region_id", "title"))
    by_title = titled_laws.groupBy(
        fold("region_id").alias("block"), fold("title").alias("title")
    )
    distinct_titles = by_title.agg(F.min("item_id").alias("id")).withColumn(
        "text", strip_accents("title")
    )
    return find_similar_pairs(distinct_titles, threshold).toDF(
        "region", "item_a", "item_b", "similarity"
    )


def _hash_key(*cols: Column | str) -> Column:
    """Hash the columns into a 32-byte key, since titles can be thousands of characters long."""
    return F.unhex(F.sha2(F.to_json(F.array(*cols)), 256))
