"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Spark builds and traverses the upper levels of each label's
tree, down to blocks that fit in a task (see `cover_levels`), so a large label is never collected into a single task.
Each block gets its own cover tree, and tasks continue the traversal within the remaining candidate block pairs. Each
task processes a tile of such pairs, so a tree is shuffled once per tile instead of once per pair.

Radius pruning works well when vectors are clustered or have low intrinsic dimensionality. For uniformly distributed
high-dimensional vectors nothing is pruned, and the work, though distributed, is quadratic in the size of a label.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.cover_levels import partition_into_blocks
from lexloom.llm.cover_tree import CoverTree, chord, link_trees, to_unit_vectors
from lexloom.operators.components import connected_components_by_min_node
from lexloom.operators.joins import skew_join, union_all
from lexloom.operators.ordering import number_rows
from lexloom.session import (
    checkpoint,
    materialize,
    materialize_and_cleanup,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Limits per tile side: the number of blocks, and the total number of vector components in those blocks.
_TILE_BLOCKS, _TILE_COMPONENTS = 8, 1 << 22


def link_embeddings(
    embeddings: DataFrame, threshold: float, block_size: int = 1024
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Returns one row per input row, with its integer `vec_id`, `n_links` (the number of links to other rows),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id). A row has no links
    if its id or label is null, or its vector is null, zero or contains a null or non-finite value. Vectors of different
    lengths never link. Duplicate rows link to each other, and rows with the same id share a component. Other columns
    are ignored regardless of their names, and empty input returns no rows.
    """
    return materialize_and_cleanup(
        embeddings.sparkSession, lambda: _link(embeddings, threshold, block_size)
    )


def _link(embeddings: DataFrame, threshold: float, block_size: int) -> DataFrame:
    # Upcast float32 only inside tasks, which halves the shuffle size.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.struct("label", F.size(vector).alias("dimensions")).alias("space"),
        F.when(is_valid, vector).alias("vector"),
    )
    deduplicated = (
        rows.dropna()
        .groupBy("space", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    )
    points = materialize(
        deduplicated.withColumn("point", F.monotonically_increasing_id())
    )
    blocks = partition_into_blocks(points, float(chord(threshold)), block_size)
    schema = f"space {rows.schema['space'].dataType.simpleString()}, node bigint, tree binary"
    trees = checkpoint(
        blocks.points.groupBy("space", "node").applyInArrow(_build_block_tree, schema)
    )

    block_index = number_rows(
        materialize(trees.select("space", "node")), ["space", "node"], "number"
    )
    indexed_trees = trees.join(block_index, ["space", "node"]).selectExpr(
        "space", "number AS node", "tree"
    )
    tiles = _assign_blocks_to_tiles(
        _index_block_pairs(blocks.pairs, block_index), block_size
    ).join(indexed_trees, ["space", "node"])
    point_links = tiles.groupBy("space", "tile").applyInArrow(
        lambda tile: _traverse_tile(tile, threshold),
        "point bigint, links bigint, root bigint",
    )
    return _propagate_links_to_rows(
        materialize(_map_rows_to_points(rows, points)), materialize(point_links)
    )


def _build_block_tree(block: pa.Table) -> pa.Table:
    tree = CoverTree.build(
        to_unit_vectors(block["vector"]),
        block["point"].to_numpy(),
        block["weight"].to_numpy(),
    )
    return pa.table(
        {
            "space": block["space"][:1],
            "node": block["node"][:1],
            "tree": [tree.to_bytes()],
        }
    )


def _index_block_pairs(pairs: DataFrame, block_index: DataFrame) -> DataFrame:
    """Replace the block ids in `pairs` with consecutive indices, and add a self-pair for each block."""
    for side in ("one", "other"):
        pairs = pairs.join(
            block_index.toDF(f"{side}_number", "space", side), ["space", side]
        )
    all_pairs = pairs.select("space", "one_number", "other_number").union(
        block_index.select("space", "number", "number")
    )
    return all_pairs.toDF("space", "one", "other")


def _assign_blocks_to_tiles(pairs: DataFrame, block_size: int) -> DataFrame:
    """Return one row per `tile` and block (`node`) it needs, with `partners` from the pairs where the block is first."""
    side_length = f"least({_TILE_BLOCKS}, greatest(1, {_TILE_COMPONENTS // block_size} div space.dimensions))"
    tile_expr = f"array(one div {side_length}, other div {side_length}) AS tile"
    endpoints = pairs.selectExpr(
        "space", tile_expr, "stack(2, one, other, other, NULL) AS (node, partner)"
    )
    return endpoints.groupBy("space", "tile", "node").agg(
        F.collect_list("partner").alias("partners")
    )


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """For each pair of trees in the tile, return the linked points with their link count and component root."""
    trees = {
        node.as_py(): CoverTree.from_bytes(tree.as_py())
        for node, tree in zip(tile["node"], tile["tree"])
    }
    results = [
        link_trees(tree, trees[partner], threshold)
        for tree, partners in zip(trees.values(), tile["partners"].to_pylist())
        for partner in partners
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["point", "links", "root"],
    )


def _map_rows_to_points(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Map each row's `vec_id` to its `point` and that point's `id`, if any. Only duplicate vectors need a join."""
    unique_rows = points.where("weight = 1").selectExpr("id AS vec_id", "point", "id")
    duplicate_points = materialize(
        points.where("weight > 1").select("space", "vector", "point", "id")
    )
    duplicate_rows = skew_join(
        rows.dropna(), duplicate_points, ["space", "vector"]
    ).select("vec_id", "point", "id")
    return union_all(
        [unique_rows, duplicate_rows, rows.where("vector IS NULL").select("vec_id")]
    )


def _propagate_links_to_rows(
    row_mapping: DataFrame, point_links: DataFrame
) -> DataFrame:
    """Propagate each point's links to the rows it represents. A point's `id` is the smallest `vec_id` of those rows."""
    point_ids = row_mapping.where("vec_id = id").select("point", "id").distinct()
    with_source = skew_join(
        point_links.where("point != root"), point_ids.toDF("point", "source"), ["point"]
    )
    similarity_edges = skew_join(
        with_source, point_ids.toDF("root", "target"), ["root"]
    ).select("source", "target")
    duplicate_edges = row_mapping.where("vec_id != id").select("vec_id", "id")
    components = connected_components_by_min_node(
        similarity_edges.union(duplicate_edges)
    ).toDF("vec_id", "component")

    link_counts = point_links.groupBy("point").agg(F.sum("links").alias("links"))
    enriched = skew_join(
        skew_join(row_mapping, link_counts, ["point"], "left"),
        components,
        ["vec_id"],
        "left",
    )
    # A point's link count includes its own weight, so subtract one for the row itself.
    return enriched.selectExpr(
        "vec_id",
        "coalesce(links - 1, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
