"""Build and traverse the upper levels of a cover tree in Spark until every node fits in a task.

An oversized node is split around centres that are half its radius apart, and each of its points is assigned to a
centre within that distance. Each resulting cell is bounded by a ball. A large cell becomes a child node that is split
again; small cells are packed into blocks but keep their separate balls. At each level, a pair of nodes remains a
candidate only if some of their balls are within the distance threshold.

Centres are chosen from a sample, and their number is capped. Points that no centre covers are assigned to a few wide
overflow cells. This weakens pruning but loses no links, since a cell's radius is computed over all its points.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexloom.llm.batches import vectorized
from lexloom.llm.cover_tree import MARGIN, chord, to_unit_vectors
from lexloom.operators.dedup import top_n_per_key
from lexloom.operators.joins import skew_join, union_all, anti_join
from lexloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLE, _MAX_CENTRES, _WIDE_CELLS = 4096, 512, 8
# Approximate number of a node's points that are compared with its centres in one batch.
_POINT_BATCH_SIZE = 8192
_NODE_KEY = ["space", "node"]


class Blocks(NamedTuple):
    """The `points` with their block id in `node`, and the candidate block `pairs` (`one` < `other`) that may link."""

    points: DataFrame
    pairs: DataFrame


def partition_into_blocks(points: DataFrame, reach: float, block_size: int) -> Blocks:
    """Partition points into blocks of about `block_size` rows.

    `points` must be materialized and have `space`, `vector` and a unique `point` id.
    """
    points = points.withColumn("node", F.lit(-1).cast("bigint"))
    finalized_dfs = []
    balls = None
    oversized = materialize(
        points.groupBy(*_NODE_KEY)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > block_size)
    )
    pairs = _build_self_pairs(oversized).limit(0)
    for level in count():
        if oversized.isEmpty():
            return Blocks(union_all([*finalized_dfs, points]), pairs)
        finalized_dfs.append(anti_join(points, oversized, _NODE_KEY))
        assigned_points, cells = _partition_into_cells(
            skew_join(points, oversized, _NODE_KEY), oversized, level
        )
        cells = materialize(_pack_cells(cells, block_size))

        # Treat a node that isn't split as its own only child.
        unsplit_balls = (
            [anti_join(balls.withColumn("node", F.col("child")), oversized, _NODE_KEY)]
            if balls
            else []
        )
        balls = union_all([cells, *unsplit_balls])
        pairs = materialize(
            _find_close_child_pairs(
                pairs.union(_build_self_pairs(oversized)), balls, reach
            )
        )
        with_child = skew_join(
            assigned_points,
            cells.select(*_NODE_KEY, "cell", "child"),
            [*_NODE_KEY, "cell"],
        )
        points = with_child.withColumn("node", F.col("child")).select(*points.columns)
        oversized = cells.where(F.col("size") > block_size).selectExpr(
            "space", "child AS node", "size"
        )


def _build_self_pairs(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("space", "node AS one", "node AS other")


def _partition_into_cells(
    points: DataFrame, nodes: DataFrame, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their `cell`, and the cells with their `size`, `centre`, `radius` and `first` point."""
    points = points.withColumn("draw", F.xxhash64("point", F.lit(level)))
    sample = top_n_per_key(
        points.select(*_NODE_KEY, "draw", "vector"), _NODE_KEY, ["draw"], _SAMPLE
    )
    space_type = points.schema["space"].dataType.simpleString()
    net_schema = (
        f"space {space_type}, node bigint, centres array<array<double>>, apart double"
    )
    nets = materialize(
        sample.groupBy(*_NODE_KEY).applyInArrow(_choose_centres, net_schema)
    )

    max_salt = f"size div {_POINT_BATCH_SIZE}"
    salted_points = points.withColumn("share", F.expr(f"pmod(draw, {max_salt} + 1)"))
    salted_nets = nets.join(nodes, _NODE_KEY).selectExpr(
        *_NODE_KEY, "centres", "apart", f"explode(sequence(0L, {max_salt})) AS share"
    )
    cogrouped = salted_points.groupBy(*_NODE_KEY, "share").cogroup(
        salted_nets.groupBy(*_NODE_KEY, "share")
    )
    assigned_schema = ", ".join(
        [*map(" ".join, salted_points.dtypes), "cell bigint", "distance double"]
    )
    assigned_points = materialize(
        cogrouped.applyInArrow(_assign_to_centres, assigned_schema)
    )

    cells = assigned_points.groupBy(*_NODE_KEY, "cell").agg(
        F.count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.min("point").alias("first"),
    )
    centres = nets.selectExpr(*_NODE_KEY, "posexplode(centres) AS (number, centre)")
    return assigned_points, cells.withColumn(
        "number", F.col("cell") % _MAX_CENTRES
    ).join(centres, [*_NODE_KEY, "number"])


def _choose_centres(sample: pa.Table) -> pa.Table:
    uncovered = to_unit_vectors(sample.sort_by("draw")["vector"])
    separation = max(np.linalg.norm(uncovered - uncovered[0], axis=1).max() / 2, MARGIN)
    centres = []
    while len(uncovered) and len(centres) < _MAX_CENTRES:
        centres.append(uncovered[0].copy())
        uncovered = uncovered[1:][chord(uncovered[1:] @ uncovered[0]) > separation]
    return pa.table(
        {
            "space": sample["space"][:1],
            "node": sample["node"][:1],
            "centres": [centres],
            "apart": [separation],
        }
    )


def _assign_to_centres(points: pa.Table, net: pa.Table) -> pa.Table:
    """Add each point's `cell` and `distance` to its centre. The centre's index is `cell % _MAX_CENTRES`."""
    vectors = to_unit_vectors(points["vector"])
    centres = np.array(net["centres"][0].values.to_numpy(False).tolist())
    cosines = vectors @ centres.T
    overflow_cells = _MAX_CENTRES + cosines[:, :_WIDE_CELLS].argmax(axis=1)
    cells = np.where(
        chord(cosines.max(axis=1)) <= net["apart"][0].as_py(),
        cosines.argmax(axis=1),
        overflow_cells,
    )
    if len(centres) == 1:
        # Nearly identical points can't be split by distance, so partition them by hash.
        cells = _MAX_CENTRES * (points["draw"].to_numpy() >> 32 & 15)
    distances = np.linalg.norm(vectors - centres[cells % _MAX_CENTRES], axis=1)
    return points.append_column("cell", pa.array(cells)).append_column(
        "distance", pa.array(distances)
    )


def _pack_cells(cells: DataFrame, block_size: int) -> DataFrame:
    """Assign each cell to a `child` node, identified by its smallest point id.

    Cells of up to half a block are packed into shared children.
    """
    is_small = 2 * F.col("size") <= block_size
    running_size = F.sum(F.when(is_small, F.col("size"))).over(
        Window.partitionBy(*_NODE_KEY).orderBy("cell")
    )
    pack_id = F.when(is_small, F.floor((running_size - 1) / block_size)).otherwise(
        -1 - F.col("cell")
    )
    child_id = F.min("first").over(Window.partitionBy(*_NODE_KEY, "pack"))
    return cells.withColumn("pack", pack_id).select(
        *_NODE_KEY, "cell", "size", "centre", "radius", child_id.alias("child")
    )


def _find_close_child_pairs(
    pairs: DataFrame, balls: DataFrame, reach: float
) -> DataFrame:
    balls_by_node = balls.groupBy(*_NODE_KEY).agg(
        F.collect_list(F.struct("child", "centre", "radius"))
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            balls_by_node.toDF("space", side, f"{side}_balls"), ["space", side]
        )
    close_pairs_udf = vectorized(
        partial(_find_pairs_within_radius, reach=reach), "array<array<bigint>>"
    )
    child_pairs = pairs.select(
        "space",
        F.explode_outer(close_pairs_udf(F.struct("one_balls", "other_balls"))).alias(
            "pair"
        ),
    )
    return child_pairs.where("pair IS NOT NULL").selectExpr(
        "space", "pair[0] AS one", "pair[1] AS other"
    )


def _find_pairs_within_radius(families: pa.StructArray, reach: float) -> pa.Array:
    """For each node pair, return the distinct child pairs that have balls within distance `reach` of each other."""
    child_pairs = []
    for node_pair in families:
        (child_ids, centres, radii), (other_child_ids, other_centres, other_radii) = (
            (
                id_array.to_numpy(),
                centre_array.flatten().to_numpy().reshape(len(id_array), -1),
                radius_array.to_numpy(),
            )
            for id_array, centre_array, radius_array in (
                balls.values.flatten() for balls in node_pair.values()
            )
        )
        min_distances = chord(centres @ other_centres.T) - np.add.outer(
            radii, other_radii
        )
        rows, columns = np.nonzero(min_distances <= reach + MARGIN)
        unique_ids, inverse = np.unique(
            np.r_[child_ids, other_child_ids], return_inverse=True
        )
        adjacency = np.zeros((len(unique_ids), len(unique_ids)), bool)
        adjacency[inverse[rows], inverse[len(child_ids) + columns]] = True
        child_pairs.append(
            unique_ids[np.argwhere(np.triu(adjacency | adjacency.T, 1))].tolist()
        )
    return pa.array(child_pairs, pa.list_(pa.list_(pa.int64())))
