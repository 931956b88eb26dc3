"""Group documents by the exact Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps. Instead, Spark partitions the sets into blocks of
bounded size, and tasks traverse signature trees over each block or pair of blocks. No step loses a link:

1. Identical texts are deduplicated to one representative.
2. A set with too many tokens unique to it can't link and is filtered out. This removes most of a corpus.
3. Sets with the same minimum or maximum token are compared within their blocks. This connects a large group of
   near-duplicates in linear time.
4. Prefix filtering: with tokens ordered rarest first, two similar sets must share a token in their prefixes (Xiao,
   Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Sets that do, and aren't yet
   connected, are compared in block pairs. Widely quoted passages sort last, so they generate no candidates.

A token is the 64-bit hash of a shingle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import lengths_to_offsets
from lexloom.llm.jaccard_meetings import (
    build_heuristic_candidates,
    build_remaining_candidates,
    assign_to_traversals,
)
from lexloom.llm.jaccard_screening import (
    digest,
    prefilter_documents,
    filter_shared_tokens,
    build_token_sets,
)
from lexloom.llm.rows import wrap_rows
from lexloom.llm.signature_tree import link_sets
from lexloom.operators.components import (
    connected_components_by_min_node,
    connected_components,
)
from lexloom.operators.joins import skew_join
from lexloom.session import (
    materialize,
    materialize_and_cleanup,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def group_similar(
    documents: DataFrame, width: int = 5, percent: int = 80, block_tokens: int = 1 << 20
) -> DataFrame:
    """Return one row per integer `doc_id`, with `n_shingles` and `component_id`, the smallest id in its component.

    Two documents link if the sets of `width`-word shingles of their full `text` have a Jaccard similarity of at least
    `percent` %; see `shingle_set`. A document without words has no links. Rows with a null id are ignored, and for an
    id with several texts, the one with the highest digest is used. Other columns are ignored, and empty input returns
    no rows. Each task holds about twice `block_tokens` tokens.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "The similarity must be from 1 to 100 percent, and a shingle needs a word."
        )
    rows = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text").where(
        "id IS NOT NULL"
    )
    return materialize_and_cleanup(
        documents.sparkSession, lambda: _group(rows, width, percent, block_tokens)
    )


def _group(rows: DataFrame, width: int, percent: int, block_tokens: int) -> DataFrame:
    prefiltered = materialize(prefilter_documents(rows, width, percent))
    candidate_ids = materialize(
        prefiltered.where("id = original AND isolated_size IS NULL").select("id")
    )
    candidate_sets = materialize(build_token_sets(rows, candidate_ids, width))
    sets = materialize(filter_shared_tokens(candidate_sets, percent))

    initial_components = materialize(
        connected_components(
            _link(
                build_heuristic_candidates(sets, block_tokens),
                sets,
                percent,
                block_tokens,
            )
        )
    )
    remaining_edges = _link(
        build_remaining_candidates(sets, initial_components, percent, block_tokens),
        sets,
        percent,
        block_tokens,
    )
    components = connected_components_by_min_node(
        remaining_edges.union(initial_components.where("node != component"))
    )

    sizes = candidate_sets.selectExpr("id AS original", "size AS compared_size")
    candidate_components = sizes.join(
        components.toDF("original", "component"), "original", "left"
    )
    return skew_join(
        prefiltered, candidate_components, ["original"], "left"
    ).selectExpr(
        "id AS doc_id",
        "coalesce(compared_size, isolated_size) AS n_shingles",
        "IF(compared_size = 0, id, coalesce(component, original)) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per `group_similar` group, the one with the smallest `doc_id`, preserving all columns."""
    representatives = group_similar(documents, width, percent).where(
        "doc_id = component_id"
    )
    rows = wrap_rows(documents, doc_id=F.col("doc_id")).join(
        representatives, "doc_id", "semi"
    )
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        deduplicated = (
            rows.join(duplicate_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.max_by("row", digest("row.text")))
        )
        rows = (
            rows.join(duplicate_ids, "doc_id", "anti")
            .select("doc_id", "row")
            .union(deduplicated)
        )
    return rows.select("row.*")


def _link(
    meetings: DataFrame, sets: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Compare each `id` in block `own` with block `other`, and return edges with the same connectivity as the links."""

    def find_edges(group: pa.Table) -> pa.Table:
        # Sort for determinism, so that a task retried after executor loss produces identical edges.
        group = group.sort_by("id")
        tokens = group["tokens"].combine_chunks()
        ids, sizes, is_left, is_right = (
            group[name].to_numpy() for name in ("id", "size", "left", "right")
        )
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        roots = link_sets(
            tokens.flatten().to_numpy(), offsets, sizes, is_left, is_right, percent
        )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"source": ids[non_roots], "target": ids[roots[non_roots]]})

    assigned_sets = skew_join(
        assign_to_traversals(meetings, block_tokens), sets, ["id"]
    )
    return assigned_sets.groupBy("lower", "upper").applyInArrow(
        find_edges, "source bigint, target bigint"
    )
