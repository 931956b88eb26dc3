"""Candidate generation, the second stage of the Jaccard join: decide which sets each task compares.

Sets are hash-partitioned into blocks of bounded size. A candidate row means that set `id`, as a member of block `own`,
is compared with block `other`, which may be the same block. Most candidate groups have only two or three sets, so they
are packed into shared blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.session import materialize

# The block capacity that a set uses, in tokens. The minimum caps the number of sets per block.
_LOAD_EXPR = "greatest(size(tokens), 1024) AS load"
_FAMILY_PAIR_KEY = ["family", "host"]


def build_heuristic_candidates(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Generate candidates by grouping sets with the same minimum token, and sets with the same maximum token.

    A large group is partitioned differently for each of the two tokens, which connects its blocks.
    """
    anchors_expr = "array_distinct(array(array_min(tokens), array_max(tokens)))"
    anchored = sets.selectExpr("id", _LOAD_EXPR, f"explode({anchors_expr}) AS anchor")
    with_counts = skew_join(
        anchored,
        _count_blocks(anchored, ["anchor"], block_tokens).where("sets > 1"),
        ["anchor"],
    )
    block = _block_key("anchor", _hash_partition_id("anchor"))
    return with_counts.select("id", "load", block.alias("own"), block.alias("other"))


def build_remaining_candidates(
    sets: DataFrame, components: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Generate candidates that cover every similar pair not already connected in `components`.

    Sets are matched against whole families (groups of sets), never pairwise. When two families match each other, their
    matching sets are partitioned into blocks, and each block is compared with every block of the other family.
    """
    matches = materialize(
        _find_candidate_families(
            materialize(_build_prefix_postings(sets, components, percent, block_tokens))
        )
    )
    counts = _count_blocks(matches, _FAMILY_PAIR_KEY, block_tokens)
    mutual_pairs = counts.join(
        counts.selectExpr("host AS family", "family AS host", "parts AS host_parts"),
        _FAMILY_PAIR_KEY,
    )
    replicated = skew_join(matches, mutual_pairs, _FAMILY_PAIR_KEY).selectExpr(
        "*", "explode(sequence(0L, host_parts - 1)) AS part"
    )
    own_block = _block_key("family", _hash_partition_id("host"))
    other_block = _block_key("host", F.col("part"))
    return replicated.select(
        "id", "load", own_block.alias("own"), other_block.alias("other")
    )


def assign_to_traversals(candidates: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each `id` to every traversal it needs, on the `left` side, the `right` side or both.

    A traversal is keyed by its `lower` and `upper` blocks. Candidate groups of up to a quarter of a block are packed
    into full blocks, whose signature trees then separate similar sets from unrelated ones.
    """
    key_exprs = "least(own, other) AS lower", "greatest(own, other) AS upper"
    assignments = materialize(
        candidates.selectExpr(
            "id", "load", *key_exprs, "own <= other AS left", "own >= other AS right"
        )
    )
    totals = assignments.groupBy("lower", "upper").agg(F.sum("load").alias("total"))
    small_groups = materialize(totals.where(4 * F.col("total") <= block_tokens))
    num_blocks = (small_groups.agg(F.sum("total")).first()[0] or 0) // block_tokens + 1

    with_totals = skew_join(assignments, small_groups, ["lower", "upper"], "left")
    shared_block_expr = f"named_struct('group', pmod(xxhash64(lower, upper), {num_blocks}L), 'part', -1L)"
    packed = (
        with_totals.where("total IS NOT NULL")
        .selectExpr("id", f"{shared_block_expr} AS block")
        .distinct()
    )
    standalone = with_totals.where("total IS NULL").select(
        "id", "lower", "upper", "left", "right"
    )
    return standalone.union(
        packed.selectExpr("id", "block AS lower", "block AS upper", "true", "true")
    )


def _build_prefix_postings(
    sets: DataFrame, components: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Return one posting per prefix `token`, that is, each token that could be a set's first match with a similar set.

    The overlap is then at most the number of tokens from that position on, so `reach` is an upper bound on the other
    set's size. Each large component is its own `family`; other sets are grouped by their minimum prefix token.
    """
    prefix_expr = f"slice(tokens, 1, size(tokens) - ({percent} * size + 99) div 100 + 1) AS first_tokens"
    labelled = sets.join(components.toDF("id", "component"), "id", "left").selectExpr(
        "id",
        "size",
        _LOAD_EXPR,
        "size(tokens) AS shared",
        prefix_expr,
        "coalesce(component, id) AS component",
    )
    large_components = (
        labelled.groupBy("component")
        .agg((8 * F.sum("load") > block_tokens).alias("large"))
        .where("large")
    )
    return (
        skew_join(labelled, large_components, ["component"], "left")
        .selectExpr("*", "IF(large, component, array_min(first_tokens)) AS family")
        .selectExpr(
            "* EXCEPT (first_tokens)", "posexplode(first_tokens) AS (place, token)"
        )
        .selectExpr(
            "* EXCEPT (shared, place)",
            f"{100 + percent}L * (shared - place) div {percent} - size AS reach",
        )
    )


def _find_candidate_families(postings: DataFrame) -> DataFrame:
    """Pair each set with every `host` family that may contain a similar set from another component."""
    family_stats = postings.groupBy("token", F.col("family").alias("host")).agg(
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
        F.expr("IF(min(component) = max(component), min(component), NULL)").alias(
            "host_component"
        ),
    )
    matches = skew_join(postings, family_stats, ["token"])
    candidates = matches.where(
        "NOT component <=> host_component AND host_size <= reach AND size <= host_reach"
    )
    return candidates.select("id", "load", *_FAMILY_PAIR_KEY).distinct()


def _count_blocks(sets: DataFrame, keys: Sequence[str], block_tokens: int) -> DataFrame:
    """Return each group's number of `sets` and the number of blocks (`parts`) it must be split into."""
    num_blocks = F.least(F.ceil(F.sum("load") / block_tokens), F.count("*"))
    return sets.groupBy(*keys).agg(
        F.count("*").alias("sets"), num_blocks.alias("parts")
    )


def _hash_partition_id(seed_col: str) -> Column:
    return F.pmod(F.xxhash64("id", seed_col), "parts")


def _block_key(group_col: str, partition_id: Column) -> Column:
    return F.struct(F.col(group_col).alias("group"), partition_id.alias("part"))
