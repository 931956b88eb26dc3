"""Suggest link targets for relations that a page mentions without a link.

Three signals (the `clue` column) are learned from the linked relations, each scored by its historical hit rate:

- 'popular': laws in this region often link to this specific target with this relation type;
- 'nearby': this relation type often links to the law at a given offset in the region's id sequence;
- 'mirrored': the target declares the inverse relation, and such relations are usually reciprocal.

A candidate takes the score of its best signal, with ties broken in favor of the earlier law. The top candidates
overall therefore come from the head of each signal's ranked list, which avoids an all-pairs comparison of laws.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.citations import with_inverse_relations
from lexloom.analytics.corpus import get_latest_laws, get_law_links
from lexloom.functions.text import all_populated, fold, normalize_or_null, is_missing
from lexloom.operators.dedup import top_n_per_key
from lexloom.operators.joins import shuffled_join, skew_join, union_all
from lexloom.operators.ordering import OrderedGroups, number_rows
from lexloom.operators.unnest import explode_range
from lexloom.session import checkpoint, materialize

_SLOT = ["item_id", "relation_type"]
_LINK = [*_SLOT, "relation_item_id"]
_CONTEXT = ["clue", "region", "relation_type"]

# Smoothing term added to each hit rate's denominator, so a signal seen in only a few links isn't overconfident.
_PRIOR_LINKS = 5


def suggest_targets(
    relations: DataFrame, records: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` collected laws not yet linked, for each law and relation type with an unlinked relation."""
    unlinked = relations.where(all_populated(*_SLOT) & is_missing("relation_item_id"))
    slots = unlinked.select("item_id", fold("relation_type").alias("relation_type"))
    return _rank_suggestions(slots, get_law_links(relations), records, top_k)


def held_out_hit_rate(
    relations: DataFrame, records: DataFrame, top_k: int = 5, folds: int = 10
) -> float | None:
    """Hold out one in `folds` links, train on the rest, and return the fraction of held-out links suggested."""
    known = (
        get_law_links(relations)
        .distinct()
        .withColumn("is_hidden", F.pmod(F.xxhash64(*_LINK), F.lit(folds)) == 0)
    )
    held_out = known.where("is_hidden").select(*_LINK)
    suggested = _rank_suggestions(
        held_out.select(*_SLOT),
        known.where("NOT is_hidden").select(*_LINK),
        records,
        top_k,
    )
    return (
        held_out.join(suggested, _LINK, "left")
        .selectExpr("avg(int(place IS NOT NULL))")
        .first()[0]
    )


def _rank_suggestions(
    slots: DataFrame, links: DataFrame, records: DataFrame, top_k: int
) -> DataFrame:
    metadata = get_latest_laws(records).select(
        "item_id", normalize_or_null("region_id").alias("region"), "doc_code", "title"
    )
    # Ids are assigned in publication order, so adjacent laws in this ordering are close in time.
    laws = number_rows(metadata, ["region", F.length("item_id"), "item_id"], "serial")
    sources = laws.select("item_id", "region", "serial")
    targets = sources.toDF("relation_item_id", "target_region", "target_serial")
    with_source = shuffled_join(links.distinct(), sources, ["item_id"], "left")
    known = checkpoint(
        shuffled_join(with_source, targets, ["relation_item_id"], "left")
    )
    open_slots = checkpoint(
        shuffled_join(
            _with_search_depth(slots, known, top_k), sources, ["item_id"], "left"
        )
    )

    signals = materialize(_rank_signals(known))
    forward = _get_popular_candidates(open_slots, signals).unionByName(
        _get_nearby_candidates(open_slots, signals, sources)
    )
    inverse = shuffled_join(
        _get_inverse_candidates(known), open_slots.select(*_SLOT), _SLOT, "semi"
    )
    candidates = forward.unionByName(inverse).where("item_id <> relation_item_id")
    unlinked = shuffled_join(candidates, known.select(*_LINK), _LINK, "anti")
    best = (
        unlinked.groupBy(*_LINK)
        .agg(F.expr("max(struct(score, clue)) AS best"))
        .select(*_LINK, "best.*")
    )
    target_metadata = laws.selectExpr(
        "item_id AS relation_item_id", "serial", "doc_code", "title"
    )
    enriched = shuffled_join(best, target_metadata, ["relation_item_id"])
    ranked = top_n_per_key(enriched, _SLOT, [F.desc("score"), "serial"], top_k)
    return ranked.select(
        *_SLOT, "place", "relation_item_id", "score", "clue", "doc_code", "title"
    )


def _with_search_depth(slots: DataFrame, known: DataFrame, top_k: int) -> DataFrame:
    """Add the search `depth` each slot needs for `top_k` results, even if the law and all its links rank first."""
    grouped = union_all(
        [slots.withColumn("is_open", F.lit(True)), known.select(*_LINK)]
    ).groupBy(*_SLOT)
    depths = grouped.agg(
        F.max("is_open").alias("is_open"),
        (F.count("relation_item_id") + top_k + 1).alias("depth"),
    )
    return depths.where("is_open").drop("is_open")


def _rank_signals(known: DataFrame) -> DataFrame:
    """Build the model: the popular targets or common offsets per context, each with its `score` and `rank`.

    For a popular target, `step` is its absolute position in the sequence rather than a relative offset.
    """
    observations = known.selectExpr(
        "relation_type",
        """stack(2, 'popular', region, nvl2(target_serial, relation_item_id, NULL), target_serial,
                    'nearby', NULL, NULL, IF(region = target_region, target_serial - serial, NULL))
           AS (clue, region, relation_item_id, step)""",
    )
    counts = observations.groupBy(*_CONTEXT, "relation_item_id", "step").count()
    totals = observations.groupBy(*_CONTEXT).agg(F.count("*").alias("total"))
    with_totals = skew_join(counts.where("step IS NOT NULL"), totals, _CONTEXT)
    scored = with_totals.withColumn(
        "score", F.expr(f"count / (total + {_PRIOR_LINKS})")
    )
    ordered = OrderedGroups.sort(scored, _CONTEXT, [F.desc("count"), "step"])
    return ordered.with_running_total("rank", F.lit(1)).rows()


def _get_popular_candidates(open_slots: DataFrame, signals: DataFrame) -> DataFrame:
    ranks = explode_range(open_slots, "depth", "rank").withColumn(
        "clue", F.lit("popular")
    )
    return shuffled_join(ranks, signals, [*_CONTEXT, "rank"]).select(
        *_LINK, "score", "clue"
    )


def _get_nearby_candidates(
    open_slots: DataFrame, signals: DataFrame, laws: DataFrame
) -> DataFrame:
    """Return at least the first `depth` laws at the ranked offsets from each slot, within its region.

    The search widens until a slot has enough candidates or the offsets are exhausted. Once it would scan more offsets
    than the region has laws, it looks up the offset to each of those laws instead.
    """
    steps = signals.where("clue = 'nearby'").select(
        "relation_type", "step", "rank", "score", "clue"
    )
    regions = laws.groupBy("region").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    pending = skew_join(
        open_slots.where("serial IS NOT NULL"), regions, ["region"]
    ).withColumn("reach", F.col("depth"))
    matches = []
    in_region = F.expr("serial + step - first BETWEEN 0 AND size - 1")
    while not matches or not pending.isEmpty():
        pending = pending.withColumn("reach", F.expr("least(4 * reach, size)"))
        scanned = materialize(
            _get_offsets_in_range(pending, steps).withColumn("lands", in_region)
        )
        matches.append(
            scanned.where("lands").selectExpr(
                *_SLOT, "serial + step AS serial", "score", "clue"
            )
        )
        needs_more = F.expr(
            "reach < size AND count(*) = reach AND count_if(lands) < depth"
        ).alias("wanting")
        pending = (
            scanned.groupBy(*pending.columns)
            .agg(needs_more)
            .where("wanting")
            .drop("wanting")
        )
    targets = laws.selectExpr("item_id AS relation_item_id", "serial")
    return shuffled_join(union_all(matches), targets, ["serial"]).drop("serial")


def _get_offsets_in_range(slots: DataFrame, steps: DataFrame) -> DataFrame:
    by_rank = explode_range(slots.where("reach < size"), "reach", "rank")
    by_law = explode_range(slots.where("reach = size"), "size", "n").selectExpr(
        "*", "first + n - 1 - serial AS step"
    )
    lookups = {"rank": by_rank, "step": by_law}
    return union_all(
        shuffled_join(df, steps, ["relation_type", join_key])
        for join_key, df in lookups.items()
    )


def _get_inverse_candidates(known: DataFrame) -> DataFrame:
    links = with_inverse_relations(known)
    reciprocity_rate = F.expr(
        f"count_if(mirrored) / (count(*) + {_PRIOR_LINKS}) AS score"
    )
    # Safe to broadcast: one row for each of the four relation types that have an inverse.
    rates = F.broadcast(links.groupBy("expected_type").agg(reciprocity_rate))
    one_way_links = links.where("NOT mirrored").join(rates, "expected_type")
    candidates = one_way_links.select(
        "relation_item_id", "expected_type", "item_id", "score"
    ).toDF(*_LINK, "score")
    return candidates.withColumn("clue", F.lit("mirrored"))
