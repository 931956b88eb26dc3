"""Analytics on direct links between documents: citation counts and link integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.corpus import (
    get_latest_directives,
    get_latest_laws,
    get_law_links,
    normalize_relations,
)
from lexloom.functions.text import all_populated, fold, normalize_or_null, is_populated
from lexloom.model import AMENDED_BY, AMENDS, CENTRAL, LAW_INFO, REPLACED_BY, REPLACES
from lexloom.operators.dedup import keep_most_complete, top_n_per_key, with_completeness
from lexloom.operators.joins import skew_join, union_all
from lexloom.session import checkpoint

INVERSE_TYPES = {
    AMENDS: AMENDED_BY,
    AMENDED_BY: AMENDS,
    REPLACES: REPLACED_BY,
    REPLACED_BY: REPLACES,
}

# Matches a full token of letters, digits, slashes and hyphens with a prefix like 12/2020/.
_CITED_CODE_PATTERN = r"(?<![\p{L}0-9/-])[0-9]++/[0-9]{4}/[\p{L}0-9/-]*+"


def rank_most_cited(
    relations: DataFrame, records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each region's top targets by number of citing laws, adding the code and title of collected targets."""
    valid_links = relations.where(
        all_populated("region_id", "item_id", "relation_item_id")
    )
    citations = valid_links.where("item_id <> relation_item_id").withColumn(
        "region", fold("region_id")
    )
    counts = citations.groupBy("region", "relation_item_id").agg(
        F.count_distinct("item_id").alias("citing_laws")
    )
    top_cited = top_n_per_key(
        counts, ["region"], [F.desc("citing_laws"), "relation_item_id"], top_n
    )
    targets = get_latest_laws(records).selectExpr(
        "item_id AS relation_item_id", "doc_code", "title"
    )
    return skew_join(top_cited, targets, ["relation_item_id"], "left").select(
        "region", "place", "relation_item_id", "citing_laws", "doc_code", "title"
    )


def find_frequent_targets(
    relations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find targets in at least a `min_support` fraction of linked relation rows, without shuffling a row per target.

    A fixed-size frequent-items sketch yields at most 2/`min_support` candidates, including every target above half
    that fraction. A second scan counts only those candidates.
    """
    targets = relations.where(is_populated("relation_item_id")).select(
        "relation_item_id"
    )
    (candidates,) = targets.stat.freqItems(
        ["relation_item_id"], min_support / 2
    ).first()
    target = F.col("relation_item_id")
    # Group non-candidates under null so they still count towards the total.
    counts = targets.groupBy(
        F.when(target.isin(candidates), target).alias("relation_item_id")
    ).count()
    summary = counts.selectExpr(
        "collect_list(struct(relation_item_id, count AS estimated_rows)) AS counts",
        "sum(count) AS total_rows",
    )
    return summary.selectExpr("inline(counts)", "total_rows").where(
        f"relation_item_id IS NOT NULL AND estimated_rows >= {min_support} * total_rows"
    )


def find_uncollected_targets(relations: DataFrame, records: DataFrame) -> DataFrame:
    """Find referenced ids that have no record, with their source law count, relation types and first run."""
    valid_links = relations.where(all_populated("item_id", "relation_item_id"))
    saved_ids = records.selectExpr("item_id AS relation_item_id").distinct()
    return (
        skew_join(valid_links, saved_ids, ["relation_item_id"], "anti")
        .groupBy("relation_item_id")
        .agg(
            F.count_distinct("item_id").alias("source_laws"),
            F.sort_array(F.collect_set(normalize_or_null("relation_type"))).alias(
                "relation_types"
            ),
            F.min("run_id").alias("first_run_id"),
        )
    )


def with_inverse_relations(relations: DataFrame) -> DataFrame:
    """Return each distinct amendment or replacement link, checked against links in the reverse direction.

    `expected_type` is the inverse type. A link is `mirrored` if a reverse link has that type, and
    `contradicted` if a reverse link has the link's own type. Grouping by unordered pair puts both directions in
    one group of at most eight distinct links, which avoids a self-join.
    """
    inverse_map = F.create_map(
        *(F.lit(name) for pair in INVERSE_TYPES.items() for name in pair)
    )
    by_pair = get_law_links(relations, list(INVERSE_TYPES)).groupBy(
        F.least("item_id", "relation_item_id").alias("low"),
        F.greatest("item_id", "relation_item_id").alias("high"),
    )
    pair_links = by_pair.agg(
        F.collect_set(F.struct("item_id", "relation_type")).alias("statements")
    )
    directed_links = pair_links.selectExpr("*", "inline(statements)").withColumns(
        {
            "relation_item_id": F.expr("IF(item_id = low, high, low)"),
            "expected_type": inverse_map[F.col("relation_type")],
        }
    )
    reverse_types = (
        "filter(statements, other -> other.item_id = relation_item_id).relation_type"
    )
    return directed_links.selectExpr(
        "item_id",
        "relation_item_id",
        "relation_type",
        "expected_type",
        f"array_contains({reverse_types}, expected_type) AS mirrored",
        f"array_contains({reverse_types}, relation_type) AS contradicted",
    )


def find_unreciprocated_links(relations: DataFrame, records: DataFrame) -> DataFrame:
    """Find amendment and replacement links with no inverse link, and flag whether the target law was saved."""
    saved_ids = records.selectExpr(
        "item_id AS relation_item_id", "true AS is_saved"
    ).distinct()
    unreciprocated = with_inverse_relations(relations).where("NOT mirrored")
    return skew_join(
        unreciprocated, saved_ids, ["relation_item_id"], "left"
    ).selectExpr(
        "item_id",
        "relation_item_id",
        "relation_type",
        "expected_type",
        "is_saved IS NOT NULL AS target_saved",
        "contradicted",
    )


def find_retracted_links(relations: DataFrame, records: DataFrame) -> DataFrame:
    """Find links whose source law was re-crawled after they were last seen, with the first run that lacked them."""
    law_keys = ["scope", "item_id"]
    by_link = normalize_relations(relations).groupBy(
        *law_keys, "relation_item_id", "relation_type"
    )
    last_seen = by_link.agg(F.max("run_id").alias("last_seen_run_id"))
    # The set is bounded to one entry per weekly run, regardless of a law's row count.
    runs_per_law = records.groupBy(*law_keys).agg(
        F.collect_set("run_id").alias("run_ids")
    )
    first_missing_run = F.expr(
        "array_min(filter(run_ids, run_id -> run_id > last_seen_run_id))"
    )
    joined = skew_join(last_seen, runs_per_law, law_keys).withColumn(
        "gone_since_run_id", first_missing_run
    )
    return joined.where("gone_since_run_id IS NOT NULL").drop("run_ids")


def remap_links_to_canonical_ids(relations: DataFrame, records: DataFrame) -> DataFrame:
    """Remap both endpoints of each link from duplicate records to their canonical record, then deduplicate."""
    scored = with_completeness(get_latest_laws(records), LAW_INFO.duplicates).where(
        "match_key IS NOT NULL"
    )
    canonical_ids = keep_most_complete(scored).selectExpr(
        "match_key", "item_id AS winner"
    )
    matched = skew_join(
        scored.select("item_id", "match_key"), canonical_ids, ["match_key"]
    )
    id_mapping = checkpoint(
        matched.where("item_id <> winner").select("item_id", "winner")
    )
    links = get_law_links(relations).distinct()
    for id_col in ("item_id", "relation_item_id"):
        links = skew_join(
            links, id_mapping.toDF(id_col, f"new_{id_col}"), [id_col], "left"
        )
    remapped = links.selectExpr(
        "coalesce(new_item_id, item_id) AS item_id",
        "coalesce(new_relation_item_id, relation_item_id) AS relation_item_id",
        "relation_type",
        "coalesce(new_item_id, new_relation_item_id) IS NOT NULL AS redirected",
    )
    return (
        remapped.where("item_id <> relation_item_id")
        .groupBy("item_id", "relation_item_id", "relation_type")
        .agg(
            F.count("*").alias("merged_links"), F.max("redirected").alias("redirected")
        )
    )


def build_nested_laws(
    records: DataFrame, relations: DataFrame, files: DataFrame
) -> DataFrame:
    """Build one nested row per law with its files, outgoing relations and the number of laws that reference it.

    Duplicates and rows with no matching law are dropped before aggregation, so only arrays that appear in the
    output are collected. Incoming links are only counted, since a constitution has millions of them.
    """
    laws = get_latest_laws(records).select("item_id", "region_id", "doc_code", "title")
    distinct_links = get_law_links(relations).distinct()
    target_codes = laws.selectExpr(
        "item_id AS relation_item_id", "doc_code AS target_code"
    )
    attachments = (
        files.where(all_populated("item_id", "download_url"))
        .select("item_id", "download_url")
        .distinct()
    )
    law_links, law_files = (
        skew_join(df, laws, ["item_id"], "semi") for df in (distinct_links, attachments)
    )
    outgoing_links = skew_join(law_links, target_codes, ["relation_item_id"], "left")
    union_inputs = [
        laws.selectExpr("item_id", "struct(region_id, doc_code, title) AS law"),
        law_files,
        outgoing_links.selectExpr(
            "item_id",
            "struct(relation_type, relation_item_id, target_code) AS relation",
        ),
        distinct_links.selectExpr(
            "relation_item_id AS item_id", "item_id AS referrer"
        ).distinct(),
    ]
    by_law = union_all(union_inputs).groupBy("item_id")
    return (
        by_law.agg(
            F.first("law", ignorenulls=True).alias("law"),
            F.sort_array(F.collect_list("download_url")).alias("download_urls"),
            F.sort_array(F.collect_list("relation")).alias("relations"),
            F.count("referrer").alias("referred_by"),
        )
        .where("law IS NOT NULL")
        .select("item_id", "law.*", "download_urls", "relations", "referred_by")
    )


def resolve_directive_citations(directives: DataFrame, records: DataFrame) -> DataFrame:
    """Match each code cited in a directive's subject to central laws, returning the match count and latest match."""
    codes = F.array_distinct(
        F.regexp_extract_all(F.lower("subject"), F.lit(_CITED_CODE_PATTERN), 0)
    )
    mentions = get_latest_directives(directives).select(
        "doc_id", F.explode(codes).alias("code")
    )
    laws_by_code = (
        get_latest_laws(records.where(F.col("scope") == CENTRAL))
        .groupBy(fold("doc_code").alias("code"))
        .agg(
            F.count("*").alias("laws"), F.max_by("item_id", "row_seq").alias("item_id")
        )
    )
    return skew_join(mentions, laws_by_code, ["code"], "left").selectExpr(
        "doc_id", "code", "coalesce(laws, 0) AS matching_laws", "item_id"
    )
