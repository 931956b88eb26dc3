"""Prefiltering, the first stage of the Jaccard join: reduce a corpus to the token sets of distinct, linkable texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.llm.rows import computed_once
from lexloom.llm.shingles import shingle_set
from lexloom.operators.joins import skew_join, union_all


def digest(text_col: str) -> Column:
    """Return 120 bits of the text's SHA-256 as two bigints, which Spark aggregates much faster than a string."""
    hex_digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    halves = (
        F.conv(hex_digest.substr(start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    return F.struct(*(half.alias(name) for half, name in zip(halves, ["high", "low"])))


def prefilter_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Map each `id` to its `original`, the smallest id with the same `text`.

    `isolated_size` is the size of its token set if it provably links to no other text, and null otherwise.
    """
    texts = documents.withColumn("digest", computed_once(digest("text")))
    digests = (
        texts.groupBy("id")
        .agg(F.max("digest").alias("digest"))
        .select("id", "digest.*")
    )
    grouped = union_all([digests, _find_isolated_texts(texts, width, percent)]).groupBy(
        "high"
    )
    # Texts that collide on only the high half of the digest are treated as neither duplicates nor isolated.
    digest_stats = grouped.agg(
        F.expr("min(id) AS first_id"),
        F.expr("min_by(low, id) AS first_low"),
        F.expr("IF(min(low) = max(low), max(size), NULL) AS isolated_size"),
    )
    with_stats = skew_join(digests, digest_stats, ["high"])
    return with_stats.selectExpr(
        "id", "IF(low = first_low, first_id, id) AS original", "isolated_size"
    )


def build_token_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return each `id` in `ids` with all the `tokens` of its text and their count as `size`."""
    texts = (
        documents.join(ids, "id", "semi")
        .groupBy("id")
        .agg(F.max_by("text", digest("text")).alias("text"))
    )
    sets = texts.select("id", shingle_set("text", width).alias("tokens"))
    return sets.withColumn("size", F.size("tokens").cast("bigint"))


def filter_shared_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets from `build_token_sets` that can still link, with only their shared `tokens`, rarest first."""
    tokens = sets.selectExpr("id", "size", "explode(tokens) AS token")
    shared_tokens = skew_join(
        tokens, tokens.groupBy("token").count().where("count > 1"), ["token"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).token
    # Repartition first to avoid a map-side partial aggregation, which would sort the tokens without reducing them.
    sorted_sets = (
        shared_tokens.repartition("id")
        .groupBy("id", "size")
        .agg(rarest_first.alias("tokens"))
    )
    return sorted_sets.where(f"100L * size(tokens) >= {percent} * size")


def _find_isolated_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the digest's `high` half and the `size` of each text with too many unique tokens to link to any other.

    A lower bound on the unique token count is enough, so only a hash-based sample of tokens is counted, large enough to
    rule out a set whose tokens are mostly unique. Sets that aren't ruled out go on to the exact count. Texts are
    shingled map-side, before any shuffle.
    """
    sample_fraction = min(1.0, 1.75 * (100 - percent) / 100)
    sets = texts.select("digest.high", shingle_set("text", width).alias("tokens"))
    tokens = sets.selectExpr(
        "high", "size(tokens) AS size", "explode_outer(tokens) AS token"
    )
    sampled_by_token = tokens.where(
        f"(token & 1023) < {round(sample_fraction * 1024)}"
    ).groupBy("token")
    token_stats = sampled_by_token.agg(
        F.min("high").alias("high"),
        F.max("high").alias("last"),
        F.max("size").alias("size"),
    )
    unique_token_counts = (
        token_stats.where("high = last").groupBy("high", "size").count()
    )
    return unique_token_counts.where(f"100 * (size - count) < {percent}L * size").drop(
        "count"
    )
