"""Near-duplicate detection by Jaccard similarity of character trigrams.

MinHash LSH (Broder, 1997) generates candidate pairs, which are verified with exact Jaccard similarity. Templated
texts can land in the same bucket without reaching the threshold, so oversized buckets are not expanded into all
pairs. Their members go through prefix filtering instead (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008), which has no false negatives and distinguishes texts by their rarest trigrams.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.operators.joins import skew_join
from lexloom.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum false negative rate for a pair at the threshold. The rate is far lower for more similar pairs.
_LSH_MISS_RATE = 0.003
_HASHES_PER_BAND = 8
_LARGE_BLOCK_THRESHOLD = 32
_TEXTS_PER_TILE = 256


def strip_accents(text: Column | str) -> Column:
    """Apply NFD normalization to lower-case `text`, remove combining marks and replace 'đ' with 'd'."""
    decomposed = F.arrow_udf(_normalize_nfd, "string")(text)
    return F.translate(F.regexp_replace(decomposed, r"\p{M}+", ""), "đ", "d")


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (substrings of three code points) of `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def find_similar_pairs(
    texts: DataFrame,
    threshold: float = 0.8,
    max_bucket_size: int = _LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return `block`, `id_a` < `id_b` and `similarity` for pairs within a block that reach the threshold.

    `texts` must have a `block`, a globally unique `id` and a `text`. The result has no false positives.
    """
    signatures = checkpoint(
        texts.select(
            "block", "id", "text", _lsh_band_keys("text", threshold).alias("bands")
        )
    )
    entries = signatures.where("length(text) >= 3").selectExpr(
        "block", "id", "explode(bands) AS band"
    )
    entries = entries.selectExpr("id", "xxhash64(block, band) AS bucket")
    # Nearly all buckets hold a single text, and a count is the cheapest way to filter them out.
    collisions = checkpoint(
        skew_join(
            entries, entries.groupBy("bucket").count().where("count > 1"), ["bucket"]
        )
    )

    small_buckets = (
        collisions.where(f"count <= {max_bucket_size}")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    members = small_buckets.selectExpr("ids", "posexplode(ids) AS (place, id_b)")
    candidates = members.selectExpr("explode(slice(ids, 1, place)) AS id_a", "id_b")
    large_bucket_ids = collisions.where(f"count > {max_bucket_size}").select("id")
    if not large_bucket_ids.isEmpty():
        candidates = candidates.unionByName(
            _find_prefix_candidates(
                signatures.join(large_bucket_ids, "id", "semi"), threshold
            )
        )

    pairs = candidates.distinct()
    for side in "ab":
        side_texts = signatures.selectExpr(
            f"id AS id_{side}", f"block AS block_{side}", f"text AS text_{side}"
        )
        pairs = skew_join(pairs, side_texts, [f"id_{side}"]).withColumn(
            f"grams_{side}", trigrams(f"text_{side}")
        )
    jaccard = "size(array_intersect(grams_a, grams_b)) / size(array_union(grams_a, grams_b)) AS similarity"
    scored_pairs = pairs.where("block_a = block_b AND id_a < id_b").selectExpr(
        "block_a AS block", "id_a", "id_b", jaccard
    )
    return scored_pairs.where(F.col("similarity") >= threshold)


def _find_prefix_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Generate candidates by prefix filtering: a pair that reaches the threshold must share one of its rarest trigrams."""
    gram_keys = ["block", "gram"]
    gram_sets = checkpoint(texts.select("block", "id", trigrams("text").alias("grams")))
    postings = gram_sets.selectExpr(
        "block", "id", "size(grams) AS size", "explode(grams) AS gram"
    )
    with_counts = skew_join(postings, postings.groupBy(*gram_keys).count(), gram_keys)
    ranked = with_counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("count", "gram"))
    )

    def is_in_prefix(min_overlap: float) -> Column:
        # The epsilon prevents floating-point error from shortening a prefix.
        return (
            F.col("rank")
            <= F.col("size") - F.ceil(F.col("size") * min_overlap - 1e-9) + 1
        )

    probe_prefixes = checkpoint(
        ranked.where(is_in_prefix(threshold) & (F.col("count") > 1)).drop("count")
    )
    index_prefixes = probe_prefixes.where(is_in_prefix(2 * threshold / (1 + threshold)))

    # Salt frequent trigrams by splitting their texts into tiles, so the comparisons spread over many tasks.
    tile_counts = index_prefixes.groupBy(*gram_keys).agg(
        F.ceil(F.count("*") / _TEXTS_PER_TILE).alias("tiles")
    )
    tiled_index = skew_join(index_prefixes, tile_counts, gram_keys).selectExpr(
        *gram_keys, "pmod(xxhash64(id), tiles) AS tile", "struct(size, id) AS a"
    )
    probes = skew_join(probe_prefixes, tile_counts, gram_keys).selectExpr(
        *gram_keys, "explode(sequence(0L, tiles - 1)) AS tile", "struct(size, id) AS b"
    )
    pairs = skew_join(probes, tiled_index, [*gram_keys, "tile"]).where(
        f"a < b AND a.size >= {threshold}D * b.size - 1e-9"
    )
    return pairs.selectExpr("least(a.id, b.id) AS id_a", "greatest(a.id, b.id) AS id_b")


def _lsh_band_keys(text_col: str, threshold: float) -> Column:
    """Return one LSH key per band. Two texts share a given key with probability similarity ** _HASHES_PER_BAND."""
    num_bands = (
        1
        if threshold >= 1
        else int(
            np.ceil(np.log(_LSH_MISS_RATE) / np.log1p(-(threshold**_HASHES_PER_BAND)))
        )
    )

    def compute_band_keys(hashed_grams: pa.Array) -> pa.Array:
        values = hashed_grams.flatten().to_numpy().view(np.uint32)
        offsets = hashed_grams.offsets.to_numpy()[:-1] - hashed_grams.offsets[0].as_py()
        rng = np.random.default_rng(0)
        keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(offsets), 1))
        for band in range(num_bands):
            for factor, shift in rng.integers(
                2**32, size=(_HASHES_PER_BAND, 2), dtype=np.uint32
            ):
                min_hashes = np.minimum.reduceat(values * (factor | 1) + shift, offsets)
                keys[:, band] = (keys[:, band] + min_hashes) * (
                    rng.integers(2**64, dtype=np.uint64) | 1
                )
        return pa.ListArray.from_arrays(
            np.arange(len(offsets) + 1) * num_bands, keys.view(np.int64).ravel()
        )

    # Pad short texts so that every row has at least one trigram to MinHash.
    padded = F.expr(f"rpad({text_col}, greatest(length({text_col}), 3))")
    return F.arrow_udf(compute_band_keys, "array<bigint>")(
        F.transform(trigrams(padded), lambda gram: F.hash(gram))
    )


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")
