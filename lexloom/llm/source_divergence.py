"""Term distribution divergence between the sources of each language, computed in exact integer arithmetic.

Documents are grouped by language and source. In each group, every term in the language's vocabulary has a `share`: its
smoothed probability scaled by 10^9. The divergence of shares p and q is the triangular discrimination,
(p - q)^2 div (p + q).

Most terms are rare and have the same few counts. The vocabulary is therefore sorted so that terms with equal counts are
adjacent, then split into blocks, and each group's shares are run-length encoded per block. Only the encoded runs are
shuffled to the comparison tasks. Each task holds one block for two tiles (batches) of sources, regardless of source size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.llm.batches import lengths_to_offsets, sanitize_text
from lexloom.llm.run_lengths import RunLengthColumns, encode_runs
from lexloom.llm.term_counts import count_terms
from lexloom.operators.dedup import top_n_per_key
from lexloom.operators.joins import skew_join
from lexloom.operators.ordering import number_rows
from lexloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SCALE, _SMOOTHING = 1_000_000_000, 2
# The vocabulary sort key has one two-bit digit per source, encoding a count of 0, 1, 2 or 3+.
_PATTERN_DIGITS = 31
_GROUP_KEYS = ["lang", "source"]


class SourceAudit(NamedTuple):
    """Two DataFrames of `lang`, `source`, `item`, `value` and `rank`, ranked by descending value and then by item.

    Attributes:
        pairs: divergence from every other source in the language, summed over the full vocabulary.
        terms: the most divergent terms among those overrepresented in the source relative to its language.
    """

    pairs: DataFrame
    terms: DataFrame


class _TermProfiles(NamedTuple):
    """`groups` has one row per group; `cells` has one row per group and vocabulary term that occurs in it."""

    groups: DataFrame
    cells: DataFrame


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    block_terms: int = 8192,
    tile_sources: int = 64,
) -> SourceAudit:
    """Compare term distributions between the `source`s of each `lang`, using the full `text`; see `count_terms`.

    A language's vocabulary consists of the terms with a document frequency of at least `min_documents`. Nulls in the
    three columns are treated as '', other columns are ignored, and duplicate rows are counted separately. A source with
    no terms has a uniform distribution, and all divergences are 0 if the vocabulary is empty. Empty input produces
    empty output. `block_terms` and `tile_sources` bound per-task memory and do not affect the results.
    """
    texts_df = documents.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    profiles = _build_term_profiles(materialize(count_terms(texts_df)), min_documents)
    rank_order = [F.desc("value"), "item"]

    pairs_df = _compute_pairwise_divergences(
        _build_run_length_columns(profiles, block_terms), tile_sources
    )
    overrepresented_df = profiles.cells.where("share > lang_share").selectExpr(
        *_GROUP_KEYS,
        "term AS item",
        "(share - lang_share) * (share - lang_share) div (share + lang_share) AS value",
    )
    return SourceAudit(
        pairs_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*rank_order)),
        ),
        top_n_per_key(
            overrepresented_df, _GROUP_KEYS, rank_order, top_terms
        ).withColumnRenamed("place", "rank"),
    )


def _build_term_profiles(counts_df: DataFrame, min_documents: int) -> _TermProfiles:
    lang_window = Window.partitionBy("lang")
    source_index = F.row_number().over(lang_window.orderBy("documents", "source")) - 1
    sources_df = counts_df.where("term = ''").withColumns(
        {"number": source_index, "sources": F.count("*").over(lang_window)}
    )
    sources_df = materialize(sources_df.select(*_GROUP_KEYS, "number", "sources"))

    term_counts_df = counts_df.where("term <> ''")
    vocab_df = _build_ordered_vocabulary(
        skew_join(term_counts_df, sources_df, _GROUP_KEYS), min_documents
    )
    vocab_counts_df = materialize(
        skew_join(term_counts_df.drop("documents"), vocab_df, ["lang", "term"])
    )

    totals_df = vocab_counts_df.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total"))
    vocab_stats_df = vocab_df.groupBy("lang").agg(
        F.count("*").alias("terms"),
        F.min("position").alias("origin"),
        F.sum("lang_count").alias("lang_total"),
    )
    source_stats_df = skew_join(
        skew_join(sources_df, totals_df, _GROUP_KEYS, "left"),
        vocab_stats_df,
        ["lang"],
        "left",
    ).fillna(0)
    groups_df = materialize(
        source_stats_df.withColumn("least_share", _scaled_frequency("0", "total"))
    )
    frequencies_df = skew_join(vocab_counts_df, groups_df, _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "term",
        (F.col("position") - F.col("origin")).alias("position"),
        _scaled_frequency("count", "total").alias("share"),
        _scaled_frequency("lang_count", "lang_total").alias("lang_share"),
    )
    return _TermProfiles(groups_df, frequencies_df)


def _build_ordered_vocabulary(counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Return each language's vocabulary terms with consecutive `position`s and their `lang_count`.

    Terms are sorted by their per-source counts, starting with the smallest source because its counts vary least.
    Terms with identical counts in every source are adjacent.
    """
    digit_sql = f"shiftleft(least(count, 3), 2 * ({_PATTERN_DIGITS - 1} - number % {_PATTERN_DIGITS}))"
    terms_df = counts_df.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"),
        F.sum("documents").alias("documents"),
        F.expr(f"bit_or({digit_sql}) AS pattern"),
        F.expr("bit_xor(xxhash64(number, count)) AS profile"),
    )
    frequent_terms_df = materialize(terms_df.where(F.col("documents") >= min_documents))
    ordered_df = number_rows(
        frequent_terms_df,
        ["lang", "pattern", "lang_count", "profile", "term"],
        "position",
    )
    return ordered_df.select("lang", "term", "position", "lang_count")


def _scaled_frequency(count_sql: str, total_sql: str) -> Column:
    """Return the smoothed, scaled frequency. Uses decimals because scaling a common term's count overflows 64 bits."""
    numerator_sql = f"CAST({count_sql} + {_SMOOTHING} AS decimal(20)) * {_SCALE}"
    return F.expr(
        f"1 + {numerator_sql} div greatest({total_sql} + {_SMOOTHING} * terms, 1)"
    )


def _build_run_length_columns(profiles: _TermProfiles, block_terms: int) -> DataFrame:
    """Run-length encode each group's shares per `block` as `runs`.

    An empty vocabulary is padded to a single position with the same value for every source.
    """
    entry = F.expr(
        f"named_struct('place', int(position % {block_terms}), 'value', share)"
    )
    grouped_by_block = profiles.cells.groupBy(
        *_GROUP_KEYS, F.expr(f"position div {block_terms}").alias("block")
    )
    entries_df = grouped_by_block.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    blocks_df = profiles.groups.selectExpr(
        "*", f"explode(sequence(0, greatest(terms - 1, 0) div {block_terms})) AS block"
    )
    block_length = F.expr(
        f"greatest(least(terms - block * {block_terms}, {block_terms}), 1)"
    )
    block_entries_df = skew_join(
        blocks_df.withColumn("length", block_length),
        entries_df,
        [*_GROUP_KEYS, "block"],
        "left",
    )
    runs = encode_runs("entries", "least_share", "length").alias("runs")
    return block_entries_df.select(
        *_GROUP_KEYS, "number", "sources", "block", "length", runs
    )


def _compute_pairwise_divergences(
    encoded_df: DataFrame, tile_sources: int
) -> DataFrame:
    """Return the divergence `value` for each ordered pair of sources (`source`, `item`) within a language."""
    tile_ids_sql = f"sequence(0, (sources - 1) div {tile_sources})"
    replicated_df = encoded_df.selectExpr(
        "*",
        f"number div {tile_sources} AS tile",
        f"explode({tile_ids_sql}) AS opposite",
    )
    tile_pairs_df = replicated_df.selectExpr(
        "*", "least(tile, opposite) AS lower", "greatest(tile, opposite) AS upper"
    )
    partial_sums_df = tile_pairs_df.groupBy(
        "lang", "block", "lower", "upper"
    ).applyInArrow(
        _compare_tiles, "lang string, one string, other string, value bigint"
    )
    totals_df = partial_sums_df.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    return totals_df.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _compare_tiles(meeting: pa.Table) -> pa.Table:
    """Compute one block's divergence between each source in the lower tile and each later source in the upper tile."""
    meeting = meeting.sort_by("number")
    runs = meeting["runs"].combine_chunks()
    tile_ids = meeting["tile"].to_numpy()
    starts, values = (
        field.to_numpy().astype(np.int64) for field in runs.flatten().flatten()
    )
    columns = RunLengthColumns(
        starts,
        values,
        lengths_to_offsets(runs.value_lengths().to_numpy()),
        meeting["length"][0].as_py(),
    )
    upper_start = tile_ids.searchsorted(meeting["upper"][0].as_py())

    results = [np.empty((3, 0), np.int64)]
    for left_index in np.flatnonzero(tile_ids[:-1] == meeting["lower"][0].as_py()):
        right_indices = np.arange(max(left_index + 1, upper_start), len(tile_ids))
        divergences = columns.sums_with(
            left_index, right_indices[0], lambda p, q: (p - q) ** 2 // (p + q)
        )
        results.append(
            np.stack(
                [np.full_like(right_indices, left_index), right_indices, divergences]
            )
        )
    left_indices, right_indices, divergences = np.concatenate(results, axis=1)
    lang, source = meeting["lang"], meeting["source"]
    return pa.table(
        {
            "lang": lang.take(left_indices),
            "one": source.take(left_indices),
            "other": source.take(right_indices),
            "value": divergences,
        }
    )
