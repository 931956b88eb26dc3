"""Keep row numbers contiguous after deletions, without sorting the remaining rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of 64-bit words per bitmap block. A block covers `_STRETCH` positions, one bit each.
_WORDS = 16
_STRETCH = 64 * _WORDS
_WORD = f"int(place div 64 % {_WORDS})"
# Maximum number of blocks to broadcast: about 30 MB, covering 100 million positions.
_BROADCAST_STRETCHES = 100_000


def gaps_fit_broadcast(parts: int, longest: int) -> bool:
    """Whether every executor may get the bitmaps for so many `parts` of at most `longest` places."""
    return parts * (longest // _STRETCH + 1) <= _BROADCAST_STRETCHES


def drop_gaps(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Drop the rows at `gaps`, leaving `part` and `place` unchanged. Use only if `gaps_fit_broadcast` is true."""
    blocks = _build_gap_bitmaps(gaps).selectExpr(
        "_part", "own AS _stretch", "words.bits AS _bits"
    )
    joined = rows.join(blocks.hint("broadcast"), _bitmap_join_condition(), "left")
    return joined.where(
        f"zeroifnull(bit_get(_bits[{_WORD}], int(place % 64))) = 0"
    ).select(*rows.columns)


def close_gaps(
    rows: DataFrame, gaps: DataFrame, parts: int, longest: int, gap_count: int
) -> DataFrame:
    """Drop the rows at `gaps` and decrease each remaining `place` by the number of preceding gaps in its `part`.

    Both DataFrames have `part` and `place` columns. `parts` is the number of parts, `longest` is the upper bound on
    the 1-based `place`, and `gap_count` is the number of distinct gaps.

    Positions are split into blocks, each with a gap bitmap and cumulative gap counts, and each row joins to its block.
    This lookup table takes a few bits per position regardless of the gap count, so it can usually be broadcast. If the
    rows must be shuffled instead, the result is rebalanced by `part`.
    """
    if not gap_count:
        return rows
    bitmaps = _build_gap_bitmaps(gaps)
    num_blocks = longest // _STRETCH + 1
    window = Window.partitionBy("_part").orderBy("own")
    # Forward-fill the cumulative gap count into blocks that have no gaps.
    blocks = (
        bitmaps.withColumns(
            {
                "next": F.lead("own", 1, num_blocks).over(window),
                "_so_far": F.sum("gaps").over(window),
            }
        )
        .selectExpr("*", "explode(sequence(own, next - 1)) AS _stretch")
        .selectExpr(
            "_part", "_stretch", "_so_far", "IF(_stretch = own, words, NULL) AS _words"
        )
    )
    can_broadcast = gaps_fit_broadcast(parts, longest)
    joined = rows.join(
        blocks.hint("broadcast" if can_broadcast else "shuffle_hash"),
        _bitmap_join_condition(),
        "left",
    )
    shifted_bits = (
        f"zeroifnull(shiftrightunsigned(_words.bits[{_WORD}], int(place % 64)))"
    )
    gaps_before = f"zeroifnull(_so_far) - zeroifnull(_words.later[{_WORD}]) - bit_count({shifted_bits})"
    renumbered = joined.where(f"({shifted_bits} & 1) = 0").withColumn(
        "place", F.expr(f"place - ({gaps_before})")
    )
    result = renumbered.select(*rows.columns)
    return result if can_broadcast else result.hint("rebalance", "part")


def _build_gap_bitmaps(gaps: DataFrame) -> DataFrame:
    """Return the bitmap and gap counts for each block that contains gaps."""
    word_exprs = (
        f"bit_or(IF({_WORD} = {n}, shiftleft(1L, int(place % 64)), 0L))"
        for n in range(_WORDS)
    )
    suffix_counts = (f"count_if({_WORD} > {n})" for n in range(_WORDS))
    return gaps.groupBy(
        F.col("part").alias("_part"), F.expr(f"place div {_STRETCH} AS own")
    ).agg(
        F.expr(
            f"struct(array({', '.join(word_exprs)}) AS bits, array({', '.join(suffix_counts)}) AS later) AS words"
        ),
        F.count("*").alias("gaps"),
    )


def _bitmap_join_condition() -> Column:
    return F.expr(f"part = _part AND place div {_STRETCH} = _stretch")
