"""Operators that explode arrays and ranges into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_SIZE = 100_000


def unnest(
    df: DataFrame, array_col: Column, output_col: str, keep: Sequence[str]
) -> DataFrame:
    """Explode `array_col` into `output_col`, along with the `keep` columns and a 1-based `pos`."""
    # With a plain explode, the optimizer adds an empty-array filter that evaluates `array_col` two more times.
    exploded = df.select(*keep, F.posexplode_outer(array_col).alias("pos", output_col))
    return exploded.where("pos IS NOT NULL").selectExpr(
        *keep, "pos + 1 AS pos", output_col
    )


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` running from 1 to `end_col`, dropping rows where `end_col` is below 1.

    Long ranges are split into blocks and repartitioned, so no single task generates a whole range.
    """
    blocks = df.where(f"{end_col} >= 1").selectExpr(
        "*", f"explode(sequence(1L, {end_col}, {_BLOCK_SIZE})) AS _from"
    )
    repartitioned = blocks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *blocks.columns
    )
    range_expr = f"explode(sequence(_from, least(_from + {_BLOCK_SIZE - 1}, {end_col}))) AS {output_col}"
    return repartitioned.selectExpr("*", range_expr).drop("_from")
