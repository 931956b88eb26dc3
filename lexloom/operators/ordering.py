"""Row numbers, lag and running totals over groups of any size.

A window function processes a whole group in one task. These operators range-partition on the group keys and sort
order together, so a large group spans several consecutive partitions (*slices*). Each slice is processed
independently, and only one summary row per slice is exchanged between them.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexloom.session import checkpoint


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str = "id"
) -> DataFrame:
    """Sort `rows` by `order`, which must have no ties, and prepend a row number column from 1 to N."""
    sliced = _sort_into_slices(rows, order)
    # Collects only one row per slice, regardless of table size.
    sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sliced.selectExpr(
        f"{offset_expr} + _place AS {name}",
        *(f"`{c}`" for c in rows.columns if c != name),
    )


class OrderedGroups:
    """Rows sorted within their groups, for computing columns that depend on preceding rows.

    The sort order must have no ties within a group. Null keys form a regular group.
    """

    def __init__(self, sliced: DataFrame, keys: Sequence[str]):
        self._sliced = sliced
        self._keys = keys

    @classmethod
    def sort(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        return cls(_sort_into_slices(rows, [*keys, *order]), keys)

    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_place")

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's `columns`, which is null for the first row of each group."""
        value = F.struct(*columns)
        carry = self._carried_over(
            self._sliced.withColumn("_value", value), lambda col: F.last(col, True)
        )
        partial = self._sliced.withColumn(name, F.lag(value).over(self._within_slice()))
        return self._continued(partial, carry, name, F.coalesce(name, "_carried"))

    def with_running_total(self, name: str, amount: Column) -> "OrderedGroups":
        """Add the cumulative sum of `amount`, including the current row. `amount` must not be null."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial = self._sliced.withColumn(name, F.sum(amount).over(running_window))
        carry = self._carried_over(partial.withColumnRenamed(name, "_value"), F.sum)
        return self._continued(
            partial, carry, name, F.col(name) + F.zeroifnull("_carried")
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy("_place")

    def _carried_over(
        self, sliced: DataFrame, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Return each slice's first group, with the aggregate of that group's last `_value` in each earlier slice."""
        group_key = F.struct(*self._keys)
        summaries = sliced.groupBy("_slice").agg(
            F.min_by(group_key, "_place").alias("opening"),
            F.max_by(group_key, "_place").alias("closing"),
            F.max_by("_value", "_place").alias("_value"),
        )
        bounds = summaries.selectExpr(
            "_slice",
            "stack(2, 0, opening, NULL, 1, closing, _value) AS (side, _group, _value)",
        )
        group_window = Window.partitionBy("_group").orderBy("_slice", "side")
        carry = bounds.withColumn(
            "_carried", agg_func(F.col("_value")).over(group_window)
        )
        return carry.where("side = 0").selectExpr(
            "_slice AS _into", "_group", "_carried"
        )

    def _continued(
        self, partial: DataFrame, carry: DataFrame, name: str, value: Column
    ) -> "OrderedGroups":
        is_first_group = F.expr("_slice = _into") & (
            F.struct(*self._keys) == F.col("_group")
        )
        # Safe to broadcast: `carry` has one row per slice.
        joined = partial.join(F.broadcast(carry), is_first_group, "left")
        return OrderedGroups(
            joined.withColumn(name, value).drop("_into", "_group", "_carried"),
            self._keys,
        )


def _sort_into_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `rows`, adding the 0-based partition id (`_slice`) and index within it (`_place`).

    Range boundaries are sampled, so the result is checkpointed: summaries and rows must be read from the same
    slices, even after executor loss.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    row_index_expr = f"monotonically_increasing_id() & {(1 << 33) - 1} AS _place"
    return checkpoint(
        ordered.selectExpr("*", "spark_partition_id() AS _slice", row_index_expr)
    )
