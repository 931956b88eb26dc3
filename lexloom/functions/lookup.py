"""Lookups in small tables embedded in the query plan as literals, avoiding joins and Python UDFs."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Build a constant bigint array. It is sent as one string because a literal per element is slow to build."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def lookup_by_key(mapping: Mapping[int, int], key_column: str) -> Column:
    """Look up `key_column` in `mapping`. Keys are used as array indices, so they should be zero-based and dense."""
    return F.get(
        bigint_array_literal(
            mapping.get(index, 0) for index in range(max(mapping, default=0) + 1)
        ),
        key_column,
    )


def count_less_than(
    sorted_values: Sequence, value: Column, element_type: str | None = None
) -> Column:
    """Count the ascending `sorted_values` that are less than `value`, using binary search. Return 0 for null.

    Elements are integers unless `element_type` names another Spark type that can be represented in JSON.
    """
    if element_type:
        sorted_array = F.from_json(
            F.lit(json.dumps(sorted_values)), f"array<{element_type}>"
        )
    else:
        sorted_array = bigint_array_literal(sorted_values)
    steps = bigint_array_literal(
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    ).cast("array<int>")
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
