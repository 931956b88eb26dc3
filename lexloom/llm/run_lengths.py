"""Run-length encoding of numeric columns, with pairwise sums computed directly on the encoded runs."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def encode_runs(entries_col: str, default_col: str, length_col: str) -> Column:
    """Run-length encode a sparse vector of length `length_col` as an array of (`start`, `value`) structs.

    `entries_col` holds an array of (`place`, `value`) structs in ascending order, or null. Positions without an entry
    take the value of `default_col`.
    """
    entry_runs_sql = f"""flatten(transform(coalesce({entries_col}, array()), entry -> array(
        named_struct('start', entry.place, 'value', entry.value),
        named_struct('start', entry.place + 1, 'value', {default_col}))))"""
    candidate_runs = F.expr(
        f"concat(array(named_struct('start', 0, 'value', {default_col})), {entry_runs_sql})"
    )
    non_empty_runs = _filter_runs(
        candidate_runs,
        lambda run, _, next_run: run.start
        < F.coalesce(next_run.start, F.col(length_col)),
    )
    return _filter_runs(
        non_empty_runs, lambda run, prev_run, _: ~run.value.eqNullSafe(prev_run.value)
    )


class RunLengthColumns(NamedTuple):
    """Concatenated run-length encoded columns of equal `length`. Column i has runs `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    length: int

    def sums_with(
        self,
        left_index: int,
        first_right_index: int,
        func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Sum `func` over all positions, pairing column `left_index` with each column from `first_right_index` onward.

        Both values are constant between consecutive run boundaries of either column, so `func` is evaluated once per
        segment and multiplied by the segment length.
        """
        left_runs = slice(*self.offsets[left_index : left_index + 2])
        right_runs = slice(self.offsets[first_right_index], None)
        run_counts = np.diff(self.offsets[first_right_index:])
        column_starts = self.length * np.arange(len(run_counts))
        right_starts = self.starts[right_runs] + column_starts.repeat(run_counts)
        merged_starts = np.sort(
            np.r_[
                np.add.outer(column_starts, self.starts[left_runs]).ravel(),
                right_starts,
            ],
            kind="stable",
        )
        boundaries = merged_starts[np.diff(merged_starts, prepend=-1) > 0]
        left_values = self.values[left_runs][
            self.starts[left_runs].searchsorted(boundaries % self.length, "right") - 1
        ]
        right_values = self.values[right_runs][
            right_starts.searchsorted(boundaries, "right") - 1
        ]
        segment_lengths = np.diff(boundaries, append=self.length * len(column_starts))
        return np.add.reduceat(
            func(left_values, right_values) * segment_lengths,
            boundaries.searchsorted(column_starts),
        )


def _filter_runs(
    runs: Column, predicate: Callable[[Column, Column, Column], Column]
) -> Column:
    """Keep the runs that satisfy `predicate(run, prev_run, next_run)`. `runs` is evaluated only once."""

    def apply_filter(run_array: Column) -> Column:
        return F.filter(
            run_array,
            lambda run, i: predicate(
                run, F.get(run_array, i - 1), F.get(run_array, i + 1)
            ),
        )

    return F.transform(F.array(runs), apply_filter)[0]
