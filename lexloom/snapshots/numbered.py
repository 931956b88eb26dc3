"""Snapshot of a table whose rows have sequential ids from 1 to N in arrival order.

Each part holds a range of that order. Rows store their position within the part (`place`), and reads add the sizes of
the preceding parts, so ids in unaffected parts shift without a rewrite. After deletes, a part's remaining rows are
renumbered using prefix counts. New rows are appended, and only they are sorted, except that a late-arriving row is
sorted together with its part. Rows are already range-partitioned, so the tasks that read or sort them also write them.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, count, islice, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.lookup import count_less_than, lookup_by_key
from lexloom.model import ARRIVAL_COLUMNS
from lexloom.operators.joins import skew_join, anti_join
from lexloom.operators.ordering import number_rows
from lexloom.operators.renumbering import close_gaps, drop_gaps, gaps_fit_broadcast
from lexloom.snapshots.indexed import IndexedSnapshot
from lexloom.sources.parts import MultipartTable

# The key hash is only a tiebreaker for rows with identical arrival columns.
_ORDER = (*ARRIVAL_COLUMNS, "key_hash")


class NumberedSnapshot(IndexedSnapshot):
    """A snapshot with sequential row ids. `read` returns `id` as the first column."""

    address = ("part AS old_part", "place AS old_place")

    def take_over(self, rows: DataFrame) -> None:
        self._fill(self._hashed(rows))

    @property
    def _schema(self) -> str:
        return f"place bigint, {super()._schema}"

    def _shown(self, stored: MultipartTable) -> DataFrame:
        offsets = _compute_part_offsets(
            {part_id: stored.parts[part_id].rows for part_id in _sort_parts(stored)}
        )
        row_id = (lookup_by_key(offsets, "part") + F.col("place")).alias("id")
        return stored.read().select(row_id, *self.table.fields, *ARRIVAL_COLUMNS)

    def _fill(self, rows: DataFrame, **notes: Any) -> None:
        part = F.expr(f"int((place - 1) div {self.part_rows})")
        position = F.expr(f"(place - 1) % {self.part_rows} + 1")
        partitioned_df = number_rows(rows, _ORDER, "place").withColumns(
            {"part": part, "place": position}
        )
        self._blank().rewrite((), partitioned_df, _order_key(), **notes)

    def _apply(
        self, stored: MultipartTable, changes_df: DataFrame, **notes: Any
    ) -> None:
        assigned_df, plan = _assign_parts(changes_df, stored)
        shifted_df, resort_df = self._staying(
            stored, changes_df.where("NOT is_added"), plan
        )
        unsorted_df = resort_df.unionByName(
            assigned_df.where("is_added").select(*resort_df.columns)
        )
        sorted_df = number_rows(unsorted_df, _ORDER, "place")

        # Map shifted and sorted rows to one sequence spanning all affected parts, then split it back into parts.
        combined_df = _shift_positions(
            shifted_df, _compute_part_offsets(plan.sizes)
        ).unionByName(_shift_positions(sorted_df, plan.unsorted_up_to()))
        boundaries = plan.cuts(self.part_rows)
        available_ids = (
            part_id
            for part_id in count()
            if part_id in plan.sizes or part_id not in stored.parts
        )
        split_df = combined_df.withColumn(
            "part", count_less_than(boundaries, F.col("place"))
        )
        renumbered_df = _shift_positions(
            split_df, {split: -offset for split, offset in enumerate([0, *boundaries])}
        )
        part_id_by_split = dict(enumerate(islice(available_ids, len(boundaries))))
        known_stats = {
            part_id_by_split[split]: stats
            for split, stats in plan.undivided(boundaries).items()
        }
        partitioned_df = renumbered_df.withColumn(
            "part", lookup_by_key(part_id_by_split, "part").cast("int")
        )
        stored.rewrite(plan.sizes, partitioned_df, _order_key(), known_stats, **notes)

    def _staying(
        self, stored: MultipartTable, removed_df: DataFrame, plan: "_Plan"
    ) -> tuple[DataFrame, DataFrame]:
        """Return the retained rows of the affected parts: those only renumbered, and those re-sorted with late rows."""
        key = self.table.key
        shifted_parts = plan.sizes.keys() - plan.entered
        get_removed_filter = cache(
            lambda: self._likely_in(removed_df, "key_hash", stored.row_count)
        )

        def get_max_part_size(part_ids: set[int]) -> int:
            return max(
                (
                    stored.parts[part_id].rows
                    for part_id in part_ids & stored.parts.keys()
                ),
                default=0,
            )

        def find_gaps(part_ids: set[int]) -> DataFrame:
            if "old_place" not in removed_df.columns:
                return skew_join(
                    stored.read(part_ids).where(get_removed_filter()),
                    removed_df.select(*key),
                    key,
                    "semi",
                )
            return removed_df.selectExpr(
                "old_part AS part", "old_place AS place"
            ).where(F.col("part").isin(part_ids))

        shifted_df = stored.carried_over(shifted_parts)
        resort_df = stored.read(plan.entered)
        if gap_count := sum(plan.removed[part_id] for part_id in shifted_parts):
            shifted_df = close_gaps(
                shifted_df,
                find_gaps(shifted_parts),
                len(shifted_parts),
                get_max_part_size(shifted_parts),
                gap_count,
            )
        if any(plan.removed[part_id] for part_id in plan.entered):
            if gaps_fit_broadcast(len(plan.entered), get_max_part_size(plan.entered)):
                resort_df = drop_gaps(resort_df, find_gaps(plan.entered))
            else:
                # At this size, scanning the rows twice is cheaper than shuffling them all.
                resort_df = anti_join(
                    resort_df.where(get_removed_filter()), removed_df, key
                ).unionByName(resort_df.where(~get_removed_filter()))
        return shifted_df, resort_df.drop("place")


@dataclass(frozen=True)
class _Plan:
    """Rewrite plan for the affected parts: their new `sizes`, in order, and their `added` and `removed` row counts.

    `entered` holds the parts that receive late-arriving rows. `last` holds each part's inclusive upper bound on the
    sort key; every row of the next part sorts after it.
    """

    sizes: dict[int, int]
    added: Counter
    removed: Counter
    entered: set[int]
    last: dict[int, list]

    def unsorted_up_to(self) -> dict[int, int]:
        """Return the cumulative count of rows that need no sorting, up to and including each affected part."""
        presorted_counts = (
            0 if part_id in self.entered else size - self.added[part_id]
            for part_id, size in self.sizes.items()
        )
        return dict(zip(self.sizes, accumulate(presorted_counts)))

    def cuts(self, part_rows: int) -> list[int]:
        """Return the new parts' end positions. Parts that reach twice `part_rows` split evenly; empty ones are dropped."""
        boundaries = [0]
        for size in filter(None, self.sizes.values()):
            num_splits = max(size // part_rows, 1)
            boundaries += [
                boundaries[-1] + size * split // num_splits
                for split in range(1, num_splits + 1)
            ]
        return boundaries[1:]

    def undivided(self, boundaries: list[int]) -> dict[int, tuple[int, list]]:
        """Return the size and upper bound of each part that `cuts` leaves whole, keyed by zero-based split index."""
        part_id_by_range = dict(
            zip(pairwise(accumulate(self.sizes.values(), initial=0)), self.sizes)
        )
        unsplit_parts = {
            split: part_id_by_range[span]
            for split, span in enumerate(pairwise([0, *boundaries]))
            if span in part_id_by_range
        }
        return {
            split: (self.sizes[part_id], self.last[part_id])
            for split, part_id in unsplit_parts.items()
        }


def _assign_parts(
    changes_df: DataFrame, stored: MultipartTable
) -> tuple[DataFrame, _Plan]:
    """Assign each change a `part` and build the rewrite plan. Rows newer than all stored rows go to the last part."""
    sorted_ids = _sort_parts(stored)
    range_index = count_less_than(
        [stored.parts[part_id].last for part_id in sorted_ids],
        _order_key(),
        "array<bigint>",
    )
    target_ids = [*sorted_ids, *sorted_ids[-1:]] or [0]
    range_part = lookup_by_key(dict(enumerate(target_ids)), "at")
    part = (
        F.coalesce("old_part", range_part)
        if "old_part" in changes_df.columns
        else range_part
    )
    assigned_df = changes_df.withColumn("at", range_index).withColumn("part", part)

    added = Counter()
    removed = Counter()
    late_parts = set()
    upper_bounds = {part_id: part.last for part_id, part in stored.parts.items()}
    summary_df = assigned_df.groupBy("part", "at", "is_added").agg(
        F.count("*"), *map(F.max, _ORDER)
    )
    # Collects only a few rows per part, regardless of the number of changes.
    for part_id, index, is_added, row_count, *max_values in summary_df.collect():
        (added if is_added else removed)[part_id] += row_count
        if is_added and index < len(sorted_ids):
            late_parts.add(part_id)
        elif is_added:
            # The per-column maxima may exceed the last row's sort key, which is safe because no part follows.
            upper_bounds[part_id] = max_values
    old_sizes = Counter({part_id: part.rows for part_id, part in stored.parts.items()})
    new_sizes = {
        n: old_sizes[n] - removed[n] + added[n]
        for n in target_ids
        if added[n] or removed[n]
    }
    return assigned_df, _Plan(new_sizes, added, removed, late_parts, upper_bounds)


def _sort_parts(stored: MultipartTable) -> list[int]:
    return sorted(stored.parts, key=lambda part_id: stored.parts[part_id].last)


def _order_key() -> Column:
    return F.array(*_ORDER)


def _compute_part_offsets(sizes: dict[int, int]) -> dict[int, int]:
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _shift_positions(rows: DataFrame, offsets: dict[int, int]) -> DataFrame:
    return rows.withColumn("place", F.col("place") + lookup_by_key(offsets, "part"))
