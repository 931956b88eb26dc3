"""Bin packing of chunk lengths into sequences, using only the length histogram.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination" (2021). The cost
depends on the window size, not on the number of documents.
"""

from collections import Counter, defaultdict

import numpy as np

from lexloom.llm import nnls

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences to build per combination of lengths, so that each chunk has exactly one slot.

    `histogram[n]` is the number of chunks of length n, and its last index is the sequence capacity. Repeat counts for
    the exact-fit combinations are fitted to the histogram with NNLS and rounded. Remaining chunks are packed greedily.
    """
    remaining = np.r_[0, histogram[1:]]
    combinations = _enumerate_exact_fits(remaining)
    # Weight residuals by length, since longer unmatched chunks cost more padding. Length 0 represents an empty slot.
    repeats = nnls.solve(
        combinations, np.linspace(0, 1, len(remaining)), remaining, min_slope=0.1
    )
    plan = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = tuple(length for length in combinations[index].tolist() if length)
        if count := min(
            round(repeats[index]),
            *(int(remaining[length]) // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = count
            np.subtract.at(remaining, list(pattern), count)
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    by_free_space = defaultdict(list, {capacity: [((), int(histogram.sum()))]})
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            if num_filled < count:
                by_free_space[free_space].append((pattern, count - num_filled))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            remaining -= per_sequence * num_filled
    plan = Counter()
    for pattern, count in (
        group for groups in by_free_space.values() for group in groups if group[0]
    ):
        plan[pattern] += count
    return plan


def _enumerate_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to capacity, as zero-padded descending rows."""
    capacity = len(histogram) - 1
    is_available = np.r_[True, histogram[1:] > 0]
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    candidates = np.c_[capacity - shortest - middle, middle, shortest]
    return candidates[
        (candidates[:, 0] >= middle) & is_available[candidates].all(axis=1)
    ]
