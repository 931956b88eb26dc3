"""Set similarity join within a block of sets, using signature trees and a dual-tree traversal.

Each leaf is a bitmap of one set's tokens. Each internal node stores the bitwise OR of its children's bitmaps and bounds
on their set sizes. The bits shared by two nodes give an upper bound on the overlap of any two sets in their subtrees,
which prunes most pairs. The remaining candidate pairs are verified exactly on their tokens.
"""

from typing import NamedTuple

import numpy as np

from lexloom.llm.batches import runs
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of 64-bit bitmap words compared per batch.
_WORDS_AT_ONCE = 1 << 16


class _Level(NamedTuple):
    """All nodes at one tree level. The children of node i are 2i and 2i + 1, if they exist.

    For each subtree, `smallest` is the minimum set size and `most` is the maximum number of tokens that a set can share.
    Tokens of one set may collide on the same bit; `hidden` is the maximum number that any set loses to collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    most: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        left_children = np.arange(0, len(self.smallest), 2)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return _Level(
            *(
                reducer.reduceat(values, left_children)
                for reducer, values in zip(reducers, self)
            )
        )


def link_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return the smallest set index in each set's connected component, with edges between `left` and `right` sets.

    Set i has `sizes[i]` tokens. `tokens[offsets[i]:offsets[i + 1]]` holds those that also occur in another set, and
    must be non-empty. Two sets are linked if their Jaccard similarity is at least `percent` %.
    """
    token_sets = runs(tokens, offsets)
    roots = np.arange(len(sizes))
    # Similar sets tend to have the same min and max hashes, so this order keeps internal node bitmaps sparse.
    order = np.lexsort(
        (
            sizes,
            np.maximum.reduceat(tokens, offsets[:-1]),
            np.minimum.reduceat(tokens, offsets[:-1]),
        )
    )
    sides = order[left[order]], order[right[order]]
    leaves, height = (
        _leaves(tokens, offsets, sizes),
        (max(map(len, sides)) - 1).bit_length(),
    )
    trees = [
        _build_levels(_Level(*(values[members] for values in leaves)), height)
        for members in sides
    ]
    batch_size = max(1, _WORDS_AT_ONCE // leaves.bitmaps.shape[1])

    stack = [(height, np.zeros((2, 1), np.int64))] if all(map(len, sides)) else []
    while stack:
        height, pairs = stack.pop()
        pairs = pairs[
            :,
            ~_is_already_connected(
                pairs, [roots[members] for members in sides], height
            ),
        ]
        pairs = pairs[:, _may_link(pairs, trees[0][height], trees[1][height], percent)]
        if height:
            children = (
                2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
            ).reshape(2, -1)
            in_bounds = (
                children < [[len(tree[height - 1].smallest)] for tree in trees]
            ).all(axis=0)
            children = children[
                :, in_bounds & ((children[0] <= children[1]) | (left != right).any())
            ]
            stack += [
                (height - 1, children[:, start : start + batch_size])
                for start in range(0, children.shape[1], batch_size)
            ]
            continue
        for left_id, right_id in zip(
            sides[0][pairs[0]].tolist(), sides[1][pairs[1]].tolist()
        ):
            if roots[left_id] != roots[right_id]:
                overlap = len(
                    np.intersect1d(
                        token_sets[left_id], token_sets[right_id], assume_unique=True
                    )
                )
                if _meets_jaccard_threshold(
                    overlap, sizes[left_id] + sizes[right_id], percent
                ):
                    roots[roots == max(roots[left_id], roots[right_id])] = min(
                        roots[left_id], roots[right_id]
                    )
    return roots


def _leaves(tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> _Level:
    """Build the leaf level, with one bit for each token that occurs more than once in the block.

    Tokens share a bit only if the bitmaps would otherwise be larger than the token array.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_ids = np.arange(len(sizes)).repeat(np.diff(offsets))[is_shared[token_ids]]
    words_per_bitmap = min(is_shared.sum() // 64, len(tokens) // len(sizes)) + 1
    bit_positions = np.cumsum(is_shared)[token_ids[is_shared[token_ids]]] % (
        64 * words_per_bitmap
    )
    bitmaps = np.zeros(len(sizes) * words_per_bitmap, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        set_ids * words_per_bitmap + bit_positions // 64,
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    bitmaps = bitmaps.reshape(-1, words_per_bitmap)
    shared_counts = np.bincount(set_ids, minlength=len(sizes))
    return _Level(bitmaps, sizes, shared_counts, shared_counts - _count_bits(bitmaps))


def _build_levels(leaves: _Level, height: int) -> list[_Level]:
    levels = [leaves]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def _is_already_connected(
    pairs: np.ndarray, roots: list[np.ndarray], height: int
) -> np.ndarray:
    """Check whether all sets under each node pair are already in one component, making further edges redundant."""
    subtree_starts = [np.arange(0, len(side), 1 << height) for side in roots]
    min_roots = [
        np.minimum.reduceat(side, starts)[nodes]
        for side, starts, nodes in zip(roots, subtree_starts, pairs)
    ]
    max_roots = [
        np.maximum.reduceat(side, starts)[nodes]
        for side, starts, nodes in zip(roots, subtree_starts, pairs)
    ]
    return np.minimum(*min_roots) == np.maximum(*max_roots)


def _may_link(
    pairs: np.ndarray, one: _Level, other: _Level, percent: int
) -> np.ndarray:
    a, b = pairs
    bitmap_bound = _count_bits(one.bitmaps[a] & other.bitmaps[b]) + np.minimum(
        one.hidden[a], other.hidden[b]
    )
    max_overlap = np.minimum(bitmap_bound, np.minimum(one.most[a], other.most[b]))
    return _meets_jaccard_threshold(
        max_overlap, one.smallest[a] + other.smallest[b], percent
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
