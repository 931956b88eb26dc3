"""Cover trees over blocks of unit vectors, and a dual-tree traversal that finds all close pairs between two trees.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (ICML 2006), and Curtin et al.,
"Tree-independent dual-tree algorithms" (ICML 2013). For unit vectors, a cosine similarity of c corresponds to a
Euclidean distance of sqrt(2 - 2c).
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lexloom.llm.batches import lengths_to_offsets
from lexloom.operators.components import merge_roots
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tolerance that exceeds the rounding error of a distance computed from a cosine. Bounds apply only beyond this margin.
MARGIN = 1e-6
# A node with at most this many points has them as its direct children.
_TWIG = 16


class CoverTree(NamedTuple):
    """An array-backed cover tree: points in tree order with their ids and weights, and five per-node arrays.

    Node 0 is the root. A node covers `size` points from index `start`, all within `radius` of the first, which is its
    centre. Its children are the `fanout` nodes from index `first_child`. A single-point node is its own child.
    """

    points: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    fanout: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> "CoverTree":
        order = np.arange(len(points))
        spans = [(0, len(points))]
        node_attrs = []
        # Children are appended to `spans` during iteration, so nodes are visited in breadth-first order.
        for node, (start, size) in enumerate(spans):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[start : start + size]
            offsets = points[members] - points[members[0]]
            squared_norms = np.einsum("ij,ij->i", offsets, offsets)
            radius = np.sqrt(squared_norms.max())
            centres = (
                _assign_cover_centres(offsets, squared_norms)
                if size > _TWIG and radius > MARGIN
                else np.arange(size)
            )
            members[:] = members[np.argsort(centres, kind="stable")]
            child_sizes = np.unique(centres, return_counts=True)[1]
            node_attrs.append((radius, len(spans), len(child_sizes)))
            spans.extend(
                zip(
                    (start + lengths_to_offsets(child_sizes)).tolist(),
                    child_sizes.tolist(),
                )
            )
        return cls(
            points[order],
            ids[order],
            weights[order],
            *map(np.array, (*zip(*spans), *zip(*node_attrs)))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.first_child[nodes], self.fanout[nodes])


def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with L2-normalized rows."""
    matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    # Scale first so that squaring very large or very small components doesn't overflow or underflow.
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def link_trees(
    one: CoverTree, other: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, total neighbour weight and component root id of each point that links to the opposite tree.

    Points connected by links share a root. Fully linked node pairs are counted without enumerating their point pairs.
    If `other` is `one`, each point is reported once and also links to itself.
    """
    other_offset = 0 if other is one else len(one.ids)
    ids = np.r_[one.ids[:other_offset], other.ids]
    cum_weights = lengths_to_offsets(np.r_[one.weights[:other_offset], other.weights])
    link_weights = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for nodes, other_nodes, linked in _iter_linked_nodes(one, other, threshold):
        starts = np.r_[one.start[nodes], other_offset + other.start[other_nodes]]
        sizes = np.r_[one.size[nodes], other.size[other_nodes]]
        node_weights, other_weights = np.split(
            cum_weights[starts + sizes] - cum_weights[starts], [len(nodes)]
        )
        members = _concat_ranges(starts, sizes)
        np.add.at(
            link_weights,
            members,
            np.r_[
                linked @ other_weights, node_weights @ linked * (other is not one)
            ].repeat(sizes),
        )
        rows, columns = np.nonzero(linked)
        merge_roots(
            roots,
            np.r_[members, starts[rows]],
            np.r_[starts.repeat(sizes), starts[len(nodes) + columns]],
        )
    return (
        ids[link_weights > 0],
        link_weights[link_weights > 0],
        ids[roots[link_weights > 0]],
    )


def _iter_linked_nodes(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield nodes from both trees with a boolean matrix marking the node pairs in which all point pairs link.

    Both trees are traversed together. A node pair is pruned if its balls are too far apart for any link, yielded if
    they are so close that all point pairs link, and split otherwise. Single points are compared directly by cosine.
    """
    max_distance = chord(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        nodes, other_nodes = stack.pop()
        cosines = (
            one.points[one.start[nodes]] @ other.points[other.start[other_nodes]].T
        )
        if other is one:
            cosines[np.equal.outer(one.start[nodes], one.start[other_nodes])] = 1
        distances = chord(cosines)
        radii = np.add.outer(one.radius[nodes], other.radius[other_nodes] + MARGIN)
        is_leaf_pair = np.outer(one.size[nodes] == 1, other.size[other_nodes] == 1)
        linked = np.where(
            is_leaf_pair, cosines >= threshold, distances + radii <= max_distance
        )
        if linked.any():
            row_mask = linked.any(axis=1)
            column_mask = linked.any(axis=0)
            yield nodes[row_mask], other_nodes[column_mask], linked[row_mask][
                :, column_mask
            ]
        needs_split = (distances - radii <= max_distance) & ~linked & ~is_leaf_pair
        for row in np.flatnonzero(needs_split.any(axis=1)):
            stack.append(
                (
                    one.children(nodes[[row]]),
                    other.children(other_nodes[needs_split[row]]),
                )
            )


def _assign_cover_centres(offsets: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
    """Assign each point to a centre within the cover radius, the next power of two below the node's radius.

    Centres are separated by more than the cover radius.
    """
    squared_radius = 4.0 ** (np.ceil(np.log2(squared_norms.max()) / 2) - 1)
    centres = np.full(len(offsets), -1)
    for i in range(len(offsets)):
        if centres[i] < 0:
            in_radius = (
                squared_norms[i:] + squared_norms[i] - 2 * (offsets[i:] @ offsets[i])
                <= squared_radius
            )
            centres[i:][in_radius & (centres[i:] < 0)] = i
    return centres


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for all i."""
    offsets = lengths_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])
