import numpy as np
import pytest

from lexloom.llm import cover_tree, embedding_dedup
from lexloom.llm.cover_levels import partition_into_blocks
from lexloom.llm.cover_tree import CoverTree, link_trees
from lexloom.llm.queries import deduplicate_embeddings
from tests.llm.corpus import find_connected_components, write_corpus
from tests.support import create_df, tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors around a few centroids, with noise ranging from negligible to large."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points = centroids + rng.choice([1e-9, 0.02, 0.3, 2], (count, 1)) * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_children_cover_parent_with_smaller_power_of_two_radius(dimensions):
    tree = CoverTree.build(
        make_clustered_vectors(0, 500, dimensions), np.arange(500), np.ones(500, int)
    )
    for node in np.flatnonzero(tree.size > 1):
        node_points = tree.points[tree.start[node] :][: tree.size[node]]
        children = tree.children(np.array([node]))
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        assert (tree.start[children[0]], tree.size[children].sum()) == (
            tree.start[node],
            tree.size[node],
        )
        assert (
            tree.radius[children].max() <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        )


@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_tree_traversal_matches_brute_force(dimensions, threshold):
    points = make_clustered_vectors(1, 300, dimensions)
    ids = np.arange(300)
    weights = np.arange(300) % 3 + 1
    left_tree, right_tree = (
        CoverTree.build(points[mask], ids[mask], weights[mask])
        for mask in (ids < 200, ids >= 200)
    )
    cross_mask = np.not_equal.outer(ids < 200, ids < 200)
    self_mask = np.outer(ids < 200, ids < 200)
    for other_tree, pair_mask in (
        (CoverTree.from_bytes(right_tree.to_bytes()), cross_mask),
        (left_tree, self_mask),
    ):
        adjacency = (points @ points.T >= threshold) & pair_mask
        linked_ids, link_counts, roots = link_trees(left_tree, other_tree, threshold)
        assert dict(zip(linked_ids, link_counts)) == {
            n: total for n, total in enumerate(adjacency @ weights) if total
        }
        assert find_connected_components(
            ids, zip(linked_ids, roots)
        ) == find_connected_components(ids, zip(*np.nonzero(adjacency)))


def test_radius_bounds_prune_most_comparisons_at_low_intrinsic_dimension(monkeypatch):
    comparison_counts = []
    original_chord = cover_tree.chord
    monkeypatch.setattr(
        cover_tree,
        "chord",
        lambda cosines: comparison_counts.append(np.size(cosines))
        or original_chord(cosines),
    )
    tree = CoverTree.build(
        np.pad(make_clustered_vectors(2, 2000, 2), [(0, 0), (0, 62)]),
        np.arange(2000),
        np.ones(2000, int),
    )
    link_trees(tree, tree, 0.93)
    assert sum(comparison_counts) < 0.05 * 2000**2


def test_blocking_prunes_distant_block_pairs_without_losing_matches(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 64))[
        rng.integers(200, size=8192)
    ] + 0.15 * rng.normal(size=(8192, 64))
    df = create_df(
        spark, "point bigint, vector array<double>", enumerate(points)
    ).selectExpr("*", "'a' AS space")
    blocks = partition_into_blocks(df, cover_tree.chord(0.93), block_size=256)

    nodes = np.array(tuples(blocks.points, "point", "node"))[:, 1]
    pairs = tuples(blocks.pairs, "one", "other")
    sizes = np.unique(nodes, return_counts=True)[1]
    assert (
        sizes.max() <= 1.5 * 256
        and len(pairs) + len(sizes) < 0.2 * len(sizes) * (len(sizes) + 1) / 2
    )
    unit_vectors = np.float32(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert {
        (left, right)
        for left, right in nodes[np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)]
        if left < right
    } <= set(pairs)


def test_query_finds_near_duplicates_when_label_spans_multiple_blocks(spark, tmp_path):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(1500, 64))
    perturbed = base_vectors[:300] + 0.38 * rng.normal(size=(300, 64))
    parallel = np.outer(range(1, 1101), base_vectors[-1])
    points = np.float32([*base_vectors, *perturbed, *parallel]).astype(float)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    assert 100 < adjacency[:300, 1500:1800].sum() < 300

    corpus_dir = write_corpus(
        tmp_path, embeddings=[(n, point.tolist(), 7) for n, point in enumerate(points)]
    )
    expected = [
        (n, row.sum() - 1, row.argmax(), row.argmax() == n)
        for n, row in enumerate(adjacency)
    ]
    assert tuples(deduplicate_embeddings(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("dimensions", "side"), [(64, 8), (2048, 2), (10_000, 1)])
def test_tiles_contain_each_block_once_and_shrink_as_dimensions_grow(
    spark, dimensions, side
):
    pairs = [(n, m) for n in range(32) for m in range(n, 32)]
    space_expr = f"named_struct('dimensions', {dimensions}) AS space"
    assignments_df = embedding_dedup._assign_blocks_to_tiles(
        create_df(spark, "one bigint, other bigint", pairs).selectExpr("*", space_expr),
        1024,
    )
    assert tuples(assignments_df.selectExpr("node", "explode(partners)")) == pairs
    assert assignments_df.count() == 32 * 32 // side


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    left, right = np.float32([[0.3, 0.7, 0.1], [0.4, 0.6, 0.3]]).astype(float)
    cosine = left @ right / np.linalg.norm(left) / np.linalg.norm(right)
    df = create_df(
        spark,
        VECTOR_SCHEMA.replace("double", "float"),
        [(1, left.tolist(), "a"), (2, right.tolist(), "a")],
    )
    for margin, expected_links in ((-1e-12, 1), (1e-12, 0)):
        assert (
            tuples(embedding_dedup.link_embeddings(df, cosine + margin), "n_links")
            == [(expected_links,)] * 2
        )


def test_cross_block_links_match_brute_force_and_invalid_vectors_are_singletons(
    spark, scattered
):
    vectors = [
        (point * 10.0 ** (n % 5 * 100 - 200)).tolist()
        for n, point in enumerate(make_clustered_vectors(3, 300, 5))
    ]
    rows = [
        (n, vector, "ab"[n % 4 == 0])
        for n, vector in enumerate([*vectors, *[vectors[1]] * 150, [1.0], [2.0]])
    ]
    rows.append(rows[2])
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [float("nan")] * 5,
        [float("inf")] * 5,
    ]
    singleton_rows = [
        (1000 + n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [(2000, vectors[1], None), (2001, vectors[1], None)]

    unit_vectors = [
        (scaled := np.array(v) / np.abs(v).max()) / np.linalg.norm(scaled)
        for _, v, _ in rows
    ]
    spaces = [(label, len(vector)) for _, vector, label in rows]
    adjacency_lists = [
        [
            rows[m][0]
            for m in range(len(rows))
            if m != n
            and spaces[m] == spaces[n]
            and unit_vectors[m] @ unit_vectors[n] >= 0.93
        ]
        for n in range(len(rows))
    ]
    ids = [row[0] for row in rows]
    component_ids = find_connected_components(
        ids, ((n, m) for n, neighbors in zip(ids, adjacency_lists) for m in neighbors)
    )
    expected = [
        (n, len(neighbors), component_ids[n], component_ids[n] == n)
        for n, neighbors in zip(ids, adjacency_lists)
    ]
    expected += [(n, 0, n, True) for n, _, _ in singleton_rows]

    df = create_df(
        spark, VECTOR_SCHEMA, [*rows, *singleton_rows, (None, vectors[1], "a")]
    ).selectExpr("*", "1 AS vector", "1 AS id")
    result_df = embedding_dedup.link_embeddings(df, 0.93, block_size=17)
    assert tuples(result_df) == [(None, 0, None, True), *sorted(expected)]
