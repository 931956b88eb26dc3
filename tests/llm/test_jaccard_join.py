import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from lexloom.llm import jaccard_join, signature_tree
from lexloom.llm.batches import lengths_to_offsets
from lexloom.llm.jaccard_meetings import assign_to_traversals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    mutate_words,
    generate_words,
    find_connected_components,
)
from tests.support import create_df, tuples


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(texts, width, percent):
    sets = [make_shingles(text, width) for text in texts]
    edges = (
        (n, m)
        for n, m in combinations(range(len(sets)), 2)
        if is_similar(sets[n], sets[m], percent)
    )
    return [
        (n, len(sets[n]), component_id)
        for n, component_id in find_connected_components(
            range(len(sets)), edges
        ).items()
    ]


def find_block_roots(sets, left_mask, right_mask, percent=80):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array([token for token_set in sets for token in token_set])
    return signature_tree.link_sets(
        tokens, lengths_to_offsets(sizes), sizes, left_mask, right_mask, percent
    ).tolist()


@pytest.mark.parametrize(
    ("count", "size", "universe"),
    [(1, 3, 9), (150, 9, 13), (200, 40, 10**6), (900, 2, 700)],
)
@pytest.mark.parametrize("two_sided", [False, True])
def test_tree_traversal_matches_brute_force(count, size, universe, two_sided):
    rng = random.Random(count)
    base_sets = [rng.sample(range(universe), size) for _ in range(count // 3 + 1)]
    sets = [
        {
            token if rng.random() < 0.93 else rng.randrange(universe)
            for token in rng.choice(base_sets)
        }
        for _ in range(count)
    ]
    left_mask = np.arange(count) % 5 == 0 if two_sided else np.ones(count, bool)
    right_mask = ~left_mask if two_sided else left_mask
    edges = [
        (n, m)
        for n in np.flatnonzero(left_mask)
        for m in np.flatnonzero(right_mask)
        if is_similar(sets[n], sets[m], 80)
    ]
    assert find_block_roots(sets, left_mask, right_mask) == list(
        find_connected_components(range(count), edges).values()
    )


def test_bitmap_filter_prunes_most_node_pairs(monkeypatch):
    pair_counts = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: pair_counts.append(args[0].shape[1]) or original_may_link(*args),
    )
    sets = [random.Random(n // 2).sample(range(10**9), 50) for n in range(128)]
    assert find_block_roots(sets, np.ones(128, bool), np.ones(128, bool)) == [
        n - n % 2 for n in range(128)
    ]
    assert sum(pair_counts) < 0.1 * 128 * 127 / 2


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(5, 80, 8 * 1024), (1, 50, 1 << 20)]
)
def test_clusters_match_brute_force(spark, scattered, width, percent, block_tokens):
    base = generate_words(0, 200)
    passage = generate_words(1, 60)
    rng = random.Random(0)
    word_lists = [
        *[base] * 80,
        *(mutate_words(base, n, n % 8) for n in range(60)),
        *(generate_words(2, 600)[7 * n :][:100] for n in range(30)),
        *([*passage, *generate_words(100 + n, n)] for n in range(30)),
        *(rng.choices(["a", "b"], k=rng.randint(1, 12)) for _ in range(60)),
        *(generate_words(3, 104)[:length] for length in (104, 84, 67)),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        " A\tB \n",
        "É b",
        "é b",
        "\n".join(base).upper(),
    ]
    rng.shuffle(texts)
    result_df = jaccard_join.group_similar(
        create_df(spark, TEXT_SCHEMA, enumerate(texts)), width, percent, block_tokens
    )
    assert tuples(result_df) == brute_force_clusters(texts, width, percent)


def test_large_near_duplicate_cluster_is_split_with_bounded_replication(
    spark, monkeypatch
):
    group_sizes = []
    original_link = jaccard_join._link

    def link_spy(assignments_df, *args):
        group_sizes.extend(
            count
            for (count,) in tuples(
                assignments_df.groupBy("own", "other").count(), "count"
            )
        )
        return original_link(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_link", link_spy)
    base = generate_words(0, 150)
    documents_df = create_df(
        spark,
        TEXT_SCHEMA,
        [(n, " ".join(mutate_words(base, n, 1))) for n in range(2000)],
    )
    assert set(
        tuples(
            jaccard_join.group_similar(documents_df, block_tokens=50 * 1024),
            "component_id",
        )
    ) == {(0,)}
    assert max(group_sizes) < 100 and sum(group_sizes) < 4 * 2000


def test_small_candidate_groups_are_packed_into_full_blocks_without_splitting(spark):
    block_expr = "named_struct('group', id div 2, 'part', 0L)"
    assignments_df = spark.range(5000).selectExpr(
        "id", "1024 AS load", f"{block_expr} AS own", f"{block_expr} AS other"
    )
    block_ids = [
        block_id
        for _, block_id in tuples(
            assign_to_traversals(assignments_df, block_tokens=1 << 20),
            "id",
            "lower.group",
        )
    ]
    assert (
        len(block_ids) == 5000
        and len(set(block_ids)) == 5
        and block_ids[::2] == block_ids[1::2]
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_cluster(spark):
    text = " ".join(generate_words(0, 100))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "b"),
        (None, "c"),
    ]
    documents_df = create_df(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS row", "3 AS component_id"
    )
    expected = [
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (9, max("ab", key=lambda text: sha256(text.encode()).digest())),
    ]
    assert tuples(jaccard_join.drop_near_duplicates(documents_df)) == [
        (*row, 1, 2, 3) for row in expected
    ]
