from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.llm import nnls, packing
from lexloom.llm.packing_plan import best_fit_decreasing, plan_patterns
from tests.support import collect_dicts, create_df


@pytest.mark.parametrize("seed", range(20))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    columns = rng.integers(30, size=(10 + 20 * seed, 3))
    weights = rng.random(30)
    target = rng.integers(99, size=30)
    matrix = np.array([np.bincount(rows, minlength=30) for rows in columns]).T
    solution = nnls.solve(columns, weights, target)
    neg_gradient = matrix.T @ (weights * (target - matrix @ solution))
    assert solution.min() >= 0 and np.count_nonzero(solution) <= 30
    assert neg_gradient.max() < 1e-5 and np.abs(neg_gradient[solution > 0]).max() < 1e-5


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_assigns_every_chunk_exactly_once(counts):
    plan = plan_patterns(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += n_sequences
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def brute_force_min_sequences(lengths, capacity, loads=()):
    """Return the minimum sequence count by trying each chunk in every open sequence and in a new one."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:n], load + lengths[0], *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_plans_are_close_to_brute_force_optimum():
    gap_counts = Counter()
    for lengths in np.random.default_rng(0).integers(1, 10, size=(100, 8)):
        optimum = brute_force_min_sequences(lengths.tolist(), 12)
        histogram = np.bincount(lengths, minlength=13)
        gap_counts[plan_patterns(histogram).total() - optimum] += 1
        assert plan_patterns(1000 * histogram).total() <= 1.1 * 1000 * optimum
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 90


def test_nnls_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert plan_patterns(histogram) == {(4, 3, 3): 600}
    assert best_fit_decreasing(histogram).total() == 700


@pytest.mark.parametrize(("window", "resolution"), [(32, 1024), (50, 16)])
def test_documents_round_trip_through_packed_sequences(
    spark, scattered, window, resolution
):
    rng = np.random.default_rng(0)
    lengths = [
        0,
        window - 1,
        window,
        40 * window,
        *rng.integers(80, size=200),
        *[9] * 100,
    ]
    documents = [
        (n, rng.integers(2, 1 << 32, size=size, dtype="<u4").tobytes())
        for n, size in enumerate(lengths)
    ]
    documents += [documents[5], (None, None)]
    chunks_df = packing.split_into_chunks(
        create_df(spark, "doc_id bigint, ids binary", documents), window, end_id=1
    )
    colliding_columns_df = chunks_df.selectExpr(
        "*", "-1 AS offset", "7 AS size", "7 AS turn", "7 AS row"
    )
    assigned_df = packing.assign_chunks_to_sequences(
        colliding_columns_df, window, resolution
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(
            packing.build_sequences(assigned_df, window, padding_id=0)
        )
    }

    recovered_tokens = Counter()
    for chunk in collect_dicts(assigned_df):
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")[
            chunk["offset"] :
        ][: chunk["length"]]
        recovered_tokens.update(
            (chunk["doc_id"], position, token)
            for position, token in enumerate(ids.tolist(), chunk["start"])
        )
        assert chunk["size"] == chunk["turn"] == chunk["row"] == 7
    documents_with_eos = [
        (doc_id, [*np.frombuffer(ids or b"", "<u4").tolist(), 1])
        for doc_id, ids in documents
    ]
    assert recovered_tokens == Counter(
        (doc_id, position, token)
        for doc_id, ids in documents_with_eos
        for position, token in enumerate(ids)
    )

    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        n_tokens = sum(sequence["lengths"])
        assert (np.frombuffer(sequence["ids"], "<u4") > 0).tolist() == [
            True
        ] * n_tokens + [False] * (window - n_tokens)
    assert recovered_tokens.total() / (window * len(sequences)) > (
        0.98 if resolution > window else 0.85
    )


@pytest.mark.parametrize("length", [None, 9])
def test_null_or_oversized_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.assign_chunks_to_sequences(
            create_df(
                spark, "doc_id bigint, start bigint, length bigint", [(1, 0, length)]
            ),
            8,
        )
