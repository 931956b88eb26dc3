import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.llm import source_divergence
from lexloom.llm.batches import lengths_to_offsets
from lexloom.llm.run_lengths import RunLengthColumns, encode_runs
from lexloom.llm.source_divergence import audit_sources
from lexloom.llm.term_counts import count_terms
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.support import create_df, tuples

SCHEMA = "lang string, source string, text string"
COLUMNS = ("lang", "source", "rank", "item", "value")


def brute_force_divergence(rows, min_documents):
    """Compute pairwise source divergences and the top overrepresented terms from dense term frequencies."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_frequencies[lang].update(set(terms))

    def compute_frequencies(counts, vocabulary):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    def rank_descending(values):
        return enumerate(
            sorted(values.items(), key=lambda item: (-item[1], item[0].encode())),
            start=1,
        )

    pairs, top_terms = [], []
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_count in doc_frequencies[lang].items()
            if doc_count >= min_documents
        ]
        q, source_freqs = compute_frequencies(
            sum(source_counts.values(), Counter()), vocabulary
        ), {
            name: compute_frequencies(source_counts[name], vocabulary)
            for name in source_counts
        }
        for name, p in source_freqs.items():
            divergences = {
                other: sum(compute_term_divergences(p, source_freqs[other]).values())
                for other in source_freqs
                if other != name
            }
            overrepresented = {
                term: value
                for term, value in compute_term_divergences(p, q).items()
                if source_counts[name][term] and p[term] > q[term]
            }
            pairs += [
                (lang, name, rank, *item) for rank, item in rank_descending(divergences)
            ]
            top_terms += [
                (lang, name, rank, *item)
                for rank, item in rank_descending(overrepresented)
                if rank <= 10
            ]
    return sorted(pairs), sorted(top_terms)


def runs_of(values):
    return [
        (next(run)[0], value)
        for value, run in groupby(enumerate(values), key=lambda entry: entry[1])
    ]


@pytest.mark.parametrize(
    ("min_documents", "block_terms", "tile_sources"), [(10, 8192, 64), (2, 37, 3)]
)
def test_audit_matches_brute_force(
    spark, scattered, min_documents, block_terms, tile_sources
):
    choice = random.Random(0).choice
    sources = ["hot"] * 6 + [None, "", "a", "b", "c", "\uffff", "😀"]
    rows = [
        (
            choice(["x", "x", "y", None, ""]),
            choice(sources),
            " ".join(generate_words(n, n % 70)),
        )
        for n in range(400)
    ]
    rows += [("x", choice(sources), text) for text in EDGE_CASE_TEXTS * 10]
    rows += [
        ("x", "wordless", "123"),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
        *[("lone", "a", "Tied TIE")] * 10,
    ]
    documents = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS value", "NULL AS doc_id"
    )

    audit = audit_sources(
        documents.repartition(5),
        min_documents,
        block_terms=block_terms,
        tile_sources=tile_sources,
    )
    assert (
        tuples(audit.pairs, *COLUMNS),
        tuples(audit.terms, *COLUMNS),
    ) == brute_force_divergence(rows, min_documents)


def test_sorted_vocabulary_produces_few_long_runs(spark):
    words = sorted({word.lower().strip(".") for word in generate_words(0, 9000)})
    rows = [("x", f"every {step}", " ".join(words[::step])) for step in (1, 2, 3)]
    profiles = source_divergence._build_term_profiles(
        count_terms(create_df(spark, SCHEMA, rows)), min_documents=1
    )
    run_counts_df = source_divergence._build_run_length_columns(
        profiles, len(words)
    ).selectExpr("source", "length", "size(runs)")
    assert tuples(run_counts_df) == [
        (source, len(words), num_runs)
        for (_, source, _), num_runs in zip(rows, [1, 2, 4])
    ]


def test_scaled_frequency_is_exact_beyond_64_bits(spark):
    count, total = 2**61 + 1, 3 * 2**60 + 7
    counts_df = create_df(
        spark, "count bigint, total bigint, terms bigint", [(count, total, 3)]
    )
    frequency_df = counts_df.select(
        source_divergence._scaled_frequency("count", "total")
    )
    assert tuples(frequency_df) == [(1 + 10**9 * (count + 2) // (total + 6),)]


def test_encode_runs_produces_minimal_runs(spark):
    columns = [
        [1 + (n // 3**position) % 3 for position in range(5)] for n in range(3**5)
    ]
    rows = [
        (n, [entry for entry in enumerate(column) if entry[1] != 1] or None)
        for n, column in enumerate(columns)
    ]
    sparse_df = create_df(
        spark, "n int, entries array<struct<place: int, value: int>>", rows
    ).selectExpr("*", "5 AS length")
    actual = tuples(
        sparse_df.select("n", encode_runs("entries", "1", "length").alias("runs"))
    )
    assert [[tuple(run.values()) for run in runs] for _, runs in actual] == list(
        map(runs_of, columns)
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=9, max_size=9), min_size=2, max_size=5
    )
)
def test_sums_with_evaluates_once_per_run_intersection(dense_columns):
    runs = list(map(runs_of, dense_columns))
    evaluation_counts = []
    columns = RunLengthColumns(
        *np.concatenate(runs).T, lengths_to_offsets(list(map(len, runs))), length=9
    )
    sums = columns.sums_with(
        0, 1, lambda p, q: evaluation_counts.append(len(p)) or 10 * p + q * q
    )
    assert sums.tolist() == [
        sum(10 * p + q * q for p, q in zip(dense_columns[0], other))
        for other in dense_columns[1:]
    ]
    assert evaluation_counts == [
        sum(len(runs_of(zip(dense_columns[0], other))) for other in dense_columns[1:])
    ]
