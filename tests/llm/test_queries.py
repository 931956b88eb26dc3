"""End-to-end tests for the queries and the corpus pipeline on sample and empty tables."""

import html
import os
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexloom.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    run_corpus_sql,
    mutate_words,
    generate_words,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    run_cases_concurrently,
    tuples,
)

QUERIES = [
    queries.group_near_duplicates,
    queries.deduplicate_embeddings,
    queries.apply_quality_rules,
    queries.score_quality,
    queries.audit_source_divergence,
    queries.pack_documents,
    queries.write_token_files,
    queries.shard_documents,
    queries.identify_languages,
    queries.extract_main_texts,
    queries.tokenize_documents,
    queries.filter_urls,
]


@pytest.fixture(scope="module")
def result_of(spark, sample):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, sample)), query
            )
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(sample, "documents")}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicate_embeddings, queries_sql.EMBEDDING_DUPLICATES),
        (queries.group_near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.filter_urls, queries_sql.URL_VERDICTS),
        (queries.audit_source_divergence, queries_sql.SOURCE_DIVERGENCE),
    ],
    ids=["embeddings", "near duplicates", "urls", "sources"],
)
def test_results_match_reference_sql(result_of, sample, query, sql):
    assert_same_rows(result_of(query), run_corpus_sql(sample, sql))


def test_shards_are_balanced_and_contain_all_documents(result_of, texts):
    rows = result_of(queries.shard_documents)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (n % 8, n // 8) for n in range(len(texts))
    }


def test_language_identification_accuracy_on_holdout_set(result_of, sample):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_rows(sample, "documents")
        if row["lang"] and row["text"]
    }
    rows = result_of(queries.identify_languages)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_langs
    ]
    assert (
        fmean(row["lang_pred"] == true_langs[row["doc_id"]] for row in holdout_rows)
        > 0.97
    )


def test_extracted_main_text_matches_article_content(result_of, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page.pop("html") or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(result_of(queries.extract_main_texts), expected)


def test_token_digests_match_reference_tokenizer(result_of, texts, ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, token_ids)), texts[doc_id])
            ),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert sorted(
        tuple(row.values()) for row in result_of(queries.tokenize_documents)
    ) == sorted(expected)


def test_token_files_match_reference_tokenizer_in_document_order(result_of, ids):
    ids_with_eos = {
        doc_id: np.array([*token_ids, 0], "<u4")
        for doc_id, token_ids in sorted(ids.items())
    }
    starts = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), crc32(token_ids))
        for (doc_id, token_ids), start in zip(ids_with_eos.items(), starts)
    ]
    assert (
        sorted(tuple(row.values()) for row in result_of(queries.write_token_files))
        == expected
    )


def test_packing_includes_each_token_once_with_low_padding(result_of, ids):
    packed_counts = Counter()
    sequences = defaultdict(list)
    for chunk in sorted(
        result_of(queries.pack_documents), key=lambda chunk: chunk["start"]
    ):
        token_ids = np.array([*ids[chunk["doc_id"]], 0], "<u4")
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 1024
        )
    assert packed_counts.total() > 0.98 * 1024 * len(sequences)


def test_quality_rules_match_sql_statistics_and_labels(result_of, sample):
    rows = result_of(queries.apply_quality_rules)
    expected = run_corpus_sql(sample, queries_sql.BASE_TEXT_STATISTICS)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    quality = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    assert (
        fmean(
            row["kept"]
            for row in rows
            if quality.get(row["doc_id"]) == 1 and not row["base_failed"]
        )
        > 0.98
    )
    assert fmean(row["kept"] for row in rows if quality.get(row["doc_id"]) == 0) < 0.05


def test_quality_classifier_recall_on_holdout_set(result_of, sample):
    quality = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = result_of(queries.score_quality)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        holdout_rows = [
            row
            for row in rows
            if row["held_out"] and quality.get(row["doc_id"]) == label
        ]
        assert fmean(row["predicted"] == label for row in holdout_rows) >= min_recall


def test_holdout_labels_and_languages_do_not_leak_into_predictions(
    spark, result_of, sample, tmp_path
):
    def corrupt_holdout_rows(table_name, num_folds, holdout_fold, **overrides):
        rows = read_rows(sample, table_name)
        return [
            (
                row | overrides
                if crc32(str(row["doc_id"]).encode()) % num_folds == holdout_fold
                else row
            )
            for row in rows
        ]

    documents = corrupt_holdout_rows("documents", 4, 2, lang="xx")
    labels = corrupt_holdout_rows("labels", 5, 0, quality=0)
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    for query in (queries.identify_languages, queries.score_quality):
        assert_same_rows(query(spark, data_dir), result_of(query))


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    clean = [generate_words(n, 150) for n in range(60)]
    # Add synthetic low-quality documents, a too-short document, an exact duplicate and a near duplicate.
    low_quality = [
        [f"{word.upper()}!!" for word in generate_words(n, 150)] for n in range(60, 80)
    ]
    texts = [
        *map(
            " ".join,
            [
                *clean,
                *low_quality,
                generate_words(99, 40),
                clean[0],
                mutate_words(clean[1], 0, 1),
            ],
        ),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, int(n < 60)) for n in range(10, 70)]
    data_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), (2, texts[2])], labels=labels
    )

    docs_df, ids_by_stage = (
        queries.read_table(spark, data_dir, "documents").selectExpr(
            "*", "7 AS row", "7 AS score"
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "row",
            "score",
        ]
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append([doc_id for (doc_id,) in tuples(docs_df, "doc_id")])
    assert {doc_id for doc_id in ids_by_stage[0] if doc_id < 83} == {
        *range(60),
        80,
        81,
        82,
    }
    assert ids_by_stage[1] == sorted([*range(60), 2, 81, 82])
    assert ids_by_stage[2] == ids_by_stage[3] == list(range(60))
    assert tuples(corpus_pipeline.run(spark, data_dir)) == tuples(docs_df)


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path / "tables", documents=enumerate("abc"))
    work_dir = f"{tmp_path}/work"
    stage_calls = []

    def make_filter_stage(condition):
        return lambda spark, docs_df, data_dir: stage_calls.append(
            condition
        ) or docs_df.where(condition)

    failing_condition = "assert_true(doc_id < 2, 'stopped') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage("doc_id > 0")),
            ("second", make_filter_stage(failing_condition)),
        ],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, data_dir, work_dir)
    corpus_pipeline.STAGES[1] = "second", make_filter_stage("doc_id < 2")
    for _ in range(2):
        assert tuples(
            corpus_pipeline.run_resumably(spark, data_dir, work_dir), "doc_id", "text"
        ) == [(1, "b")]
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id < 2"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_resumably(spark, f"{tmp_path}/other", work_dir)


def test_packing_stage_preserves_all_tokens_of_long_and_duplicate_texts(spark):
    texts = ["again and " * 20_000, "漢字" * 5000]
    packed_df = corpus_pipeline.pack(
        spark, create_df(spark, TEXT_SCHEMA, [*enumerate(texts)] * 2), "unused"
    )
    lengths = np.diff(queries.load_codec().encode_texts(texts)[1])
    assert tuples(packed_df.groupBy("doc_id").sum("length")) == list(
        enumerate(2 * (lengths + 1))
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_cases_concurrently(
        request,
        test_empty_tables_give_no_rows,
        spark,
        write_corpus(tmp_path_factory.mktemp("empty")),
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, *QUERIES])
def test_empty_tables_give_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
