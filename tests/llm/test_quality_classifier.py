import numpy as np
import pytest
from pyspark.sql import functions as F

from lexloom.llm import byte_cnn
from lexloom.llm.quality_classifier import train_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words
from tests.support import create_df, tuples

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam.
SPAM = " $$$ WIN!!! ### " * 6


def text(n, length=80):
    """Generate a synthetic text, inserting a spam passage when n is a multiple of 3."""
    words = generate_words(n, length)
    return " ".join(
        words if n % 3 else [*words[: n % length], SPAM, *words[n % length :]]
    )


@pytest.mark.parametrize("length", [0, 1, 71, 72, 73, 136, 137, 250])
def test_every_window_is_fully_contained_in_a_chunk(length):
    data = bytes(range(length))
    chunks = byte_cnn.Chunks.cut([b"before", data, b"after"])
    data_chunks = [bytes(row) for row in chunks.rows[1:-1]]
    assert chunks.counts.tolist() == [1, len(data_chunks), 1] and all(
        chunk.rstrip(b"\xff") in data for chunk in data_chunks
    )
    assert all(
        any(data[start : start + byte_cnn.WIDTH] in chunk for chunk in data_chunks)
        for start in range(length)
    )


def test_probabilities_match_reference_forward_pass():
    texts = [b"", *(text(n, 10 * n).encode() for n in range(1, 5))]
    network = byte_cnn.train(texts, np.arange(5) % 3 > 0, steps=5, seed=0)
    width = byte_cnn.WIDTH

    def encode_chunk(chunk):
        windows = [
            network.embedding[chunk[start : start + width]].ravel()
            for start in range(len(chunk) - width + 1)
        ]
        max_pooled = [
            max(weights @ window for window in windows) for weights in network.filters
        ]
        return np.tanh(
            (max_pooled + network.filter_bias) @ network.hidden + network.hidden_bias
        )

    def predict_probability(data):
        chunk_features = list(map(encode_chunk, byte_cnn.Chunks.cut([data]).rows))
        logit = (
            np.r_[np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)]
            @ network.output
            + network.output_bias[0]
        )
        return 1 / (1 + np.exp(-logit))

    assert network.probabilities(texts) == pytest.approx(
        list(map(predict_probability, texts)), abs=1e-6
    )


def test_gradients_match_finite_differences():
    texts = [text(n, 40).encode() for n in range(6)] + [b""]
    labels = np.arange(7) % 3 > 0
    network = byte_cnn.train(texts, labels, steps=3, seed=0)
    rng = np.random.default_rng(0)

    def compute_loss(name, delta):
        scores = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-4 * np.sign(gradient) * rng.random(gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=0.02), name


def test_classifies_unseen_texts_including_spam_at_end_of_long_text(spark):
    long_text = " ".join(generate_words(0, 30_000))
    texts = [*map(text, range(200)), long_text, long_text + SPAM, *EDGE_CASE_TEXTS]
    documents_df = create_df(spark, TEXT_SCHEMA, enumerate(texts)).selectExpr(
        "*", "7 AS good", "7 AS quality"
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 3 > 0)) for n in range(120)] + [(121, None), (None, 0)],
    )

    def train_and_score(df):
        classifier = train_classifier(df, labels_df, steps=150)
        return [
            score for _, score in tuples(df.select("doc_id", classifier.score("text")))
        ]

    scores = train_and_score(documents_df)
    assert [score > 0.5 for score in scores[120:202]] == [
        n % 3 > 0 for n in range(120, 200)
    ] + [True, False]
    assert all(0 <= score <= 1 for score in scores) and scores[202] == scores[203]
    assert train_and_score(documents_df.repartition(7)) == pytest.approx(
        scores, abs=1e-8
    )


def test_training_sample_respects_example_and_byte_limits_without_truncating_texts(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(byte_cnn, "train", lambda texts, *_: samples.append(texts))
    documents_df = create_df(
        spark, TEXT_SCHEMA, [(n, "x" * 100) for n in range(50)] * 2
    )
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(50)])
    train_classifier(documents_df, labels_df, max_examples=20)
    train_classifier(documents_df, labels_df, max_bytes=750)
    assert samples == [[b"x" * 100] * 20, [b"x" * 100] * 7]


def test_sampling_skips_text_exceeding_remaining_byte_budget_and_continues(
    spark, monkeypatch
):
    sampled_texts = []
    monkeypatch.setattr(
        byte_cnn, "train", lambda texts, *_: sampled_texts.extend(texts)
    )
    third_sampled_id = spark.range(500).orderBy(F.xxhash64("id")).take(3)[-1].id
    documents_df = create_df(
        spark,
        TEXT_SCHEMA,
        [(n, "x" * (99_900 if n == third_sampled_id else 100)) for n in range(500)],
    )
    train_classifier(
        documents_df,
        create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(500)]),
        max_bytes=100_000,
    )
    assert sampled_texts == [b"x" * 100] * 499


def test_empty_or_single_class_training_set_gives_constant_prediction():
    texts = [text(n).encode() for n in range(4)]
    assert (
        byte_cnn.train([], np.zeros(0, bool), 20, 0).probabilities(texts).tolist()
        == [0.5] * 4
    )
    assert (
        byte_cnn.train(texts[:2], np.ones(2, bool), 40, 0).probabilities(texts).min()
        > 0.9
    )
