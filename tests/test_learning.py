"""Test that the models beat their baselines on held-out data, without label leakage."""

import random
from collections import Counter, defaultdict

import pytest

from lexloom.learning import doc_types, link_suggestions, retries, topics
from lexloom.learning.models import ModelStore
from lexloom.session import map_concurrently
from tests.made_up import attempt, law, make_relation_row
from tests.support import collect_dicts, create_df, get_physical_plan, read_rows, tuples


def word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.fixture
def models(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def test_type_classifier_beats_baseline_without_label_leakage(spark, sample, models):
    records = read_rows(sample, "law_records")
    predictions_df = doc_types.train_and_predict_types(
        create_df(spark, "law_records", records), models
    )
    rows = collect_dicts(predictions_df)
    test_rows = [row for row in rows if row["split"] == "test"]
    train_counts = Counter(row["doc_type"] for row in rows if row["split"] == "train")
    accuracy = sum(row["predicted_type"] == row["doc_type"] for row in test_rows) / len(
        test_rows
    )
    baseline = sum(
        row["doc_type"] == max(train_counts, key=train_counts.get) for row in test_rows
    ) / len(test_rows)
    assert accuracy >= baseline + 0.1
    expected_scores = {
        "test_laws": len(test_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert models.scores() == pytest.approx(expected_scores)
    assert all(
        row["predicted_type"] in train_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )

    relabelled = [
        row | {"doc_type": "other"} if str(row["item_id"]).endswith(("0", "5")) else row
        for row in records
    ]
    retrained_df = doc_types.train_and_predict_types(
        create_df(spark, "law_records", relabelled[::-1]), models
    )
    columns = ("item_id", "predicted_type", "confidence")
    assert tuples(retrained_df, *columns) == tuples(predictions_df, *columns)


def test_type_classifier_handles_zero_or_one_training_row(spark, models):
    rows = [
        law(1, "10", title="123", doc_type="Luật"),
        law(2, "11", title="B"),
        law(3, "12"),
        law(4, "-", title="C"),
    ]
    untrained_df = doc_types.train_and_predict_types(
        create_df(spark, "law_records", rows), models
    )
    assert tuples(untrained_df) == [
        ("10", "test", "luật", None, None),
        ("11", "unlabelled", None, None, None),
    ]
    rows.append(law(5, "13", title="D", doc_type="X"))
    trained_df = doc_types.train_and_predict_types(
        create_df(spark, "law_records", rows), models
    )
    assert set(tuples(trained_df, "predicted_type", "confidence")) == {("x", 1.0)}


def test_type_classifier_handles_high_cardinality_labels(spark, models):
    rows = [
        law(n, f"{n}1", title=word(n % 300), doc_type=f"type {n % 300}")
        for n in range(900)
    ]
    actual = tuples(
        doc_types.train_and_predict_types(
            create_df(spark, "law_records", rows), models
        ),
        "doc_type",
        "predicted_type",
    )
    assert set(actual) == {(f"type {n}", f"type {n}") for n in range(300)}


def test_recovery_model_meets_auc_threshold_without_label_leakage(
    spark, sample, models
):
    attempts = read_rows(sample, "fetch_attempts")
    predictions_df = retries.train_and_predict_recovery(
        create_df(spark, "fetch_attempts", attempts), models
    )
    scores_by_label = defaultdict(list)
    for recovered, probability in tuples(
        predictions_df.where("split = 'test'"), "recovered", "probability"
    ):
        scores_by_label[recovered].append(probability)
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    ]
    assert models.scores()["roc_auc"] == pytest.approx(
        sum(pair_scores) / len(pair_scores)
    )
    assert models.scores()["roc_auc"] >= 0.65

    train_keys = {
        (row["run_id"], row["url"])
        for row in attempts
        if row["attempt_no"] == 1 and row["attempt_id"] % 5
    }
    censored = [
        row
        for row in attempts
        if row["attempt_no"] == 1 or (row["run_id"], row["url"]) in train_keys
    ]
    retrained_df = retries.train_and_predict_recovery(
        create_df(spark, "fetch_attempts", censored[::-1]), models
    )
    assert tuples(retrained_df, "attempt_id", "probability") == tuples(
        predictions_df, "attempt_id", "probability"
    )


def test_recovery_probability_defaults_to_half_without_training_rows(spark, models):
    attempts = [
        attempt(5, "a", 1, None, 0),
        attempt(5, "a", 1, None, 0),
        attempt(6, "a", 5, True, 1),
    ]
    predictions_df = retries.train_and_predict_recovery(
        create_df(spark, "fetch_attempts", attempts), models
    )
    assert tuples(predictions_df) == [(5, "a", "test", False, 0.5)]


def test_topic_model_recovers_synthetic_topics(spark):
    # Each synthetic title combines words from one subject with a few words common to all subjects.
    subjects = [
        "land plot parcel lease border zoning".split(),
        "school pupil teacher exam tuition campus".split(),
        "clinic vaccine nurse hygiene patient drug".split(),
    ]
    rng = random.Random(0)
    titles = [
        " ".join(["Quyết định on", *rng.sample(subjects[n % 3], 4)]) for n in range(150)
    ]
    records = [
        law(n, str(n), title=title)
        for n, title in enumerate([*titles, "unheard-of 2020", "-"])
    ]
    directives = [
        {"row_seq": 1, "doc_id": "0", "subject": "LAND  lease"},
        {"row_seq": 2, "subject": "no id"},
    ]
    docs_df = topics.get_document_titles(
        create_df(spark, "law_records", records),
        create_df(spark, "directive_records", directives),
    )

    actual = {
        (row["doc_kind"], int(row["doc_id"])): row
        for row in collect_dicts(topics.assign_topics(docs_df, topics=3))
    }
    assert len(actual) == 152
    assert actual.pop(("law", 150))["topic_id"] is None
    assert (
        len({(doc_id % 3, row["topic_id"]) for (_, doc_id), row in actual.items()}) == 3
    )
    assert all(
        set(row["topic_label"].split(", ")) <= set(subjects[doc_id % 3])
        for (_, doc_id), row in actual.items()
    )


def test_topic_vocabulary_keeps_rare_eligible_words(spark):
    docs_df = create_df(spark, "title string", [(word(n // 2),) for n in range(42_000)])
    assert (
        topics.assign_topics(docs_df, topics=2).where("topic_label IS NOT NULL").count()
        == 42_000
    )


def test_top_k_suggestions_are_prefix_of_larger_k_including_at_region_boundaries(spark):
    regions = {
        n: "first" if n < 100 else "second" if n < 200 else "tiny" for n in range(203)
    }
    records = [law(n, str(n), region_id=region) for n, region in regions.items()]
    # Most links point backwards, and a region's first law has no neighbours in that direction.
    links = [(n, n - offset) for n in range(60, 100) for offset in range(1, 50)]
    links += [(10, 10 + offset) for offset in range(1, 30)]
    links += [(n, "-") for n in (0, 100, 102, 150, 200)]
    relations = [
        make_relation_row(n, str(source), "Dẫn chiếu", str(target))
        for n, (source, target) in enumerate(links)
    ]

    input_dfs = create_df(spark, "law_relations", relations), create_df(
        spark, "law_records", records
    )
    top_5, top_20 = map_concurrently(
        spark,
        lambda k: tuples(link_suggestions.suggest_targets(*input_dfs, k)),
        [5, 20],
    )
    assert top_5 == [row for row in top_20 if row[2] <= 5]
    assert [row[3] for row in top_5 if row[0] in ("100", "200")] == [
        "101",
        "102",
        "103",
        "104",
        "105",
        "201",
        "202",
    ]


def test_each_link_heuristic_suggests_expected_target(spark):
    records = [law(n, str(n), title=f"Law {n}") for n in range(1, 41)]
    links = [(n, "Căn cứ", target) for n in range(10, 30) for target in (1, 2)]
    links += [(n, "Dẫn chiếu", n - 3) for n in range(10, 30)]
    links += [
        (10, "Thay thế", 20),
        (20, "Bị thay thế", 10),
        (12, "Thay thế", 25),
        (25, "Bị thay thế", 12),
    ]
    links += [(5, "Thay thế", 35), (35, "Căn cứ", 1)]
    links += [
        (35, " CĂN CỨ", "-"),
        (35, "Dẫn chiếu", ""),
        (35, "Bị thay thế", "-"),
        (99, "Căn cứ", "-"),
    ]
    relations = [
        make_relation_row(n, str(source), kind, str(target))
        for n, (source, kind, target) in enumerate(links)
    ]

    input_dfs = create_df(spark, "law_relations", relations), create_df(
        spark, "law_records", records
    )
    suggestions_df = link_suggestions.suggest_targets(*input_dfs)
    assert tuples(
        suggestions_df.where("place = 1"), "item_id", "relation_type", "title", "clue"
    ) == [
        ("35", "bị thay thế", "Law 5", "mirrored"),
        ("35", "căn cứ", "Law 2", "popular"),
        ("35", "dẫn chiếu", "Law 32", "nearby"),
    ]


def test_suggest_targets_does_not_broadcast_tables_that_scale_with_law_count(
    spark, monkeypatch
):
    captured_dfs = []
    for name in ("checkpoint", "materialize"):
        original = getattr(link_suggestions, name)
        monkeypatch.setattr(
            link_suggestions,
            name,
            lambda df, func=original: captured_dfs.append(df) or func(df),
        )
    links = [*((n, n - 1) for n in range(1, 9)), (9, "-")]
    relations = [
        make_relation_row(n, str(source), "Dẫn chiếu", str(target))
        for n, (source, target) in enumerate(links)
    ]
    input_dfs = create_df(spark, "law_relations", relations), create_df(
        spark, "law_records", [law(n, str(n)) for n in range(10)]
    )
    suggestions_df = link_suggestions.suggest_targets(*input_dfs)

    assert tuples(suggestions_df.where("place = 1"), "item_id", "relation_item_id") == [
        ("9", "8")
    ]
    plan_lines = [
        line
        for df in [*captured_dfs, suggestions_df]
        for line in get_physical_plan(df).splitlines()
    ]
    broadcast_joins = [line for line in plan_lines if "BroadcastHashJoin" in line]
    assert not [
        join
        for join in broadcast_joins
        if any(f"{key}#" in join for key in ("item_id", "serial", "rank", "step"))
    ]


def test_held_out_links_meet_top_5_hit_rate_threshold(spark, sample):
    input_dfs = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("law_relations", "law_records")
    )
    assert link_suggestions.held_out_hit_rate(*input_dfs) > 0.3
