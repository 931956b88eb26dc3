import random
import re
from collections import Counter
from itertools import product

import regex
from pyspark.sql import functions as F

from lexloom.llm import quality_rules
from lexloom.llm.decision_lists import first_matching_rule, learn_decision_list
from lexloom.llm.quality_rules import BASE_RULES
from lexloom.llm.text_statistics import text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words
from tests.support import collect_dicts, create_df, get_physical_plan, tuples

EXAMPLE_SCHEMA = "x double, y double, noise double, good boolean, held_back boolean"


def compute_text_stats(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": len(regex.findall(r"\p{Lu}", text)),
        "n_non_letters": len(regex.findall(r"[^\p{L}\p{M}]", "".join(words))),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def test_statistics_and_base_rules_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a\n", "b ", "a\x01 ", "1 ", "10\t", "# ", "A", "\n"]
    half_repeated = [*generate_words(1, 13) * 2, *map(str, range(26))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 70)) for n in range(300)),
    ]
    texts += [
        " ".join(words)
        for words in (
            generate_words(0, 49),
            generate_words(0, 50),
            half_repeated,
            half_repeated[:-1],
        )
    ]
    documents_df = create_df(spark, TEXT_SCHEMA, enumerate(texts)).selectExpr(
        "*", "7 AS n_words", "7 AS row", "7 AS statistics"
    )

    evaluated_df = quality_rules.apply_rules(documents_df, BASE_RULES)
    rows = sorted(collect_dicts(evaluated_df), key=lambda row: row["doc_id"])
    assert [row["statistics"] for row in rows] == [
        compute_text_stats(text or "") for text in texts
    ]
    assert [row["rejected_by"] for row in rows[-4:]] == [
        "n_words < 50",
        None,
        None,
        "repeat_word_share > 0.5",
    ]
    assert {(row["n_words"], row["row"]) for row in rows} == {(7, 7)}

    passing_df = quality_rules.keep_passing(documents_df, BASE_RULES)
    assert passing_df.columns == documents_df.columns
    assert tuples(passing_df, "doc_id") == [
        (row["doc_id"],) for row in rows if not row["rejected_by"]
    ]
    assert not re.search(
        "Python|Pandas|InArrow|Exchange", get_physical_plan(passing_df)
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *words: -F.length(words[0]).cast("bigint")
    )
    texts = [
        "a b c d e f",
        "a b c x a b d y a b c",
        " ".join(generate_words(0, 400) + generate_words(0, 7)),
    ]
    counts_df = create_df(spark, TEXT_SCHEMA, enumerate(texts)).select(
        "doc_id", text_statistics("text").n_repeat_words.alias("n")
    )
    assert [count for _, count in tuples(counts_df)] == [0, 6, 14]


def test_recovers_ground_truth_rules_despite_label_noise(spark):
    rng = random.Random(0)
    points = [
        (rng.random(), rng.random(), rng.choice([None, rng.random()]))
        for _ in range(3000)
    ]
    true_labels = [not (x > 0.8 or (x <= 0.3 and y > 0.6)) for x, y, _ in points]
    noisy_rows = [
        (*point, true_labels[n] != (rng.random() < 0.03), n % 3 == 0)
        for n, point in enumerate(points)
    ]

    rules = learn_decision_list(
        create_df(spark, EXAMPLE_SCHEMA, noisy_rows[:2000]), ["x", "y", "noise"]
    )
    test_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [(*point, label) for point, label in zip(points[2000:], true_labels[2000:])],
    )
    assert (
        test_df.where(first_matching_rule(rules).isNull() != test_df.good).count() < 20
    )
    assert 2 <= len(rules) <= 4 and any(len(rule.conditions) > 1 for rule in rules)


def test_learned_rules_generalize_to_unlabeled_documents(spark):
    # Synthetic low-quality data: every fourth text is uppercase.
    texts = [" ".join(generate_words(n, 60 + n)) for n in range(120)]
    rows = [(n, text if n % 4 else text.upper()) for n, text in enumerate(texts)]
    documents_df = create_df(spark, TEXT_SCHEMA, [*rows, (200, None)])
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (0, 1),
        (81, None),
        (200, 0),
        (999, 0),
        (None, 1),
    ]
    rules = quality_rules.learn_rules(
        documents_df, create_df(spark, "doc_id bigint, quality int", labels)
    )
    assert (
        re.fullmatch(r"capital_share > 0\.\d", str(rules[-1]))
        and tuple(rules[:-1]) == BASE_RULES
    )
    assert tuples(quality_rules.keep_passing(documents_df, rules), "doc_id") == [
        (n,) for n in range(120) if n % 4
    ]


def test_rule_count_and_length_are_limited_only_by_training_data(spark):
    flags = [f"f{n:02d}" for n in range(17)]
    conjunction_rows = [
        (*bits, *[0] * 13, not all(bits)) for bits in product([0, 1], repeat=4)
    ]
    single_flag_rows = [
        (*[None] * 4, *(int(n == active_flag) for n in range(4, 17)), False)
        for active_flag in range(4, 17)
    ]
    schema = ", ".join(
        [*(f"{flag} int" for flag in flags), "good boolean", "held_back boolean"]
    )
    examples_df = create_df(
        spark,
        schema,
        [
            (*row, is_holdout)
            for row in conjunction_rows + single_flag_rows
            for is_holdout in (False, True)
        ],
    )
    rules = learn_decision_list(examples_df.coalesce(1), flags, min_support=2)
    # All single-flag rules score equally, so ties are broken by feature name.
    assert list(map(str, rules)) == [
        *(f"{f} > 0.5" for f in flags[4:]),
        " AND ".join(f"{f} > 0.5" for f in flags[:4]),
    ]
