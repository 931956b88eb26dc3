from collections import Counter

import pytest
import regex

from lexloom.llm.language_id import learn_profiles
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA
from tests.support import create_df, tuples

EXAMPLES = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
    ("en", "This is what they thought of the weather."),
    ("de", "Der schnelle braune Fuchs springt über den faulen Hund und schläft nicht."),
    ("ru", "Съешь же ещё этих мягких французских булок, да выпей чаю."),
    ("hi", "यह एक छोटा सा वाक्य है।"),
    ("xx", "123"),
    ("yy", None),
    (None, "zzzz zzzz zzzz"),
]


def build_ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ]
    words = ["".join(letter.lower()[0] for letter in word) for word in words]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_nearest_language(text, size):
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    text_profile = build_ngram_profile([text], size)
    scores = {}
    for language in ("de", "en", "hi", "ru"):
        lang_profile = build_ngram_profile(
            [example for lang, example in EXAMPLES if lang == language], size
        )
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(text_profile)
        )
        scores[language] = 1 - distance / (size * len(text_profile))
    return max(scores, key=scores.get), pytest.approx(max(scores.values()))


def run_language_id(spark, examples, texts, **options):
    profiles = learn_profiles(
        create_df(spark, "lang string, text string", examples).repartition(3), **options
    )
    predictions_df = create_df(spark, TEXT_SCHEMA, enumerate(texts)).withColumn(
        "guess", profiles.identify("text")
    )
    return [
        row[1:] for row in tuples(predictions_df, "doc_id", "guess.lang", "guess.score")
    ]


def test_languages_and_scores_match_reference_implementation(spark, scattered):
    texts = [
        *EDGE_CASE_TEXTS,
        "THE OTHER DOG",
        "schläft der Hund",
        "ещё чаю",
        "छोटा वाक्य",
        "\N{COMBINING ACUTE ACCENT}",
    ]
    predictions = run_language_id(spark, EXAMPLES, texts, size=60)
    assert predictions == [predict_nearest_language(text, 60) for text in texts]
    assert [lang for lang, _ in predictions[-5:]] == ["en", "de", "ru", "hi", "und"]


def test_long_text_is_not_truncated(spark):
    assert (
        run_language_id(
            spark, EXAMPLES, ["the other dog " * 2000 + EXAMPLES[3][1] * 9000], size=60
        )[0][0]
        == "ru"
    )


def test_ties_break_alphabetically_and_empty_training_set_returns_und(spark):
    assert run_language_id(
        spark, [("b", "same"), ("a", "same"), ("a", "same")], ["same"]
    ) == [("a", 1.0)]
    assert run_language_id(spark, [], ["same"]) == [("und", 0.0)]


def test_exceeding_max_languages_raises_instead_of_truncating(spark):
    examples_df = create_df(spark, "lang string, text string", EXAMPLES).selectExpr(
        "*", "1 AS gram", "2 AS count"
    )
    profiles = learn_profiles(examples_df, size=20, max_languages=4)
    assert (
        profiles.languages == ["de", "en", "hi", "ru"]
        and (profiles.ranks < 20).sum() == 80
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        learn_profiles(examples_df, size=20, max_languages=3)
