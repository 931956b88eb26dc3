import json
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexloom.llm.batches import runs
from lexloom.llm.bpe import BytePairCodec
from lexloom.llm.queries import VOCABULARY_FILE, load_codec
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA
from tests.support import create_df, tuples

TEXT_FRAGMENTS = [
    *"' stmdrevlS\n\t1é漢😀.!<|>",
    "  ",
    "'ll",
    "'re",
    "\xa0",
    "\x1c",
    "\u2003",
    "the",
    "<|endoftext|>",
    "aa",
]


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assert_same_ids(codec, tokenizer, texts):
    actual = [ids.tolist() for ids in runs(*codec.encode_texts(texts))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_merges_match_library_around_heap_length_threshold(codec, library):
    rng = random.Random(0)
    alphabets = ["a", "ab", "ethanoirs", "=-", " ", "0123456789", "漢字é"]
    words = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (42, 43, 127, 128, 129, 5000)
    ]
    assert_same_ids(codec, library, words)


def test_pretokenization_matches_library_across_unicode(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids(codec, library, ["'s".join(characters)])


def test_columns_round_trip(spark, codec, library):
    encoded_df = create_df(spark, TEXT_SCHEMA, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id",
        codec.encode("text").alias("ids"),
        codec.encode_binary("text").alias("packed"),
    )
    for doc_id, ids, packed, decoded in tuples(
        encoded_df.withColumn("decoded", codec.decode("ids"))
    ):
        assert decoded == (EDGE_CASE_TEXTS[doc_id] or "")
        assert (
            ids
            == np.frombuffer(packed, "<u4").tolist()
            == library.encode(decoded, add_special_tokens=False).ids
        )


def test_round_trip_preserves_duplicate_rows_and_columns_with_colliding_names(
    spark, codec
):
    input_df = create_df(spark, "text string, ids int, decoded int", [("ab", 1, 2)] * 2)
    result_df = input_df.withColumn("coded", codec.round_trip("text"))
    assert (
        tuples(result_df.selectExpr("ids", "decoded", "coded.decoded AS text"))
        == [(1, 2, "ab")] * 2
    )


def test_handles_invalid_utf8_and_token_ids(spark, codec, library):
    partial_char_ids = library.encode("😀").ids[:1]
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [64, -1, None, 99_999, 65], partial_char_ids]),
    )
    assert tuples(ids_df.select("n", codec.decode("ids"))) == [
        (0, ""),
        (1, "ab"),
        (2, library.decode(partial_char_ids)),
    ]
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert tuples(invalid_utf8_df.select(codec.decode(codec.encode("text")))) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def test_rejects_unsupported_tokenizer_config(library, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(str(path))
