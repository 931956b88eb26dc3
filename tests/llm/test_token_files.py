import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    bits_needed,
    pack,
    unpack,
)
from lexloom.llm.token_files import TokenDataset
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words
from tests.support import create_df, tuples

EOS_TOKEN_ID = 256


def write(documents, path, **size_options):
    """Write a token dataset using byte-level tokens plus an EOS token, which requires nine bits per ID."""

    def encode(texts):
        encoded_texts = [text.encode() for text in texts]
        return np.frombuffer(b"".join(encoded_texts), np.uint8).astype(
            np.int32
        ), np.cumsum([0, *map(len, encoded_texts)])

    return TokenDataset.write(
        documents, str(path), encode, EOS_TOKEN_ID + 1, EOS_TOKEN_ID, **size_options
    )


def make_token_file(documents, bits, block_size):
    writer = TokenFileWriter(buffer := io.BytesIO(), bits, block_size)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return buffer.getvalue()


def test_uses_minimal_bit_width_and_rejects_out_of_range_ids():
    assert list(
        map(bits_needed, [1, 2, 3, 32_000, 50_257, 65_536, 65_537, 1 << 32])
    ) == [1, 1, 2, 15, 16, 16, 17, 32]
    for invalid_id in (-1, 8):
        with pytest.raises(ValueError, match="3 bits"):
            pack(np.array([0, invalid_id]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_bytes_match_little_endian_integer(bits):
    ids = [(1 << bits) - 1, *(random.Random(n).getrandbits(bits) for n in range(76))]
    data = sum(value << bits * n for n, value in enumerate(ids)).to_bytes(
        -(-bits * len(ids) // 8), "little"
    )
    assert pack(np.array(ids), bits) == data
    assert unpack(data, bits, len(ids)).tolist() == ids


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2047), min_size=1)),
    st.integers(1, 9),
    st.integers(0, 60),
    st.integers(0, 60),
)
def test_reads_arbitrary_token_ranges_and_documents(documents, block_size, start, stop):
    reader = TokenFileReader(
        pa.BufferReader(make_token_file(documents, 11, block_size))
    )
    assert reader.ids(start, stop).tolist() == sum(documents, [])[start:stop]
    assert [reader.document(n).tolist() for n in range(len(documents) + 1)] == [
        *documents,
        [],
    ]


def test_random_access_reads_only_required_bytes():
    class RecordingReader(pa.BufferReader):
        sizes = []

        def read_at(self, size, offset):
            self.sizes.append(size)
            return super().read_at(size, offset)

    reader = TokenFileReader(
        RecordingReader(make_token_file([range(1000)] * 100, 10, 4096))
    )
    RecordingReader.sizes.clear()
    assert reader.ids(54_321, 54_329).tolist() == list(range(321, 329))
    assert RecordingReader.sizes == [11]


def test_rejects_truncated_or_corrupted_file():
    # The file is deliberately corrupted below.
    data = make_token_file([[1, 2, 3]], 8, 9)
    with pytest.raises(ValueError, match="cut off"):
        TokenFileReader(pa.BufferReader(data[:-1]))
    with pytest.raises(ValueError, match="damaged"):
        list(TokenFileReader(pa.BufferReader(b"\7" + data[1:])).blocks())


def test_edge_case_corpus_round_trips_in_order_across_files(spark, scattered, tmp_path):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, n)) for n in range(200))],
            start=-5,
        )
    ]
    rows += [
        (None, "b"),
        (None, "a"),
        (None, None),
        *[(7, "again")] * 3,
        (7, "a" * 70 + "z"),
        (7, "a" * 70 + "b"),
    ]
    random.Random(0).shuffle(rows)
    documents = create_df(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "1 AS ids", "2 AS start", "3 AS name"
    )
    write(documents, tmp_path / "with space", block_ids=500, file_bytes=5000)

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    ids = [[*(text or "").encode(), EOS_TOKEN_ID] for _, text in rows]
    expected = zip(
        accumulate(map(len, ids), initial=0), (doc_id for doc_id, _ in rows), ids
    )
    dataset = TokenDataset.open(spark, f"{tmp_path}/with space")
    stream = [token_id for token_ids in ids for token_id in token_ids]
    actual = tuples(dataset.read(), "start", "doc_id", "ids")
    assert [
        (start, doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for start, doc_id, token_bytes in actual
    ] == list(expected)
    assert (
        dataset.ids(len(stream) - 20_000, len(stream) + 1).tolist() == stream[-20_000:]
    )
    assert [dataset.document(doc_id).tolist() for doc_id in (-5, 204, 205)] == [
        [EOS_TOKEN_ID],
        ids[-1],
        [],
    ]

    file_sizes = [path.stat().st_size for path in tmp_path.rglob("*.bin")]
    assert len(file_sizes) > 20 and 9 / 8 < sum(file_sizes) / len(stream) < 1.02 * 9 / 8


def test_sequences_cover_stream_across_document_block_and_file_boundaries(
    spark, scattered, tmp_path
):
    texts = [None, "x" * 3000, *(" ".join(generate_words(n, n)) for n in range(40))]
    dataset = write(
        create_df(spark, TEXT_SCHEMA, enumerate(texts)),
        tmp_path,
        block_ids=100,
        file_bytes=300,
    )
    stream = [
        token_id
        for text in texts
        for token_id in (*(text or "").encode(), EOS_TOKEN_ID)
    ]
    for length, range_size in [(64, 200), (1000, 1), (len(stream), 1 << 22)]:
        actual = [
            (n, np.frombuffer(token_bytes, "<u4").tolist())
            for n, token_bytes in tuples(dataset.sequences(length, range_size))
        ]
        assert actual == list(
            enumerate(
                stream[start : start + length]
                for start in range(0, len(stream), length)
            )
        )
    with pytest.raises(ValueError, match="at least one id"):
        dataset.sequences(0)


def test_orphan_files_are_ignored_and_empty_write_replaces_dataset(spark, tmp_path):
    documents = create_df(spark, TEXT_SCHEMA, [(1, "a")])
    dataset = write(documents, tmp_path)
    (token_file,) = tmp_path.rglob("*.bin")
    Path(token_file.with_stem(f"{token_file.stem}0")).write_bytes(
        token_file.read_bytes()[:5]
    )
    assert dataset.read().count() == 1

    write(documents.limit(0), tmp_path)
    empty_dataset = TokenDataset.open(spark, str(tmp_path))
    assert (
        tuples(empty_dataset.read()),
        empty_dataset.ids(0, 9).tolist(),
        dataset.read().count(),
    ) == ([], [], 1)
    assert tuples(empty_dataset.sequences(8)) == []
