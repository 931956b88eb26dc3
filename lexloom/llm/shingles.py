"""Hashed word shingle sets for measuring document similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from lexloom.llm.batches import lengths_to_offsets, vectorized, sanitize_text
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of all `shingle_size`-word shingles in the full text.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_size` words
    produces a single shingle of all its words. Null or a text with no words produces an empty array.
    """
    return vectorized(
        lambda texts: _compute_shingle_sets(texts, shingle_size), "array<bigint>"
    )(sanitize_text(text))


def _compute_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded_words = token_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    word_hashes = word_hashes[encoded_words.indices.to_numpy()[is_word]]
    text_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ].tolist()

    # `ngram_hashes[n][i]` is the hash of the n-gram starting at word i.
    ngram_hashes = [np.zeros(len(word_hashes) + 1, np.uint64)]
    for length in range(shingle_size):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append((mixed ^ mixed >> np.uint64(32)) + word_hashes[length:])
    shingle_sets = []
    for start, stop in zip(text_offsets, text_offsets[1:]):
        length = min(shingle_size, stop - start)
        shingles = np.sort(
            ngram_hashes[length][start : stop - length + (length > 0)].view(np.int64)
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )
