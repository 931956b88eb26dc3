r"""Pre-tokenize text into the words within which byte-level BPE applies merges.

The words are the matches of the standard GPT-2 pattern, computed with vectorized operations over a batch of texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from collections.abc import Container

import numpy as np
import pyarrow as pa
import tokenizers

from lexloom.llm.batches import to_code_points, map_characters, lengths_to_offsets
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITE_SPACE = 0
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_words(
    segments: list[str], atomic_segments: Container[str]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the UTF-8 words of all segments and each segment's word offsets. `atomic_segments` are never split."""
    # Pad the text so every rule can safely look ahead two characters.
    text = "".join(segments) + "  "
    code_points = to_code_points(text)
    segment_offsets = lengths_to_offsets([len(segment) for segment in segments])
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[segment_offsets] = True

    is_word_start = _find_word_starts(code_points, is_boundary)
    for index, segment in enumerate(segments):
        if segment in atomic_segments:
            is_word_start[segment_offsets[index] + 1 : segment_offsets[index + 1]] = (
                False
            )
    word_starts = np.flatnonzero(is_word_start[: segment_offsets[-1] + 1])

    data = text.encode()
    char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(char_byte_offsets[word_starts]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(word_starts) - 1, buffers
    ), np.searchsorted(word_starts, segment_offsets)


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    char_classes = _classify_characters(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, it becomes that word's prefix.
    is_whitespace = char_classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(suffix) + 1] = True
    return is_word_start


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return the index of each code point's character class in `_CHAR_CLASS_PATTERNS`, or -1 if none matches.

    Regex engines disagree on recently assigned Unicode characters, so this uses the `tokenizers` engine that the
    vocabularies are trained with.
    """
    splitters = [
        tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed")
        for pattern in _CHAR_CLASS_PATTERNS
    ]

    def classify(character: str) -> int:
        return next(
            (
                char_class
                for char_class, splitter in enumerate(splitters)
                if not splitter.pre_tokenize_str(character)
            ),
            -1,
        )

    return map_characters(code_points, classify, np.int8)
