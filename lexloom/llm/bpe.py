"""Byte-level BPE encoding and decoding as column functions.

Each task splits a slice of texts into words and encodes each distinct word once. A short word is a row in two
contiguous arrays: its tokens, and the merge rank of the boundary after each token. Every step finds each row's lowest
rank, merges that pair and updates the adjacent ranks, vectorized across all words with the same token count.
"""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.llm.batches import lengths_to_offsets, vectorized, sanitize_text
from lexloom.llm.word_splitting import split_words
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_MERGE = np.iinfo(np.int32).max
# Scanning is quadratic in word length, so longer words use a heap that produces the same merges.
_SHORT_WORD_LENGTH = 128
# Bytes that a byte-level vocabulary represents as themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer. It is serialized with the tasks, so only the driver needs the vocabulary file.

    Its column functions process each row independently, regardless of length or duplicates, and touch no other column.
    An empty DataFrame stays empty.
    """

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    # Merge table: the sorted pair keys (`left << 32 | right`), the rank of each pair, and the merged id for each rank.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a byte-level BPE file in the `tokenizers` format. Raise ValueError for any other tokenizer type."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(unprintable)
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {idx: token.encode() for token, idx in special_ids.items()}
        id_to_bytes |= {
            idx: bytes(map(char_to_byte.get, token))
            for token, idx in vocab.items()
            if idx not in id_to_bytes
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            special_ids=special_ids,
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids (empty for null). Special tokens map to their own ids."""
        return vectorized(self._encode_lists, "array<int>")(sanitize_text(text))

    def encode_binary(self, text: Column | str) -> Column:
        """Like `encode`, but return a binary value of little-endian 32-bit ids that Spark can slice without a loop."""

        def encode_to_bytes(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode_texts(texts.to_pylist())
            buffers = [
                None,
                pa.array(4 * offsets, pa.int32()).buffers()[1],
                pa.py_buffer(ids.astype("<u4")),
            ]
            return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

        return vectorized(encode_to_bytes, "binary")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text (empty for null). Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return vectorized(self._decode_lists, "string")(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded `ids` and the text `decoded` from them, using a single UDF call."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_lists(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["ids", "decoded"]
            )

        return vectorized(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(sanitize_text(text))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, plus the offsets that delimit each text."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [special_pattern.split(text) for text in texts]
        words, segment_starts = split_words(
            [seg for segments in split_texts for seg in segments], self.special_ids
        )
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        text_starts = segment_starts[
            lengths_to_offsets([len(segments) for segments in split_texts])
        ]
        return (
            encoded.flatten().to_numpy(),
            lengths_to_offsets(encoded.value_lengths().to_numpy())[text_starts],
        )

    def _encode_lists(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self.encode_texts(texts.to_pylist())
        return pa.ListArray.from_arrays(offsets, ids)

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        ).fill_null(b"")
        grouped = pa.ListArray.from_arrays(
            lengths_to_offsets(id_lists.value_lengths().to_numpy()), token_bytes
        )
        joined = pc.binary_join(grouped, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the list of token ids for each word."""
        groups = list(self._merge_all(words)) if len(words) else []
        counts = np.zeros(len(words), np.int64)
        for word_indices, tokens in groups:
            counts[word_indices] = tokens.shape[1]
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for word_indices, tokens in groups:
            ids[offsets[word_indices, None] + np.arange(tokens.shape[1])] = tokens
        return pa.ListArray.from_arrays(offsets, ids)

    def _merge_all(
        self, words: pa.LargeBinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of word indices, each with a matrix holding one row of token ids per word."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        byte_tokens = self.byte_ids[np.frombuffer(words.buffers()[2], np.uint8)]
        lengths = np.diff(offsets)
        for token, special_id in self.special_ids.items():
            if (word_idx := words.index(token.encode()).as_py()) >= 0:
                lengths[word_idx] = 0
                yield np.array([word_idx]), np.array([[special_id]])
        long_words = np.flatnonzero(lengths > _SHORT_WORD_LENGTH)
        pair_to_rank = (
            dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            if len(long_words)
            else {}
        )
        for word_idx in long_words:
            word = byte_tokens[offsets[word_idx] : offsets[word_idx + 1]]
            yield np.array([word_idx]), np.array([self._merge_long(word, pair_to_rank)])
        yield from self._merge_short(byte_tokens, offsets, lengths)

    def _merge_short(
        self, byte_tokens: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair per word per step. Words enter when the width equals their length and exit fully merged."""
        max_len = min(lengths.max(), _SHORT_WORD_LENGTH)
        indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = byte_tokens[offsets[new_indices, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            indices = np.r_[indices, new_indices]
            tokens = np.r_[tokens, new_tokens]
            ranks = np.r_[ranks, new_ranks]

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_rank != _NO_MERGE
            yield indices[~can_merge], tokens[~can_merge]

            keep = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            indices = indices[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep].reshape(len(indices), width - 1)
            ranks = ranks[keep].reshape(len(indices), width - 1)
            tokens[np.arange(len(indices)), merge_pos] = self.merged_ids[
                min_rank[can_merge]
            ]
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                cols = boundary[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )

    def _merge_long(
        self, byte_tokens: np.ndarray, pair_to_rank: dict[int, int]
    ) -> list[int]:
        """Merge one long word using a heap and a linked list, lowest rank first and leftmost on ties."""
        tokens = byte_tokens.tolist()
        size = len(byte_tokens)
        ranks = [*self._ranks(byte_tokens[:-1], byte_tokens[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = int(self.merged_ids[rank]), None
            ranks[pos] = ranks[removed] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = pair_to_rank.get(
                        tokens[left] << 32 | tokens[next_pos[left]], _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs) % len(self.pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        not model.get("merges")
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout."
        )
