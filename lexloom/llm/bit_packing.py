"""Token file format: token ids bit-packed to the minimum width for their vocabulary, with offsets for random access.

    blocks    Token ids, packed LSB first with no padding. Each block holds whole documents and is byte-aligned.
    index     Five arrays of little-endian 64-bit integers; see `TokenFileIndex`.
    trailer   Bits per token id, block count, document count and null-id document count, followed by `MAGIC_BYTES`.

Reading requires only NumPy and PyArrow, so a training job can load these files without Spark.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from lexloom.llm.batches import lengths_to_offsets, runs
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAGIC_BYTES = b"LXTOKS01"
_TRAILER_FORMAT = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class TokenFileIndex(NamedTuple):
    """Block and document index. The three byte and token offset arrays are file-relative and end with the total."""

    block_bytes: np.ndarray
    block_starts: np.ndarray
    block_checksums: np.ndarray
    doc_starts: np.ndarray
    doc_ids: np.ndarray


def bits_needed(vocabulary_size: int) -> int:
    if not 0 < vocabulary_size <= 1 << 32:
        raise ValueError(f"A vocabulary has from 1 to 2**32 ids, not {vocabulary_size}")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack the low `bits` bits of each id contiguously. Raise ValueError if an id doesn't fit."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(
            f"The ids from {ids.min()} to {ids.max()} don't fit in {bits} bits"
        )
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """Unpack `count` ids as little-endian 32-bit integers, extracting each from the 64-bit word at its byte offset."""
    words = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    bit_offsets = first_bit + bits * np.arange(count)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bits) - 1).astype(
        "<u4"
    )


class TokenFileWriter:
    """Appends documents; null ids must come first. A block is flushed once it has at least `block_ids` tokens."""

    def __init__(self, target: BinaryIO, bits: int, block_ids: int):
        self._target = target
        self._bits = bits
        self._block_ids = block_ids
        self._waiting: list[np.ndarray] = []
        self._block_bytes = [0]
        self._block_starts = [0]
        self._checksums = []
        self._doc_starts = [0]
        self.doc_ids: list[int | None] = []

    @property
    def n_tokens(self) -> int:
        return self._doc_starts[-1]

    @property
    def n_bytes(self) -> int:
        """Estimated file size if the writer were finished now."""
        return self.n_tokens * self._bits // 8 + 16 * len(self.doc_ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self._doc_starts.append(self.n_tokens + len(ids))
        self._waiting.append(ids)
        if self.n_tokens - self._block_starts[-1] >= self._block_ids:
            self._end_block()

    def finish(self) -> None:
        if self._waiting:
            self._end_block()
        stored_ids = [doc_id or 0 for doc_id in self.doc_ids]
        for values in (
            self._block_bytes,
            self._block_starts,
            self._checksums,
            self._doc_starts,
            stored_ids,
        ):
            self._target.write(np.array(values, "<i8").tobytes())
        counts = len(self._checksums), len(stored_ids), self.doc_ids.count(None)
        self._target.write(
            struct.pack(_TRAILER_FORMAT, self._bits, *counts, MAGIC_BYTES)
        )

    def _end_block(self) -> None:
        data = pack(np.concatenate(self._waiting), self._bits)
        self._target.write(data)
        self._block_bytes.append(self._block_bytes[-1] + len(data))
        self._block_starts.append(self.n_tokens)
        self._checksums.append(zlib.crc32(data))
        self._waiting = []


class TokenFileReader:
    """Reads a token file, in which every document has at least one id. Only the index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.endswith(MAGIC_BYTES):
            raise ValueError("This is no token file, or it was cut off")
        self.bits, n_blocks, n_docs, self._unnamed, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        offsets = lengths_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_blocks, n_docs + 1, n_docs]
        )
        size = 8 * int(offsets[-1])
        self.index = TokenFileIndex(
            *runs(np.frombuffer(source.read_at(size, index_end - size), "<i8"), offsets)
        )

    def __len__(self) -> int:
        return int(self.index.doc_starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [`start`, `stop`), clamped to the file's bounds. Only the required bytes are read."""
        starts = self.index.block_starts
        chunks = [np.empty(0, "<u4")]
        start, stop = max(start, 0), min(stop, len(self))
        while start < stop:
            block = starts.searchsorted(start, "right") - 1
            count = min(stop, int(starts[block + 1])) - start
            byte, bit = divmod((start - int(starts[block])) * self.bits, 8)
            data = self._source.read_at(
                (bit + count * self.bits + 7) // 8,
                int(self.index.block_bytes[block]) + byte,
            )
            chunks.append(unpack(data, self.bits, count, bit))
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the concatenated token ids of all documents with `doc_id`. The file must be sorted by document id."""
        non_null_ids = self.index.doc_ids[self._unnamed :]
        start_doc, stop_doc = (
            self._unnamed + non_null_ids.searchsorted(doc_id, side)
            for side in ("left", "right")
        )
        return self.ids(
            int(self.index.doc_starts[start_doc]), int(self.index.doc_starts[stop_doc])
        )

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, document offsets (including the final end offset) and token ids."""
        index = self.index
        block_doc_offsets = index.doc_starts.searchsorted(index.block_starts)
        for block, checksum in enumerate(index.block_checksums):
            offset, end = index.block_bytes[block : block + 2].tolist()
            data = self._source.read_at(end - offset, offset)
            if zlib.crc32(data) != checksum:
                raise ValueError(f"Block {block} of a token file is damaged")
            start_doc, stop_doc = block_doc_offsets[block : block + 2]
            starts = index.doc_starts[start_doc : stop_doc + 1]
            doc_ids = pa.array(
                index.doc_ids[start_doc:stop_doc],
                mask=np.arange(start_doc, stop_doc) < self._unnamed,
            )
            yield doc_ids, starts, unpack(data, self.bits, starts[-1] - starts[0])
