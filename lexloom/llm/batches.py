"""Helpers for running NumPy code over a column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds Python worker memory: intermediate arrays are roughly 20 times the size of their input.
_SLICE_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def vectorized(
    func: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column], Column]:
    """Return an Arrow UDF that applies `func` to size-bounded slices. Only the input column is sent to Python."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return F.arrow_udf(apply, data_type)


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split `batch` into consecutive slices of a few megabytes. An oversized row is yielded whole, as its own slice."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from iter_slices(batch[: len(batch) // 2])
        yield from iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split `values` into views between consecutive offsets."""
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point's character through `func`, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup[code_points]
