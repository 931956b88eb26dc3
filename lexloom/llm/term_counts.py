"""Compute term and document frequencies per document group, processing one batch slice at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import lengths_to_offsets, iter_slices
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lowercases ASCII letters and maps all other ASCII bytes to 0, the term delimiter. Non-ASCII bytes are unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
).lower()


def count_terms(df: DataFrame) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`documents`) per `lang`, `source` and `term`.

    Terms come from the full `text`; a term is a run of ASCII letters (lowercased) and non-ASCII characters. Every
    document is also counted once under the empty term, so a group with no terms still produces a row. The columns of
    `df` must not contain nulls.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_slice_terms(batch_slice)
            for batch in batches
            for batch_slice in iter_slices(batch)
        )

    encoded_df = df.select("lang", "source", F.col("text").cast("binary"))
    partial_counts_df = encoded_df.mapInArrow(
        count_partition,
        "lang string, source string, term string, count bigint, documents bigint",
    )
    return partial_counts_df.groupBy("lang", "source", "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_slice_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, text_indices = _split_terms(batch["text"].to_pylist())
    first_row_by_group: dict[tuple[str, str], int] = {}
    indexed_keys = enumerate(
        zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
    )
    group_ids = np.array(
        [
            first_row_by_group.setdefault(key, row_index)
            for row_index, key in indexed_keys
        ]
    )

    # Encode each (term, row) pair, then each (term, group) pair, as one integer key. A group's id is its first row.
    term_doc_keys, term_doc_counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(batch) + text_indices,
        return_counts=True,
    )
    row_indices = term_doc_keys % len(batch)
    term_group_keys, inverse, doc_counts = np.unique(
        term_doc_keys - row_indices + group_ids[row_indices],
        return_inverse=True,
        return_counts=True,
    )
    term_counts = np.zeros(len(term_group_keys), np.int64)
    np.add.at(term_counts, inverse, term_doc_counts)
    term_ids, group_rows = np.divmod(term_group_keys, len(batch))
    columns = [
        batch["lang"].take(group_rows),
        batch["source"].take(group_rows),
        terms.dictionary.take(term_ids),
        term_counts,
        doc_counts,
    ]
    return pa.record_batch(
        columns, names=["lang", "source", "term", "count", "documents"]
    )


def _split_terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms followed by one empty term per text, along with the index of each term's source text."""
    data = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    starts, stops = np.flatnonzero(np.diff(data > 0)).reshape(-1, 2).T
    offsets = pa.array(
        lengths_to_offsets(np.r_[stops - starts, np.zeros(len(texts), np.int64)]),
        pa.int32(),
    )
    terms = pa.StringArray.from_buffers(
        len(offsets) - 1, offsets.buffers()[1], pa.py_buffer(data[data > 0])
    )
    terms_per_text = np.diff(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    text_indices = np.arange(len(texts))
    return (
        terms.dictionary_encode(),
        np.r_[text_indices.repeat(terms_per_text), text_indices],
    )
