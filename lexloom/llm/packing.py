"""Packing of tokenized documents into training sequences with little padding.

`split_into_chunks` splits documents to fit the context window, `assign_chunks_to_sequences` assigns each chunk a
sequence and offset, and `build_sequences` concatenates the chunks. Token ids are stored as binary values of
little-endian 32-bit integers, as returned by `BytePairCodec.encode_binary`.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.lookup import count_less_than, bigint_array_literal
from lexloom.llm.packing_plan import Pattern, plan_patterns
from lexloom.llm.rows import unwrap_rows, wrap_rows
from lexloom.operators.ordering import number_rows
from lexloom.session import materialize

_ID_BYTES = 4


class _SlotRange(NamedTuple):
    """A range of consecutive sequences, with `each` slots per sequence for chunks of one size."""

    size: int
    first_sequence: int
    sequences: int
    each: int


def split_into_chunks(documents: DataFrame, window: int, end_id: int) -> DataFrame:
    """Append `end_id` to each document's `ids` and split them into full windows plus any shorter remainder.

    Output rows have `doc_id`, `start`, `length`, `doc_tokens` and the chunk's `ids`. Null or empty ids produce one
    chunk with only `end_id`. Duplicate rows are kept, documents are never truncated, and empty input gives no chunks.
    """
    ids_with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    )
    counted = documents.withColumn("ids", ids_with_eos).selectExpr(
        "doc_id", "ids", f"length(ids) div {_ID_BYTES} AS total"
    )
    return counted.selectExpr(
        "*", f"explode(sequence(0L, total - 1, {window})) AS start"
    ).selectExpr(
        "doc_id",
        "start",
        f"least(total - start, {window}) AS length",
        "total AS doc_tokens",
        f"substring(ids, start * {_ID_BYTES} + 1, {window * _ID_BYTES}) AS ids",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int, resolution: int = 1024
) -> DataFrame:
    """Add or overwrite each chunk's `sequence_id` and its `offset` in that sequence, both contiguous from 0.

    Only the `length` histogram is collected to the driver. The resulting plan is a short list of slots by length, and
    the n-th chunk ordered by length, `doc_id` and `start` takes the n-th slot; numbering stays distributed even when
    lengths are skewed. Duplicate rows get separate slots. If `window` exceeds `resolution`, lengths are rounded up
    into at most that many buckets. Raises ValueError if a length is null or not between 1 and `window`.
    """
    step = -(-window // resolution)
    capacity = window // step
    size = F.expr(
        f"IF(length BETWEEN 1 AND {window}, least((length + {step - 1}) div {step}, {capacity}), 0)"
    )
    sized = materialize(wrap_rows(chunks, size=size))
    counts = dict(sized.groupBy("size").count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {window}.")

    slot_ranges = sorted(
        _iter_slot_ranges(
            plan_patterns(
                np.array([counts.get(size, 0) for size in range(capacity + 1)])
            )
        )
    )
    slot_offsets = list(
        accumulate((slots.sequences * slots.each for slots in slot_ranges), initial=0)
    )
    numbered = number_rows(sized, ["size", "row.doc_id", "row.start"], "turn")
    range_index = F.col("run")
    with_slots = numbered.withColumn(
        "run", count_less_than(slot_offsets[1:], F.col("turn"))
    ).select(
        "row",
        "turn",
        bigint_array_literal(slots.first_sequence for slots in slot_ranges)[
            range_index
        ].alias("first_sequence"),
        bigint_array_literal(slots.each for slots in slot_ranges)[range_index].alias(
            "each"
        ),
        bigint_array_literal(slot_offsets)[range_index].alias("before"),
    )
    sequence_id = F.expr("first_sequence + (turn - 1 - before) div each")
    end_offset = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("turn"))
    )
    assigned = with_slots.withColumn("sequence_id", sequence_id)
    return unwrap_rows(
        assigned,
        sequence_id=F.col("sequence_id"),
        offset=end_offset - F.col("row.length"),
    )


def build_sequences(
    assigned_chunks: DataFrame, window: int, padding_id: int
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` padded to the window and its chunk `lengths` for masking."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * _ID_BYTES,
        F.lit(padding_id.to_bytes(_ID_BYTES, "little")),
    )
    grouped = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _iter_slot_ranges(plan: Counter[Pattern]) -> Iterator[_SlotRange]:
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, slots_per_sequence in Counter(pattern).items():
            yield _SlotRange(size, first_sequence, num_sequences, slots_per_sequence)
        first_sequence += num_sequences
