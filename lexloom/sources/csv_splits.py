"""Read CSV files in parallel input splits, even when quoted fields contain line breaks.

A task can't know whether its split starts inside a quoted field. The first pass therefore evaluates both cases and
reports the final quote state and record count for each. Chaining these transitions gives the start state of every
split, and a second pass extracts the records. No lines are shuffled or sorted.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexloom.functions.csv_text import OPEN_QUOTE_PATTERN
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_OPEN_QUOTE_PATTERN = re.compile(OPEN_QUOTE_PATTERN.encode())
_ROWS_PER_BATCH = 2000

# A split is identified by its file path and starting byte offset.
_Split = tuple[str, int]


class _SplitStart(NamedTuple):
    """Parser state at the start of a file's `number`-th split, and whether a record it leaves open `closes` later."""

    number: int = 0
    row_no: int = 0
    is_open: bool = False
    repeats_header: bool = False
    closes: bool = False


def read_csv_records(spark: SparkSession, files: Sequence[Sequence[str]]) -> DataFrame:
    """Return the `path`, `row_no` and binary `text` of each record in `files`, each given as a list of part paths.

    The header is record 0 and is repeated in every later part. Empty lines are skipped. A record with an unclosed
    quote could cover most of a file, so only the quote character is returned for it. A record that spans several
    splits is returned as fragments numbered by `piece`.
    """
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for parts in files for path in parts
    ]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B'))",
        "_metadata.file_block_start",
        "binary(value)",
    )
    transitions = _map_splits(
        lines,
        _compute_quote_transitions,
        "path string, offset bigint, ends_open array<boolean>, records array<int>",
    )
    starts = _resolve_split_starts(files, transitions.collect())

    def extract_records(split: _Split, split_lines: Iterator[bytes]) -> Iterator[tuple]:
        if split[1] and split not in starts:
            raise RuntimeError(
                "Spark has split the files differently; set spark.sql.files.minPartitionNum"
            )
        return (
            (split[0], *record)
            for record in _records(split_lines, starts.get(split, _SplitStart()))
        )

    return _map_splits(
        lines, extract_records, "path string, row_no int, piece int, text binary"
    )


def _map_splits(
    lines: DataFrame,
    func: Callable[[_Split, Iterator[bytes]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each split's lines, with line terminators kept. A lone carriage return also ends a line."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for split, split_rows in groupby(rows, key=lambda row: row[:2]):
            results = func(
                split,
                (
                    line
                    for _, _, text in split_rows
                    for line in (text + b"\n").splitlines(keepends=True)
                ),
            )
            while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return lines.toDF("path", "offset", "line").mapInArrow(process_partition, schema)


def _ends_in_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    return (
        bool(_OPEN_QUOTE_PATTERN.match(b'"' * starts_in_quotes + line))
        if b'"' in line
        else starts_in_quotes
    )


def _compute_quote_transitions(
    split: _Split, lines: Iterator[bytes]
) -> Iterator[tuple]:
    """Yield a split's final quote state and completed record count for both start states: outside and inside quotes."""
    in_quotes, record_counts = [False, True], [0, 0]
    for line in lines:
        for start_state, was_in_quotes in enumerate(in_quotes):
            in_quotes[start_state] = _ends_in_quotes(line, was_in_quotes)
            record_counts[start_state] += (
                not in_quotes[start_state] and line[0] not in b"\r\n"
            )
    yield *split, in_quotes, record_counts


def _resolve_split_starts(
    files: Sequence[Sequence[str]], transitions: list
) -> dict[_Split, _SplitStart]:
    """Return the start state of each split, omitting files that consist of a single split."""
    by_path, starts = defaultdict(list), {}
    for transition in sorted(transitions):
        by_path[transition.path].append(transition)
    for splits in (
        [transition for path in parts for transition in by_path[path]]
        for parts in files
    ):
        row_no, in_quotes, end_rows = 0, False, {}
        for index, (path, offset, ends_open, record_counts) in enumerate(
            splits if len(splits) > 1 else ()
        ):
            starts[path, offset] = start = _SplitStart(
                index, row_no, in_quotes, index > 0 and not offset and not in_quotes
            )
            end_rows[path, offset] = row_no = (
                row_no + record_counts[in_quotes] - start.repeats_header
            )
            in_quotes = ends_open[in_quotes]
        starts.update(
            (split, starts[split]._replace(closes=end_row < row_no))
            for split, end_row in end_rows.items()
        )
    return starts


def _records(
    lines: Iterator[bytes], start: _SplitStart
) -> Iterator[tuple[int, int | None, bytes]]:
    row_no = start.row_no
    in_quotes = start.is_open
    buffer = []
    piece = start.number if in_quotes else None
    for line in islice(lines, start.repeats_header, None):
        buffer.append(line)
        if not (in_quotes := _ends_in_quotes(line, in_quotes)):
            if text := b"".join(buffer).rstrip(b"\r\n"):
                yield row_no, piece, text
                row_no, piece = row_no + 1, None
            buffer = []
    if in_quotes and start.closes:
        yield row_no, start.number, b"".join(buffer)
    elif in_quotes and piece is None:
        yield row_no, None, b'"'
