"""Write a corpus as a single stream of token ids in bit-packed files, and read it back in full or by range.

    <path>/<version>/tokens/part-<slice>-<number>-<attempt>.bin   token ids; see `lexloom.llm.bit_packing`
    <path>/<version>/files/                                       Parquet manifest of the files and their offsets

Each task tokenizes one range partition of documents and streams it to its own files. Only files listed in the manifest
are read, so orphaned output from failed or retried tasks is ignored. Tasks open the files with PyArrow, so the
directory must be on a shared mount, HDFS or an object store.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.lookup import bigint_array_literal
from lexloom.llm.batches import runs, iter_slices, sanitize_text
from lexloom.llm.bit_packing import TokenFileReader, TokenFileWriter, bits_needed
from lexloom.session import materialize, scratch_scope, register_pickle_by_value
from lexloom.sources import files
from lexloom.sources.versioned import VersionedFolder

register_pickle_by_value(__name__)

# Maps a list of texts to a flat array of their token ids and the offsets that delimit each text.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_FILE_NUMERIC_COLUMNS = ("slice", "start", "n_tokens", "first_doc_id", "last_doc_id")
_FILES_SCHEMA = ", ".join(
    ["name string", *(f"{column} bigint" for column in _FILE_NUMERIC_COLUMNS)]
)


@dataclass(frozen=True)
class TokenDataset:
    """A committed version of a tokenized corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        vocabulary_size: int,
        end_id: int,
        block_ids: int = 1 << 16,
        file_bytes: int = 256 << 20,
    ) -> Self:
        """Overwrite the dataset at `path` with each `text`'s token ids followed by `end_id`, in ascending `doc_id` order.

        A null or empty text produces only `end_id`, and long texts are never split. Null ids sort first, ties are
        broken by text, and duplicate rows are kept. Other columns are ignored. Empty input produces no token files.
        """
        spark = documents.sparkSession
        bit_width = bits_needed(vocabulary_size)
        texts_df = documents.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        # Adding a text prefix to the range key lets rows with the same id span partitions while keeping samples small.
        sorted_df = texts_df.repartitionByRange(
            "doc_id", F.left("text", F.lit(64))
        ).sortWithinPartitions("doc_id", "text")
        with scratch_scope(spark), VersionedFolder(
            spark, files.qualify_path(spark, path)
        ).new_version() as version_dir:

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return _write_files(
                    _tokenize_batches(batches, encoder, end_id),
                    version_dir,
                    bit_width,
                    block_ids,
                    file_bytes,
                )

            manifest_df = materialize(
                sorted_df.mapInArrow(write_partition, _FILES_SCHEMA)
            )
            # Safe to collect: one row per partition, regardless of corpus size.
            partition_sizes = dict(
                manifest_df.groupBy("slice").sum("n_tokens").collect()
            )
            partition_offsets = bigint_array_literal(
                accumulate(
                    (
                        partition_sizes.get(n, 0)
                        for n in range(max(partition_sizes, default=0))
                    ),
                    initial=0,
                )
            )
            global_start = F.col("start") + F.get(
                partition_offsets, F.col("slice").cast("int")
            )
            manifest_df.withColumn("start", global_start).hint(
                "rebalance"
            ).write.parquet(f"{version_dir}/files")
        return cls(spark, version_dir)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        if (
            version_dir := VersionedFolder(
                spark, files.qualify_path(spark, path)
            ).location()
        ) is None:
            raise FileNotFoundError(f"There is no complete token dataset in {path}")
        return cls(spark, version_dir)

    def files(self) -> DataFrame:
        """Return the manifest: each file's `name`, `start` offset, `n_tokens`, `first_doc_id` and `last_doc_id`."""
        return (
            self.spark.read.schema(_FILES_SCHEMA)
            .parquet(f"{self.folder}/files")
            .drop("slice")
        )

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, and `ids` as little-endian 32-bit integers."""
        version_dir = self.folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file in (file for batch in batches for file in batch.to_pylist()):
                yield from _read_documents(version_dir, file["name"], file["start"])

        manifest_df = (
            self.files()
            .select("name", "start")
            .repartitionByRange(self._tasks, "start")
        )
        return manifest_df.mapInArrow(
            read_files, "doc_id bigint, start bigint, ids binary"
        )

    def sequences(self, length: int, tokens_per_chunk: int = 1 << 22) -> DataFrame:
        """Split the stream into training sequences of `length` tokens: a 0-based `sequence_id`, and `ids` as in `read`.

        Sequences cross document and file boundaries, and only the last may be shorter. Each task reads about
        `tokens_per_chunk` tokens at a time by random access, so only file names are shuffled.
        """
        if length < 1:
            raise ValueError("A sequence needs room for at least one id.")
        version_dir = self.folder
        chunk_size = length * max(tokens_per_chunk // length, 1)

        def split_chunk(chunk_files: pa.Table) -> pa.Table:
            start = chunk_files["stretch"][0].as_py() * chunk_size
            file_entries = zip(
                chunk_files["start"].to_pylist(), chunk_files["name"].to_pylist()
            )
            ids = _read_token_files(
                version_dir,
                file_entries,
                lambda reader, file_start: reader.ids(
                    start - file_start, start + chunk_size - file_start
                ),
            )
            offsets = np.r_[0 : len(ids) : length, len(ids)]
            return pa.table(
                {
                    "sequence_id": (start + offsets[:-1]) // length,
                    "ids": _slice_token_ids(offsets, ids),
                }
            )

        chunk_id_expr = f"explode(sequence(start div {chunk_size}, (start + n_tokens - 1) div {chunk_size})) AS stretch"
        chunk_files_df = (
            self.files()
            .selectExpr("name", "start", chunk_id_expr)
            .repartition(self._tasks, "stretch")
        )
        return chunk_files_df.groupBy("stretch").applyInArrow(
            split_chunk, "sequence_id bigint, ids binary"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, such as one training sequence, in the calling process."""
        files_df = (
            self.files()
            .where(f"start < {stop} AND start + n_tokens > {start}")
            .select("start", "name")
        )
        return _read_token_files(
            self.folder,
            files_df.collect(),
            lambda reader, file_start: reader.ids(
                start - file_start, stop - file_start
            ),
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Read a document's token ids in the calling process. Return an empty array if it does not exist."""
        files_df = self.files().where(
            f"coalesce(first_doc_id <= {doc_id}, true) AND last_doc_id >= {doc_id}"
        )
        return _read_token_files(
            self.folder,
            files_df.select("start", "name").collect(),
            lambda reader, _: reader.document(doc_id),
        )

    @property
    def _tasks(self) -> int:
        """Explicit partition count. Manifest rows are so small that AQE would coalesce them into a single task."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))


def _read_token_files(
    version_dir: str,
    file_entries: Iterable[tuple[int, str]],
    read_fn: Callable[[TokenFileReader, int], np.ndarray],
) -> np.ndarray:
    """Apply `read_fn` to each file, given as a (start, name) pair, and concatenate the results in stream order."""
    arrays = [np.empty(0, "<u4")]
    for start, name in sorted(file_entries):
        with _open(version_dir, name) as source:
            arrays.append(read_fn(TokenFileReader(source), start))
    return np.concatenate(arrays)


def _slice_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the 32-bit `ids` between consecutive offsets."""
    buffers = [None, pa.array(4 * offsets, pa.int32()).buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch_slice in (
        batch_slice for batch in batches for batch_slice in iter_slices(batch)
    ):
        ids, offsets = encoder(batch_slice["text"].to_pylist())
        terminated_ids = runs(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield from zip(batch_slice["doc_id"].to_pylist(), terminated_ids)


def _write_files(
    documents: Iterator[tuple[int | None, np.ndarray]],
    version_dir: str,
    bit_width: int,
    block_ids: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents and yield one manifest row per file, with `start` relative to the partition."""
    task_context, (filesystem, token_dir) = TaskContext.get(), _resolve_token_dir(
        version_dir
    )
    file_counter = count()
    start = 0
    document = next(documents, None)
    while document:
        name = f"part-{task_context.partitionId():06d}-{next(file_counter):04d}-{task_context.taskAttemptId()}.bin"
        filesystem.create_dir(token_dir)
        with filesystem.open_output_stream(f"{token_dir}/{name}") as sink:
            writer = TokenFileWriter(sink, bit_width, block_ids)
            while document and (not writer.doc_ids or writer.n_bytes < file_bytes):
                writer.add(*document)
                document = next(documents, None)
            writer.finish()
        file_metadata = (
            task_context.partitionId(),
            start,
            writer.n_tokens,
            writer.doc_ids[0],
            writer.doc_ids[-1],
        )
        yield pa.record_batch(
            [[name], *(pa.array([n], pa.int64()) for n in file_metadata)],
            names=["name", *_FILE_NUMERIC_COLUMNS],
        )
        start += writer.n_tokens


def _read_documents(
    version_dir: str, name: str, file_start: int
) -> Iterator[pa.RecordBatch]:
    with _open(version_dir, name) as source:
        for doc_ids, starts, ids in TokenFileReader(source).blocks():
            columns = [
                doc_ids,
                file_start + starts[:-1],
                _slice_token_ids(starts - starts[0], ids),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "ids"])


def _open(version_dir: str, name: str) -> pa.NativeFile:
    filesystem, token_dir = _resolve_token_dir(version_dir)
    return filesystem.open_input_file(f"{token_dir}/{name}")


def _resolve_token_dir(version_dir: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not URL-encoded and use the s3a scheme for S3, so convert them for PyArrow.
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", f"{version_dir}/tokens"), safe=":/@")
    )
