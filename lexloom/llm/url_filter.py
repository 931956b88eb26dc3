"""Allow or block URLs using host and path rules stored in a sorted digest index.

A rule is the string `host + path`. Spark sorts the rules by their 64-bit xxhash and writes them to flat files that each
executor fetches once and memory-maps, so millions of rules use no heap and are shared by all workers on a machine.
Spark expressions generate and hash the few candidate rules for each URL. The digests are looked up with a vectorized
binary search and each hit is verified against the stored string, so hash collisions never affect the verdict.
"""

import posixpath
import string
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import iter_slices, vectorized
from lexloom.llm.rows import computed_once, unwrap_rows, wrap_rows
from lexloom.session import materialize, new_scratch_folder, register_pickle_by_value
from lexloom.sources import files

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

# Index files: int64 digests, one-byte flags (1 means 'block'), int64 string offsets, and the rule strings.
_INDEX_PARTS = ("digests", "blocks", "offsets", "strings")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'. Empty for null or no '://'."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'. Empty for null or no '://'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class RuleIndex:
    """A handle to the index files with base `name`, and the distinct host label counts and path lengths of its rules."""

    name: str
    label_counts: list[int]
    path_lengths: list[int]
    digest: Callable[[Column], Column]

    def judge(
        self, df: DataFrame, url_col: str = "url", default: str = ALLOW
    ) -> DataFrame:
        """Add the longest matching `rule` and its `verdict` to each row, or null and `default` if no rule matches.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go to the rule
        with the longer host. Null URLs and URLs without '://' never match. Existing `rule` and `verdict` columns are
        overwritten. Rows are evaluated without a shuffle, so hot hosts cause no skew, duplicate rows are kept, and
        empty input yields empty output.
        """
        index_name, match = self.name, F.col("found")
        parsed_df = wrap_rows(
            df,
            parts=computed_once(
                F.struct(
                    url_host(url_col).alias("host"), url_path(url_col).alias("path")
                )
            ),
        )
        if not self.label_counts:
            return unwrap_rows(
                parsed_df, rule=F.lit(None).cast("string"), verdict=F.lit(default)
            )
        candidates_df = parsed_df.withColumn(
            "wanted",
            computed_once(self._candidates(F.col("parts.host"), F.col("parts.path"))),
        )
        lookup_udf = vectorized(
            lambda candidates: _lookup_first_match(candidates, index_name, default),
            "struct<rule: string, verdict: string>",
        )
        return unwrap_rows(
            candidates_df.withColumn("found", lookup_udf("wanted")),
            rule=match.rule,
            verdict=match.verdict,
        )

    def _candidates(self, host: Column, path: Column) -> Column:
        """Generate the candidate rules for a host and path with their digests, highest priority first."""

        def build_candidate(suffix: Column, path_prefix: Column) -> Column:
            rule = F.concat(suffix, path_prefix)
            sort_keys = F.length(rule).alias("length"), F.length(suffix).alias(
                "host_length"
            )
            return F.struct(
                *sort_keys, rule.alias("rule"), self.digest(rule).alias("digest")
            )

        def get_host_suffix(label_count: Column) -> Column:
            return F.call_function("substring_index", host, F.lit("."), -label_count)

        suffixes = F.array_distinct(
            F.transform(F.lit(self.label_counts), get_host_suffix)
        )
        prefix_lengths = F.filter(
            F.lit(self.path_lengths), lambda length: length <= F.length(path)
        )
        candidates = F.transform(
            suffixes,
            lambda suffix: F.transform(
                prefix_lengths, lambda n: build_candidate(suffix, F.left(path, n))
            ),
        )
        return F.sort_array(F.flatten(candidates), asc=False)


def build_index(
    rules_df: DataFrame,
    max_bytes: int = 8 << 30,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> RuleIndex:
    """Index rows of `host`, `path` and `verdict` ('allow' or 'block') and distribute them to the session's executors.

    A null path is treated as empty and matches every path. Rows without a host are ignored, and 'block' wins when a
    rule has both verdicts. Raises ValueError for any other verdict, a host containing '/', or a non-empty path without
    a leading '/'. Also raises ValueError if the index exceeds `max_bytes`, since every executor stores a copy on disk.
    """
    spark = rules_df.sparkSession
    normalized_df = rules_df.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = F.expr(
        f"verdict IN ('{ALLOW}', '{BLOCK}') AND host NOT LIKE '%/%' AND left(path, 1) IN ('', '/')"
    )
    deduplicated_df = materialize(
        normalized_df.where("host != ''")
        .groupBy("host", "path")
        .agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks"),
            F.bool_and(is_valid.eqNullSafe(True)).alias("valid"),
        )
    ).withColumn("rule", F.concat("host", "path"))
    summary = deduplicated_df.selectExpr(
        "min(rule) FILTER (WHERE NOT valid) AS invalid",
        "coalesce(sum(octet_length(rule) + 17), 0) AS bytes",
        "sort_array(collect_set(size(split(host, '[.]')))) AS label_counts",
        "sort_array(collect_set(length(path))) AS path_lengths",
    ).first()
    if summary.invalid:
        raise ValueError(
            f"Malformed host, path or verdict in the rule {summary.invalid!r}"
        )
    if summary.bytes > max_bytes:
        raise ValueError(
            f"The index would take {summary.bytes} bytes on every executor; {max_bytes} are allowed."
        )

    prefix = new_scratch_folder(spark, "url-rules")
    sorted_df = deduplicated_df.select(
        digest(F.col("rule")).alias("digest"), "rule", "blocks"
    ).orderBy("digest")
    _write_index_parts(
        sorted_df.mapInArrow(
            _serialize_rules, ", ".join(f"{part} binary" for part in _INDEX_PARTS)
        ),
        prefix,
    )
    for part in _INDEX_PARTS:
        spark.sparkContext.addFile(f"{prefix}.{part}")
    return RuleIndex(
        posixpath.basename(prefix), summary.label_counts, summary.path_lengths, digest
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _serialize_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of sorted rules to one row with a column per index file. Offsets are relative to the chunk."""
    for batch in batches:
        for chunk in iter_slices(batch):
            strings = chunk["rule"].cast(pa.large_binary()).to_pylist()
            end_offsets = np.cumsum([len(rule) for rule in strings], dtype=np.int64)
            arrays = (
                chunk["digest"].to_numpy(),
                chunk["blocks"].to_numpy(zero_copy_only=False),
                end_offsets,
            )
            yield pa.record_batch(
                [*([array.tobytes()] for array in arrays), [b"".join(strings)]],
                names=_INDEX_PARTS,
            )


def _write_index_parts(chunks_df: DataFrame, prefix: str) -> None:
    """Append the chunks to the index files in order, holding one partition in driver memory at a time."""
    with ExitStack() as stack:
        writers = {
            part: stack.enter_context(
                files.create(chunks_df.sparkSession, f"{prefix}.{part}")
            )
            for part in _INDEX_PARTS
        }
        base_offset = np.int64(0)
        writers["offsets"](base_offset.tobytes())
        for chunk in chunks_df.toLocalIterator():
            contents = chunk.asDict() | {
                "offsets": (
                    np.frombuffer(chunk.offsets, np.int64) + base_offset
                ).tobytes()
            }
            for part in _INDEX_PARTS:
                writers[part](contents[part])
            base_offset += len(chunk.strings)


def _lookup_first_match(
    candidates: pa.ListArray, index_name: str, default: str
) -> pa.StructArray:
    """Return each row's first candidate that exists in the index, along with its verdict."""
    buffers = {
        part: pa.memory_map(SparkFiles.get(f"{index_name}.{part}")).read_buffer()
        for part in _INDEX_PARTS
    }
    digests = np.frombuffer(buffers["digests"], np.int64)
    stored_rules = pa.Array.from_buffers(
        pa.large_string(), len(digests), [None, buffers["offsets"], buffers["strings"]]
    )

    flat_candidates = candidates.flatten()
    candidate_digests = flat_candidates.field("digest").to_numpy()
    positions = digests.searchsorted(candidate_digests, "left")
    ends = digests.searchsorted(candidate_digests, "right")
    unverified = np.flatnonzero(positions < ends)
    while len(unverified):
        is_mismatch = pc.not_equal(
            stored_rules.take(positions[unverified]),
            flat_candidates.field("rule").take(unverified),
        )
        collisions = unverified[is_mismatch.to_numpy(zero_copy_only=False)]
        positions[collisions] += 1
        unverified = collisions[positions[collisions] < ends[collisions]]

    row_indices = np.repeat(
        np.arange(len(candidates)), candidates.value_lengths().to_numpy()
    )
    matched_rows, first_matches = np.unique(
        row_indices[positions < ends], return_index=True
    )
    best_positions = np.full(len(candidates), -1)
    best_positions[matched_rows] = positions[positions < ends][first_matches]
    is_blocked = pa.array(
        np.frombuffer(buffers["blocks"], bool)[best_positions], mask=best_positions < 0
    )
    matched_rules = stored_rules.take(
        pa.array(best_positions, mask=best_positions < 0)
    ).cast(pa.string())
    return pa.StructArray.from_arrays(
        [matched_rules, pc.if_else(is_blocked, BLOCK, ALLOW).fill_null(default)],
        ["rule", "verdict"],
    )
