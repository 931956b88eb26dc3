"""Bloom filter for selecting a small subset of wide rows by id without a shuffle.

A join would shuffle the rows unless the ids could be broadcast, and the number of ids is unbounded. A Bloom filter has
a bounded size and is evaluated in the scan. It allows false positives, so apply an exact check once rows are narrow.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB, which keeps the false positive rate below 1% for up to 20 million ids.
MAX_WORDS = 1 << 22
_BITS_PER_ID = 5


def probably_among(ids: DataFrame, column: str, max_words: int = MAX_WORDS) -> Column:
    """Return a Bloom filter predicate on `column` that matches all its values in `ids`, plus a few false positives.

    Each id sets its bits within one 64-bit word. The filter has about one word per id, capped at `max_words`, which
    must be a power of two. Beyond the cap the false positive rate rises, but there are never false negatives.
    """
    id_hash = F.xxhash64(column)
    offsets = (
        F.shiftrightunsigned(id_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_ID)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in offsets),
    )
    nonzero = (
        ids.groupBy(id_hash.bitwiseAND(max_words - 1).alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )

    words = np.zeros(min(1 << len(nonzero).bit_length(), max_words), np.int64)
    np.bitwise_or.at(
        words, nonzero["word"].to_numpy() % len(words), nonzero["bits"].to_numpy()
    )
    # Use a scalar subquery rather than a literal to keep the bit array out of the query plan text.
    bloom_filter = ids.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return (
        F.get(bloom_filter, id_hash.bitwiseAND(len(words) - 1).cast("int")).bitwiseAND(
            mask
        )
        == mask
    )
