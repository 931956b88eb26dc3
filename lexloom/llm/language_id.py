"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile lists the most frequent character
n-grams of a language or document in descending order of frequency. The out-of-place distance from a document to a
language is the sum of the rank differences of the document's n-grams; a missing n-gram is penalized by the profile size.

N-grams have one to three characters and come from lowercased words padded with a space at each end. Three code points
fit in a 64-bit integer, so n-grams are counted exactly, without hashing.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.llm.batches import (
    to_code_points,
    map_characters,
    lengths_to_offsets,
    runs,
    iter_slices,
    vectorized,
    sanitize_text,
)
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks per language, indexed by the sorted `grams` and `languages`. A missing n-gram has rank `size`.

    `ranks` has an extra last row for out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the closest `lang` to the full text and a `score` from 0 (farthest) to 1 (same profile).

        Ties go to the language that sorts first. Returns 'und' and 0 for null, for text without letters, and for
        all text if no languages were learned.
        """

        def identify_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            predictions = [
                (
                    self._nearest(code_points)
                    if self.languages and any(map(str.isalpha, text))
                    else (UNDETERMINED, 0.0)
                )
                for text, code_points in zip(texts, _to_normalized_code_points(texts))
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return vectorized(identify_batch, "struct<lang: string, score: double>")(
            sanitize_text(text)
        )

    def _nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        grams, counts = _count_ngrams(code_points)
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        gram_indices = np.searchsorted(self.grams, profile)
        gram_indices[self.grams.take(gram_indices, mode="clip") != profile] = len(
            self.grams
        )
        ranks = self.ranks[gram_indices].T
        distances = np.where(
            ranks < self.size, np.abs(ranks - np.arange(len(profile))), self.size
        ).sum(axis=1)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def learn_profiles(
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    size: int = 1000,
    max_languages: int = 250,
) -> LanguageProfiles:
    """Learn the `size` most frequent n-grams per language from all `examples` that have a language and letters.

    Counts are pre-aggregated in each task, so no text is shuffled and a dominant language does not become a hot key.
    Duplicate rows are counted each time; frequency ties are broken by code point. Other columns are ignored,
    regardless of their names.

    The profiles are serialized with every task and take up to `4 * size * languages²` bytes. Exceeding
    `max_languages` therefore raises ValueError before all profiles are collected; languages are never silently dropped.
    """
    labelled = examples.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked = total_counts.select("lang", "gram", rank.alias("place")).where(
        F.col("place") <= size
    )
    top_grams = ranked.limit(max_languages * size + 1).toArrow()

    languages, language_indices = np.unique(
        top_grams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The column {lang!r} names more than {max_languages} languages; raise max_languages."
        )
    grams, gram_indices = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(grams) + 1, len(languages)), size, np.int32)
    ranks[gram_indices, language_indices] = top_grams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch):
            code_points = _to_normalized_code_points(batch_slice["text"].to_pylist())
            languages = batch_slice["lang"].to_numpy(zero_copy_only=False)
            for language in np.unique(languages):
                grams, counts = _count_ngrams(
                    np.concatenate(list(compress(code_points, languages == language)))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _to_normalized_code_points(texts: list[str]) -> list[np.ndarray]:
    """Return each text's space-padded code points. Letters and marks are lowercased; all others become spaces."""
    normalized = map_characters(
        to_code_points(f" {'  '.join(texts)} "), _normalize_character, np.int32
    )
    return runs(normalized, lengths_to_offsets([len(text) + 2 for text in texts]))


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and their counts. N-grams never span multiple words."""
    in_word = code_points != _SPACE
    bigrams = code_points[:-1].astype(np.int64) << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    by_length = (
        (code_points, in_word),
        (bigrams, in_word[:-1] | in_word[1:]),
        (trigrams, in_word[1:-1]),
    )
    grams, counts = zip(
        *(np.unique(ngrams[mask], return_counts=True) for ngrams, mask in by_length)
    )
    return np.concatenate(grams), np.concatenate(counts)
