"""Per-row text statistics built from native Spark expressions, with no shuffle or Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Stripped before the slower character class patterns run: it covers most of a typical text and is in none of them.
_PLAIN_TEXT_PATTERN = "[a-z ]+"
_START_BITS = 31


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words are split on ASCII whitespace.

    n_words, n_distinct_words: total and distinct words.
    word_chars: code points in words.
    n_symbols: occurrences of any of `#*$%&|<>`.
    n_capitals, n_non_letters: uppercase letters; non-letter characters in words.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by a trigram that occurs more than once, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def build_stats(words: Column, special_chars: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        stats = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                special_chars, F.lit(r"[^\p{L}\x09-\x0D\p{M}]")
            ),
            "n_dup_lines": _let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return _let(
        all_words,
        lambda words: _let(
            F.regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
            lambda special_chars: build_stats(words, special_chars),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n) time for any text.

    Sorting 'word1 word2 word3 start' strings makes equal trigrams adjacent. Strings are only built for trigrams with
    a duplicate hash. The hash is just a prefilter, so collisions do not affect the result.
    """
    candidates = F.transform(
        _find_duplicate_hash_starts(words),
        lambda i: F.concat_ws(
            " ", words[i], words[i + 1], words[i + 2], i.cast("string")
        ),
    )

    def count_covered_words(sorted_candidates: Column) -> Column:
        def filter_duplicates(trigrams: Column) -> Column:
            return F.filter(
                sorted_candidates,
                lambda _, i: trigrams[i].isin(
                    F.get(trigrams, i - 1), F.get(trigrams, i + 1)
                ),
            )

        duplicates = _let(
            F.transform(
                sorted_candidates,
                lambda candidate: F.substring_index(candidate, " ", 3),
            ),
            filter_duplicates,
        )
        starts = F.transform(
            duplicates,
            lambda candidate: F.substring_index(candidate, " ", -1).cast("int"),
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    return _let(F.sort_array(candidates), count_covered_words)


def _find_duplicate_hash_starts(words: Column) -> Column:
    """Return the start indices of trigrams with a duplicate hash. Each sort key packs (hash, start) into one integer."""
    keys = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda third_word, i: F.shiftleft(
            F.xxhash64(words[i], words[i + 1], third_word), _START_BITS
        ).bitwiseOR(i),
    )

    def find_duplicate_starts(sorted_keys: Column) -> Column:
        def same_hash_as_next(i: Column) -> Column:
            return (
                F.shiftright(sorted_keys[i].bitwiseXOR(sorted_keys[i + 1]), _START_BITS)
                == 0
            )

        def unpack_start(i: Column) -> Column:
            return sorted_keys[i].bitwiseAND((1 << _START_BITS) - 1).cast("int")

        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(sorted_keys) - 2), same_hash_as_next
        )
        return F.array_distinct(
            F.flatten(
                F.transform(
                    match_indices,
                    lambda i: F.array(unpack_start(i), unpack_start(i + 1)),
                )
            )
        )

    return _let(F.sort_array(keys), find_duplicate_starts)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), func)[0]
