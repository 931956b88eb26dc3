"""Text normalization for comparing values. Whitespace means Unicode whitespace; accents are always preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Matches any whitespace run except a single ASCII space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s+|(?<! ))"
_POPULATED_PATTERN = r"(?U)^(?!\s*+(?:-|[nN][oO][nN][eE])?\s*+\z)"


def trim(value: Column | str) -> Column:
    """Strip leading and trailing whitespace from `value`, including non-breaking spaces."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def fold(value: Column | str) -> Column:
    """Trim and lowercase `value`, collapsing each whitespace run to a single space."""
    return F.lower(F.trim(F.regexp_replace(value, _IRREGULAR_WHITESPACE_PATTERN, " ")))


def is_populated(value: Column | str) -> Column:
    """Return false for null and the placeholders '', '-' and 'none', ignoring case and padding. Never returns null."""
    return F.coalesce(F.regexp_like(value, F.lit(_POPULATED_PATTERN)), F.lit(False))


def is_missing(value: Column | str) -> Column:
    """Return the negation of `is_populated`."""
    return ~is_populated(value)


def all_populated(first: Column | str, *others: Column | str) -> Column:
    """Return whether all the values are populated."""
    return (
        is_populated(first) & all_populated(*others) if others else is_populated(first)
    )


def normalize_or_null(value: Column | str) -> Column:
    """Normalize `value` with `fold`, or return null if it is missing."""
    return F.when(is_populated(value), fold(value))


def after_label(value: Column | str) -> Column:
    """Return the text after the first ': ' in `value`, or the whole value if there is no such separator."""
    return F.regexp_replace(value, r"(?s)^.*?: ", "")


def whole_number(value: Column | str) -> Column:
    """Cast `value` to bigint if it consists of 1 to 18 digits after trimming; otherwise return null."""
    trimmed = trim(value)
    return F.when(trimmed.rlike(r"^[0-9]{1,18}\z"), trimmed).cast("bigint")


def tokenize_words(value: Column | str) -> Column:
    """Split `value` into lowercase runs of letters, in order. Return an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(value, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
