"""Parse CSV text stored in a column.

Spark's CSV reader accepts an unclosed quote and can't distinguish a short row from one with trailing empty
fields. Archived files must be validated for both, so they are split with regular expressions instead.
Every quantifier is possessive, which keeps matching linear regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A field is quoted only if its first character is a quote. An unclosed quote consumes the rest of the text.
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|"(?s:.*+))?+[^,\r\n]*+'
OPEN_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+(?!{_QUOTED_PATTERN})"'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, dropping the byte-order mark and empty lines."""
    without_bom = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\x{FEFF}", "")
    return F.regexp_extract_all(
        without_bom, F.lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )


def has_open_quote(record: Column | str) -> Column:
    """Return whether a record ends inside a quoted field. This can only happen in the last record of a text."""
    return F.regexp_like(record, F.lit(OPEN_QUOTE_PATTERN))


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    quoted_text = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    trailing_text = F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "")
    return (
        F.when(field.isin("", '""'), None)
        .when(
            field.startswith('"'),
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text),
        )
        .otherwise(field)
    )
