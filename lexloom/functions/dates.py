"""Strict date parsing, and timestamp arithmetic that is independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "[1-9][0-9]{3}"


def iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null if it is invalid or before the year 1000."""
    return F.try_to_date(
        F.regexp_extract(text, rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z", 0)
    )


def day_first_date(text: Column | str, separator: str = "/") -> Column:
    """Parse a day-first date such as 5/3/2020 or 05/03/2020. Return null if it is invalid or before the year 1000."""
    pattern = (
        "^"
        + re.escape(separator).join(
            ["([0-9]{1,2})", "([0-9]{1,2})", f"({_YEAR_PATTERN})"]
        )
        + r"\z"
    )
    return F.try_to_date(
        F.regexp_replace(F.regexp_extract(text, pattern, 0), pattern, "$3-$2-$1")
    )


def day_first_to_iso(
    text: Column | str, otherwise: Column | str, separator: str = "/"
) -> Column:
    """Convert a day-first date to a yyyy-MM-dd string, falling back to `otherwise` if it can't be parsed."""
    return F.coalesce(day_first_date(text, separator).cast("string"), otherwise)


def period_start(instant: Column | str, seconds: int) -> Column:
    """Round `instant` down to the start of its epoch-aligned window of length `seconds`."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def minute_stamp(instant: Column | str) -> Column:
    """Format `instant` as yyyyMMddHHmm in UTC."""
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=F.unix_seconds(instant)
    )
    return F.substring(F.translate(utc_timestamp.cast("string"), "-: ", ""), 1, 12)
