"""Parse and resolve URLs. These functions accept any text, never raise and never re-encode their input."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.text import trim
from lexloom.model import MISSING_VALUE

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN_PATTERN = f"^(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"


def url_path(url: Column | str) -> Column:
    """Return the path of `url` without leading and trailing slashes."""
    return F.btrim(F.regexp_extract(url, _ORIGIN_PATTERN + "([^?#]*)", 1), F.lit("/"))


def url_region(url: Column | str) -> Column:
    """Return the first path segment, which identifies the portal's region, or '' if there is none."""
    return F.regexp_extract(url, _ORIGIN_PATTERN + "/*([^/?#]*)", 1)


def site_root(url: Column | str) -> Column:
    """Return the scheme and host of `url`, with a trailing slash."""
    return F.concat(F.regexp_extract(url, _ORIGIN_PATTERN, 0), F.lit("/"))


def query_id(url: Column | str, parameter: str) -> Column:
    """Return the decoded, trimmed value of a query parameter, matched case-insensitively, or '' if it has none.

    Empty values are ignored. If the name occurs in several case variants, the first value of the last variant to
    be introduced is used: 'ItemID=0&itemid=%2012' gives '12'.
    """
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    param_pattern = F.lit(f"(?i)(?:^|&)({re.escape(parameter)})=([^&]+)")
    names = F.regexp_extract_all(query, param_pattern, 1)
    values = F.regexp_extract_all(query, param_pattern, 2)
    last_variant = F.try_element_at(F.array_distinct(names), F.lit(-1))
    value = F.try_element_at(values, F.array_position(names, last_variant).cast("int"))
    # Treat a percent sign that doesn't start a valid escape sequence as a literal.
    decoded = F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))
    return F.coalesce(trim(decoded), F.lit(""))


def link_id(url: Column | str, parameter: str) -> Column:
    """Return `query_id`, falling back to the digits after the parameter anywhere in the URL, and then to '-'."""
    fallback_id = F.regexp_substr(
        url, F.lit(f"(?i)(?<=[?&]{re.escape(parameter)}=)[0-9]+")
    )
    non_empty_id = F.regexp_substr(query_id(url, parameter), F.lit("(?s).+"))
    return F.coalesce(non_empty_id, fallback_id, F.lit(MISSING_VALUE))


def resolve_url(base: Column | str, href: Column) -> Column:
    """Resolve `href` against `base` according to RFC 3986 section 5.2. Return null if `href` is null."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    prefix = (
        F.when(href.startswith("//"), extract_base_prefix(f"^{_SCHEME_PATTERN}"))
        .when(href.startswith("/"), extract_base_prefix(_ORIGIN_PATTERN))
        .when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .otherwise(
            F.concat(
                extract_base_prefix(_ORIGIN_PATTERN + "(?:[^?#]*(?=/))?"), F.lit("/")
            )
        )
    )
    # A one-element array binds the merged URL to a lambda variable, so it is evaluated only once.
    normalized_url = F.get(
        F.transform(F.array(F.concat(prefix, href)), _remove_dot_segments), 0
    )
    return (
        F.when(href.startswith("?"), F.concat(extract_base_prefix("^[^?#]*"), href))
        .when(href.rlike(r"^(?:#|\z)"), F.concat(extract_base_prefix("^[^#]*"), href))
        .otherwise(normalized_url)
    )


def _remove_dot_segments(url: Column) -> Column:
    def extract_part(group: int) -> Column:
        return F.regexp_extract(url, f"(?s)({_ORIGIN_PATTERN})/([^?#]*)(.*)", group)

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == ".", path)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(
        F.regexp_replace(extract_part(2), r"((?:^|/)\.\.?)\z", "$1/"), "/"
    )
    has_dot_segments = url.contains("/.") & url.rlike(
        _ORIGIN_PATTERN + r"(?=/)[^?#]*?/\.\.?(?:[/?#]|\z)"
    )
    return F.when(
        has_dot_segments,
        F.concat(
            extract_part(1),
            F.aggregate(segments, F.lit(""), apply_segment),
            extract_part(3),
        ),
    ).otherwise(url)
