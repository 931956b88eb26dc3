"""DuckDB SQL fragments shared by the `*_sql` modules. The SQL favors readability over performance."""

from lexloom.model import DIRECTIVE_INFO, LAW_INFO

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

LAW_FIELDS = ", ".join(LAW_INFO.fields)
DIRECTIVE_FIELDS = ", ".join(DIRECTIVE_INFO.fields)


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalized(expr: str) -> str:
    return f"lower(trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g')))"


def is_populated(*exprs: str) -> str:
    return (
        "("
        + " AND ".join(
            f"coalesce({normalized(expr)} NOT IN ('', '-', 'none'), false)"
            for expr in exprs
        )
        + ")"
    )


def normalized_if_populated(expr: str) -> str:
    return f"CASE WHEN {is_populated(expr)} THEN {normalized(expr)} END"


def iso_date(expr: str) -> str:
    date_pattern = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{date_pattern}') THEN try_cast({expr} AS DATE) END"


def query_id(url: str, param_name: str) -> str:
    """Return SQL that extracts a URL query parameter. `param_name` is a SQL expression for its lowercase name."""
    query = f"regexp_extract(split_part({url}, '#', 1), '(?s)[?](.*)', 1)"
    pairs = f"list_filter(string_split({query}, '&'), lambda p: lower(p) LIKE {param_name} || '=_%')"
    names = f"list_transform({pairs}, lambda p: split_part(p, '=', 1))"
    pair_index = (
        f"list_max(list_transform({names}, lambda name: list_position({names}, name)))"
    )
    value = (
        f"replace(substr({pairs}[{pair_index}], length({param_name}) + 2), '+', ' ')"
    )
    return f"coalesce({trimmed(f'url_decode({value})')}, '')"


def url_region(url: str) -> str:
    path = (
        f"regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)', 3)"
    )
    return f"split_part(trim({path}, '/'), '/', 1)"


def latest_per_key(source: str, key: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_seq DESC) = 1)"


def with_completeness_score(source: str) -> str:
    scored_fields = [
        *LAW_INFO.fields,
        "issue_date",
        "effective_date",
        "validity_status",
        "issuer",
    ]
    return f"""(
        SELECT *, {normalized_if_populated("doc_code")} AS code_norm, {normalized_if_populated("title")} AS title_norm,
               {" + ".join(f"{is_populated(field)}::INT" for field in scored_fields)} AS score,
               (coalesce(length(title), 0) + coalesce(length(issuer), 0))::INT AS len_hint,
               {is_populated("doc_code", "title")} AS matchable
        FROM {source})"""


def compacted_laws(source: str = "law_records") -> str:
    return f"""(
        SELECT * FROM {with_completeness_score(latest_per_key(source, "scope, item_id"))}
        QUALIFY NOT matchable OR row_number() OVER (
            PARTITION BY scope, code_norm, title_norm ORDER BY score DESC, len_hint DESC, row_seq DESC) = 1)"""


def changed_fields(old: str, new: str, fields: list[str]) -> str:
    names = ", ".join(
        f"CASE WHEN {old}.{field} IS DISTINCT FROM {new}.{field} THEN '{field}' END"
        for field in fields
    )
    return f"list_filter([{names}], lambda name: name IS NOT NULL)"


COMPACTED_RELATIONS = latest_per_key(
    "law_relations", "scope, region_id, item_id, relation_item_id, relation_type"
)
COMPACTED_FILES = latest_per_key("law_files", "scope, item_id, download_url")
COMPACTED_DIRECTIVES = latest_per_key("directive_records", "doc_id")
LATEST_LAWS = latest_per_key(f"law_records WHERE {is_populated('item_id')}", "item_id")
DISTINCT_ATTEMPTS = "(SELECT DISTINCT * FROM fetch_attempts)"
