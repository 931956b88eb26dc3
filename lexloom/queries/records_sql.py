"""DuckDB reference SQL that computes exact results for the `records` queries."""

from lexloom.model import LAW_DETAIL_FIELDS, LAW_INFO
from lexloom.queries.terms_sql import (
    LATEST_LAWS,
    compacted_laws,
    changed_fields,
    is_populated,
    normalized,
    normalized_if_populated,
    iso_date,
    latest_per_key,
    query_id,
    trimmed,
    url_region,
)

_RULES = {
    "no_id": f"NOT {is_populated('item_id')}",
    "no_url": f"NOT {is_populated('url')}",
    "id_mismatch": f"""{is_populated("item_id", "url")} AND item_id <> {query_id("url", "'itemid'")}""",
    "region_mismatch": f"{is_populated('url')} AND region_id IS DISTINCT FROM {url_region('url')}",
    "empty_record": " AND ".join(
        f"NOT {is_populated(field)}" for field in LAW_DETAIL_FIELDS
    ),
    "bad_issue_date": f"{is_populated('issue_date')} AND {iso_date('issue_date')} IS NULL",
    "bad_effective_date": f"{is_populated('effective_date')} AND {iso_date('effective_date')} IS NULL",
    "effective_before_issue": f"{iso_date('effective_date')} < {iso_date('issue_date')}",
}

VALIDATE_LAW_RECORDS = " UNION ALL ".join(
    f"SELECT row_seq, '{rule}' AS rule, scope, item_id FROM law_records WHERE {violation_condition}"
    for rule, violation_condition in _RULES.items()
)


def _date_and_state_sql(field: str, date_alias: str, state_alias: str) -> str:
    trimmed_sql = trimmed(field)
    day_first_sql = f"""CASE WHEN regexp_full_match({trimmed_sql}, '([0-9][0-9]?/){{2}}[1-9][0-9]{{3}}')
                         THEN try_strptime({trimmed_sql}, '%d/%m/%Y')::DATE END"""
    return f"""coalesce({iso_date(trimmed_sql)}, {day_first_sql}) AS {date_alias},
        CASE WHEN NOT {is_populated(field)} THEN 'missing'
             WHEN {iso_date(trimmed_sql)} IS NOT NULL THEN 'iso'
             WHEN {day_first_sql} IS NOT NULL THEN 'day_first'
             ELSE 'unreadable' END AS {state_alias}"""


NORMALIZE_LAW_DATES = f"""
SELECT *, (effective_on - issued_on)::INT AS lag_days
FROM (SELECT row_seq,
             {_date_and_state_sql("issue_date", "issued_on", "issue_state")},
             {_date_and_state_sql("effective_date", "effective_on", "effective_state")}
      FROM law_records)
"""

FIELD_FILL_RATES = (
    f"WITH latest AS {latest_per_key('law_records', 'scope, item_id')} "
    + " UNION ALL ".join(
        f"""SELECT scope, region_id, '{field}' AS field, count(*) AS laws, count(text) AS filled,
               count(text) / count(*) AS fill_rate, count(DISTINCT text) AS distinct_values
        FROM (SELECT scope, region_id, {normalized_if_populated(field)} AS text FROM latest)
        GROUP BY scope, region_id"""
        for field in LAW_DETAIL_FIELDS
    )
)

CROSS_REGION_COLLISIONS = f"""
WITH provincial AS (
    SELECT *, {normalized("region_id")} AS province FROM law_records
    WHERE scope = 'local' AND {is_populated("region_id", "item_id")}),
uses AS (
    SELECT 'item_id' AS kind, item_id AS key_1, '' AS key_2, province FROM provincial
    UNION
    SELECT 'code_title', {normalized("doc_code")}, {normalized("title")}, province
    FROM {latest_per_key("provincial", "item_id")} WHERE {is_populated("doc_code", "title")})
SELECT kind, key_1, key_2, count(*)::INT AS region_count, list(province ORDER BY province) AS regions
FROM uses GROUP BY kind, key_1, key_2 HAVING count(*) > 1
"""

LAW_VERSION_HISTORY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY scope, item_id ORDER BY collected_at, row_seq) AS n,
           count(*) OVER (PARTITION BY scope, item_id) AS total
    FROM law_records WHERE {is_populated("item_id")}),
compared AS (
    SELECT b.*, CASE WHEN b.n = 1 THEN []::VARCHAR[] ELSE {changed_fields("a", "b", LAW_DETAIL_FIELDS)} END AS changed_fields
    FROM numbered b LEFT JOIN numbered a ON a.scope = b.scope AND a.item_id = b.item_id AND a.n = b.n - 1)
SELECT scope, item_id, (row_number() OVER law)::INT AS version_no, row_seq, collected_at AS valid_from,
       lead(collected_at) OVER law AS valid_to, coalesce(lead(n) OVER law, total + 1) - n AS sightings, changed_fields
FROM compared WHERE n = 1 OR len(changed_fields) > 0
WINDOW law AS (PARTITION BY scope, item_id ORDER BY n)
"""

CATALOGUE_CHANGE_FEED = f"""
WITH up_to_base AS (
    SELECT r.* FROM law_records r LEFT JOIN crawl_runs c USING (run_id)
    QUALIFY run_id <= max(run_id) FILTER (c.run_kind = 'full') OVER (PARTITION BY r.scope)),
compared AS (
    SELECT coalesce(a.scope, b.scope) AS scope, coalesce(a.item_id, b.item_id) AS item_id,
           CASE WHEN a.row_seq IS NULL THEN 'insert' WHEN b.row_seq IS NULL THEN 'delete' ELSE 'update' END AS change,
           a.row_seq AS old_row_seq, b.row_seq AS new_row_seq,
           CASE WHEN a.row_seq IS NULL OR b.row_seq IS NULL THEN []::VARCHAR[]
                ELSE {changed_fields("a", "b", LAW_INFO.fields)} END AS changed_fields
    FROM {compacted_laws("up_to_base")} a
    FULL JOIN {compacted_laws()} b ON a.scope = b.scope AND a.item_id IS NOT DISTINCT FROM b.item_id)
SELECT * FROM compared WHERE change <> 'update' OR len(changed_fields) > 0
"""

ISSUANCE_CUBE = f"""
SELECT region, doc_type, issue_year, count(*) AS laws,
       count(*) FILTER (status = 'còn hiệu lực') AS in_force, count(*) FILTER (status = 'hết hiệu lực') AS expired
FROM (SELECT coalesce({normalized_if_populated("region_id")}, 'unknown') AS region,
             coalesce({normalized_if_populated("doc_type")}, 'unknown') AS doc_type,
             coalesce(year({iso_date("issue_date")})::VARCHAR, 'unknown') AS issue_year,
             {normalized("validity_status")} AS status
      FROM {LATEST_LAWS})
GROUP BY CUBE (region, doc_type, issue_year)
HAVING count(*) > 0
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE keyed AS (
    SELECT row_seq, {normalized_if_populated("region_id")} AS province, CASE WHEN {is_populated("item_id")} THEN item_id END AS id,
           {normalized_if_populated("doc_code")} AS code, {normalized_if_populated("title")} AS title
    FROM law_records),
ties AS (
    SELECT a.row_seq AS one, b.row_seq AS other FROM keyed a JOIN keyed b USING (province, id)
    UNION SELECT a.row_seq, b.row_seq FROM keyed a JOIN keyed b USING (province, code, title)),
reach(row_seq, other) AS (
    SELECT row_seq, row_seq FROM keyed
    UNION SELECT r.row_seq, t.other FROM reach r JOIN ties t ON t.one = r.other)
SELECT r.row_seq, min(r.other) AS cluster_id, count(*) AS cluster_rows, count(DISTINCT k.id) AS cluster_items
FROM reach r JOIN keyed k ON k.row_seq = r.other
GROUP BY r.row_seq
"""
