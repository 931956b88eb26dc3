"""DuckDB reference SQL that computes exact results for the `relations` queries."""

from lexloom.queries.terms_sql import (
    COMPACTED_FILES,
    COMPACTED_RELATIONS,
    LATEST_LAWS,
    compacted_laws,
    is_populated,
    normalized,
    normalized_if_populated,
    iso_date,
    latest_per_key,
    with_completeness_score,
)

_TYPED = f"""(
    SELECT * REPLACE ({normalized("relation_type")} AS relation_type) FROM law_relations
    WHERE {is_populated("item_id", "relation_item_id", "relation_type")})"""
_LINKS = f"(SELECT DISTINCT item_id, relation_item_id, relation_type FROM {_TYPED} WHERE item_id <> relation_item_id)"
_REPLACEMENTS = f"""(
    SELECT relation_item_id AS replaced, item_id AS replacer FROM {_LINKS} WHERE relation_type = 'thay thế'
    UNION SELECT item_id, relation_item_id FROM {_LINKS} WHERE relation_type = 'bị thay thế')"""

ORPHAN_CHILDREN = f"""
WITH children AS (
    SELECT scope, item_id,
           count(*) FILTER (is_relation) AS relation_rows, count(*) FILTER (NOT is_relation) AS file_rows
    FROM (SELECT scope, item_id, true AS is_relation FROM {COMPACTED_RELATIONS}
          UNION ALL SELECT scope, item_id, false FROM {COMPACTED_FILES})
    WHERE item_id IS NOT NULL GROUP BY scope, item_id)
SELECT scope, item_id,
       CASE WHEN EXISTS (SELECT 1 FROM law_records r WHERE r.scope = c.scope AND r.item_id = c.item_id)
            THEN 'lost_to_duplicate' ELSE 'never_saved' END AS reason,
       relation_rows, file_rows
FROM children c ANTI JOIN {compacted_laws()} USING (scope, item_id)
"""

UNCOLLECTED_RELATION_TARGETS = f"""
SELECT relation_item_id, count(DISTINCT item_id) AS source_laws,
       list_sort(list_distinct(list({normalized_if_populated("relation_type")}))) AS relation_types,
       min(run_id) AS first_run_id
FROM law_relations l
WHERE {is_populated("item_id", "relation_item_id")}
  AND NOT EXISTS (SELECT 1 FROM law_records r WHERE r.item_id = l.relation_item_id)
GROUP BY relation_item_id
"""

REMAP_RELATIONS = f"""
WITH winners AS (
    SELECT item_id AS id, first_value(item_id) OVER (
        PARTITION BY code_norm, title_norm ORDER BY score DESC, len_hint DESC, row_seq DESC) AS winner
    FROM {with_completeness_score(LATEST_LAWS)} WHERE matchable),
mapped AS (
    SELECT coalesce(s.winner, item_id) AS new_source, coalesce(t.winner, relation_item_id) AS new_target, l.*
    FROM {_LINKS} l LEFT JOIN winners s ON s.id = item_id LEFT JOIN winners t ON t.id = relation_item_id)
SELECT new_source AS item_id, new_target AS relation_item_id, relation_type, count(*) AS merged_links,
       bool_or(new_source <> m.item_id OR new_target <> m.relation_item_id) AS redirected
FROM mapped m WHERE new_source <> new_target
GROUP BY new_source, new_target, relation_type
"""

LAW_DOSSIERS = f"""
WITH laws AS {LATEST_LAWS}, links AS {_LINKS},
downloads AS (
    SELECT item_id, list(DISTINCT download_url ORDER BY download_url) AS urls
    FROM law_files WHERE {is_populated("download_url")} GROUP BY item_id),
outgoing AS (
    SELECT l.item_id, list(struct_pack(relation_type, relation_item_id, target_code := t.doc_code)
                           ORDER BY relation_type, relation_item_id) AS entries
    FROM links l LEFT JOIN laws t ON t.item_id = l.relation_item_id GROUP BY l.item_id),
incoming AS (SELECT relation_item_id AS id, count(DISTINCT item_id) AS sources FROM links GROUP BY id)
SELECT item_id, region_id, doc_code, title, coalesce(urls, []) AS download_urls, coalesce(entries, []) AS relations,
       coalesce(sources, 0) AS referred_by
FROM laws LEFT JOIN downloads USING (item_id) LEFT JOIN outgoing USING (item_id) LEFT JOIN incoming ON id = item_id
"""

MOST_CITED_LAWS = f"""
WITH counts AS (
    SELECT {normalized("region_id")} AS region, relation_item_id, count(DISTINCT item_id) AS citing_laws
    FROM law_relations WHERE {is_populated("region_id", "item_id", "relation_item_id")} AND item_id <> relation_item_id
    GROUP BY ALL)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY citing_laws DESC, relation_item_id))::INT AS place,
       relation_item_id, citing_laws, doc_code, title
FROM counts LEFT JOIN {LATEST_LAWS} ON item_id = relation_item_id
QUALIFY place <= 10
"""

APPROX_TOP_TARGETS = f"""
SELECT relation_item_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM law_relations WHERE {is_populated("relation_item_id")}
GROUP BY relation_item_id
QUALIFY estimated_rows >= 0.002 * total_rows
"""

ONE_SIDED_RELATIONS = f"""
WITH links AS (
    SELECT *, CASE WHEN relation_type LIKE 'bị %' THEN substr(relation_type, 4)
                   ELSE 'bị ' || relation_type END AS expected_type
    FROM {_LINKS} WHERE relation_type IN ('sửa đổi', 'bị sửa đổi', 'thay thế', 'bị thay thế'))
SELECT l.*, EXISTS (SELECT 1 FROM law_records r WHERE r.item_id = l.relation_item_id) AS target_saved,
       EXISTS (SELECT 1 FROM links b WHERE b.item_id = l.relation_item_id AND b.relation_item_id = l.item_id
                                       AND b.relation_type = l.relation_type) AS contradicted
FROM links l
WHERE NOT EXISTS (SELECT 1 FROM links b WHERE b.item_id = l.relation_item_id AND b.relation_item_id = l.item_id
                                          AND b.relation_type = l.expected_type)
"""

RETRACTED_RELATIONS = f"""
SELECT l.*, min(r.run_id) AS gone_since_run_id
FROM (SELECT scope, item_id, relation_item_id, relation_type, max(run_id) AS last_seen_run_id
      FROM {_TYPED} GROUP BY ALL) l
JOIN law_records r ON r.scope = l.scope AND r.item_id = l.item_id AND r.run_id > l.last_seen_run_id
GROUP BY ALL
"""

DIRECTIVE_LAW_MENTIONS = rf"""
WITH runs AS (
    SELECT DISTINCT doc_id, unnest(regexp_extract_all(lower(subject), '[\p{{L}}0-9/-]+')) AS code
    FROM {latest_per_key("directive_records", "doc_id")} WHERE {is_populated("doc_id")}),
central AS (SELECT * FROM law_records WHERE scope = 'central' AND {is_populated("item_id")})
SELECT doc_id, code, count(row_seq) AS matching_laws, arg_max(item_id, row_seq) AS item_id
FROM runs LEFT JOIN {latest_per_key("central", "item_id")} ON code = {normalized("doc_code")}
WHERE regexp_matches(code, '^[0-9]+/[0-9]{{4}}/')
GROUP BY doc_id, code
"""

LAW_VALIDITY_PERIODS = f"""
WITH dated AS (SELECT *, {iso_date("effective_date")} AS valid_from FROM {LATEST_LAWS} WHERE valid_from IS NOT NULL)
SELECT a.item_id, a.valid_from, b.valid_from AS valid_to, b.item_id AS ended_by,
       coalesce(b.item_id IS NOT NULL AND {normalized("a.validity_status")} = 'còn hiệu lực', false) AS status_conflict
FROM dated a
LEFT JOIN {_REPLACEMENTS} ON replaced = a.item_id
LEFT JOIN dated b ON b.item_id = replacer AND b.valid_from > a.valid_from
QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY b.valid_from NULLS LAST, b.item_id) = 1
"""

VALID_LAWS_BY_YEAR = f"""
WITH periods AS (
    SELECT coalesce({normalized_if_populated("region_id")}, 'unknown') AS region,
           year(valid_from)::INT AS first_year, year(valid_to)::INT AS last_year
    FROM ({LAW_VALIDITY_PERIODS}) JOIN {LATEST_LAWS} USING (item_id)),
years AS (SELECT DISTINCT region, unnest([first_year, last_year]) AS year FROM periods)
SELECT region, year, count(*) FILTER (first_year = year) AS took_effect, count(*) FILTER (last_year = year) AS ended,
       count(*) FILTER (first_year <= year AND coalesce(last_year > year, true)) AS valid_at_year_end
FROM years JOIN periods USING (region) WHERE year IS NOT NULL
GROUP BY region, year
"""

LAW_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT * FROM {_LINKS} WHERE relation_type IN ('sửa đổi', 'bị sửa đổi', 'thay thế', 'bị thay thế')),
ties AS (SELECT item_id AS one, relation_item_id AS other FROM links UNION SELECT relation_item_id, item_id FROM links),
reach(item_id, other) AS (
    SELECT one, one FROM ties
    UNION SELECT r.item_id, t.other FROM reach r JOIN ties t ON t.one = r.other)
SELECT item_id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY item_id
"""

LATEST_REPLACEMENT = f"""
WITH RECURSIVE steps AS (SELECT * FROM {_REPLACEMENTS}),
walks(origin, reached, hops) AS (
    SELECT replaced, replacer, 1 FROM steps WHERE replacer NOT IN (SELECT replaced FROM steps)
    UNION SELECT replaced, reached, hops + 1 FROM walks JOIN steps ON replacer = origin
          WHERE hops < (SELECT count(*) FROM steps))
SELECT replaced AS item_id, reached AS current_item_id, min(hops) AS hops
FROM steps LEFT JOIN walks ON origin = replaced
GROUP BY replaced, reached
"""

REPLACEMENT_CYCLES = f"""
WITH RECURSIVE steps AS (SELECT * FROM {_REPLACEMENTS}),
reach(one, other) AS (
    SELECT replacer, replaced FROM steps
    UNION SELECT one, replaced FROM reach JOIN steps ON replacer = other),
mutual AS (SELECT one, other FROM reach INTERSECT SELECT other, one FROM reach)
SELECT one AS item_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       list_sort(list_distinct(list(replaced))) AS replaces
FROM mutual LEFT JOIN steps ON replacer = one AND replaced = other
GROUP BY one
"""

EXPIRED_BASIS_IMPACT = f"""
WITH RECURSIVE statuses AS (SELECT item_id AS id, {normalized("validity_status")} AS status FROM {LATEST_LAWS}),
bases AS (SELECT item_id, relation_item_id FROM {_LINKS} WHERE relation_type = 'căn cứ'),
nearest(id, hops, expired_item_id) USING KEY (id) AS (
    SELECT id, 0, id FROM statuses WHERE status = 'hết hiệu lực'
    UNION ALL
    SELECT item_id, min(hops) + 1, min(expired_item_id) FROM nearest JOIN bases ON relation_item_id = id
    WHERE item_id NOT IN (SELECT id FROM recurring.nearest) GROUP BY item_id)
SELECT id AS item_id, hops, expired_item_id FROM nearest JOIN statuses USING (id) WHERE status = 'còn hiệu lực'
"""
