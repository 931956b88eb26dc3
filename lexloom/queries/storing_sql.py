"""DuckDB reference SQL for the `storing` queries."""

from lexloom.model import DIRECTIVE_INFO
from lexloom.queries.terms_sql import (
    COMPACTED_DIRECTIVES,
    COMPACTED_FILES,
    COMPACTED_RELATIONS,
    DIRECTIVE_FIELDS,
    LAW_FIELDS,
    compacted_laws,
    latest_per_key,
    with_completeness_score,
)

COMPACT_LAW_INFO = f"""
SELECT scope,
       row_number() OVER (PARTITION BY scope ORDER BY matchable DESC,
           CASE WHEN matchable THEN code_norm END, CASE WHEN matchable THEN title_norm END, row_seq) AS position,
       row_seq, {LAW_FIELDS}
FROM {compacted_laws()}
"""

COMPACT_LAW_RELATIONS = f"""
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY row_seq) AS id,
       row_seq, region_id, item_id, new_doc_code, relation_item_id, relation_type
FROM {COMPACTED_RELATIONS}
"""

COMPACT_LAW_FILES = f"""
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY row_seq) AS id,
       row_seq, region_id, item_id, doc_code, download_url
FROM {COMPACTED_FILES}
"""

COMPACT_DIRECTIVES = f"SELECT row_seq, {DIRECTIVE_FIELDS} FROM {COMPACTED_DIRECTIVES}"

EXPLAIN_COMPACTION = f"""
WITH measured AS {with_completeness_score("law_records")},
latest AS {latest_per_key("measured", "scope, item_id")},
kept AS {compacted_laws()}
SELECT m.row_seq, m.scope, m.item_id, m.code_norm, m.title_norm, m.score, m.len_hint,
       CASE WHEN m.row_seq < l.row_seq THEN 'superseded'
            WHEN NOT m.matchable THEN 'unmatchable'
            WHEN m.row_seq = k.row_seq THEN 'winner'
            WHEN m.score < k.score THEN 'lower_score'
            WHEN m.len_hint < k.len_hint THEN 'shorter'
            ELSE 'older' END AS outcome,
       coalesce(k.row_seq, l.row_seq) AS kept_row_seq
FROM measured m
JOIN latest l ON l.scope = m.scope AND l.item_id IS NOT DISTINCT FROM m.item_id
LEFT JOIN kept k ON k.scope = l.scope AND k.code_norm = l.code_norm AND k.title_norm = l.title_norm
"""

PUBLISH_LAW_INFO = f"""
SELECT scope, {LAW_FIELDS} FROM {compacted_laws()}
QUALIFY row_number() OVER (PARTITION BY region_id, item_id ORDER BY scope = 'local' DESC) = 1
"""

PUBLISH_LAW_RELATIONS = f"""
SELECT row_number() OVER (ORDER BY scope = 'local', row_seq) AS id,
       region_id, item_id, new_doc_code, relation_item_id, relation_type
FROM {COMPACTED_RELATIONS}
"""

PUBLISH_LAW_FILES = f"""
SELECT row_number() OVER (ORDER BY scope = 'local', row_seq) AS id, region_id, item_id, doc_code, download_url
FROM (SELECT * FROM {COMPACTED_FILES}
      QUALIFY row_number() OVER (PARTITION BY region_id, item_id, download_url ORDER BY scope = 'local' DESC) = 1)
"""

PUBLISH_DIRECTIVES = f"""
SELECT {", ".join(f"nullif({field}, '') AS {field}" for field in DIRECTIVE_INFO.fields)}
FROM {COMPACTED_DIRECTIVES}
"""

PUBLISH_CATALOGUE = f"""
SELECT table_name, row_count, row_count > 0 AS produced
FROM (SELECT 'law_info' AS table_name, count(*) AS row_count FROM ({PUBLISH_LAW_INFO})
      UNION ALL SELECT 'law_relation', count(*) FROM ({PUBLISH_LAW_RELATIONS})
      UNION ALL SELECT 'law_file', count(*) FROM ({PUBLISH_LAW_FILES})
      UNION ALL SELECT 'directive_info', count(*) FROM {COMPACTED_DIRECTIVES})
"""

WRITE_PAGE_CHUNKS = """
WITH paged AS (
    SELECT run_id, scope, region_id, ceil(page_no / 10)::INT AS chunk_no,
           max(page_no) OVER (PARTITION BY run_id, scope, region_id) AS last_page
    FROM law_records WHERE page_no >= 1),
chunks AS (
    SELECT run_id, scope, region_id, chunk_no, 10 * chunk_no - 9 AS start_page,
           least(10 * chunk_no, last_page) AS end_page, count(*) AS row_count
    FROM paged GROUP BY ALL)
SELECT run_id, scope, region_id, chunk_no, start_page, end_page,
       concat(CASE WHEN scope = 'local' THEN region_id || '_' END,
              printf('info_output_%03d_%03d', start_page, end_page)) AS chunk_name,
       row_count
FROM chunks
"""

WRITE_UPDATE_DELTAS = """
SELECT table_name, run_id, scope,
       'updated_result_' || strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d%H%M') AS delta_name,
       count(*) AS row_count
FROM (SELECT 'law_records' AS table_name, run_id FROM law_records
      UNION ALL SELECT 'law_relations', run_id FROM law_relations
      UNION ALL SELECT 'law_files', run_id FROM law_files
      UNION ALL SELECT 'directive_records', run_id FROM directive_records)
JOIN crawl_runs USING (run_id)
WHERE run_kind = 'update'
GROUP BY ALL
"""

UPDATE_FAILED_LEDGER = """
WITH old_ledger AS (SELECT DISTINCT scope, url FROM failed_urls WHERE url <> ''),
failed AS (
    SELECT scope, url
    FROM (SELECT * FROM fetch_attempts WHERE url <> '' QUALIFY run_id = max(run_id) OVER (PARTITION BY scope, url))
    GROUP BY scope, url
    HAVING count(*) FILTER (ok AND attempt_no BETWEEN 1 AND 4) = 0),
ledgers AS (
    SELECT 'accumulate' AS mode, * FROM old_ledger
    UNION SELECT 'accumulate', * FROM failed
    UNION SELECT 'replace', * FROM failed
    UNION SELECT 'replace', * FROM old_ledger WHERE scope NOT IN (SELECT scope FROM failed))
SELECT l.mode, l.scope, l.url, o.url IS NOT NULL AS in_old_ledger
FROM ledgers l LEFT JOIN old_ledger o ON o.scope = l.scope AND o.url = l.url
"""
