"""DuckDB reference SQL that computes, in batch, the final output of the `streams` queries that don't parse HTML."""

from lexloom.queries.storing_sql import (
    COMPACT_LAW_FILES,
    COMPACT_LAW_RELATIONS,
    PUBLISH_DIRECTIVES,
    PUBLISH_LAW_FILES,
    PUBLISH_LAW_INFO,
    PUBLISH_LAW_RELATIONS,
)
from lexloom.queries.terms_sql import (
    LAW_FIELDS,
    DISTINCT_ATTEMPTS,
    compacted_laws,
    is_populated,
    normalized,
)

STREAM_UPSERT_LAW_INFO = f"SELECT scope, row_seq, {LAW_FIELDS} FROM {compacted_laws()}"

STREAM_PUBLISH_CATALOGUE = f"""
SELECT table_name, id, nullif(COLUMNS(* EXCLUDE (table_name, id)), '')
FROM (SELECT 'law_info' AS table_name, * EXCLUDE (scope) FROM ({PUBLISH_LAW_INFO})
      UNION ALL BY NAME SELECT 'law_relation' AS table_name, * FROM ({PUBLISH_LAW_RELATIONS})
      UNION ALL BY NAME SELECT 'law_file' AS table_name, * FROM ({PUBLISH_LAW_FILES})
      UNION ALL BY NAME SELECT 'directive_info' AS table_name, * FROM ({PUBLISH_DIRECTIVES}))
"""

STREAM_UPSERT_LAW_CHILDREN = f"""
SELECT 'law_relation' AS table_name, scope, id, row_seq, region_id, item_id,
       new_doc_code AS code, relation_item_id AS target, relation_type
FROM ({COMPACT_LAW_RELATIONS})
UNION ALL
SELECT 'law_file', scope, id, row_seq, region_id, item_id, doc_code, download_url, NULL FROM ({COMPACT_LAW_FILES})
"""

STREAM_FETCH_HEALTH = f"""
SELECT scope, to_timestamp(floor(epoch(attempted_at) / 3600) * 3600) AS hour_start, count(*) AS tries,
       count(*) FILTER (ok IS NOT TRUE) AS failures, count(*) FILTER (attempt_no > 1) AS retries,
       failures / tries AS failure_rate, avg(elapsed_ms) AS mean_elapsed_ms
FROM {DISTINCT_ATTEMPTS} GROUP BY scope, hour_start
"""

STREAM_RETRY_QUEUE = f"""
WITH tries AS (
    SELECT *, count(*) FILTER (ok)
                  OVER (PARTITION BY scope, url ORDER BY attempted_at DESC, attempt_id DESC) AS successes_since
    FROM {DISTINCT_ATTEMPTS}),
streaks AS (
    SELECT scope, url, count(*) AS failures, min(attempted_at) AS failing_since, max(attempted_at) AS last_tried_at,
           last(attempt_no ORDER BY attempted_at, attempt_id) AS last_no
    FROM tries WHERE successes_since = 0 GROUP BY scope, url)
SELECT * EXCLUDE (last_no), last_no >= 4 AS exhausted,
       last_tried_at + CASE WHEN last_no = 3 THEN INTERVAL 1800 SECOND WHEN last_no < 4 THEN INTERVAL 60 SECOND END
           AS next_try_at
FROM streaks
"""

STREAM_STATUS_CHANGES = f"""
SELECT scope, item_id, row_seq, collected_at AS changed_at,
       lag(new_status) OVER (PARTITION BY scope, item_id ORDER BY collected_at, row_seq) AS old_status, new_status
FROM (SELECT *, {normalized("validity_status")} AS new_status FROM law_records WHERE {is_populated("item_id", "validity_status")})
QUALIFY old_status <> new_status
"""
