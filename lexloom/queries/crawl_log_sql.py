"""DuckDB SQL reference implementations of the exact (non-approximate) `crawl_log` queries."""

from lexloom.queries.terms_sql import DISTINCT_ATTEMPTS, query_id, url_region

DERIVE_URL_KEYS = f"""
WITH urls AS (
    SELECT DISTINCT scope, url, CASE WHEN scope = 'directive' THEN 'docid' ELSE 'itemid' END AS id_name
    FROM fetch_attempts),
keyed AS (SELECT *, {url_region("url")} AS region_id, {query_id("url", "id_name")} AS query_id FROM urls)
SELECT scope, url, region_id, query_id,
       coalesce(nullif(query_id, ''), nullif(regexp_extract(lower(url), '[?&]' || id_name || '=([0-9]+)', 1), ''), '-')
           AS link_id
FROM keyed
"""

ATTEMPT_OUTCOMES = f"""
WITH allowed AS (
    SELECT *, min(attempt_no) FILTER (ok) OVER (PARTITION BY run_id, scope, url) AS first_success_no
    FROM {DISTINCT_ATTEMPTS} WHERE attempt_no BETWEEN 1 AND 4),
judged AS (SELECT *, ok IS NOT TRUE AND attempt_no < coalesce(first_success_no, 5) AS counts FROM allowed)
SELECT run_id, scope, url, first_success_no IS NOT NULL AS succeeded, first_success_no,
       (count(*) FILTER (counts))::INT AS failed_tries,
       first(error_kind ORDER BY attempt_no DESC, attempt_id DESC) FILTER (counts) AS last_error
FROM judged GROUP BY run_id, scope, url, first_success_no
"""

COLLECTION_SUCCESS_RATE = """
WITH tried AS (SELECT DISTINCT run_id, url FROM fetch_attempts),
saved AS (SELECT run_id, url FROM law_records UNION SELECT run_id, url FROM directive_records)
SELECT c.run_id, c.scope, c.run_kind, count(t.url) AS attempted, count(s.url) AS collected,
       100 * count(s.url) / nullif(count(t.url), 0) AS success_pct
FROM crawl_runs c
LEFT JOIN tried t ON t.run_id = c.run_id
LEFT JOIN saved s ON s.run_id = t.run_id AND s.url = t.url
GROUP BY c.run_id, c.scope, c.run_kind
"""

FETCH_OUTAGES = f"""
WITH failures AS (
    SELECT *, epoch_us(attempted_at)
              - lag(epoch_us(attempted_at)) OVER (PARTITION BY scope, region_code ORDER BY attempted_at) AS pause
    FROM {DISTINCT_ATTEMPTS} WHERE ok IS NOT TRUE),
episodes AS (
    SELECT *, count(*) FILTER (pause > 35 * 60 * 1000000::BIGINT)
                  OVER (PARTITION BY scope, region_code ORDER BY attempted_at) AS episode
    FROM failures)
SELECT scope, region_code, min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       count(*) AS failures, count(DISTINCT url) AS urls
FROM episodes GROUP BY scope, region_code, episode HAVING count(*) >= 4
"""
