"""Brute-force DuckDB reference queries for the corpus operators expressible in SQL. Tests compare against them."""

# Connected components: maps each id in the symmetric edge list `links` to the smallest id reachable from it.
_CONNECTED_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT source, source FROM links
    UNION
    SELECT links.target, reach.reached FROM reach JOIN links ON links.source = reach.id WHERE reached < links.target
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
comparable AS MATERIALIZED (
    SELECT a.vec_id AS source, b.vec_id AS target, a.v AS one, b.v AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
),
links AS (SELECT source, target FROM comparable WHERE list_cosine_similarity(one, other) >= 0.93),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       coalesce(c.component_id, vec_id) AS component_id, coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components c ON c.id = vec_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       coalesce(component_id, doc_id) AS component_id
FROM documents d LEFT JOIN components ON id = doc_id
"""

BASE_TEXT_STATISTICS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS phrase
    FROM parts
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([start, start + 1, start + 2]) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
vocabulary AS (SELECT lang, term, count(*) AS count FROM uses GROUP BY ALL HAVING count(DISTINCT row) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(row) AS count
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (count + 2)::HUGEINT // sum(count + 2) OVER (PARTITION BY lang, source) AS p FROM counts
),
language_shares AS (
    SELECT lang, term, 1 + 1000000000 * (count + 2)::HUGEINT // sum(count + 2) OVER (PARTITION BY lang) AS q
    FROM vocabulary
),
parts AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN language_shares USING (lang, term) WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
