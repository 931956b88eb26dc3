"""DuckDB SQL reference implementations of the `collecting` queries that need no HTML parsing."""

from lexloom.queries.terms_sql import COMPACTED_DIRECTIVES, compacted_laws

KNOWN_URLS = f"""
SELECT scope, url FROM {compacted_laws()} WHERE url IS NOT NULL
UNION
SELECT 'directive', url FROM {COMPACTED_DIRECTIVES} WHERE url IS NOT NULL
"""
