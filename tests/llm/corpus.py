"""Small test corpora. All text is synthetic, and some of it is intentionally malformed."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from lexloom.llm.queries import SCHEMAS
from tests.support import create_arrow_table

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12345 !!! ...",
    "No\N{NO-BREAK SPACE}break\x1c\x85space and \0 a NUL",
    "İstanbul ǅ Straße 漢字 😀😀 e\N{COMBINING ACUTE ACCENT}",
    "line\nline\n \n \nline\r\n",
    "x" * 300_000,
    "again and " * 20_000,
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate pseudo-words from random syllables, capitalized and punctuated as nine-word sentences."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfklmnprst" for v in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return [
        word.title() if i % 9 == 0 else f"{word}." if i % 9 == 8 else word
        for i, word in enumerate(words)
    ]


def mutate_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if i in edit_indices else word for i, word in enumerate(words)
    ]


def write_corpus(folder, **tables) -> str:
    """Write every corpus table to `folder` as Parquet. Tables that are not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_corpus_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, treating edges as undirected."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
