"""Tests for URL filtering. All hosts, rules and usernames are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lexloom.llm.url_filter import build_index
from tests.support import create_df, tuples

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://a?/x",
    "http://a#/x",
    "x://B.A/X",
    "http://u@a:80/x",
    "http://É.a/é/x",
]


def judge(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = f".{host}".encode().lower().decode()
    matching_rules = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in rules
        if host.endswith(f".{h}") and path.startswith(p)
    ]
    return max(matching_rules)[:1:-1] if matching_rules else (None, "unknown")


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda rule: F.xxhash64(rule) % 3], ids=["real", "colliding"]
)
def test_verdicts_match_brute_force(spark, scattered, digest):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return rng.choice(
            ["", "/", "/" + "".join(rng.choices("xé/", k=rng.randint(1, 4)))]
        )

    rules = [
        (generate_host(), generate_path() or "/x", rng.choice(["allow", "block"]))
        for _ in range(150)
    ] + [("b.b", "", "block")]
    urls = [
        *EDGE_CASE_URLS,
        f"http://{'a.' * 50_000}b/{'x' * 100_000}",
        *(f"http://{generate_host()}{generate_path()}?q" for _ in range(600)),
    ]
    index = build_index(
        create_df(
            spark, RULE_SCHEMA, [*rules, ("B.B", None, "allow"), (None, "/", "block")]
        ),
        digest=digest,
    )

    pages_df = create_df(spark, "n int, url string", enumerate(urls)).selectExpr(
        "*", "7 AS rule", "7 AS found", "7 AS row"
    )
    actual = tuples(
        index.judge(pages_df, default="unknown"), "n", "found", "rule", "verdict"
    )
    assert actual == [(n, 7, *judge(url, rules)) for n, url in enumerate(urls)]
    assert {verdict for *_, verdict in actual} == {"allow", "block", "unknown"}


def test_empty_rules_return_default_verdict(spark):
    pages_df = create_df(spark, "url string", [("http://a/",), (None,)])
    assert (
        tuples(
            build_index(create_df(spark, RULE_SCHEMA, [])).judge(pages_df),
            "rule",
            "verdict",
        )
        == [(None, "allow")] * 2
    )


@pytest.mark.parametrize(
    "rule",
    [("a", "/", "deny"), ("a", "/", None), ("a/b", "/", "block"), ("a", "x", "block")],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="Malformed"):
        build_index(create_df(spark, RULE_SCHEMA, [rule]))


def test_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="every executor"):
        build_index(create_df(spark, RULE_SCHEMA, [("a", "/", "block")]), max_bytes=10)
