"""Tests that the approximate reports stay within their error bounds."""

import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from lexloom.analytics.attempts import append_url_sketches, estimate_distinct_urls
from lexloom.analytics.citations import find_frequent_targets
from lexloom.operators import similarity
from lexloom.queries.crawl_log import approx_crawl_reach
from lexloom.queries.records import approx_effective_lag, similar_title_matches
from tests.brute_force.values import fold, get_latest_by_key, is_missing
from tests.made_up import attempt, law
from tests.support import create_df, read_rows, tuples, write_tables


def brute_force_title_pairs(records):
    titles_by_region = defaultdict(dict)
    laws = get_latest_by_key(
        [row for row in records if not is_missing(row["item_id"])], ["item_id"]
    )
    for row in sorted(laws, key=lambda row: row["item_id"]):
        if not is_missing(row["region_id"]) and not is_missing(row["title"]):
            decomposed = unicodedata.normalize("NFD", fold(row["title"])).replace(
                "đ", "d"
            )
            unaccented = "".join(
                char for char in decomposed if not unicodedata.combining(char)
            )
            trigrams = {
                unaccented[start : start + 3] for start in range(len(unaccented) - 2)
            }
            titles_by_region[fold(row["region_id"])].setdefault(
                fold(row["title"]), (row["item_id"], trigrams)
            )
    return {
        (region, id_a, id_b, len(a & b) / len(a | b))
        for region, titles in titles_by_region.items()
        for (id_a, a), (id_b, b) in combinations(titles.values(), 2)
        if a and b and len(a & b) / len(a | b) >= 0.8
    }


def random_letters(rng, length):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))


def test_similar_titles_precision_and_recall_on_sample(spark, sample):
    actual = tuples(similar_title_matches(spark, sample))
    expected = brute_force_title_pairs(read_rows(sample, "law_records"))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)


def test_similar_titles_precision_and_recall_on_templates_and_edge_cases(
    spark, tmp_path
):
    # Synthetic titles: one template with suffixes of varying length, so similarities fall on both sides of 0.8.
    rng = random.Random(0)
    template = "Quyết định về việc phê duyệt quy hoạch sử dụng đất của huyện "
    titles = [template + random_letters(rng, 1 + n % 14) for n in range(150)]
    titles += [
        "Đất đai",
        "DAT\xa0 DAI",
        "Đất đai",
        "đất đai ",
        "áb",
        "ab",
        "𠮟𠮟á",
        "𠮟𠮟a",
        "\u0301",
        "-",
        None,
    ]
    records = [law(n, str(n), title=title) for n, title in enumerate(titles)]
    records += [
        law(900, "900", title="dat dai", region_id="north"),
        law(901, "901", title="dat đai", region_id=None),
    ]

    actual = tuples(
        similar_title_matches(spark, write_tables(tmp_path, law_records=records))
    )
    expected = brute_force_title_pairs(records)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected) > 1000


def test_prefix_filter_prunes_most_dissimilar_pairs(spark):
    rng = random.Random(0)
    template = random_letters(rng, 100)
    rows = [(0, n, template + random_letters(rng, 16)) for n in range(600)]
    texts_df = create_df(spark, "block int, id int, text string", rows)
    assert (
        similarity._find_prefix_candidates(texts_df, 0.8).count() < 0.03 * 600 * 599 / 2
    )


def test_lag_percentiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(0)
    issue_date = date(2020, 1, 1)
    lags = {
        "luật": [int(rng.expovariate(0.002)) - 30 for _ in range(30_000)],
        "unknown": [-4],
    }
    records = [
        law(
            n,
            str(n),
            doc_type=doc_type,
            issue_date=str(issue_date),
            effective_date=str(issue_date + timedelta(lag)),
        )
        for n, (doc_type, lag) in enumerate(
            [(" LUẬT", lag) for lag in lags["luật"]] + [("-", -4)]
        )
    ]
    records += [
        law(-1, "0", doc_type="superseded"),
        law(-2, "x", issue_date="2020-02-30", effective_date="2021-01-01"),
    ]

    actual = tuples(
        approx_effective_lag(spark, write_tables(tmp_path, law_records=records))
    )
    assert [row[:2] for row in actual] == [("luật", 30_000), ("unknown", 1)]
    for doc_type, size, *estimates in actual:
        sorted_lags = sorted(lags[doc_type])
        tolerance = 0.005 * size + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_lags, estimate) + 1
            max_rank = bisect_right(sorted_lags, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_finds_frequent_targets_in_long_tailed_data(spark):
    target_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just' ELSE string(id) END"
    relations_df = spark.range(150_000, numPartitions=5).selectExpr(
        f"{target_expr} AS relation_item_id"
    )
    assert tuples(find_frequent_targets(relations_df)) == [
        ("hot", 50_000, 150_000),
        ("just", 300, 150_000),
    ]


def test_crawl_reach_is_exact_at_low_cardinality(spark, tmp_path):
    visits = [(1, ""), (2, "a"), (2, "a"), (2, "a "), (3, "a")]
    attempts = [
        attempt(n, url, 1, None, n, run_id=run_id)
        for n, (run_id, url) in enumerate(visits)
    ]
    reach_df = approx_crawl_reach(
        spark, write_tables(tmp_path, fetch_attempts=attempts * 2)
    )
    assert tuples(reach_df) == [
        ("central", 1, 1, 1),
        ("central", 2, 2, 3),
        ("central", 3, 1, 3),
    ]


def test_incremental_url_sketches_match_single_batch(spark, tmp_path):
    def make_log(run_id, num_partitions):
        ids_df = spark.range(
            20_000 * run_id, 20_000 * run_id + 60_000, numPartitions=num_partitions
        )
        return ids_df.selectExpr(
            "'local' AS scope", f"{run_id}L AS run_id", "string(id) AS url"
        )

    for run_id in (1, 2, 2):
        append_url_sketches(make_log(run_id, 1), f"{tmp_path}/stepwise")
    append_url_sketches(make_log(1, 3).union(make_log(2, 5)), f"{tmp_path}/at_once")
    first, second = tuples(estimate_distinct_urls(spark, f"{tmp_path}/stepwise"))
    assert [*first[2:], *second[2:]] == pytest.approx(
        [60_000, 60_000, 60_000, 80_000], rel=0.03
    )
    assert tuples(estimate_distinct_urls(spark, f"{tmp_path}/at_once")) == [
        first,
        second,
    ]
