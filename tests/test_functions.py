import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from lexloom.functions import dates, text, urls
from lexloom.functions.csv_text import csv_value
from lexloom.sources.csv_archive import StoredArchive
from tests.brute_force import values as plain
from tests.brute_force.archive import parse_csv
from tests.support import timestamp_at, collect_dicts, create_df, tuples


@pytest.fixture
def check(spark):
    """Return a function that asserts a column expression maps each key of a dict to its value."""

    def assert_maps_to(transform, expected, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
        actual = collect_dicts(df.withColumn("result", transform(F.col("value"))))
        assert {row["value"]: row["result"] for row in actual} == expected

    return assert_maps_to


def random_texts(tokens, max_tokens, count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_fold_trim_and_is_missing_match_python_reference(check):
    samples = [
        None,
        *random_texts(
            [*text.WHITE_SPACE, *" " * 20, *["-", "NoNe", "Đ", "ế", "é"] * 4], 5, 2000
        ),
    ]
    check(text.fold, {sample: plain.fold(sample) for sample in samples})
    check(text.trim, {sample: sample and sample.strip() for sample in samples})
    check(text.is_missing, {sample: plain.is_missing(sample) for sample in samples})


def test_after_label_splits_on_first_separator(check):
    check(
        text.after_label,
        {"a: b: c": "b: c", "a:b": "a:b", "a\nb: c": "c", "": "", None: None},
    )


def test_whole_number_accepts_up_to_18_ascii_digits(check):
    invalid_cases = dict.fromkeys(["9" * 19, "-1", "+1", "1.0", "1 2", "١٢", "", None])
    check(text.whole_number, {"\xa0007 ": 7, "9" * 18: 10**18 - 1} | invalid_cases)


def test_date_parsing_requires_exact_format_and_valid_date(check):
    not_iso = [
        "2021-02-29",
        "2020-3-5",
        " 2020-03-05",
        "2020-03-05\n",
        "2020-03-05T00",
        "0999-01-01",
        "2020",
        None,
    ]
    check(
        dates.iso_date,
        {"2020-02-29": date(2020, 2, 29), "1582-10-10": date(1582, 10, 10)}
        | dict.fromkeys(not_iso),
    )
    not_day_first = [
        "31/02/2020",
        "005/3/2020",
        "5/3/20",
        "05-03-2020",
        "0/1/2020",
        "29/2/1500",
        "",
        None,
    ]
    check(
        dates.day_first_date,
        {"5/3/2020": date(2020, 3, 5)} | dict.fromkeys(not_day_first),
    )
    check(
        lambda value: dates.day_first_to_iso(value, F.lit("-"), "-"),
        {"05-03-2020": "2020-03-05", "05/03/2020": "-"},
    )


def test_timestamp_functions_use_utc(check):
    check(
        dates.minute_stamp,
        {timestamp_at(0): "202407010000", timestamp_at(-0.01): "202406302359"},
        "timestamp",
    )
    check(
        lambda value: dates.period_start(value, 3600),
        {timestamp_at(59.99): timestamp_at(0), timestamp_at(60): timestamp_at(60)},
        "timestamp",
    )


def test_resolve_url_matches_rfc_3986_examples(check):
    examples = {
        "g:h": "g:h",
        "//g": "http://g",
        "": "http://a/b/c/d;p?q",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x=1/./y": "http://a/b/c/g;x=1/y",
        "g;x=1/../y": "http://a/b/c/y",
        "./g/.": "http://a/b/c/g/",
        "./g": "http://a/b/c/g",
        **dict.fromkeys([".", "./"], "http://a/b/c/"),
        **dict.fromkeys(["..", "../"], "http://a/b/"),
        **dict.fromkeys(["../g", "./../g"], "http://a/b/g"),
        **dict.fromkeys(["../..", "../../"], "http://a/"),
        **dict.fromkeys(
            ["/g", "../../g", "../../../../g", "/./g", "/../g"], "http://a/g"
        ),
    }
    relative_hrefs = [
        "g",
        "g/",
        "g?y#s",
        ";x",
        "g.",
        ".g",
        "g..",
        "..g",
        "g?y/../x",
        "g#s/./x",
        "tệp 1%zz?",
        "g//h#",
    ]
    examples |= {href: f"http://a/b/c/{href}" for href in relative_hrefs} | {None: None}
    check(lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q#f"), href), examples)
    check(
        lambda base: urls.resolve_url(base, F.lit("g")),
        dict.fromkeys(["http://a", "http://a?x/y"], "http://a/g"),
    )


def test_url_id_extraction_matches_standard_library(check):
    tokens = (
        "ItemID= itemid= &ItemID= &itemid= Sub & 12 0 %20 + %zz %C3%A9 % # ?".split()
    )
    samples = [
        f"https://laws.example/p?{query}" for query in random_texts(tokens, 7, 3000)
    ] + ["", "not a url"]
    check(
        lambda url: urls.query_id(url, "itemid"),
        {url: plain.extract_query_id(url, "itemid") for url in samples},
    )
    check(
        lambda url: urls.link_id(url, "itemid"),
        {url: plain.extract_link_id(url, "itemid") for url in samples},
    )


def test_url_region_returns_first_path_segment(check):
    check(
        urls.url_region,
        {
            "https://h//TW/p?x": "TW",
            "https://h?a/b": "",
            "north/p": "north",
            "": "",
            None: None,
        },
    )


def test_csv_parsing_matches_standard_library(spark):
    # Synthetic, intentionally malformed CSV.
    tokens = ["a", "é ", ",", ",", '"', '""', '"x,\n"', "\n", "\r\n", "\\"]
    bodies = random_texts(tokens, 10, 1500)
    contents = [
        None,
        *bodies,
        *(f"\N{BYTE ORDER MARK}a,b,c\n{body}" for body in bodies),
        'a\n"' + 'x""' * 40_000 + '"',
    ]
    archive_df = create_df(
        spark,
        "chunk_files",
        [{"file_id": n, "content": content} for n, content in enumerate(contents)],
    )
    parsed = StoredArchive(archive_df).read()
    records = defaultdict(list)
    for file_id, _, values in tuples(
        parsed.records.select("file_id", "row_no", F.transform("fields", csv_value))
    ):
        records[file_id].append(values)
    for file in collect_dicts(parsed.files):
        status, header, rows = parse_csv(contents[file["file_id"]])
        assert file["status"] == status
        if status == "ok":
            assert records[file["file_id"]] == [
                [field or None for field in row] for row in [header, *rows]
            ]
            assert (file["header"], file["row_count"]) == (
                records[file["file_id"]][0],
                len(rows),
            )
