"""Test page parsing performance. The HTML is synthetic and deliberately malformed."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lexloom.extraction import laws
from lexloom.extraction.capture import LINK, TEXT, first
from lexloom.extraction.dom import read_page, compile_selector
from lexloom.extraction.grid import (
    capture_after_labels,
    capture_lists_with_headings,
    capture_labelled_rows,
)
from lexloom.operators.bloom import probably_among
from lexloom.plans.collectors import COLLECTORS
from lexloom.plans.outcomes import parse_planned_fetches, plan_fetches
from lexloom.queries import collecting, pages
from lexloom.sources.tables import Inputs
from tests.support import tuples

ROWS = compile_selector("tr")
CELLS = compile_selector("td")
RELATIONS_HTML_PREFIX = '<div class="vbLienQuan"><div class="content">'
LABELS = {"A": ["one"], "B": ["two", "three"]}
HTML_FRAGMENTS = "<table> <table><td> </table> <tr> <td> <td> <td class=l> <td class=l> </td> <th> <a href=1> <a href=2> A B x"


def is_label(cell):
    return cell.attribute("class") == "l"


def row_by_row(table):
    """Compute the expected output of the three captures by scanning every cell of every row."""
    field_values, rows_by_label, sections = {}, {}, []
    for row in ROWS(table):
        cells = list(CELLS(row))
        texts = [cell.text() for cell in cells]
        for i in (i for i, cell in enumerate(cells) if is_label(cell)):
            field_values.update(
                zip(
                    next(
                        (names for label, names in LABELS.items() if label in texts[i]),
                        [],
                    ),
                    texts[i + 1 :],
                )
            )
        if len(cells) >= 2:
            rows_by_label[texts[0]] = {"value": texts[1], "whole": LINK.read(row)}
        if len(cells) == 2 and texts[1]:
            sections.append({"heading": texts[0], "items": texts[1]})
    return [field_values, list(map(rows_by_label.get, LABELS)), sections]


def test_grid_captures_match_brute_force():
    fields = {label: dict.fromkeys(names, TEXT) for label, names in LABELS.items()}
    captures = (
        capture_after_labels(is_label, fields),
        capture_labelled_rows(list(LABELS), TEXT, LINK),
        capture_lists_with_headings(TEXT, TEXT),
    )
    rng = random.Random(0)
    fragments = re.findall(r"(?:<.*?>)+|\w", HTML_FRAGMENTS)
    non_empty_count = 0
    for i in range(5000):
        html = "<table>" + "".join(rng.choices(fragments, k=i % 40))
        expected = read_page(html, row_by_row)
        assert (
            read_page(html, lambda table: [capture.read(table) for capture in captures])
            == expected
        ), html
        non_empty_count += all(map(any, expected))
    assert non_empty_count > 100


@pytest.mark.parametrize(
    ("capture", "opening", "unit"),
    [
        (
            laws._CAPTURES["sheet"],
            '<div class="vbProperties">',
            '<table><tr><td class="label">Phạm vi',
        ),
        (laws._CAPTURES["relation_rows"], RELATIONS_HTML_PREFIX, "<table><tr><td>x"),
        (
            laws._CAPTURES["relation_rows"],
            f"{RELATIONS_HTML_PREFIX}<table><td><td>",
            "<ul class=listVB><li><p>x",
        ),
        (laws._CAPTURES["tabs"], '<div class="header"><ul><li>', "<a><table><td>x"),
        (
            first("table", capture_labelled_rows(["x"], TEXT, LINK)),
            "",
            "<table><tr><td>x",
        ),
        (
            first("table", capture_labelled_rows(["x"], TEXT, LINK)),
            "",
            "<table><tr><td>",
        ),
    ],
    ids=[
        "properties",
        "relations",
        "nested items",
        "tabs",
        "directives",
        "empty cells",
    ],
)
def test_deeply_nested_unclosed_tags_parse_in_linear_time(capture, opening, unit):
    start_time = time.process_time()
    assert read_page(opening + unit * 20_000, capture.read) is not None
    assert time.process_time() - start_time < 8


@pytest.mark.parametrize(("max_words", "most_strangers"), [(1 << 22, 30), (512, 600)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_words, most_strangers
):
    ids_df = spark.range(-50_000, 50_000)
    is_member = F.expr("id % 50 = 0")
    match_counts = dict(
        tuples(
            ids_df.where(probably_among(ids_df.where(is_member), "id", max_words))
            .groupBy(is_member)
            .count()
        )
    )
    assert match_counts[True] == 2000 and match_counts.get(False, 0) <= most_strangers


def test_bloom_filter_false_positives_are_dropped_after_parsing(
    spark, sample, monkeypatch
):
    collector = COLLECTORS["directive"]
    pages_df = collector.own_pages(Inputs(spark, sample))
    planned_df = plan_fetches(
        pages_df.select("url").distinct().where("hash(url) % 3 = 0"),
        pages_df,
        collector,
    )
    monkeypatch.setattr(
        "lexloom.plans.outcomes.probably_among", lambda *args: F.lit(True)
    )
    assert tuples(
        parse_planned_fetches(planned_df, pages_df, collector), "fetch_id"
    ) == tuples(planned_df, "fetch_id")


@pytest.mark.parametrize(
    "query",
    [
        pages.extract_law_links,
        pages.resolve_law_tabs,
        pages.extract_law_properties,
        pages.extract_law_fallback,
        pages.extract_attachments,
        pages.extract_relations,
        pages.assemble_law_relations,
        pages.stale_catalogue_fields,
        collecting.collection_failures,
    ],
)
def test_html_is_not_shuffled_even_without_broadcast_joins(
    spark, scattered, sample, capsys, query
):
    query(spark, sample).explain("formatted")
    operators = re.split(r"\n\n(?=\(\d+\) )", capsys.readouterr().out)[1:]
    html_operators = {
        operator.split()[1] for operator in operators if "html#" in operator
    }
    assert "MapInArrow" in html_operators and html_operators <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "MapInArrow",
    }
