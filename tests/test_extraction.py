"""Tests for extraction from synthetic pages, some of them intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from lexloom.extraction.capture import TEXT, first, parse_pages
from lexloom.queries import pages as queries
from tests import made_up
from tests.made_up import (
    ERROR_PAGE,
    BASE_URL,
    TABS_HTML,
    PageTablesBuilder,
    directive_url,
    make_law_url,
)
from tests.support import collect_dicts, tuples, write_tables


@pytest.fixture
def fetches():
    return PageTablesBuilder()


@pytest.fixture
def run(spark, tmp_path, fetches):
    return lambda query: query(spark, write_tables(tmp_path, **fetches.tables))


def test_extracts_regions_and_local_law_counts(fetches, run):
    fetches.listing(
        "local",
        "TW",
        None,
        made_up.make_home_page("Tw", "north/", "", "south", "north"),
        kind="home",
    )
    for total in ("7", "1.234", "n/a"):
        fetches.listing("local", "north", 1, made_up.law_list(total))
    fetches.listing("local", "unnamed", 1, made_up.law_list(5))
    assert tuples(run(queries.extract_regions), "pos", "region_code") == [
        (1, "north"),
        (2, "south"),
        (3, "north"),
    ]
    assert tuples(run(queries.count_local_laws)) == [
        (None, True, 1234, 42),
        ("north", False, 1234, 42),
        ("south", False, None, None),
    ]


def test_listing_page_gaps_handles_huge_reported_total(fetches, run):
    valid_html = made_up.law_list("9" * 18, make_law_url(1))
    failed_pages = [(2, None), (4, ERROR_PAGE), (5, ERROR_PAGE), (9, "")]
    for page_no, html in [
        (0, valid_html),
        (1, valid_html),
        (5, valid_html),
        (6, valid_html),
        *failed_pages,
    ]:
        fetches.listing("central", "TW", page_no, html)
    fetches.listing("local", "empty", 1, made_up.law_list(0))
    last_page = 33_333_333_333_333_334
    gaps = tuples(run(queries.listing_page_gaps))
    assert gaps == [
        ("central", "TW", 2, 4, 3, 2),
        ("central", "TW", 7, last_page, last_page - 6, 1),
    ]


def test_extracts_directive_listing_links_totals_and_pagination(fetches, run):
    for html in (
        made_up.directive_list(51, " ?docid=9 "),
        made_up.directive_list("1.051"),
        None,
    ):
        fetches.listing("directive", None, 1, html)
    assert tuples(run(queries.extract_directive_links), "url") == [
        (f"{BASE_URL}/None/list.aspx?docid=9",)
    ]
    assert tuples(run(queries.directive_listing_totals)) == [
        (1, 1, 51, 2),
        (2, 1, 0, 0),
        (3, 1, 0, 0),
    ]
    assert tuples(run(queries.extract_pager_links)) == [
        (1, 1, 1, "...", 2),
        (2, 1, 1, "...", 2),
    ]
    assert tuples(run(queries.plan_directive_pages)) == [
        (1, 1, False, 50),
        (2, 1, True, 1),
    ]


def test_repeated_labels_overwrite_values_unless_cells_are_missing(fetches, run):
    html = """<div class="vbInfo"><ul><li>Status: In force: mostly</ul></div><div class="vbProperties"><table>
        <tr><td class="title">Sample<br>law
        <tr><td class="label">Số ký hiệu<td>old<td class="x labelled">Ngày ban hành:<td>5/3/2020
        <tr><td class="label">Ngày ban hành, Số ký hiệu<td>12/2020 QD<td class="label">Số ký hiệu
        <tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký<td>Office<td>Chair<td>A. Person
        <tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký<td>Council<td>
        <tr><td class="Label">Loại văn bản<td>Luật<td class="label">Ngày có hiệu lực<td>31/02/2020
        <tr><td class="label">Phạm vi<td>Parts:<ul><li>North<li>South</ul>"""
    fetches.law("central", "url", properties=html)
    fetches.law("central", "url", properties=ERROR_PAGE)
    assert collect_dicts(
        run(queries.extract_law_properties).drop("fetch_id", "doc_url")
    ) == [
        {
            "doc_code": "12/2020 QD",
            "title": "Sample\nlaw",
            "doc_type": "-",
            "issuer": "Council",
            "validity_status": "In force: mostly",
            "issue_date": "2020-03-05",
            "effective_date": "31/02/2020",
            "signer_title": "",
            "signer": "A. Person",
            "coverage": "North",
        }
    ]


def test_fallback_requires_doc_code_and_keeps_label_of_invalid_date(fetches, run):
    page = made_up.make_full_text_page("1 Số: 2")
    for html in (
        page,
        page.replace("1/4/2020", "soon").replace("Số: ", "Số:"),
        page.replace("Số:", "<b>Số:</b>"),
    ):
        fetches.law("central", "url", fulltext=html)
    assert tuples(run(queries.extract_law_fallback).drop("doc_url")) == [
        (1, "1 Số: 2", "In force", "2020-04-01"),
        (2, "Số:1 Số:2", "In force", "Effective: soon"),
        (3, "-", "-", "-"),
    ]


def test_parses_page_ending_in_truncated_utf8_sequence(spark):
    pages_df = spark.range(1).select(
        F.expr("concat('<p>cut', string(X'E1BB')) AS html")
    )
    assert tuples(parse_pages(pages_df, text=first("p", TEXT))) == [
        ("cut\N{REPLACEMENT CHARACTER}",)
    ]


def test_flags_all_attachments_in_highest_priority_format(fetches, run):
    fetches.law(
        "central",
        make_law_url(1),
        fulltext=made_up.make_downloads_html(
            "/a.pdf", " b c.DOC ", "../d.docx", "e.pdf?v=1", ""
        ),
    )
    assert tuples(
        run(queries.extract_attachments), "pos", "download_url", "priority", "is_best"
    ) == [
        (1, f"{BASE_URL}/a.pdf", 2, False),
        (2, f"{BASE_URL}/b c.DOC", 1, True),
        (3, f"{BASE_URL}/d.docx", 1, True),
        (4, f"{BASE_URL}/e.pdf?v=1", None, False),
        (5, f"{BASE_URL}/", None, False),
    ]


def test_fields_files_and_relations_tab_come_from_same_source_page(fetches, run):
    fulltext = made_up.make_full_text_page("T 1", "/text.pdf")
    related = made_up.make_relations_page("Amends", 77, None)
    properties = made_up.make_properties_page("", "Title", "/sheet.zip", "/sheet.doc")
    for item_id in (1, 2, 4):
        fetches.law(
            "central",
            make_law_url(item_id),
            fulltext=fulltext,
            properties=properties,
            related=related,
        )
    fetches.law("central", make_law_url(2), properties=ERROR_PAGE)
    fetches.law(
        "central",
        make_law_url(3),
        fulltext=fulltext,
        properties=properties.replace(TABS_HTML, ""),
        related=related,
    )
    fetches.law("central", make_law_url(4), fulltext=None)
    fetches.law("local", make_law_url(1), properties=properties)

    assert tuples(
        run(queries.assemble_law_records),
        "item_id",
        "source",
        "title",
        "validity_status",
    ) == [
        ("1", "properties", "Title", "-"),
        ("2", "fulltext", "-", "In force"),
        ("3", "properties", "Title", "-"),
    ]
    assert tuples(
        run(queries.assemble_law_files), "item_id", "pos", "download_url"
    ) == [
        ("1", 2, f"{BASE_URL}/sheet.doc"),
        ("2", 1, f"{BASE_URL}/text.pdf"),
        ("3", 2, f"{BASE_URL}/sheet.doc"),
    ]
    relations = tuples(
        run(queries.assemble_law_relations),
        "item_id",
        "new_doc_code",
        "relation_item_id",
    )
    assert relations == [
        ("1", "-", "-"),
        ("1", "-", "77"),
        ("2", "T_1", "-"),
        ("2", "T_1", "77"),
    ]


def test_directive_labels_must_match_exactly(fetches, run):
    rows = [
        ("Số ký hiệu:", "ignored"),
        ("Ngày ban hành", "5-3-2020"),
        ("Ngày có hiệu lực", "6-3-2020"),
        ("Ngày có hiệu lực", "06/03/2020"),
        ("Trích yếu", ""),
        (
            "Tài liệu đính kèm",
            '<a href="/9.pdf">First</a> <a href="/9b.pdf">Second</a>',
        ),
    ]
    fetches.directive(directive_url(9), made_up.make_directive_page(*rows))
    fetches.directive(directive_url(10), ERROR_PAGE)
    columns = (
        "doc_id",
        "doc_code",
        "issue_date",
        "effective_date",
        "subject",
        "download_url",
    )
    expected = ("9", "-", "2020-03-05", "-", "", "https://directives.example/9.pdf")
    assert tuples(run(queries.extract_directive_info), *columns) == [expected]
