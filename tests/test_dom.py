"""Tests for HTML parsing and CSS selectors. The markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.extraction.dom import Element, Page, read_page, compile_selector
from tests.made_up import STRAY_END_TAGS, TABS_HTML, UNCLOSED_LISTS


def find(css, html):
    return list(compile_selector(css)(Page(html).elements[0]))


@pytest.mark.parametrize(
    ("css", "html", "texts"),
    [
        ("ul > li", "<ul><li>a<li>b<ol><li>c</ol><li>d", ["a", "b\nc", "d"]),
        ("ul > li", "<ul><li><div><p>a<li>b</ul>c", ["a", "b"]),
        ("div > p", "<div><p>a<b>b<p>c<div>d</div></div>", ["ab", "c"]),
        ("div > p:nth-of-type(1)", "<div><h2>a</h2></p><p>b</p></div>", [""]),
        (
            "table > tbody > tr > td",
            "<TABLE><TD>a<td>b<tr><th>c<td>d</table><td>e",
            ["a", "b", "d"],
        ),
        ("tbody td", "<table><thead><tr><td>a</thead><tr><td>b</table>", ["b"]),
        ("thead > tr > th", "<table><thead><th>a<tbody><tr><th>b", ["a"]),
        (
            "tr:nth-child(2) > td",
            "<table><tr><td><table><tr><td>a</table>b<tr><td>c</table>",
            ["c"],
        ),
        ("div td", "<div><table><tr><td>a</div>b<td>c</table>", ["ab", "c"]),
        ("a", "<a>a<a>b</a>c", ["a", "b"]),
        (
            "li",
            "<!-- <li>a --><script>'<li>b'</script><style>li>a{}</style><li>c<!-- d",
            ["c"],
        ),
        ("li", "<li>a<script>cut off <li>b", ["a"]),
        ("li", '<li>a<li class="cut off>b', ["a"]),
        ("#x.b", "<p ID=x class='a  b'>a<p id=x class=ab>b<p id=X class=b>c", ["a"]),
        (
            "p",
            "<p title='a>b'> 1 < 2 &amp;&nbsp;&#7889; <i>x</i>y\n</p>",
            ["1 < 2 & ố xy"],
        ),
        (
            "td",
            "<table><td><br>a <br> <br> b <p> c </p> <p>d<br></p><p>e<br></table>",
            ["a\n\nb\nc\nd\ne"],
        ),
        pytest.param(
            "p",
            f"<p>&#{'9' * 5000};",
            ["\N{REPLACEMENT CHARACTER}"],
            id="overlong entity",
        ),
        ("p", "", []),
    ],
)
def test_selector_returns_elements_with_expected_text(css, html, texts):
    assert [element.text() for element in find(css, html)] == texts


def test_attributes_decode_only_complete_entities_and_keep_first_duplicate():
    (anchor,) = find(
        "a", '<a HREF="?a=1&amp;b&region=2&copy=3&#39;" href=other download>'
    )
    assert [anchor.attribute(name) for name in ("href", "download", "id")] == [
        "?a=1&b&region=2&copy=3'",
        "",
        None,
    ]


def test_markup_returns_inner_html():
    anchors = find("a", '<li><a id="own"><i class="x"></i></a><li><a>cut')
    assert [anchor.markup() for anchor in anchors] == ['<i class="x"></i>', "cut"]


def test_first_text_returns_first_direct_text_node():
    assert [
        div.first_text
        for div in find("div", "<div><b>a</b>b<!---->c</div><div><p>d</div>")
    ] == ["b", None]


def test_parses_very_deep_and_wide_documents():
    assert read_page("<div>" * 100_000 + "<p>" * 100_000 + "end", Element.text) == "end"
    assert [
        element.text() for element in find("div > b", "<div>" * 50_000 + "<b>deep")
    ] == ["deep"]


@pytest.mark.parametrize(
    "html",
    [
        UNCLOSED_LISTS,
        STRAY_END_TAGS,
        "<i><div>" + "<b>" * 30_000 + "</i>" * 30_000,
        "<b>" * 30_000 + "<td>" * 30_000,
    ],
    ids=[
        "unclosed lists",
        "stray end tags",
        "shielded end tags",
        "cells without a table",
    ],
)
def test_malformed_pages_parse_in_linear_time(html):
    start_time = time.process_time()
    assert [
        anchor.text() for anchor in find("div.header ul li a", html + TABS_HTML)
    ] == ["Thuộc tính", "VB liên quan"]
    assert time.process_time() - start_time < 4


@pytest.mark.parametrize("css", ["", "a[href]", "a, b", "ul >", "li:last-child"])
def test_unsupported_selectors_raise_value_error(css):
    with pytest.raises(ValueError, match="Unsupported selector"):
        compile_selector(css)


TAGS = [
    f"<{slash}{tag}>"
    for tag in "table thead tr td caption ul li p a b br div".split()
    for slash in ("", "/")
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*TAGS, "x", "y"]), max_size=30))
def test_text_is_preserved_for_any_tag_order(tokens):
    text = read_page("".join(tokens), Element.text)
    assert "".join(text.split()) == "".join(
        token for token in tokens if token not in TAGS
    )
