"""Tests for main text extraction. All pages, including their ads and reader comments, are synthetic."""

import time
from collections import defaultdict
from statistics import geometric_mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.extraction.dom import Page
from lexloom.llm import main_text as ratios
from lexloom.llm import tag_paths
from lexloom.llm.main_text import extract, extract_main_text
from lexloom.llm.text_blocks import read_blocks
from tests.llm.corpus import generate_words
from tests.support import create_df, tuples

ONE, TWO, THREE, REMARK = (" ".join(generate_words(seed, 60)) for seed in range(4))
TEASER = " ".join(generate_words(9, 18))
COMMENTS_HTML = f"<p>{REMARK}</p>" * 4
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>A rather long menu entry, number {n}.</a>"
        for n in range(12)
    )
    + "</ul>"
)
BODY_HTML = f"""<p>{ONE}<h2>Part two</h2><p>{TWO}<ul><li>milk<li>eggs</ul><blockquote><p>Said so</p></blockquote>
    <table><tr><td>a<td>1</table><div class="highlight"><pre>x = <span class="comment">1</span></pre></div>
    <p>{THREE}<p>End"""
EXPECTED_BLOCKS = [
    "Title",
    ONE,
    "Part two",
    TWO,
    "milk",
    "eggs",
    "Said so",
    "a",
    "1",
    "x = 1",
    THREE,
    "End",
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{TEASER}</header><nav>{MENU_HTML}</nav>
        <main><article><header><h1>Title</h1></header>{BODY_HTML}<footer>{TEASER}</footer></article>
        <section id="comments">{f"<article><p>{REMARK}</article>" * 9}</section></main>
        <aside><p>{REMARK}</aside><form><p>{TEASER}<button>Go</button></form><footer><p>{TEASER}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id="header"><h1>Site</h1></div>
        <div class="cookieNotice"><p>{REMARK}</div><div class="post"><h1>Title</h1>
        <div class="text"><div class="ad-slot">{TEASER}</div>{BODY_HTML}</div><div class="share">{MENU_HTML}</div></div>
        <div class="comment-list">{f"<p>{REMARK}" * 9}</div><div class="sidebar"><p>{REMARK}</div></div>""",
    "meaningless names": f"""<div class="xa">{MENU_HTML}</div><div class="xb"><p>{TEASER}</div>
        <div class="xc"><div class="xd"><h1>Title</h1>{BODY_HTML}</div><div class="xe"><h3>More</h3><p>{TEASER}{MENU_HTML}</div>
        <div class="xf">{f"<div class='xg'><p>Name<p>{REMARK}</div>" * 9}</div></div><div class="xh">{TEASER}</div>""",
    "bare boxes": f"""<div>{MENU_HTML}</div><div><p>{TEASER}</div><div><h1>Title</h1><div>Buy now</div>{BODY_HTML}{MENU_HTML}</div>
        <div>{f"<div><p>{REMARK}</div>" * 4}</div><div><p>{TEASER}<p>{TEASER}</div>""",
    "an unnamed thread": f"""<article><h1>Title</h1>{BODY_HTML}<div><h2>Said</h2>{f"<div><p>{REMARK}</div>" * 5}</div>""",
    "no headline": f"""<div>{MENU_HTML}</div><div><h2>Title</h2>{BODY_HTML}</div><div><p>{TEASER}<p>{TEASER}</div>""",
    "a table": f"""<table><tr><td colspan=2>{TEASER}<tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}<tr><td>{TEASER}</table>""",
    "one big form": f"""<form><div>{MENU_HTML}</div><div><h2>Title</h2>{BODY_HTML}</div></form>""",
    "no boxes": f"""{MENU_HTML}<h1>Title</h1>{BODY_HTML}<div>Copyright</div>""",
    "teaser articles": f"""<div><h1>Title</h1>{BODY_HTML}</div><div>{f"<article><p>{TEASER}</article>" * 3}</div>""",
    "comments as articles": f"""<div><h1>Title</h1>{BODY_HTML}</div><ol>{f"<li><article>{COMMENTS_HTML}</article>" * 6}</ol>""",
    "one long comment": f"""<main><article><h1>Title</h1>{BODY_HTML}</article><section><article>{COMMENTS_HTML * 2}</article>""",
    "comments in a list": f"""<div><h1>Title</h1>{BODY_HTML}<h3>3 comments</h3><ol>{f"<li>Name<p>{REMARK}" * 3}</ol>""",
    "embedded services": f"""<div id="gdpr">{COMMENTS_HTML}</div><article><h1>Title</h1><ins class="adsbygoogle">{TEASER}</ins>
        {BODY_HTML}<div aria-hidden="true">{COMMENTS_HTML}</div><div id="disqus_thread">{COMMENTS_HTML}</div></article>""",
    "a headed link list": f"""<article><h1>Title</h1>{BODY_HTML}<div><h3>More</h3>{MENU_HTML}</div></article>""",
    "a lesser headline": f"""<header><h1>Site</h1></header><article><header><h2>Title</h2></header>{BODY_HTML}</article>""",
    "a named header": f"""<div id="header"><h1>Site</h1></div><div class="post">
        <div class="entry-header"><h2>Title</h2></div><div class="entry-content">{BODY_HTML}</div></div>""",
    "a boxed headline": f"""<div>{MENU_HTML}</div><div><div><h1>Title</h1></div><div class="xa">{BODY_HTML}</div></div>""",
    "misleading names": f"""<div class="sidebar-right"><article class="comments-open"><h2>Title</h2>{BODY_HTML}</article>
        <div class="sidebar">{COMMENTS_HTML}</div></div>""",
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(body):
    page = f"<html><head><title>Tab</title><script>'<p>{REMARK}'</script></head><body>{body}"
    assert extract(page).split("\n") == EXPECTED_BLOCKS


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"<div><section><h1>T</h1><p>{ONE}</section><h2>U</h2><section><p>{TWO}<p>V",
            ["T", ONE, "U", TWO, "V"],
        ),
        (
            f"<div>{MENU_HTML}</div><div><div>{ONE}</div><div>Short</div><div>{TWO}</div></div>",
            [ONE, "Short", TWO],
        ),
        (f"<div>{TEASER}</div><div>{ONE}<br><br>{TWO}</div>", [ONE, TWO]),
        (
            f"<div class=ad>{ONE}</div><article><h1>Hi</h1><p><b>Hi<br></article><footer>{TWO}",
            ["Hi", "Hi"],
        ),
        (
            f"<div><h1>T</h1><p>{ONE}</div><div><p>{TWO}<p>{THREE}<p>{REMARK}</div>",
            ["T", ONE],
        ),
        (f"<div><h1>Site</h1><p>{TEASER}</div><div><p>{ONE}<p>{TWO}</div>", [ONE, TWO]),
        (
            f"<article><p>{TEASER}<div class=a><p>{ONE}<p>U</div><div class=b><p>{TWO}<p>V",
            [TEASER, ONE, "U", TWO, "V"],
        ),
        (f"<div class=ad>{ONE}</div><article><h1></h1></article>{MENU_HTML}", []),
        (
            "<p> a &amp;lt;\n\t<i>b</i>c&nbsp; <a href=x>d</a> &#233; <!-- e --> </p>",
            ["a &lt; bc d é"],
        ),
        (
            "<div>a<span hidden>b</span>c<nav>d</nav>e<p style='display: none'>f</p><noscript>g</noscript>",
            ["ac", "e"],
        ),
        ("no markup at all", ["no markup at all"]),
        ("<div><p>first<p>tied</div><div><p>later<p>tied</div>", ["first", "tied"]),
        (
            f"<div><h1>T</h1><p>{ONE}<h2>Comments</h2><p>{TWO}</div>",
            ["T", ONE, "Comments", TWO],
        ),
        (f"<div><h2>Site</h2></div><div><p>{ONE}<p>{TWO}</div>", [ONE, TWO]),
        (
            f"<article><h1>T</h1><p>{ONE}<h2>The end</h2></article>",
            ["T", ONE, "The end"],
        ),
    ],
    ids=range(15),
)
def test_extracts_expected_blocks_from_small_pages(html, blocks):
    assert extract(html) == "\n".join(blocks)


@pytest.mark.parametrize(
    ("insert", "blocks"),
    [
        (
            f"<section id=related-work><h2>Others</h2><p>{THREE}</section>",
            ["Others", THREE],
        ),
        (
            "<section id=social-history><p>Brief</section><section id=cookies><p>Bake</section>",
            ["Brief", "Bake"],
        ),
        (
            "<table class=market-share><tr class=header><td>Firm<td class=share>9</table>",
            ["Firm", "9"],
        ),
        ("<p>See <a class=related href=x>this</a> too", ["See this too"]),
        (
            "<div class=note>Mind the gap</div><div class=note><p>Twice</div>",
            ["Mind the gap", "Twice"],
        ),
        (
            "<table>" + "<tr><th>a<td>1" * 300 + "</table><h4>After</h4>",
            ["a", "1"] * 300 + ["After"],
        ),
        (f"<form><p>{TEASER}<select>{'<option>x' * 5}</select></form>", []),
        (f"<form><p>{TEASER}<select>{'<option>x' * 200}</select></form>", []),
        (f"<div class='col related-posts'><p>{TEASER}</div>", []),
    ],
    ids=range(9),
)
def test_keeps_content_with_boilerplate_like_names_and_drops_forms_of_any_size(
    insert, blocks
):
    page = f"<article><h1>T</h1><div class='article-body ads-enabled'><p>{ONE}</p>{insert}<p>{TWO}</div></article>"
    assert extract(page).split("\n") == ["T", ONE, *blocks, TWO]


def test_long_text_outweighs_boilerplate_class_name():
    assert (
        extract(
            f"<div class=x><p>Home<p>Shop</div><div class=sidebar><p>{ONE}<p>{TWO}</div>"
        )
        == f"{ONE}\n{TWO}"
    )


def brute_force_ratios(blocks, outline):
    """Compute reference tag path ratios (aggregation, fusion and smoothing) by looping over all block pairs."""
    blocks_by_path = defaultdict(list)
    paths = [position.path for position in outline.places]
    for block, position in zip(blocks, outline.places):
        blocks_by_path[position.path].append((block.plain, position))
    fused, weights, div_penalty = {}, {}, {}
    for path, members in blocks_by_path.items():
        text, position = "".join(plain for plain, _ in members), members[0][1]
        punctuation_count, denominators = sum(map(text.count, ".,;:!?")), (
            len(members),
            len({pos.block.parent for _, pos in members}),
        )
        features = [
            *(len(text) / n for n in denominators),
            *(1 + punctuation_count / n for n in denominators),
        ]
        fused[path], weights[path] = (
            position.weight * (geometric_mean(features) if text else 0),
            position.weight,
        )
        div_penalty[path] = (
            0.4 if position.block.tag == "div" and not punctuation_count else 1
        )
    best_path = max(fused, key=fused.get)
    proximity = {
        path: (
            1 if any(paths[n] == path for n in outline.surroundings(best_path)) else 0.2
        )
        for path in fused
    }

    def max_decayed_ratio(sequence, index):
        is_first_occurrence = [
            path not in sequence[:n] for n, path in enumerate(sequence)
        ]
        return max(
            fused[sequence[n]]
            * proximity[sequence[n]]
            * 0.97 ** sum(is_first_occurrence[n + 1 : index + 1])
            for n in range(index + 1)
        )

    def smoothed_ratio(path):
        indices = (n for n in range(len(paths)) if paths[n] == path)
        context_ratio = max(
            max_decayed_ratio(paths, n)
            + max_decayed_ratio(paths[::-1], len(paths) - 1 - n)
            for n in indices
        )
        return (
            min(weights[path] / weights[best_path], 1)
            * div_penalty[path]
            * context_ratio
            / 2
        )

    return {
        path: proximity[path] * max(fused[path], smoothed_ratio(path)) for path in fused
    }


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_only_paths_whose_smoothed_ratio_meets_threshold(body):
    blocks = list(read_blocks(page := Page(body)))
    expected = brute_force_ratios(
        blocks, outline := tag_paths.PageOutline(page, blocks)
    )
    assert ratios.compute_path_ratios(blocks, outline) == pytest.approx(expected)
    for threshold in (0.001, 0.25, 0.7, 0.999):
        selected_paths = {
            path
            for path, ratio in expected.items()
            if ratio >= threshold * max(expected.values())
        }
        texts = [
            block.text
            for block, position in zip(blocks, outline.places)
            if position.path in selected_paths
        ]
        assert extract(body, threshold).split("\n") == texts


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extraction_is_incorrect_when_path_ratios_are_disabled(monkeypatch, body):
    monkeypatch.setattr(ratios._PathStats, "fused", lambda stats: 1.0)
    monkeypatch.setattr(ratios, "FAR", 1)
    assert extract(body).split("\n") != EXPECTED_BLOCKS


@pytest.mark.parametrize(
    "unit",
    ["<div>deep. ", "<p>wide. ", "<ul><li><a>x.</a>", "<b>y </i>", "<article><h1>z."],
)
def test_large_malformed_pages_are_processed_in_linear_time(unit):
    start_time = time.process_time()
    assert extract(unit * 20_000)
    assert time.process_time() - start_time < 10


TAGS = "div p h1 h2 li article section header form nav td table a body main br".split()
HTML_FRAGMENTS = [
    f"<{variant}>"
    for tag in TAGS
    for variant in (tag, f"/{tag}", f"{tag} class=ad", f"{tag} class=post href=x")
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.none(), max_size=25))
def test_output_is_subsequence_of_input_words_for_any_markup(fragments):
    numbers = [
        int(word)
        for word in extract(
            "".join(fragment or f" {n} " for n, fragment in enumerate(fragments))
        ).split()
    ]
    assert numbers == sorted(set(numbers))


def test_extract_main_text_handles_null_duplicate_and_long_pages(spark):
    pages = [None, "", "<p>a", "<p>a", f"<p>{ONE}" * 12_000]
    result_df = create_df(spark, "n int, text string", enumerate(pages)).withColumn(
        "text", extract_main_text("text")
    )
    assert [text for _, text in tuples(result_df)] == [
        "",
        "",
        "a",
        "a",
        "\n".join([ONE] * 12_000),
    ]
