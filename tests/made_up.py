"""Synthetic pages and rows for tests. All sites, documents and people are fictional."""

import random
from itertools import count
from pathlib import Path

from tests.support import timestamp_at

BASE_URL = "https://laws.example"
ERROR_PAGE = "<html><body><h1>503</h1></body></html>"
TABS_HTML = '<div class="header"><ul><li><a href="props">Thuộc tính</a><li><a href="rel">VB liên quan</a></ul></div>'
UNCLOSED_LISTS = "<div>" + "<ul><li><a>x</a>" * 5000
STRAY_END_TAGS = "<b>" * 20_000 + "</i>" * 100_000
NESTED_TABLES = '<table><tr><td class="label">x' * 2000


def make_law_url(item_id, region="TW"):
    return f"{BASE_URL}/{region}/text.aspx?ItemID={item_id}"


def directive_url(doc_id):
    return f"https://directives.example/?docid={doc_id}"


def make_home_page(*region_codes):
    items = "".join(f'<li><a href="/{code}">{code}</a>' for code in region_codes)
    return f'<div class="list-diaphuong"><div class="container"><table><tr><td>Regions<tr><td><ul>{items}</ul></table>'


def law_list(total, *urls):
    items = "".join(f'<li><a href="{url}">Law</a>' for url in urls)
    return (
        '<div id="grid_vanban"><div class="box-container"><div id="tabVB_lv1">'
        f'<div class="header"><ul><li><a class="selected"><b>{total}</b></a></ul></div><ul class="listLaw">{items}</ul>'
    )


def directive_list(total, *urls):
    rows = "".join(f'<tr><td><a href="{url}">Directive</a>' for url in urls)
    return (
        f'<div class="document-content"><table class="table search-result"><tr><th>Code{rows}<tr><td>No link'
        """<tr class="grid-pager"><td><table><tr><td>1<td><a href="javascript:go('Page$2')">...</a>"""
        f"""<td><a href="go('Page$Last')">Last</a><th class="th-detail"><span>1 - 50 | {total}</span></table></table>"""
    )


def make_downloads_html(*paths):
    hrefs = (f"javascript:downloadfile('name', '{path}')" for path in paths)
    links = "".join(
        f'<li><a class="show_hide" href="{href}">File</a>' for href in hrefs
    )
    return f'<div id="divShowDialogDownload"><ul class="fileAttack">{links}</ul></div>'


def make_full_text_page(doc_code, *paths):
    metadata_html = (
        '<div class="vbInfo"><ul><li>Status: In force<li>Effective: 1/4/2020</ul></div>'
    )
    return f"{TABS_HTML}{metadata_html}<div>Số: {doc_code}</div>{make_downloads_html(*paths)}"


def make_properties_page(doc_code, title, *paths, issuer="-"):
    return (
        f'{TABS_HTML}<div class="vbProperties"><table><tr><td class="title">{title}'
        f'<tr><td class="label">Số ký hiệu<td>{doc_code}'
        f'<tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký<td>{issuer}</table></div>{make_downloads_html(*paths)}'
    )


def make_relations_page(relation_type, *target_ids):
    links = (
        (
            f'<a href="/TW/text.aspx?ItemID={target_id}">Law</a>'
            if target_id
            else "Unlinked"
        )
        for target_id in target_ids
    )
    items = "".join(f"<li><div><p>{link}</p></div>" for link in links)
    return f'<div class="vbLienQuan"><div class="content"><table><tr><td>{relation_type}<td><ul class="listVB">{items}'


def make_directive_page(*rows):
    return '<div id="ctrl_190596_91_Content"><table>' + "".join(
        f"<tr><td>{label}<td>{value}" for label, value in rows
    )


class PageTablesBuilder:
    """Build the three page tables of a crawl, assigning fetch IDs and timestamps in insertion order."""

    def __init__(self, first_id=1):
        self.tables = {"listing_pages": [], "law_pages": [], "directive_pages": []}
        self._ids = count(first_id)

    def _add(self, table, **row):
        fetch_id = next(self._ids)
        self.tables[table].append(
            {"fetch_id": fetch_id, "fetched_at": timestamp_at(fetch_id), **row}
        )

    def listing(self, scope, region, page_no, html, kind=None):
        kind = kind or ("directive_list" if scope == "directive" else "law_list")
        source_fields = {
            "scope": scope,
            "region_code": region,
            "url": f"{BASE_URL}/{region}/list.aspx",
        }
        self._add(
            "listing_pages", page_kind=kind, page_no=page_no, html=html, **source_fields
        )

    def law(self, scope, url, **tabs):
        source_fields = {
            "scope": scope,
            "region_code": "any",
            "doc_url": url,
            "url": url,
        }
        for tab, html in tabs.items():
            self._add("law_pages", page_kind=f"law_{tab}", html=html, **source_fields)

    def directive(self, url, html):
        self._add("directive_pages", url=url, html=html)


def law(row_seq, item_id, doc_code="-", title="-", **fields):
    """Build a `law_records` row."""
    row = {
        "run_id": 1,
        "scope": "central",
        "collected_at": timestamp_at(row_seq),
        "region_id": "TW",
        "url": make_law_url(item_id),
    }
    return (
        row
        | {"row_seq": row_seq, "item_id": item_id, "doc_code": doc_code, "title": title}
        | fields
    )


def make_relation_row(row_seq, item_id, relation_type, target_id, **fields):
    """Build a `law_relations` row."""
    row = {"row_seq": row_seq, "run_id": 1, "scope": "central", "region_id": "TW"}
    return (
        row
        | {
            "item_id": item_id,
            "relation_type": relation_type,
            "relation_item_id": target_id,
        }
        | fields
    )


def attempt(attempt_id, url, attempt_no, ok, minute, **fields):
    """Build a `fetch_attempts` row."""
    row = {
        "attempt_id": attempt_id,
        "run_id": 1,
        "scope": "central",
        "attempted_at": timestamp_at(minute),
    }
    return row | {"url": url, "attempt_no": attempt_no, "ok": ok} | fields


def generate_row_tables(seed=0, rows=240):
    """Generate low-cardinality row tables with many ties, duplicates, cycles and nulls, and one hot key."""
    choice = random.Random(seed).choice
    missing_values = [None, "", "-", " None\xa0"]
    ids = (
        ["7"] * 24
        + [str(number) for number in range(8, 50)]
        + ["7.0", " 7", "𠮟", "ﬁ", *missing_values]
    )
    texts = [
        "Luật A",
        " luật\xa0 a",
        'Say "so",\\\r\n',
        "Luật A",
        "𠮟",
        "ﬁ",
        *missing_values,
    ]
    dates = ["2020-03-05", "2021-01-01", "2019-12-31", "1582-10-10"] * 2
    dates += [
        " 2020-03-05",
        "5/3/2020",
        "2021-02-29",
        "0999-01-01",
        "31/02/2020",
        "2020-03-05\n",
        *missing_values,
    ]
    urls = [
        make_law_url(7),
        make_law_url(7) + " ",
        make_law_url(8, "north"),
        make_law_url("0&itemid=%209"),
        f"{BASE_URL}/?x#y?itemid=3",
        "",
    ]
    relation_types = [
        "Căn cứ",
        "CĂN\tCỨ",
        "Dẫn chiếu",
        "Sửa đổi",
        "Bị sửa đổi",
        "Thay thế",
        "bị thay thế ",
        None,
        "-",
    ]
    column_values = {
        "run_id": [1, 2, 3, 4, 9],
        "scope": ["central", "local"],
        "page_no": [None, 0, 1, 10, 11, 1234],
        "region_id": ["TW", "tw", "north", "north", "a/b=c", None, ""],
        "doc_code": ["1/2020/QĐ", " 1/2020/qđ", "2/2021/NĐ-CP", None, "none"],
        "validity_status": [
            "Còn hiệu lực",
            "CÒN  HIỆU LỰC",
            "Còn hiệu lực",
            "Hết hiệu lực",
            "Chờ hiệu lực",
            None,
        ],
        "subject": [
            "Theo 1/2020/QĐ, (2/2021/nđ-cp) và 1/2020/qđ",
            "a1/2020/QĐ 3/1999/",
            *texts,
        ],
        "relation_type": relation_types,
        "region_code": ["TW", "north", None],
        "attempt_no": [0, 1, 1, 2, 3, 4, 5],
        "ok": [True, False, False, None],
        "error_kind": ["timeout", "server", None],
        "elapsed_ms": [0, 15, 2_000_000_000, None],
        **dict.fromkeys(["item_id", "relation_item_id", "doc_id"], ids),
        **dict.fromkeys(["title", "issuer", "doc_type", "new_doc_code"], texts),
        **dict.fromkeys(["issue_date", "effective_date"], dates),
        **dict.fromkeys(["url", "download_url"], [*urls, None]),
        **dict.fromkeys(
            ["collected_at", "attempted_at"],
            [timestamp_at(17.5 * step) for step in range(40)],
        ),
    }

    def generate_rows(key_column):
        return [
            {key_column: 3 * number - 100}
            | {c: choice(values) for c, values in column_values.items()}
            for number in range(rows)
        ]

    tables = {
        name: generate_rows("row_seq")
        for name in ("law_records", "law_relations", "law_files", "directive_records")
    }
    tables["law_records"] += [
        row | {"row_seq": row["row_seq"] + 1} for row in tables["law_records"][::3]
    ]
    attempts = [
        row | {"url": choice([*urls, make_law_url(choice(ids))])}
        for row in generate_rows("attempt_id")
    ]
    run_kinds = {1: "full", 2: "update", 3: "full", 4: "update", 5: "full"}
    return tables | {
        "fetch_attempts": attempts + attempts[::4],
        "failed_urls": [
            (url, scope)
            for url in [*urls, *urls, None, " "]
            for scope in ("local", "directive")
        ],
        "crawl_runs": [
            (run_id, "central", kind, timestamp_at(1000 * run_id))
            for run_id, kind in run_kinds.items()
        ],
    }


def generate_page_tables(seed=0):
    """Generate the three page tables for the laws in `generate_row_tables`. Many pages are deliberately missing, duplicated or corrupted."""
    rng = random.Random(seed)
    choice, builder = rng.choice, PageTablesBuilder()
    ids = ["", "%207", "8&v=2#top", *range(7, 16)]
    law_urls = [
        make_law_url(item_id, region) for item_id in ids for region in ("TW", "North")
    ]
    directive_urls = list(map(directive_url, ids))

    for region_codes in (["TW", "north/", "unlisted"], ["north", "south"]):
        builder.listing("local", "TW", None, make_home_page(*region_codes), kind="home")
    builder.listing("central", "TW", 1, law_list(91))
    builder.listing("local", "tw", 1, law_list(0))
    for page_no in (1, 1, 2, 2, 4, 11, 21, 0, None):
        for scope, region in [
            ("central", "TW"),
            *(("local", code) for code in ("north", "south", "unnamed", None)),
        ]:
            html = law_list(
                choice(["3.01", "1,000", "31", "n/a"]), *rng.choices(law_urls, k=4)
            )
            builder.listing(scope, region, page_no, _maybe_corrupt(rng, html))
        html = directive_list(250, *rng.choices(directive_urls, k=4))
        builder.listing("directive", None, page_no, _maybe_corrupt(rng, html))

    for url in rng.choices(directive_urls, k=25):
        html = make_directive_page(
            ("Số ký hiệu", choice("AB")), ("Ngày ban hành", choice(["1-2-2020", ""]))
        )
        builder.directive(url, _maybe_corrupt(rng, html))
    for url in rng.choices(law_urls, k=90):
        doc_code = choice(["1/2020/QĐ", "2 A", ""])
        paths = rng.sample(["/a.doc", "b.PDF", "/c.pdf", "d.txt"], 2)
        properties_html = make_properties_page(
            doc_code, choice(["Luật A", "Luật B", "-"]), *paths
        )
        tabs = {
            "fulltext": make_full_text_page(doc_code, paths[0]),
            "properties": properties_html.replace(
                "ký hiệu", choice(["ký hiệu", "ký hiệu:", "renamed"])
            ),
            "related": make_relations_page(
                choice(["Căn cứ", "CĂN CỨ"]), *rng.choices([7, 8, None], k=3)
            ),
        }
        fetched_tabs = {
            tab: _maybe_corrupt(rng, tabs[tab]) for tab in rng.sample(list(tabs), 2)
        }
        builder.law(choice(["central", "local"]), url, **fetched_tabs)
    for scope in ("central", "local"):
        for saved_url in (make_law_url(7) + " ", make_law_url(8, "north")):
            builder.law(scope, saved_url, fulltext=make_full_text_page("1/2020/QĐ"))
    return builder.tables


def generate_archive_files(seed=0):
    """Generate the table of archived CSV files, with mixed headers and many deliberately corrupted files."""
    rng = random.Random(seed)
    choice = rng.choice
    headers = [
        "itemID,regionID,문서코드,법령명",
        "법령명,id,url,itemID,문서코드",
        "docid,url,다운로드 링크,note",
    ]
    values = ["7", "8", "", "-", '"a,""b""\n"']
    file_names = ["chunk.csv"] * 3 + [
        "merged_result.csv",
        "updated_result.csv",
        "updated_result_202407010000.csv",
    ]
    locations = [(scope, "info") for scope in ("central", "local", "directive")]
    locations += [("local", "relation"), ("local", "download_link")]
    files = []
    for file_id in range(60):
        lines = [
            ",".join(rng.choices(values, k=choice([2, 4, 4, 4, 4, 5])))
            for _ in range(4)
        ]
        content = choice(["\n", "\r\n\r\n"]).join([choice(headers), *lines])
        files.append(
            (
                file_id,
                *choice(locations),
                choice(file_names),
                _maybe_corrupt(rng, content, substitute='"'),
            )
        )
    return {"chunk_files": files}


# Functions that deliberately corrupt the bytes of a Parquet file, keyed by mode.
CORRUPTION_MODES = {
    "not parquet": lambda data: b"deliberately damaged for the test",
    "footer": lambda data: data[
        : -8 - (footer_size := int.from_bytes(data[-8:-4], "little"))
    ]
    + b"\xff" * footer_size
    + data[-8:],
    "data page": lambda data: data[:4] + b"\xff" * 400 + data[404:],
    "checksum": lambda data: data.replace(b".example", b".exampel"),
}


def corrupt_files(folder, mode):
    for part_file in Path(folder).rglob("part-*"):
        part_file.write_bytes(CORRUPTION_MODES[mode](part_file.read_bytes()))
        if mode != "checksum":
            part_file.with_name(f".{part_file.name}.crc").unlink()


def _maybe_corrupt(rng, text, substitute=ERROR_PAGE):
    """Return `text` most of the time, otherwise None, an empty string, `substitute` or truncated text."""
    return rng.choice(
        [*[text] * 9, None, "", substitute, text[: rng.randrange(len(text))]]
    )
