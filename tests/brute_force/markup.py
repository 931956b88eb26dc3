"""Reference page extraction using the standard library's HTML parser and ElementTree's XPath support."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit
from xml.etree.ElementTree import TreeBuilder, tostring

from tests.brute_force.values import (
    DETAIL_FIELDS,
    DIRECTIVE_FIELDS,
    parse_day_first_date,
    extract_link_id,
)

LAW_LABELS = [
    ("Số ký hiệu", ["doc_code"]),
    ("Loại văn bản", ["doc_type"]),
    ("Cơ quan ban hành/ Chức danh / Người ký", ["issuer", "signer_title", "signer"]),
    ("Ngày ban hành", ["issue_date"]),
    ("Ngày có hiệu lực", ["effective_date"]),
    ("Phạm vi", ["coverage"]),
]
DIRECTIVE_LABELS = {
    "Số ký hiệu": "doc_code",
    "Ngày ban hành": "issue_date",
    "Ngày có hiệu lực": "effective_date",
    "Loại văn bản": "doc_type",
    "Cơ quan ban hành": "issuer",
    "Người ký": "signer",
    "Trích yếu": "subject",
    "Tài liệu đính kèm": "download_url",
}


class _DomBuilder(HTMLParser):
    ENDED_BY = {
        "li": "p li",
        "td": "p td th",
        "th": "p td th",
        "tr": "p td th tr",
    } | dict.fromkeys(["p", "div", "ul", "table"], "p")

    def __init__(self):
        super().__init__()
        self.tree, self.open = TreeBuilder(), ["page"]
        self.tree.start("page", {})

    def handle_starttag(self, tag, attrs):
        while self.open[-1] in self.ENDED_BY.get(tag, "").split():
            self.tree.end(self.open.pop())
        if tag == "tr" and self.open[-1] == "table":
            self.handle_starttag("tbody", [])
        attributes = {name: value or "" for name, value in attrs}
        self.tree.start(
            tag,
            attributes
            | {f"is-{name}": "" for name in attributes.get("class", "").split()},
        )
        self.open.append(tag)
        if tag in ("br", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while tag in self.open and self.tree.end(self.open.pop()).tag != tag:
            pass

    def handle_data(self, data):
        if self.open[-1] not in ("script", "style"):
            self.tree.data(data)


def parse_html(html):
    builder = _DomBuilder()
    builder.feed(re.sub(r"<[A-Za-z/][^>]*$", "", html or ""))
    builder.close()
    builder.handle_endtag("page")
    return builder.tree.close()


def text(element):
    def flatten(node):
        boundary = (
            "\x01"
            if node.tag in ("p", "div", "li", "ul", "tr", "td", "table", "h2")
            else ""
        )
        content = (node.text or "") + "".join(
            flatten(child) + (child.tail or "") for child in node
        )
        return "\x02" if node.tag == "br" else boundary + content + boundary

    lines = re.split("\x02|\x01[\x01\\s]*", flatten(element))
    return "\n".join(" ".join(line.split()) for line in lines).strip()


class Page:
    def __init__(self, fetch):
        self.url = fetch["url"]
        self.root = parse_html(fetch["html"])

    def resolve(self, anchor):
        return (
            None
            if anchor is None or "href" not in anchor.attrib
            else urljoin(self.url, anchor.get("href").strip())
        )

    def link(self, element):
        return None if element is None else self.resolve(element.find(".//a"))

    def text_at(self, xpath):
        return next(map(text, self.root.iterfind(xpath)), None)

    def rows_of(self, xpath):
        return [
            row for table in self.root.findall(xpath)[:1] for row in table.iter("tr")
        ]

    def regions(self):
        items = self.root.iterfind(
            ".//div[@is-list-diaphuong]//div[@is-container]//tr[2]//li"
        )
        urls = filter(None, map(self.link, items))
        candidates = (
            {"region_code": urlsplit(url).path.strip("/"), "region_url": url}
            for url in urls
        )
        return [
            region
            for region in candidates
            if region["region_code"].lower() not in ("", "tw")
        ]

    def law_links(self):
        return list(
            filter(None, map(self.link, self.root.iterfind(".//ul[@is-listLaw]/li")))
        )

    def directive_links(self):
        rows = self.rows_of(
            ".//div[@is-document-content]//table[@is-table][@is-search-result]"
        )[1:-2]
        return list(filter(None, (self.link(row.find(".//td")) for row in rows)))

    def law_total(self):
        tab_xpath = ".//div[@id='grid_vanban']//div[@is-box-container]//div[@id='tabVB_lv1']//div[@is-header]//ul//li"
        digits = re.sub(
            "[.,]", "", self.text_at(f"{tab_xpath}//a[@is-selected]//b") or ""
        ).strip()
        return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None

    def directive_total(self):
        digits = (
            (self.text_at(".//tr[@is-grid-pager]//th[@is-th-detail]//span") or "")
            .rpartition("|")[2]
            .strip()
        )
        return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else 0

    def pager(self):
        cells = self.root.iterfind(
            ".//table[@is-table][@is-search-result]//tr[@is-grid-pager]//td//table//tr//td"
        )
        anchors = [anchor for cell in cells for anchor in cell.findall(".//a")[:1]]
        return [
            {"label": text(anchor), "target_page": int(page_no)}
            for anchor in anchors
            for page_no in re.findall(r"Page\$([0-9]+)", anchor.get("href", ""))[:1]
        ]

    def tab_anchors(self):
        return self.root.findall(".//div[@is-header]//ul//li//a")

    def tabs(self):
        anchors = self.tab_anchors()
        inner_html = {
            a: (a.text or "") + "".join(tostring(child, "unicode") for child in a)
            for a in anchors
        }
        properties = next(
            (
                a
                for a in anchors
                if "Thuộc tính" in text(a) or "properties" in inner_html[a]
            ),
            None,
        )
        related = next((a for a in anchors if "VB liên quan" in text(a)), None)
        return {
            "has_properties": properties is not None,
            "properties_url": self.resolve(properties),
            "has_related": related is not None,
            "related_url": self.resolve(related),
        }

    def fact(self, position):
        line = self.text_at(f".//div[@is-vbInfo]//ul//li[{position}]")
        return "-" if line is None else line

    def labels(self):
        table = self.root.find(".//div[@is-vbProperties]//table")
        return (
            None
            if table is None
            else {text(td) for td in table.iter("td") if "label" in td.get("class", "")}
        )

    def properties(self):
        table = self.root.find(".//div[@is-vbProperties]//table")
        if table is None:
            return None
        cells = dict(zip(["title"], table.iterfind(".//*[@is-title]")))
        for row in (list(tr.iter("td")) for tr in table.iter("tr")):
            for index in (
                index
                for index, cell in enumerate(row)
                if "label" in cell.get("class", "")
            ):
                fields = next(
                    (
                        fields
                        for phrase, fields in LAW_LABELS
                        if phrase in text(row[index])
                    ),
                    [],
                )
                cells.update(zip(fields, row[index + 1 :]))
        if "coverage" in cells:
            cells["coverage"] = next(cells["coverage"].iter("li"), cells["coverage"])
        record = {
            field: text(cells[field]) if field in cells else "-"
            for field in DETAIL_FIELDS
        }
        dates = {
            field: str(parse_day_first_date(record[field], "/") or record[field])
            for field in DETAIL_FIELDS
            if "date" in field
        }
        return record | dates | {"validity_status": self.fact(1).split(": ", 1)[-1]}

    def fallback(self):
        def get_first_text_node(div):
            return next(filter(None, [div.text, *(child.tail for child in div)]), "")

        code_text = next(
            (
                text(div)
                for div in self.root.iter("div")
                if "Số:" in get_first_text_node(div)
            ),
            None,
        )
        if code_text is None:
            return dict.fromkeys(["doc_code", "validity_status", "effective_date"], "-")
        return {
            "doc_code": "".join(code_text.split("Số: ", 1)),
            "validity_status": self.fact(1).split(": ", 1)[-1],
            "effective_date": str(
                parse_day_first_date(self.fact(2).split(": ", 1)[-1], "/")
                or self.fact(2)
            ),
        }

    def attachments(self):
        dialogs = self.root.findall(".//*[@id='divShowDialogDownload']")[:1]
        hrefs = [
            a.get("href", "")
            for dialog in dialogs
            for a in dialog.iterfind(".//ul[@is-fileAttack]//a[@is-show_hide]")
        ]
        paths = [
            path.strip()
            for href in hrefs
            for path in re.findall(r"downloadfile\('.*?',\s*'(.*?)'\)", href)[:1]
        ]
        priorities = [
            dict(doc=1, docx=1, pdf=2, zip=3, rar=4).get(
                path.rpartition(".")[2].lower()
            )
            for path in paths
        ]
        top_priority = min(filter(None, priorities), default=0)
        base_url = urljoin(self.url, "/")
        return [
            {
                "file_path": path,
                "download_url": urljoin(base_url, path),
                "priority": priority,
                "is_best": priority == top_priority,
            }
            for path, priority in zip(paths, priorities)
        ]

    def relations(self):
        rows = (
            list(tr.iter("td"))
            for tr in self.rows_of(
                ".//div[@is-vbLienQuan]//div[@is-content]//table//tbody"
            )
        )
        return [
            {
                "relation_item_id": extract_link_id(
                    self.link(item.find(".//div/p[1]")) or "", "itemid"
                ),
                "relation_type": text(row[0]),
            }
            for row in rows
            if len(row) == 2
            for item in row[1].iterfind(".//ul[@is-listVB]/li")
        ]

    def directive(self):
        tables = self.root.findall(".//div[@id='ctrl_190596_91_Content']//table")
        tables += self.root.findall(".//div[@id='block_detail']//table[2]")
        if self.root.find(".//*[@id='ctrl_190596_91_Content']") is None or not tables:
            return None
        record = dict.fromkeys(DIRECTIVE_FIELDS, "-") | {
            "doc_id": extract_link_id(self.url, "docid"),
            "url": self.url,
        }
        for row in tables[0].iter("tr"):
            cells = [text(cell) for cell in row.iter("td")]
            field = DIRECTIVE_LABELS.get(cells[0]) if len(cells) > 1 else None
            if field == "download_url":
                record[field] = self.link(row) or "-"
            elif field:
                record[field] = (
                    str(parse_day_first_date(cells[1], "-") or "-")
                    if "date" in field
                    else cells[1]
                )
        return record
