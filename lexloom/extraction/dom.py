"""Lenient HTML parser and CSS selector engine, the only extraction step with no built-in Spark function.

Like a browser, it closes unclosed `p`, `li`, `td` and `tr`, inserts an implied `tbody`, decodes entities and ignores
the contents of comments, scripts and styles. Unlike a browser, it doesn't move misplaced content out of tables or
reopen unclosed formatting tags. Traversal is iterative and ancestor lookups are cached, so nesting depth is unlimited.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from html import entities, unescape
from operator import attrgetter
from typing import Any

# Matches a comment, a raw text element, a tag (slash, name, attributes, closing bracket) or a declaration.
# Any of them may be truncated at the end of the input.
_TOKEN_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) (>?)
           | [!?/][^>]*>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(?:#[xX]?[0-9A-Fa-f]+;?|([A-Za-z0-9]++(?:;|(?!=))))")
# Python's int() rejects strings with thousands of digits, and no valid code point is that large anyway.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{1000,}")
_SELECTOR_STEP_PATTERN = re.compile(
    r"(\w+)?(?:#([\w-]+))?((?:\.[\w-]+)*)(?::nth-(child|of-type)\((\d+)\))?"
)

# Tag categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_TAGS = frozenset({"td", "th", "caption"})
_TABLE_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_PART_TAGS = _CELL_TAGS | _TABLE_SECTION_TAGS | {"tr", "colgroup"}
BLOCK_TAGS = _TABLE_PART_TAGS | frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table ul".split()
)
_TABLE_SCOPE = _CELL_TAGS | {"table"}
_ITEM_SCOPE = BLOCK_TAGS - {"address", "div", "p"}

# For each table part: its expected parent, and the ancestors that may remain open when it starts.
_IMPLIED_PARENTS = dict.fromkeys(_TABLE_PART_TAGS, "table") | {
    "tr": "tbody",
    "td": "tr",
    "th": "tr",
}
_ALLOWED_ANCESTORS = {
    tag: {"table"} if parent == "table" else {"table", parent, *_TABLE_SECTION_TAGS}
    for tag, parent in _IMPLIED_PARENTS.items()
}
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "table": ({"table"}, _CELL_TAGS),
}

# Sentinels for block boundaries and line breaks. They can't collide with page text, as NUL characters are stripped.
EDGE, BREAK = "\0e", "\0b"
_LINE_END_PATTERN = re.compile(r" ?(?:\0[eb] ?)+")
_DOCUMENT_ORDER_KEY = attrgetter("number")


class Element:
    """An HTML element. `starts` and `ends` hold the offsets of its descendants, text and markup within the page."""

    last_child = first_text = attributes = None

    def __init__(self, page: "Page", tag: str, source: str, parent: "Element | None"):
        self.page = page
        self.tag = tag
        self.source = source
        self.parent = parent
        self.previous = parent and parent.last_child
        page.elements.append(self)
        page.by_tag[tag].append(self)
        self.number = len(page.elements)
        self.starts = self.ends = (self.number, len(page.pieces), page.token_end)

    def attribute(self, name: str) -> str | None:
        if self.attributes is None:
            pairs = _ATTRIBUTE_PATTERN.findall(self.source)[::-1]
            self.attributes = {
                key.lower(): double_quoted or single_quoted or unquoted
                for key, double_quoted, single_quoted, unquoted in pairs
            }
        value = self.attributes.get(name)
        return (
            _ENTITY_PATTERN.sub(_decode_attribute_entity, value)
            if value and "&" in value
            else value
        )

    def span_in(self, elements: Sequence["Element"]) -> range:
        """Return the index range of this element's descendants in `elements`, which must be in document order."""
        start = bisect_right(elements, self.number, key=_DOCUMENT_ORDER_KEY)
        return range(
            start, bisect_right(elements, self.ends[0], start, key=_DOCUMENT_ORDER_KEY)
        )

    def text(self, leaving_out: Sequence["Element"] = ()) -> str:
        """Return the trimmed text, with a newline for each `br` and between blocks, and other whitespace collapsed."""
        fragments, start = [], self.starts[1]
        for excluded in leaving_out:
            fragments += self.page.pieces[start : excluded.starts[1]]
            start = excluded.ends[1]
        text = " ".join(
            "".join(fragments + self.page.pieces[start : self.ends[1]]).split()
        )
        return (
            _LINE_END_PATTERN.sub(_markers_to_newlines, text).strip()
            if "\0" in text
            else text
        )

    def markup(self) -> str:
        return unescape(self.page.html[self.starts[2] : self.ends[2]])


class Page:
    """A parsed HTML page. `elements[0]` is the document root."""

    def __init__(self, html: str):
        self.html = html = _OVERLONG_CHARREF_PATTERN.sub("&#0", html.replace("\0", ""))
        self.elements: list[Element] = []
        self.by_tag: dict[str, list[Element]] = defaultdict(list)
        self.matches: dict[str, list[Element]] = {}
        self.pieces: list[str] = []
        self.token_end = 0
        self.verdicts: dict[Callable, dict[Element, bool]] = defaultdict(dict)
        self._current = Element(self, "", "", None)
        self._open_by_tag: dict[str, list[Element]] = defaultdict(
            list, {"": [self._current]}
        )
        for token in _TOKEN_PATTERN.finditer(html):
            text_start = self.token_end
            self._token_start, self.token_end = token.span()
            if text_start < self._token_start:
                self._add_text(html[text_start : self._token_start])
            _, slash, tag, source, closing_bracket = token.groups()
            if closing_bracket and slash:
                self._end_tag(tag.lower())
            elif closing_bracket:
                self._start_tag(tag.lower(), source)
        self._token_start = len(html)
        self._add_text(html[self.token_end :])
        self._close_inside(None)

    def _add_text(self, source: str) -> None:
        self.pieces.append(text := unescape(source) if "&" in source else source)
        self._current.first_text = self._current.first_text or text

    def _start_tag(self, tag: str, source: str = "") -> None:
        if tag in _ALLOWED_ANCESTORS:
            if self._current.tag != _IMPLIED_PARENTS[
                tag
            ] and not self._make_room_in_table(tag):
                return
        elif tag in BLOCK_TAGS:
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if self._current.tag == "p" or self._current.tag not in BLOCK_TAGS:
                self._close(("p",), BLOCK_TAGS)
        elif tag == "a" and self._current.tag not in BLOCK_TAGS:
            self._close(("a",), BLOCK_TAGS)
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(BREAK if tag == "br" else EDGE)
        parent = self._current
        parent.last_child = element = Element(self, tag, source, parent)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open_by_tag[tag].append(element)

    def _end_tag(self, tag: str) -> None:
        if tag == self._current.tag:
            self._close_inside(self._current.parent)
        elif tag in _ALLOWED_ANCESTORS or tag == "table":
            self._close((tag,), ("table",))
        elif tag == "li":
            self._close((tag,), _TABLE_SCOPE | {"ul", "ol"})
        elif not self._close(
            (tag,), _TABLE_SCOPE if tag in BLOCK_TAGS else BLOCK_TAGS
        ) and tag in ("p", "br"):
            self._start_tag(tag)
            self._close((tag,), BLOCK_TAGS)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements that can't contain this table part and open its implied parents. Return False outside a table."""
        if ancestor := self._find_open(_ALLOWED_ANCESTORS[tag], ()):
            self._close_inside(ancestor)
            if ancestor.tag != _IMPLIED_PARENTS[tag] and not (
                tag == "tr" and ancestor.tag in _TABLE_SECTION_TAGS
            ):
                self._start_tag(_IMPLIED_PARENTS[tag])
        return ancestor is not None

    def _find_open(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> Element | None:
        element = self._current
        if (
            element.tag not in tags
            and element.tag not in boundary_tags
            and any(map(self._open_by_tag.get, tags))
        ):
            stacks = filter(None, map(self._open_by_tag.get, (*tags, *boundary_tags)))
            element = max(
                (stack[-1] for stack in stacks), key=lambda innermost: innermost.starts
            )
        return element if element.tag in tags else None

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if element := self._find_open(tags, boundary_tags):
            self._close_inside(element.parent)
        return element is not None

    def _close_inside(self, ancestor: Element | None) -> None:
        while (element := self._current) is not ancestor:
            element.ends = (len(self.elements), len(self.pieces), self._token_start)
            element.last_child = None
            self._open_by_tag[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self.pieces.append(EDGE)
            self._current = element.parent


def read_page(html: str, extract: Callable[[Element], Any]) -> Any:
    """Parse `html` and return the result of applying `extract` to the document root."""
    page = Page(html)
    values = extract(page.elements[0])
    # Break reference cycles so the page is freed immediately, reducing garbage collection overhead.
    for index in (page.elements, page.by_tag, page.matches, page.verdicts):
        index.clear()
    return values


def compile_selector(selector: str) -> Callable[[Element], Iterator[Element]]:
    """Compile a CSS selector into a function that yields an element's matching descendants in document order.

    Supports tags, `#id`, `.class`, `:nth-child(n)`, `:nth-of-type(n)`, and the ' ' and '>' combinators.
    Matches are cached, so each page is scanned once regardless of how many of its elements are queried.
    """
    tag, matcher = _compile_matcher(selector.replace(">", " > ").split())

    def select(root: Element) -> Iterator[Element]:
        page = root.page
        if (matched := page.matches.get(selector)) is None:
            candidates = page.by_tag[tag] if tag else page.elements
            matched = page.matches[selector] = (
                candidates if selector == tag else list(filter(matcher, candidates))
            )
        return map(matched.__getitem__, root.span_in(matched))

    return select


def _compile_matcher(tokens: list[str]) -> tuple[str | None, Callable[[Element], bool]]:
    if not tokens or not (step := _SELECTOR_STEP_PATTERN.fullmatch(tokens[-1])):
        raise ValueError(f"Unsupported selector: {' '.join(tokens)!r}")
    tag, expected_id, class_selectors, nth_kind, expected_position = step.groups()
    classes = set(class_selectors.split(".")[1:])
    prefilter_class = min(classes, default="")
    is_child_combinator = tokens[-2:-1] == [">"]
    ancestor_matcher = (
        _compile_matcher(tokens[: -2 if is_child_combinator else -1])[1]
        if len(tokens) > 1
        else None
    )

    def get_sibling_position(element: Element) -> int:
        count, sibling = 0, element
        while sibling and count <= int(expected_position):
            count += nth_kind == "child" or sibling.tag == element.tag
            sibling = sibling.previous
        return count

    def matches(element: Element) -> bool:
        if (
            (tag and element.tag != tag)
            or ((expected_id or classes) and not element.source)
            or (
                expected_id
                and (
                    expected_id not in element.source
                    or element.attribute("id") != expected_id
                )
            )
            or (prefilter_class not in element.source and "&" not in element.source)
            or (
                classes
                and not classes.issubset((element.attribute("class") or "").split())
            )
            or (nth_kind and get_sibling_position(element) != int(expected_position))
        ):
            return False
        return element.parent is not None and (
            ancestor_matcher is None or matches_ancestor(element.parent)
        )

    def matches_ancestor(element: Element) -> bool:
        """Check whether the preceding steps match this parent or, for ' ', any of its ancestors. Results are cached."""
        cache = element.page.verdicts[ancestor_matcher]
        visited = []
        while element and element not in cache:
            visited.append(element)
            if ancestor_matcher(element):
                cache[element] = True
            else:
                element = None if is_child_combinator else element.parent
        is_match = cache.get(element, False)
        cache.update(dict.fromkeys(visited, is_match))
        return is_match

    return tag, matches


def _markers_to_newlines(marks: re.Match) -> str:
    return "\n" * (marks[0].count(BREAK) + marks[0].lstrip().startswith(EDGE))


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so the '&reg' in '&region=1' is left intact."""
    return (
        entities.html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])
    )
