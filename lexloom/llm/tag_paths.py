"""Compute the root-to-leaf tag path of each text block in a page and weight it using markup hints.

Markup only affects path weights and never removes content. A form or misleadingly named container that wraps the
whole page scales all paths equally, so it does not affect which path is selected.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from lexloom.extraction import dom
from lexloom.extraction.dom import Element
from lexloom.llm.batches import lengths_to_offsets
from lexloom.llm.text_blocks import Block
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Weight multipliers for paths inside boilerplate and for paths outside the page's declared article, respectively.
IN_FURNITURE, UNDECLARED = 1 / 16, 1 / 3

_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_ROOT_TAGS = frozenset({"", "html", "body"})
# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(
    {"body", "main", "article", "section", "div", "center", "form", "td"}
)
# Content tags whose class and id names describe styling, e.g. 'header' on a table row.
_STYLE_NAMED_TAGS = (
    _HEADING_TAGS | _ROOT_TAGS | {"main", "thead", "tr", "th", "td", "pre", "code"}
)

# Keywords in a class, id or role that indicate user comments, other boilerplate, and generic layout, respectively.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline"
    " complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu meta modal nav"
    " navbar navigation newsletter notice pagination popup promo related share sidebar signup social sponsor sponsored"
    " subscribe tags toolbar".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container icons inline inner item left links list main page panel post"
    " posts primary right section site slot stories thread top unit widget wrap wrapper".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Matches comment section headings in English, French, German and Spanish, with an optional comment count.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\d\W]*+(?:comments?|replies|commentaires?|kommentare?|comentarios?)[\d\W]*", re.I
)


class ElementLocation(NamedTuple):
    """An element's `path` id and its nearest enclosing `block`, multi-block container (`box`) and `article`."""

    path: int
    block: Element
    box: Element
    article: Element | None
    is_declared: bool
    furniture_depth: int

    @property
    def weight(self) -> float:
        return IN_FURNITURE**self.furniture_depth * (
            1 if self.is_declared else UNDECLARED
        )


class PageOutline:
    """The locations (`places`) of a page's blocks. Blocks share a path if their ancestors' tags and names match."""

    def __init__(self, page: dom.Page, blocks: list[Block]):
        self._blocks = blocks
        self._spans = _compute_block_spans(page, blocks)
        self._text_before = lengths_to_offsets(
            [len(block.text) for block in blocks]
        ).tolist()
        self._plain_before = lengths_to_offsets(
            [len(block.plain) for block in blocks]
        ).tolist()
        self._declared = self._declared_articles(page)
        self._around_declared = _with_ancestors(self._declared)
        self._titled = _with_ancestors(
            heading for tag in _HEADING_TAGS for heading in page.by_tag[tag]
        )

        document, *elements = page.elements
        locations = {
            document: ElementLocation(
                0, document, document, None, not self._declared, 0
            )
        }
        path_ids = {}
        for element in filter(self._spans.__contains__, elements):
            locations[element] = self._place(
                element, locations[element.parent], path_ids
            )
        self.places = [locations[block.element] for block in blocks]

    def surroundings(self, path_id: int) -> range:
        """Return the block range of the article or containers enclosing a path, from the title up to any comments."""
        indices = [
            index
            for index, location in enumerate(self.places)
            if location.path == path_id
        ]
        first_span, last_span = (
            self._spans[self.places[i].article or self.places[i].box]
            for i in (indices[0], indices[-1])
        )
        return range(
            self._title_of(first_span),
            self._thread_in(range(indices[-1] + 1, last_span.stop)),
        )

    def _place(
        self,
        element: Element,
        parent_location: ElementLocation,
        path_ids: dict[tuple, int],
    ) -> ElementLocation:
        tag = element.tag
        is_boilerplate = self._is_furniture(element, parent_location)
        if tag not in dom.BLOCK_TAGS and tag != "body" and not is_boilerplate:
            return parent_location
        declares_article = element in (
            self._around_declared if tag == "article" else self._declared
        )
        is_container = tag in _CONTAINER_TAGS and (
            len(self._spans[element]) > 1 or declares_article
        )
        names = (
            tuple(
                _tokenize_attributes(
                    element, "class", *(["id"] if tag == "div" else [])
                )
            )
            if tag in _CONTAINER_TAGS
            else ()
        )
        # Unnamed top-level containers are layout columns rather than parts of one text, so each gets its own path.
        column_id = (
            element.number
            if is_container
            and not names
            and tag != "section"
            and parent_location.box.tag in _ROOT_TAGS
            else None
        )
        is_article = tag == "article" or (
            declares_article
            and (
                parent_location.article is None
                or parent_location.article.tag != "article"
            )
        )
        return ElementLocation(
            path=path_ids.setdefault(
                (
                    parent_location.path,
                    tag,
                    names,
                    column_id,
                    declares_article,
                    is_boilerplate,
                ),
                len(path_ids) + 1,
            ),
            block=element if tag in dom.BLOCK_TAGS else parent_location.block,
            box=element if is_container else parent_location.box,
            article=element if is_article else parent_location.article,
            is_declared=parent_location.is_declared or declares_article,
            furniture_depth=parent_location.furniture_depth + is_boilerplate,
        )

    def _is_furniture(self, element: Element, parent_location: ElementLocation) -> bool:
        tag, span = element.tag, self._spans[element]
        if element in self._around_declared or parent_location.block.tag == "pre":
            return False
        in_article = parent_location.is_declared and parent_location.article is not None
        if tag == "header" or (tag == "div" and element.attribute("class") == "header"):
            return not (in_article and element in self._titled)
        keywords = (
            _COMMENT_WORDS if in_article and tag == "section" else _BOILERPLATE_WORDS
        )
        text_length, non_link_length = (
            offsets[span.stop] - offsets[span.start]
            for offsets in (self._text_before, self._plain_before)
        )
        is_link_list = (
            tag in ("div", "section", "ul", "ol") and 4 * non_link_length <= text_length
        )
        return tag == "form" or is_link_list or _has_matching_name(element, keywords)

    def _declared_articles(self, page: dom.Page) -> set[Element]:
        """Return the containers introduced by an `h1`, falling back to the page's only `article`, then to `main`."""
        containers = set()
        visited = set()
        articles = page.by_tag["article"]
        for element in filter(self._spans.__contains__, page.by_tag["h1"]):
            headline_span = self._spans[element]
            while (
                element := element.parent
            ).tag not in _ROOT_TAGS and element not in visited:
                visited.add(element)
                if _has_matching_name(element, _BOILERPLATE_WORDS):
                    break
                has_other_blocks = (
                    element.tag in _CONTAINER_TAGS
                    and element.tag != "section"
                    and self._spans[element] != headline_span
                )
                if has_other_blocks or element.tag == "article":
                    containers.add(element)
                    break
        return containers or set(
            articles if len(articles) == 1 else page.by_tag["main"]
        )

    def _title_of(self, span: range) -> int:
        """Return the span's start, extended to the adjacent heading or last preceding `h1` if they share a container."""
        if (
            self.places[span.start].block.tag in _HEADING_TAGS
            or self.places[span.start].article
        ):
            return span.start
        for index in reversed(range(span.start)):
            block = self.places[index].block
            if block.tag == "h1" or (
                block.tag in _HEADING_TAGS and index == span.start - 1
            ):
                while span.start not in self._spans[block]:
                    block = block.parent
                return span.start if block.tag in _ROOT_TAGS else index
        return span.start

    def _thread_in(self, trailing_span: range) -> int:
        """Find where comments start after the main text: at a comment heading or a container of repeated containers."""
        first_parent_by_path = {}
        for index in trailing_span:
            location = self.places[index]
            if (
                location.block.tag in _HEADING_TAGS
                and _COMMENT_HEADING_PATTERN.fullmatch(self._blocks[index].text)
            ):
                return index
            first_parent = first_parent_by_path.setdefault(
                location.path, location.block.parent
            )
            if first_parent is not location.block.parent and first_parent.tag in (
                "div",
                "article",
            ):
                if (start := self._spans[first_parent.parent].start) in trailing_span:
                    return start
        return trailing_span.stop


def _compute_block_spans(page: dom.Page, blocks: list[Block]) -> dict[Element, range]:
    """Map each element that contains blocks to the range of their indices."""
    spans = {}

    def extend_span(element: Element, span: range) -> None:
        existing = spans.get(element, span)
        spans[element] = range(
            min(existing.start, span.start), max(existing.stop, span.stop)
        )

    for index, block in enumerate(blocks):
        extend_span(block.element, range(index, index + 1))
    for element in reversed(page.elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _tokenize_attributes(element: Element, *attributes: str) -> list[frozenset[str]]:
    """Split each name in the given attributes into a set of lowercase words."""
    names = (
        " ".join(element.attribute(name) or "" for name in attributes).split()
        if element.source
        else []
    )
    return [
        frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names
    ]


def _has_matching_name(element: Element, keywords: frozenset[str]) -> bool:
    """Check whether any of the element's names contains a keyword and otherwise only layout words.

    For example, 'related-posts' matches, but 'related-work' and 'ads-enabled' do not.
    """
    names = (
        _tokenize_attributes(element, "class", "id", "role", "itemprop")
        if element.tag not in _STYLE_NAMED_TAGS
        else []
    )
    return any(name & keywords and name - keywords <= _LAYOUT_WORDS for name in names)


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
