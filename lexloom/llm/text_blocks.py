"""Split a page into blocks of visible text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from lexloom.extraction import dom
from lexloom.extraction.dom import Element
from lexloom.functions.text import WHITE_SPACE
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__, dom.__name__)

# Tags that HTML defines as non-rendered content, controls, or content separate from the main text.
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object select svg template"
    " video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_IRREGULAR_WHITESPACE_PATTERN = re.compile(
    f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"
)


class Block(NamedTuple):
    """The `text` between block boundaries or line breaks, its non-link text (`plain`) and its enclosing `element`."""

    text: str
    plain: str
    element: Element


def read_blocks(page: dom.Page) -> Iterator[Block]:
    """Yield non-empty text blocks in document order, with whitespace trimmed and collapsed to single spaces."""
    is_linked = _find_visible_elements(page)
    fragments = []
    non_link_fragments = []
    common_ancestor = None
    for element, fragment in _iter_text_fragments(page):
        if fragment in (dom.EDGE, dom.BREAK):
            if element in is_linked or element.parent in is_linked:
                if common_ancestor:
                    text = _IRREGULAR_WHITESPACE_PATTERN.sub(
                        " ", "".join(fragments).strip(WHITE_SPACE)
                    )
                    yield Block(
                        text,
                        " ".join("".join(non_link_fragments).split()),
                        common_ancestor,
                    )
                fragments = []
                non_link_fragments = []
                common_ancestor = None
        elif element in is_linked:
            fragments.append(fragment)
            non_link_fragments.append("" if is_linked[element] else fragment)
            if fragment.strip(WHITE_SPACE):
                common_ancestor = common_ancestor or element
                while (
                    not common_ancestor.number
                    <= element.number
                    <= common_ancestor.ends[0]
                ):
                    common_ancestor = common_ancestor.parent


def _find_visible_elements(page: dom.Page) -> dict[Element, bool]:
    """Map each visible content element to whether it is inside a link."""
    document, *elements = page.elements
    visible = {document: False}
    for element in elements:
        if (
            element.parent in visible
            and element.tag not in _NON_CONTENT_TAGS
            and not (element.source and _is_hidden(element))
        ):
            visible[element] = visible[element.parent] or (
                element.tag == "a" and bool(element.attribute("href"))
            )
    return visible


def _iter_text_fragments(page: dom.Page) -> Iterator[tuple[Element, str]]:
    """Yield each text fragment and boundary marker with its innermost enclosing element, then a final boundary."""
    document, *elements = page.elements
    pending, current = elements[::-1], document
    for index, fragment in enumerate(page.pieces):
        while pending and pending[-1].starts[1] <= index:
            current = pending.pop()
        while current.ends[1] <= index:
            current = current.parent
        yield current, fragment
    yield document, dom.EDGE


def _is_hidden(element: Element) -> bool:
    if (
        element.attribute("hidden") is not None
        or element.attribute("aria-hidden") == "true"
    ):
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(element.attribute("style") or ""))
