"""Captures that look up values in an HTML table by label, in time linear in the size of the table.

A row's cells are all its descendant `td` elements, and a cell's text is all its descendant text. When tables are
nested, as happens after a few missing end tags, collecting those for every row would take cubic time. `Grid` stores
each cell once and represents a row as an index range into that list. Labels are matched against each cell's own text,
excluding nested cells, and the full text is built only for cells that supply a field value.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, TypeVar

from pyspark.sql.types import ArrayType

from lexloom.extraction.capture import Capture, capture_struct
from lexloom.extraction.dom import Element, compile_selector
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

Summary = TypeVar("Summary")

_ROWS = compile_selector("tr")
_CELLS = compile_selector("td")


class Grid:
    """An index of a table: `cells` in document order, and `rows` mapping each row to its range of cell indices."""

    def __init__(self, table: Element):
        self.cells = list(_CELLS(table))
        self.rows = {row: row.span_in(self.cells) for row in _ROWS(table)}

    def summarize(
        self, indices: Iterable[int], combine: Callable[[str, list[Summary]], Summary]
    ) -> dict[int, Summary]:
        """Summarize the cells at the ascending `indices`, and their descendants, bottom-up.

        `combine` receives a cell's own text and the summaries of its child cells.
        """
        summaries = {}
        for root in indices:
            if root not in summaries:
                for index in reversed(range(root, self._after(root))):
                    children = list(self._directly_in(index))
                    text = self.cells[index].text(
                        leaving_out=[self.cells[i] for i in children]
                    )
                    summaries[index] = combine(text, [summaries[i] for i in children])
        return summaries

    def last_following(self, indices: Sequence[int], offset: int) -> Element | None:
        """Return the cell `offset` positions after one of the ascending `indices` in the same row, or None.

        If several cells match, the last match in the last matching row is returned.
        """
        for span in reversed(self.rows.values()) if indices else ():
            end = bisect_left(indices, span.stop - offset)
            if end and indices[end - 1] >= span.start:
                return self.cells[indices[end - 1] + offset]
        return None

    def _after(self, index: int) -> int:
        """Return the index of the first cell after this cell and its descendants."""
        return self.cells[index].span_in(self.cells).stop

    def _directly_in(self, index: int) -> Iterator[int]:
        child, end = index + 1, self._after(index)
        while child < end:
            yield child
            child = self._after(child)


def capture_after_labels(
    is_label: Callable[[Element], bool], labels: Mapping[str, Mapping[str, Capture]]
) -> Capture:
    """Capture a struct of fields from the cells that follow each label in its row. Later rows take precedence.

    A label cell matches the first phrase in `labels` that its text contains. Phrases must not contain a line feed.
    """
    phrases = list(labels)

    def first_phrase_index(text: str, child_matches: list[int]) -> int:
        return min(
            [
                len(phrases),
                *child_matches,
                *(index for index, phrase in enumerate(phrases) if phrase in text),
            ]
        )

    def read(table: Element) -> dict[str, Any]:
        grid, values = Grid(table), {}
        label_indices = [
            index for index, cell in enumerate(grid.cells) if is_label(cell)
        ]
        phrase_by_cell = grid.summarize(label_indices, first_phrase_index)
        for phrase_index, fields in enumerate(labels.values()):
            matching_indices = [
                index
                for index in label_indices
                if phrase_by_cell[index] == phrase_index
            ]
            for offset, (field, capture) in enumerate(fields.items(), start=1):
                if cell := grid.last_following(matching_indices, offset):
                    values[field] = capture.read(cell)
        return values

    return Capture(
        capture_struct(
            **{name: c for fields in labels.values() for name, c in fields.items()}
        ).data_type,
        read,
    )


def capture_labelled_rows(
    labels: Sequence[str], value: Capture, whole: Capture
) -> Capture:
    """For each label, capture the last row whose first cell matches it exactly.

    `value` is applied to the row's second cell and `whole` to the entire row.
    """

    def first_two_texts(text: str, child_texts: list[list[str]]) -> list[str]:
        return [
            fragment
            for texts in ([text], *child_texts)
            for fragment in texts
            if fragment
        ][:2]

    def read(table: Element) -> list[dict[str, Any] | None]:
        grid = Grid(table)
        row_starts = {
            row: span.start for row, span in grid.rows.items() if len(span) >= 2
        }
        texts = grid.summarize(row_starts.values(), first_two_texts)
        row_by_label = {
            texts[start][0]: row
            for row, start in row_starts.items()
            if len(texts[start]) == 1
        }
        rows = map(row_by_label.get, labels)
        return [
            row
            and {
                "value": value.read(grid.cells[row_starts[row] + 1]),
                "whole": whole.read(row),
            }
            for row in rows
        ]

    return Capture(ArrayType(capture_struct(value=value, whole=whole).data_type), read)


def capture_lists_with_headings(heading: Capture, items: Capture) -> Capture:
    """Capture `heading` from the first cell and `items` from the second of each two-cell row that has any items."""

    def read(table: Element) -> list[dict[str, Any]]:
        grid = Grid(table)
        pairs = (
            grid.cells[span.start : span.stop]
            for span in grid.rows.values()
            if len(span) == 2
        )
        return [
            {"heading": heading.read(left), "items": values}
            for left, right in pairs
            if (values := items.read(right))
        ]

    return Capture(
        ArrayType(capture_struct(heading=heading, items=items).data_type), read
    )
