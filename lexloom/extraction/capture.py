"""Declarative extraction of HTML text and attributes into nested columns.

Captures only locate and copy raw values. All interpretation (dates, links, ids, priorities) happens downstream
in Spark expressions.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from lexloom.extraction import dom
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__, dom.__name__)


class Capture(NamedTuple):
    """A function that extracts a value from an element, paired with the value's Spark type."""

    data_type: DataType
    read: Callable[[dom.Element], Any]


TEXT = Capture(StringType(), dom.Element.text)
MARKUP = Capture(StringType(), dom.Element.markup)
PRESENT = Capture(BooleanType(), lambda element: True)


def attribute(name: str) -> Capture:
    """Capture the trimmed value of an attribute, or null if it is absent."""
    return Capture(
        StringType(),
        lambda element: (value := element.attribute(name)) and value.strip(),
    )


def first(selector: str, capture: Capture, opening_with: str = "") -> Capture:
    """Apply `capture` to the first descendant matching `selector`, yielding null if there is none.

    If `opening_with` is set, only elements whose first direct text node contains that substring match.
    """
    select = dom.compile_selector(selector)

    def extract(root: dom.Element) -> Any:
        for element in select(root):
            if opening_with in (element.first_text or ""):
                return capture.read(element)
        return None

    return Capture(capture.data_type, extract)


def every(
    selector: str, capture: Capture, where: Callable[[dom.Element], bool] | None = None
) -> Capture:
    """Apply `capture` to all descendants matching `selector` and `where`, yielding an array in document order."""
    select = dom.compile_selector(selector)
    return Capture(
        ArrayType(capture.data_type),
        lambda root: list(map(capture.read, filter(where, select(root)))),
    )


def select_outermost(selector: str, capture: Capture) -> Capture:
    """Like `every`, but skip matches nested inside other matches so that no text is duplicated."""
    select = dom.compile_selector(selector)

    def extract(root: dom.Element) -> list[Any]:
        values, last_match_end = [], 0
        for element in select(root):
            if element.number > last_match_end:
                values.append(capture.read(element))
                last_match_end = element.ends[0]
        return values

    return Capture(ArrayType(capture.data_type), extract)


def capture_struct(**captures: Capture) -> Capture:
    """Combine several captures of the same element into a struct."""
    schema = StructType(
        [StructField(name, capture.data_type) for name, capture in captures.items()]
    )
    return Capture(
        schema,
        lambda element: {
            name: capture.read(element) for name, capture in captures.items()
        },
    )


HREF = attribute("href")
LINK = first("a", HREF)


def parse_pages_by_kind(
    pages: DataFrame, captures_by_kind: Mapping[str, Mapping[str, Capture]]
) -> DataFrame:
    """Replace `html` with the capture columns defined for each row's `page_kind`.

    Each page is parsed once, in the task that reads it. Captures defined only for other kinds are null, and pages
    whose kind is not in `captures_by_kind` are dropped. Spark can't push predicates down through this step, so
    filter and select first.
    """
    filtered_pages = pages.where(F.col("page_kind").isin(*captures_by_kind))
    extractors = {
        kind: capture_struct(**captures).read
        for kind, captures in captures_by_kind.items()
    }
    capture_schema = capture_struct(
        **{
            name: c
            for captures in captures_by_kind.values()
            for name, c in captures.items()
        }
    ).data_type
    arrow_type = to_arrow_type(capture_schema)
    capture_names = capture_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A truncated page may end in an incomplete UTF-8 sequence.
            decoded_html = (
                (html.as_py() or b"").decode(errors="replace")
                for html in batch["html"].cast(pa.large_binary())
            )
            kind_html_pairs = zip(batch["page_kind"].to_pylist(), decoded_html)
            values = pa.array(
                [
                    dom.read_page(html, extractors[kind])
                    for kind, html in kind_html_pairs
                ],
                arrow_type,
            )
            passthrough = batch.drop_columns(["html"])
            yield pa.record_batch(
                [*passthrough.columns, *values.flatten()],
                names=[*passthrough.schema.names, *capture_names],
            )

    passthrough_fields = [
        field for field in filtered_pages.schema if field.name != "html"
    ]
    return filtered_pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *capture_schema])
    )


def parse_pages(pages: DataFrame, **captures: Capture) -> DataFrame:
    """Replace `html` with one column per capture, dropping `page_kind` if present."""
    return parse_pages_by_kind(
        pages.withColumn("page_kind", F.lit("any")), {"any": captures}
    ).drop("page_kind")
