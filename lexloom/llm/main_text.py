"""Main text extraction from web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (CIKM 2013). The paragraphs of an article share a
tag path that contains long, punctuated text; menus and teasers have separate paths with short text.

1. Aggregate: sum the non-link text length and punctuation count per path.
2. Fuse: combine both totals, averaged per block and per parent element, with the path's markup weight into one ratio.
   Paths outside the neighborhood of the best path are down-weighted.
3. Smooth: boost each path using the ratios before and after it, so headings, lists and tables stay with their prose.
4. Threshold: keep a block if and only if its path reaches a given fraction of the best ratio.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from lexloom.extraction.dom import Element, read_page
from lexloom.llm.batches import vectorized, sanitize_text
from lexloom.llm.tag_paths import PageOutline, ElementLocation
from lexloom.llm.text_blocks import Block, read_blocks
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Ratio multipliers: the penalty for paths far from the best path, and the decay per new path during smoothing.
FAR, FADING = 0.2, 0.97
# Smoothing multiplier for unpunctuated text directly inside a `div`, so that it needs prose on both sides to pass.
LOOSE = 0.4
# The ratio of one short word. If the best path scores lower, the page's declared article is assumed to have this ratio.
ONE_WORD = 2.0


def extract_main_text(html: Column | str, threshold: float = 0.25) -> Column:
    """Extract a page's article as newline-separated blocks in document order, with character references decoded.

    A path is content if its smoothed ratio is at least `threshold` times the best ratio. Null and link-only pages
    return an empty string. Ties for the best path go to the first. Each row, including duplicates, is parsed
    independently in linear time without a shuffle. Malformed markup is handled as in a browser. Other columns are
    unaffected.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(page, threshold) for page in pages.to_pylist()], pa.string()
        )

    return vectorized(extract_batch, "string")(sanitize_text(html))


def extract(html: str, threshold: float = 0.25) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""

    def extract_article(document: Element) -> str:
        blocks = list(read_blocks(document.page))
        outline = PageOutline(document.page, blocks)
        ratios = compute_path_ratios(blocks, outline) if blocks else {}
        min_ratio = threshold * max([ONE_WORD, *ratios.values()])
        return "\n".join(
            block.text
            for block, place in zip(blocks, outline.places)
            if ratios[place.path] >= min_ratio
        )

    return read_page(html, extract_article)


@dataclass
class _PathStats:
    """Aggregated statistics for the blocks of one tag path."""

    place: ElementLocation | None = None
    blocks: int = 0
    length: int = 0
    marks: int = 0
    parents: set[Element] = field(default_factory=set)

    def add(self, block: Block, place: ElementLocation) -> None:
        self.place = place
        self.blocks += 1
        self.length += len(block.plain)
        self.marks += len(PUNCTUATION.findall(block.plain))
        self.parents.add(place.block.parent)

    def fused(self) -> float:
        """Return the fused ratio. Paragraphs share a parent; comments don't, so their count does not raise it."""
        per_block, per_parent = (
            self.length / n * (1 + self.marks / n)
            for n in (self.blocks, len(self.parents))
        )
        return self.place.weight * (per_block * per_parent) ** 0.25

    def openness(self, reference_weight: float) -> float:
        """Return the fraction of the neighboring ratios that this path can receive during smoothing."""
        weight = (
            self.place.weight / reference_weight
            if self.place.weight < reference_weight
            else 1
        )
        return weight * (
            LOOSE if self.place.block.tag == "div" and not self.marks else 1
        )


def compute_path_ratios(blocks: list[Block], outline: PageOutline) -> dict[int, float]:
    """Compute the fused and smoothed ratio of each path."""
    path_stats = defaultdict(_PathStats)
    for block, place in zip(blocks, outline.places):
        path_stats[place.path].add(block, place)
    fused = {path: stats.fused() for path, stats in path_stats.items()}

    best = max(fused, key=fused.get)
    paths = [place.path for place in outline.places]
    if fused[best] >= ONE_WORD:
        nearby, reference_weight = {
            paths[index] for index in outline.surroundings(best)
        }, path_stats[best].place.weight
    else:
        nearby, reference_weight = {
            path for path, stats in path_stats.items() if stats.place.is_declared
        }, 1
    proximity = {path: 1 if path in nearby else FAR for path in path_stats}
    ratios = {path: fused[path] * proximity[path] for path in path_stats}

    smoothed = dict(ratios)
    for path, before, after in zip(
        paths, _carried(paths, ratios), reversed([*_carried(reversed(paths), ratios)])
    ):
        neighbor_ratio = (
            path_stats[path].openness(reference_weight)
            * proximity[path]
            * (before + after)
            / 2
        )
        smoothed[path] = max(smoothed[path], neighbor_ratio)
    return smoothed


def _carried(paths: Iterable[int], ratios: dict[int, float]) -> Iterator[float]:
    """Yield the decayed running maximum ratio per block. Only new paths decay it, so long lists and tables are kept."""
    running_max, seen = 0.0, set()
    for path in paths:
        running_max = max(
            running_max if path in seen else running_max * FADING, ratios[path]
        )
        seen.add(path)
        yield running_max
