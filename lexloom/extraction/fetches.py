"""Select the latest fetches using only metadata columns, so HTML is never shuffled and rarely parsed unnecessarily."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.operators.bloom import probably_among
from lexloom.operators.dedup import keep_last
from lexloom.sources.tables import parallelize_scan


def prefilter_latest_fetches(pages: DataFrame, page_key: Sequence[str]) -> DataFrame:
    """Prefilter to the highest `fetch_id` per `page_key` before parsing. Bloom filter false positives may remain."""
    latest_ids = pages.groupBy(*page_key).agg(F.max("fetch_id").alias("fetch_id"))
    return parallelize_scan(pages).where(probably_among(latest_ids, "fetch_id"))


def parse_latest_fetches(
    pages: DataFrame, page_key: Sequence[str], parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one parsed row per page, from its latest fetch. `parse` must preserve `page_key` and `fetch_id`."""
    return keep_last(
        parse(prefilter_latest_fetches(pages, page_key)), page_key, ["fetch_id"]
    )
