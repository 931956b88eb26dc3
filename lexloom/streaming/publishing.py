"""Publish a catalogue after merging in newly streamed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lexloom.model import Table
from lexloom.plans.publishing import Publication, publish
from lexloom.sources.catalogue import Catalogue
from lexloom.streaming.snapshots import merge_streams


def publish_streams(
    catalogue: Catalogue, streams: Mapping[Table, DataFrame], output_path: str
) -> list[Publication]:
    """Merge each table's stream into the catalogue, then publish its snapshots to `output_path`.

    Subsequent calls read only new data, even after an interruption.
    """
    merge_streams(catalogue, streams)
    return publish(catalogue, output_path, list(streams))
