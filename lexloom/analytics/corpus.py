"""Base views over the saved records, shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.text import all_populated, fold, is_populated
from lexloom.model import REPLACED_BY, REPLACES
from lexloom.operators.dedup import keep_last


def get_latest_laws(records: DataFrame) -> DataFrame:
    """Return the latest record for each law across scopes, dropping records without an id."""
    return keep_last(records.where(is_populated("item_id")), ["item_id"])


def get_latest_directives(records: DataFrame) -> DataFrame:
    """Return the latest record for each directive, dropping records without an id."""
    return keep_last(records.where(is_populated("doc_id")), ["doc_id"])


def normalize_relations(relations: DataFrame) -> DataFrame:
    """Drop relations that lack a source, target or type, and normalize the type."""
    valid_relations = relations.where(
        all_populated("item_id", "relation_item_id", "relation_type")
    )
    return valid_relations.withColumn("relation_type", fold("relation_type"))


def get_law_links(relations: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Return `item_id`, `relation_item_id` and normalized type, excluding self-references. Duplicates are kept."""
    links = normalize_relations(relations).where("item_id <> relation_item_id")
    filtered = links.where(F.col("relation_type").isin(*types)) if types else links
    return filtered.select("item_id", "relation_item_id", "relation_type")


def build_edges(relations: DataFrame, types: Sequence[str]) -> DataFrame:
    """Build a `source` to `target` edge list from links of the given types. Duplicates are kept."""
    return get_law_links(relations, types).selectExpr(
        "item_id AS source", "relation_item_id AS target"
    )


def build_replacement_edges(relations: DataFrame) -> DataFrame:
    """Build distinct edges from replaced law (`source`) to replacement (`target`), using links from either side."""
    links = get_law_links(relations, [REPLACES, REPLACED_BY]).withColumn(
        "by_old", F.col("relation_type") == REPLACED_BY
    )
    return links.selectExpr(
        "IF(by_old, item_id, relation_item_id) AS source",
        "IF(by_old, relation_item_id, item_id) AS target",
    ).distinct()
