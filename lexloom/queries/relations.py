"""Citation and lineage queries over the relations between laws."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.analytics import citations, issuance, lineage, quality
from lexloom.session import new_scratch_folder
from lexloom.sources.tables import Inputs
from lexloom.sources.versioned import materialize


def orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    """Find item IDs that have relations or files but no parent law in the compacted snapshot."""
    return quality.find_orphaned_ids(
        *_read(spark, folder, "law_records", "law_relations", "law_files")
    )


def uncollected_relation_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find relation targets that were never collected, so they can be backfilled."""
    return citations.find_uncollected_targets(
        *_read(spark, folder, "law_relations", "law_records")
    )


def remap_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Remap relations to canonical IDs so that links to dropped duplicates are preserved."""
    return citations.remap_links_to_canonical_ids(
        *_read(spark, folder, "law_relations", "law_records")
    )


def law_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested row per law with its files, outgoing relations and count of referring laws."""
    nested_laws_df = citations.build_nested_laws(
        *_read(spark, folder, "law_records", "law_relations", "law_files")
    )
    return materialize(nested_laws_df, new_scratch_folder(spark, "dossiers"))


def most_cited_laws(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most cited laws for each citing region."""
    return citations.rank_most_cited(
        *_read(spark, folder, "law_relations", "law_records")
    )


def approx_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (targets of at least 0.2% of all stored relations) using a fixed-size sketch."""
    return citations.find_frequent_targets(*_read(spark, folder, "law_relations"))


def one_sided_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Find amendments and replacements recorded by only one of the two laws, so the other can be recrawled."""
    return citations.find_unreciprocated_links(
        *_read(spark, folder, "law_relations", "law_records")
    )


def retracted_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale relations that compaction retains but that are missing from the law's latest crawl."""
    return citations.find_retracted_links(
        *_read(spark, folder, "law_relations", "law_records")
    )


def directive_law_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the document codes cited in directive subjects and match them to central laws."""
    return citations.resolve_directive_citations(
        *_read(spark, folder, "directive_records", "law_records")
    )


def law_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each law's validity period, from effective date to replacement, for point-in-time lookups."""
    return issuance.compute_validity_periods(
        *_read(spark, folder, "law_records", "law_relations")
    ).drop("region")


def valid_laws_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the laws that took effect, were replaced and were valid at year end, by region and year."""
    return issuance.count_valid_by_year(
        issuance.compute_validity_periods(
            *_read(spark, folder, "law_records", "law_relations")
        )
    )


def law_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group laws into families: the connected components of the amendment and replacement graph."""
    return lineage.find_law_families(*_read(spark, folder, "law_relations"))


def law_authority_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each law's PageRank, a measure of how much of the corpus depends on it directly or transitively."""
    return lineage.compute_law_pagerank(*_read(spark, folder, "law_relations"))


def latest_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Follow replacement chains to find the current successors of each replaced law."""
    return lineage.find_final_successors(*_read(spark, folder, "law_relations"))


def replacement_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of laws that form cycles in the replacement graph, which indicate incorrect relations."""
    return lineage.find_replacement_cycles(*_read(spark, folder, "law_relations"))


def expired_basis_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find in-force laws that depend, directly or transitively, on an expired legal basis."""
    return lineage.find_expired_dependencies(
        *_read(spark, folder, "law_records", "law_relations")
    )


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [Inputs(spark, folder).read(name) for name in names]
