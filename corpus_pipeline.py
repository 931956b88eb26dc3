"""Pipeline from raw documents to packed training sequences: two quality filters, near-deduplication, and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Both filters are fitted
on the labelled documents in that directory, so their decisions don't depend on upstream stages.

Every stage processes texts without truncation and returns no rows for empty input. The first three preserve all input
columns, regardless of their names; packing reads only `doc_id` and `text`.
"""

from pyspark.sql import DataFrame, SparkSession

from lexloom.llm import queries
from lexloom.llm.jaccard_join import drop_near_duplicates
from lexloom.llm.quality_rules import keep_passing
from lexloom.session import (
    materialize,
    materialize_and_cleanup,
    scratch_scope,
    apply_tuning,
)
from lexloom.sources import files
from lexloom.sources.versioned import VersionedFolder


def keep_high_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Rows are scored independently; null text is treated as empty."""
    return docs.where(
        queries.fit_classifier(spark, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules, evaluated per row. Null and empty texts are dropped as too short."""
    return keep_passing(docs, queries.fit_rules(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster. Identical rows are kept once."""
    apply_tuning(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    Null text is treated as empty, and duplicate rows are packed once per occurrence.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_high_scores),
    ("quality_rules", keep_within_rules),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is materialized as Parquet; only the last is kept."""

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_cleanup(apply_tuning(spark), run_stages)


def run_resumably(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like `run`, but persist each stage's output in `<work_folder>/<stage>`. Call again to resume an interrupted run.

    Completed stages are skipped and partial output is ignored. The work folder is tied to its original input tables,
    which must not change in the meantime; passing a different `sf_dir` raises ValueError.
    """
    source_path = files.qualify_path(apply_tuning(spark), sf_dir)
    marker_path = f"{work_folder}/_SOURCE"
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, source_path)
    if (stored_path := files.read_text(spark, marker_path)) != source_path:
        raise ValueError(
            f"{work_folder} holds the stages of {stored_path}, so it can't take those of {source_path}"
        )

    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{work_folder}/{name}")
        if not stage_output.exists():
            with scratch_scope(spark), stage_output.new_version() as version_path:
                stage(spark, docs, sf_dir).write.parquet(
                    version_path, compression="zstd"
                )
        docs = spark.read.parquet(stage_output.location())
    return docs
