"""Entry points that run each corpus operator with its production settings on a full table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.llm import packing, quality_rules, sharding, url_filter
from lexloom.llm.bpe import BytePairCodec
from lexloom.llm.decision_lists import Rule
from lexloom.llm.embedding_dedup import link_embeddings
from lexloom.llm.jaccard_join import group_similar
from lexloom.llm.language_id import learn_profiles
from lexloom.llm.main_text import extract_main_text
from lexloom.llm.manifest import ManifestLayout, Manifest
from lexloom.llm.merkle_forest import proof_digest
from lexloom.llm.quality_classifier import QualityClassifier, train_classifier
from lexloom.llm.source_divergence import audit_sources
from lexloom.llm.token_files import TokenDataset
from lexloom.session import materialize_and_cleanup, new_scratch_folder, apply_tuning

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SHARDS = 8
WINDOW = 1024
END_OF_DOCUMENT_ID = 0
MIN_COSINE = 0.93
MIN_QUALITY = 0.3
# Name of the vocabulary file in the directory set by the TOKENIZER_DIR environment variable.
VOCABULARY_FILE = "byte_bpe_50k.json"
MANIFEST_LAYOUT = ManifestLayout(
    fields=("doc_id", "source", "lang", "n_chars", "text"),
    row_id="doc_id",
    group="source",
)
# Each rule is a (host, path, verdict) tuple.
URL_RULES = [
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to eight shards balanced by row count, and return each document's shard and slot.

    `size` is the text length in bytes plus one. Balancing by row count gives no guaranteed assignment when a ninth
    shard is added, so `grown_shard` is null.
    """
    sharded_df = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        sharded_df, new_scratch_folder(spark, "shards")
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on the 75% of documents that are not `held_out`."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    prediction = learn_profiles(documents.where("NOT held_out")).identify("text")
    return documents.select(
        "doc_id",
        "held_out",
        prediction.lang.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted_df = read_table(spark, folder, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 1,024-token training sequences and return the position of each chunk."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = read_table(spark, folder, "documents").withColumn(
        "coded", load_codec().round_trip("text")
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates under its label, its group, and whether it is the one to keep."""
    return link_embeddings(
        read_table(apply_tuning(spark), folder, "embeddings"), MIN_COSINE
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and the result of applying the base rules, then the learned rules."""
    evaluated_df = quality_rules.apply_rules(
        read_table(spark, folder, "documents"), fit_rules(spark, folder)
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rejected_by = F.col("rejected_by")
    return evaluated_df.select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        rejected_by.isin(*map(str, quality_rules.BASE_RULES))
        .eqNullSafe(True)
        .alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by,
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict. Unmatched URLs are allowed."""
    rules_df = spark.range(1).select(
        F.explode(F.lit([list(rule) for rule in URL_RULES])).alias("rule")
    )
    index = url_filter.build_index(
        rules_df.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")
    )
    url_columns = url_filter.url_host("url").alias("host"), url_filter.url_path(
        "url"
    ).alias("path")
    return index.judge(read_table(spark, folder, "pages")).select(
        "page_id", *url_columns, "rule", "verdict"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and class. Labels of the `held_out` 20% are excluded from training."""
    score = fit_classifier(spark, folder).score("text").alias("score")
    scored_df = read_table(spark, folder, "documents").select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity of at least 0.8)."""
    return group_similar(read_table(apply_tuning(spark), folder, "documents"))


def verify_copy(documents: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Write a Merkle manifest for the documents and verify each document's proof against its row in `copy_df`."""
    manifest = Manifest.write(
        documents,
        new_scratch_folder(apply_tuning(documents.sparkSession), "manifest"),
        MANIFEST_LAYOUT,
    )
    return manifest.verify(copy_df).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        proof_digest("proof").alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids to bit-packed files, read them back, and return each document's offset and checksum."""
    codec = load_codec()
    documents = read_table(apply_tuning(spark), folder, "documents")
    path = new_scratch_folder(spark, "tokens")
    dataset = TokenDataset.write(
        documents, path, codec.encode_texts, len(codec.spellings), END_OF_DOCUMENT_ID
    )
    return dataset.read().selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per language, each source's divergence from every other source and its ten most distinctive terms."""

    def build_report() -> DataFrame:
        audit = audit_sources(read_table(apply_tuning(spark), folder, "documents"))
        report_df = audit.pairs.withColumn("part", F.lit("pair")).unionByName(
            audit.terms.withColumn("part", F.lit("term"))
        )
        return report_df.select("lang", "source", "part", "item", "value", "rank")

    return materialize_and_cleanup(spark, build_report)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def load_codec(tokenizer_folder: str | None = None) -> BytePairCodec:
    return BytePairCodec.load(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train the quality classifier on the folder's labelled documents, holding out 20% for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(_fold_id(5) != 0)
    return train_classifier(read_table(spark, folder, "documents"), train_labels)


def fit_rules(spark: SparkSession, folder: str) -> list[Rule]:
    """Return the base rules plus the rules learned from the folder's labelled documents."""
    return quality_rules.learn_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, and return each chunk's position and a checksum of its token ids."""
    tokenized_df = documents.select(
        "doc_id", load_codec().encode_binary("text").alias("ids")
    )
    chunks_df = packing.split_into_chunks(tokenized_df, WINDOW, END_OF_DOCUMENT_ID)
    chunk_metadata_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunk_metadata_df, WINDOW)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
