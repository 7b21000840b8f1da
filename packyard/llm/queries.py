"""Queries that run the operators with production settings on a directory of `<table>.parquet` tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html). For operators with large outputs, the query returns digests
that can be used to compare runs or implementations.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from packyard.llm.byte_bpe import ByteBpe, round_trip_documents
from packyard.llm.decontamination import find_contamination
from packyard.llm.exact_dedup import exact_duplicates
from packyard.llm.html_extraction import extract_main_text, fit_block_labeller
from packyard.llm.licenses import scan_licenses
from packyard.llm.quality import QualityModel, fit_quality_model, score_quality
from packyard.llm.simhash import near_duplicate_groups
from packyard.llm.token_labels import fit_from_document_labels
from packyard.llm.token_store import write_token_store
from packyard.llm.tokenizer import TextTokenizer
from packyard.llm.toxicity import score_toxicity
from packyard.sources.extracts import get_extract_path
from packyard.sources.folders import create_scratch_folder

VOCABULARY_NAME = "byte_bpe_50k"
EOS_TOKEN_ID = 0
BENCHMARK_WINDOW_WORDS = 10
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Holdout sets: these documents' labels are excluded from training so they can be used for evaluation.
QUALITY_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"
TOXICITY_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 3 = 1"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `source_dir`."""
    return spark.read.parquet(get_extract_path(source_dir, table))


def get_vocabulary_path(suffix: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a production vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    return (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        / f"{VOCABULARY_NAME}.{suffix}"
    )


def fit_production_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, source_dir, "quality", QUALITY_HOLDOUT_FILTER)
    return fit_quality_model(read_table(spark, source_dir, "documents"), labels)


def stored_token_ids(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their offsets, token counts and checksums."""
    store = write_token_store(
        read_table(spark, source_dir, "documents"),
        create_scratch_folder(spark, "token-store"),
        TextTokenizer(get_vocabulary_path("json", tokenizer_dir)),
        EOS_TOKEN_ID,
    )
    return store.read(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of the matched ids."""
    contamination_df = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
        BENCHMARK_WINDOW_WORDS,
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their character offsets."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    documents = read_table(spark, source_dir, "documents")
    groups_df = near_duplicate_groups(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    model = fit_production_quality_model(spark, source_dir)
    scored_df = score_quality(
        read_table(spark, source_dir, "documents"), model, QUALITY_THRESHOLD
    )
    return scored_df.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    documents = read_table(spark, source_dir, "documents")
    labels = _read_training_labels(spark, source_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    tagger = fit_from_document_labels(documents, labels)
    return score_toxicity(documents, tagger, TOXICITY_THRESHOLD).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_FILTER} AS held_out",
        "score",
        "predicted",
        "toxic_words",
        "spans",
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and report which document is kept."""
    return exact_duplicates(read_table(spark, source_dir, "documents")).drop(
        "text_hash"
    )


def byte_bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(get_vocabulary_path("tiktoken", tokenizer_dir))
    return round_trip_documents(
        read_table(spark, source_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, source_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def _read_training_labels(
    spark: SparkSession, source_dir: str, label_col: str, holdout_filter: str
) -> DataFrame:
    labels = read_table(spark, source_dir, "labels").selectExpr(
        "doc_id", f"{label_col} AS label"
    )
    return labels.filter(f"NOT ({holdout_filter})")
