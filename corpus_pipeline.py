"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the directory containing the labels
and benchmark tables. Every stage except the last filters its input and preserves all columns,
regardless of their names. Stages read only `doc_id` and `text`, so other columns may be null.
Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from packyard.llm import queries
from packyard.llm.byte_bpe import ByteBpe, encode_documents
from packyard.llm.decontamination import find_contamination
from packyard.llm.exact_dedup import exact_duplicates
from packyard.llm.quality import score_quality
from packyard.llm.selection import filter_kept_documents
from packyard.llm.simhash import near_duplicate_groups
from packyard.session import build_session
from packyard.sources.folders import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the quality classifier.

    Texts with no words are dropped. Duplicate rows are all kept or all dropped.
    """
    model = queries.fit_production_quality_model(spark, sf_dir)
    scored_df = score_quality(
        docs, model, queries.QUALITY_THRESHOLD, with_document=True
    )
    return scored_df.filter("predicted = 1").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids rank last in ties, and identical rows collapse to one.
    Rows with a duplicate or null id are evaluated independently by their text.
    """
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster.

    Texts with no words form one cluster, null ids rank last, and identical rows collapse to one.
    Rows with a duplicate or null id are evaluated independently by their text.
    """
    groups_df = near_duplicate_groups(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )
    return filter_kept_documents(docs, groups_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null texts are kept. Duplicate rows are all kept or all dropped.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        docs, benchmark, queries.BENCHMARK_WINDOW_WORDS, with_document=True
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and byte-level BPE `ids` per row. Null text yields no ids."""
    return encode_documents(
        docs, ByteBpe.from_rank_file(queries.get_vocabulary_path("tiktoken"))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
