"""Deterministic fixed-size sampling for fitting models and dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

_HASH_RANGE = 2**62


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest hashes of `key`, regardless of partitioning.

    A hash threshold first filters the input to slightly more than `size` rows in total, so the
    final limit does not collect `size` rows from every partition.
    """
    fraction = min(1.0, (1.2 * size + 100) / max(df.count(), 1))
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE)).orderBy(key_hash).limit(size)
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a sample of at most `size` labelled documents.

    `labels` must have `doc_id` and `label` columns. Null ids, labels other than 0 and 1, and ids
    with conflicting labels are dropped. Documents are deduplicated by id, keeping the maximum
    `text`. Only the sampled labels are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels_df = (
        labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(int(label)) AS label"), expr("max(int(label)) AS highest"))
        .filter("label = highest")
        .drop("highest")
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(hash_sample(valid_labels_df, "doc_id", size)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
