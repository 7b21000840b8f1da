"""Filter a large table by a set of keys that may also be large."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    count,
    expr,
    row_number,
    struct,
)

from packyard.sources.folders import materialize

# Maximum size of the `prefilter_by_keys` bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20

# Distinguishes rows with duplicate or null ids, so each gets its own keep/drop decision.
TEXT_HASH_SQL = "xxhash64(coalesce(string(text), ''))"


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` is in `keys_df` (null-safe), plus some false positives.

    This reduces the input to a subsequent exact join without shuffling `rows`. Keys are hashed into
    a broadcast bitmap of bounded size (a single-hash Bloom filter). With tens of millions of keys,
    the bitmap saturates and the false positive rate rises.
    """
    return _flag_candidates(rows, keys_df, key).filter("suspect").select("row.*")


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions_df`, with all their columns.

    `decisions_df` must have one row per document. Rows are matched null-safely on `doc_id` and
    `text_hash`. Rows with the same id and text are deduplicated.

    A bitmap, as in `prefilter_by_keys`, flags rows that may be dropped or duplicated, and only those
    are shuffled for the exact join. The rest avoid the shuffle at the cost of a second scan.
    """
    dropped_or_duplicate_df = materialize(
        decisions_df.groupBy(_document_key("text_hash"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1"),
        "doubtful",
    )
    keyed_df = documents.select(
        struct("*").alias("document"), _document_key(TEXT_HASH_SQL)
    )
    flagged_df = _flag_candidates(keyed_df, dropped_or_duplicate_df, "identity").select(
        "row.*", "suspect"
    )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    kept_candidates_df = (
        flagged_df.filter("suspect")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(dropped_or_duplicate_df.filter("NOT kept"), "identity", "left_anti")
    )
    return (
        flagged_df.filter("NOT suspect")
        .select("document.*")
        .union(kept_candidates_df.select("document.*"))
    )


def _flag_candidates(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return each `row` with a `suspect` flag that is true if its key may be in `keys_df`."""
    word_index = expr(f"pmod(xxhash64({key}) >> 6, {BITMAP_WORDS})").alias("word")
    bit_mask = expr(f"1L << int(xxhash64({key}) & 63)")
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    return (
        rows.select(struct("*").alias("row"), word_index, bit_mask.alias("bit"))
        .join(broadcast(bitmap_df), "word", "left")
        .selectExpr("row", "coalesce(bits, 0L) & bit <> 0 AS suspect")
    )


def _document_key(text_hash_sql: str) -> Column:
    return expr(
        f"struct(bigint(doc_id) AS doc_id, {text_hash_sql} AS text_hash) AS identity"
    )
