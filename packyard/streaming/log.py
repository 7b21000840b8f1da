"""Streaming queries over the audit log, which has late-arriving and duplicate entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from packyard.operators.shaping import top_row_per_key
from packyard.streaming.runner import upsert_updates

# Deduplication key: a redelivered entry gets a new id but has the same values in these columns.
ENTRY_CONTENT_COLUMNS = ("product_id", "description", "user_id", "wr_created")


def track_latest_entries(
    log: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each pack's latest log entry and entry count into the table at `target`.

    Entries are ordered by timestamp and then id, so a late entry is counted but never overwrites a
    newer one. State is one row per pack, and partial aggregation reduces hot keys before shuffling.
    """
    latest_df = top_row_per_key(
        log.filter("product_id IS NOT NULL"),
        keys=["product_id"],
        greatest=["wr_created", "id", "description", "user_id"],
        count_as="entries",
    ).selectExpr(
        "product_id",
        "id AS log_id",
        "description",
        "user_id",
        "wr_created AS logged_at",
        "entries",
    )
    return upsert_updates(latest_df, ("product_id",), target, every)


def track_user_activity(
    log: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each user's daily count of distinct entries into the table at `target`.

    Duplicates can arrive at any time, so every distinct entry stays in the state store. The key is
    the entry's SHA-256 hash, which is a fixed 32 bytes and evenly distributed. Use the RocksDB
    state store, as `build_session` does, to keep that state off-heap.
    """
    content_json = to_json(
        array(*(col(name).cast("string") for name in ENTRY_CONTENT_COLUMNS))
    )
    activity_df = (
        log.filter("wr_created IS NOT NULL")
        .select("user_id", "wr_created", unhex(sha2(content_json, 256)).alias("digest"))
        .dropDuplicates(["digest"])
        .groupBy(expr("date(wr_created) AS activity_date"), "user_id")
        .agg(
            count("*").alias("entries"),
            F.min("wr_created").alias("first_at"),
            F.max("wr_created").alias("last_at"),
        )
    )
    return upsert_updates(activity_df, ("activity_date", "user_id"), target, every)
