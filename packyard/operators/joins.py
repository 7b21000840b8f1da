"""Many-to-one joins that tolerate data skew from hot or null join keys.

Spark broadcasts a side that it measures to be small. Otherwise adaptive query execution (AQE)
splits skewed partitions, but only if both sides come directly from a shuffle and no downstream
operator relies on the join's partitioning. The joins here are written so that this always holds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's total input size is known to fit the broadcast threshold."""
    execution = table._jdf.queryExecution()
    leaves = execution.analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        total_bytes
        <= execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; otherwise it gets a shuffle join.

    Use only for tables with no more rows than their inputs, such as a chain of lookups. Spark
    estimates a join's size as the product of its sides, so it would shuffle the large side first.
    """
    return broadcast(table) if is_broadcastable(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Add the columns of `table`, which must be unique on the id column `key`.

    Rows with a null key match nothing, so they are partitioned by their own `row_id` to avoid
    skew. Both ids are compared after a bitwise NOT: this does not affect matches, but forces a
    separate shuffle for each side even if it was just grouped or joined by the same id.
    """
    shuffle_key = f"coalesce({key}, {row_id})" if row_id else key
    condition = expr(f"~{shuffle_key} = ~_lookup_key AND {key} IS NOT NULL")
    return rows.join(table.withColumnRenamed(key, "_lookup_key"), condition, how).drop(
        "_lookup_key"
    )


class SaltedJoin:
    """Salts a one-to-many join on `key`, for when one parent may have most of the `children`.

    AQE detects skew by compressed size, so it misses a hot key whose rows are narrow and similar.
    This class counts the children instead, and adds a salt column, `share`, to the join keys. The
    broadcast holds at most one hot key per shuffle partition: any other key has no more children
    than an average partition. The same holds for hash buckets of keys, so those are counted first,
    and only the keys in skewed buckets are shuffled for an exact count. If no bucket is skewed,
    AQE eliminates that second scan of the children.

    `fallback_keys` are additional keys to `route` by. Their buckets are counted in the same scan.
    """

    ROWS_PER_SHARE = 100
    BUCKETS_PER_PARTITION = 64
    # Random variation can fill a bucket to this multiple of the mean, which is 2% of a partition.
    USUAL_SPREAD = 1.25

    def __init__(self, children: DataFrame, key: str, *fallback_keys: str):
        self.keys = [key, "share"]
        self._routes = [key, *fallback_keys]
        num_partitions = int(
            children.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = self.BUCKETS_PER_PARTITION * num_partitions

        def select_top_counts(counts: DataFrame, column: str, limit: int) -> DataFrame:
            above_threshold = counts.filter(col("count") > self.ROWS_PER_SHARE)
            return above_threshold.orderBy(desc("count"), column).limit(limit)

        buckets = explode(array(*map(self._bucket, self._routes)))
        bucket_counts = (
            children.select(buckets.alias("bucket")).dropna().groupBy("bucket").count()
        )
        top_buckets = select_top_counts(
            bucket_counts, "bucket", num_partitions * len(self._routes)
        )
        self._fullest = broadcast(top_buckets.selectExpr("bucket AS _full_bucket"))

        mean_count = bucket_counts.select(
            F.sum("count") / (self._buckets * len(self._routes))
        ).scalar()
        skewed_buckets = top_buckets.filter(
            col("count") > self.USUAL_SPREAD * mean_count + self.ROWS_PER_SHARE
        )
        in_bucket = self._bucket(key) == col("bucket")
        candidate_keys = children.select(key).join(
            broadcast(skewed_buckets), in_bucket, "left_semi"
        )
        salt_count_sql = f"least(ceil(count / {self.ROWS_PER_SHARE}), {4 * num_partitions}) AS shares"
        hot_keys = select_top_counts(
            candidate_keys.groupBy(key).count(), key, num_partitions
        )
        self._crowded = broadcast(hot_keys.selectExpr(key, salt_count_sql))

    def deal(self, children: DataFrame) -> DataFrame:
        """Add each child's salt (`share`) and, for hot keys, the number of salts (`shares`)."""
        # Sort first so that a retried task assigns every row the same salt.
        ordered = children.sortWithinPartitions(*children.columns)
        numbered = ordered.withColumn("share", monotonically_increasing_id())
        return numbered.join(self._crowded, self.keys[0], "left").withColumn(
            "share", expr("coalesce(share % shares, 0L)")
        )

    def repeat(self, parents: DataFrame) -> DataFrame:
        """Replicate each parent once per salt value (`share`) of its children."""
        salts = expr("explode(sequence(0L, coalesce(shares, 1L) - 1))")
        with_salt_counts = parents.join(self._crowded, self.keys[0], "left")
        return with_salt_counts.withColumn("share", salts).drop("shares")

    def route(self, children: DataFrame, row_id: str) -> DataFrame:
        """Add a `route` column: the first key that is neither null nor hot, else the `row_id`.

        Every key in one of the largest buckets is treated as hot. This needlessly redistributes
        one key in 64, but avoids a second scan of the children to identify the actual hot keys.
        """
        routed = children.withColumn("route", col(row_id))
        for key in reversed(self._routes):
            route = expr(f"coalesce(IF(_full_bucket IS NULL, {key}, NULL), route)")
            flagged = routed.join(
                self._fullest, self._bucket(key) == col("_full_bucket"), "left"
            )
            routed = flagged.withColumn("route", route).drop("_full_bucket")
        return routed

    def _bucket(self, key: str) -> Column:
        """Return the hash bucket, or null for a null key. Each key column has its own range."""
        offset = self._routes.index(key) * self._buckets
        return expr(
            f"IF({key} IS NULL, NULL, {offset} + pmod(xxhash64({key}), {self._buckets}))"
        )


def null_safe_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to one row per group, treating null keys as equal, as `groupBy` does."""
    aliases = {key: f"_group_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregates(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a child table's aggregates to the parent rows, one to one.

    The children are aggregated before the join, so there are no hot keys and the summary's
    partitioning can be reused.
    """
    return rows.join(summary, key, how)


def join_on_fallback_key(
    rows: DataFrame, table: DataFrame, primary: str, fallback: str
) -> DataFrame:
    """Left join `table` by matching its `id` to `primary`, or to `fallback` if `primary` is null.

    A non-null primary id with no match gives nulls; it does not fall back.
    """
    condition = expr(f"coalesce({primary}, {fallback}) = _chosen_id")
    return rows.join(
        table.withColumnRenamed("id", "_chosen_id"), condition, "left"
    ).drop("_chosen_id")
