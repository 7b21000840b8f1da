"""Partition and sort a table's files for partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from packyard.functions.dates import timestamp_ntz_literal

# Dated tables are partitioned by month because Spark cannot skip row groups on `timestamp_ntz`.
MONTH_PARTITION_COLUMN = "stored_month"


def clustered_layout(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    stored: bool = False,
    placed: bool = False,
) -> DataFrame:
    """Cluster rows by output partition and sort them, using at most one shuffle.

    By default, adaptive query execution splits a large partition across tasks. Set `stored` for
    materialized input to range-partition it instead, so that file key ranges do not overlap. Range
    sampling reads the input twice, so avoid it on the output of a join. End `sort_by` with a
    high-cardinality column so that a skewed supplier or line spans several ranges. Set `placed` to
    sort without a shuffle when the input is already in balanced tasks that each cover few output
    partitions.
    """
    sort_columns = [*partition_by, *sort_by]
    if not sort_columns:
        return rows
    if placed:
        return rows.sortWithinPartitions(*sort_columns)
    shuffled_df = (
        rows.repartitionByRange(*sort_columns)
        if stored
        else rows.hint("rebalance", *partition_by)
    )
    return shuffled_df.sortWithinPartitions(*sort_columns)


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a stored table.

    The table is partitioned by the `partition_by` columns, which should have low cardinality, and
    then by the month of `dated_by`. Each file is sorted by `sort_by`, so filters on those columns
    can skip row groups and pages using Parquet statistics.
    """

    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        return [
            *self.partition_by,
            *([MONTH_PARTITION_COLUMN] if self.dated_by else []),
        ]

    def with_month(self, rows: DataFrame) -> DataFrame:
        """Add `MONTH_PARTITION_COLUMN` if `dated_by` is set."""
        return (
            rows.withColumn(MONTH_PARTITION_COLUMN, trunc(self.dated_by, "month"))
            if self.dated_by
            else rows
        )

    def write(
        self, rows: DataFrame, path: str, stored: bool = False, placed: bool = False
    ) -> None:
        """Write rows to a path that must not exist yet."""
        clustered_df = clustered_layout(
            self.with_month(rows), self.folder_columns, self.sort_by, stored, placed
        )
        writer = clustered_df.write.partitionBy(*self.folder_columns)
        if placed:
            # Pre-partitioned input yields small files, where dictionary encoding increases size.
            writer = writer.option("parquet.enable.dictionary", "false")
        writer.parquet(path, compression="zstd")

    def between(self, start: datetime, end: datetime) -> Column:
        """Build a filter for `start <= dated_by < end` that also prunes month partitions."""
        lower = timestamp_ntz_literal(start)
        upper = timestamp_ntz_literal(end - timedelta(microseconds=1))
        partition_filter = col(MONTH_PARTITION_COLUMN).between(
            trunc(lower, "month"), trunc(upper, "month")
        )
        return col(self.dated_by).between(lower, upper) & partition_filter
