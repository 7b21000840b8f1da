"""Aggregate expressions shared by the views and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from packyard.functions.values import ColumnOrName, as_column, safe_percent, safe_ratio


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def count_distinct_packs() -> Column:
    """Return the exact distinct pack count for data with one row per pack and length."""
    return count_distinct("product_id")


def merge_comments(comment: ColumnOrName, separator: str = " | ") -> Column:
    """Concatenate distinct non-empty comments in code point order; null if there are none.

    Comments are deduplicated before the shuffle, so a group buffers only the text it returns.
    """
    distinct_comments = sort_array(collect_set(nullif(comment, lit(""))))
    return when(size(distinct_comments) > 0, array_join(distinct_comments, separator))


def on_time_rate(days_late: ColumnOrName) -> list[Column]:
    """Return received, on-time and late pack counts and the on-time percentage.

    Expects one row per pack.
    """
    received_count = count(days_late)
    on_time_count = count_if(as_column(days_late) <= 0)
    return [
        received_count.alias("total_received_packs"),
        on_time_count.alias("on_time_packs"),
        (received_count - on_time_count).alias("late_packs"),
        safe_percent(on_time_count, received_count).alias("on_time_pct"),
    ]


def lateness_stats(days_late: ColumnOrName, weight: ColumnOrName) -> list[Column]:
    """Return the weighted mean and the maximum of days late.

    The mean includes early arrivals and is rounded to one decimal place.
    """
    weighted_days = F.sum(as_column(days_late) * as_column(weight))
    return [
        safe_ratio(weighted_days, F.sum(weight)).alias("avg_days_late"),
        F.max(days_late).alias("max_days_late"),
    ]


def volume_value_stats(volume: str, price: str, value_alias: str) -> list[Column]:
    """Return the total volume, total value and unpriced volume."""
    return [
        sum_or_zero(volume).alias("volume_m3"),
        sum_or_zero(expr(f"{volume} * {price}")).alias(value_alias),
        sum_or_zero(expr(f"IF({price} IS NULL, {volume}, NULL)")).alias("unpriced_m3"),
    ]
