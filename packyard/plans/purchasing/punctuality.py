"""Supplier on-time delivery metrics: monthly scorecards and lateness percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from packyard.functions.dates import month_start
from packyard.operators.filters import filter_dated_arrivals
from packyard.operators.joins import null_safe_join
from packyard.operators.ordered import running_totals
from packyard.plans.mart.packs import join_delivery
from packyard.sources.extracts import Extracts
from packyard.sources.folders import materialize

TREND_MONTHS = 3
PERCENTILES = (50, 90, 99)


def get_rated_deliveries(packs: DataFrame, src: Extracts) -> DataFrame:
    """Return packs with a known supplier and lateness, for use in supplier ratings."""
    return filter_dated_arrivals(join_delivery(packs, src)).filter(
        "supplier_id IS NOT NULL"
    )


def build_monthly_scorecard(
    deliveries: DataFrame, trend_months: int = TREND_MONTHS
) -> DataFrame:
    """Compute the on-time rate, rolling rate and monthly rank per supplier and arrival month.

    The rolling rate covers all packs in the last `trend_months` calendar months, so months without
    deliveries do not extend the window. Suppliers with the same rate share a rank.
    """
    rolling_window = (
        Window.partitionBy("supplier_id")
        .orderBy(expr("year(arrival_month) * 12 + month(arrival_month)"))
        .rangeBetween(1 - trend_months, 0)
    )
    rolling_pct = (
        100.0
        * F.sum("on_time_packs").over(rolling_window)
        / F.sum("packs").over(rolling_window)
    )
    monthly_stats = materialize(
        deliveries.withColumn("arrival_month", month_start("effective_arrival_date"))
        .groupBy("supplier_id", "arrival_month")
        .agg(
            count("*").alias("packs"), expr("count_if(days_late <= 0) AS on_time_packs")
        )
        .withColumn("on_time_pct", expr("100D * on_time_packs / packs"))
        .withColumn("rolling_on_time_pct", rolling_pct),
        "supplier-months",
    )
    # Rank the distinct rates to avoid skew from the many suppliers tied at 100%.
    rank_keys = ["arrival_month", "on_time_pct"]
    tie_counts = monthly_stats.groupBy(*rank_keys).agg(count("*").alias("tied"))
    ranks = running_totals(
        tie_counts, ["arrival_month"], [expr("0 - on_time_pct")], as_good="tied"
    ).selectExpr(*rank_keys, "as_good - tied + 1 AS month_rank")
    return null_safe_join(monthly_stats, ranks, rank_keys)


def lateness_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of days late per supplier.

    Lateness is measured in whole days, so a histogram is smaller than a quantile sketch, supports
    partial aggregation before the shuffle just as well, and is exact. Each supplier has at most
    one row per `days_late` value, regardless of how many packs it delivered.
    """
    supplier_window = Window.partitionBy("supplier_id")
    return (
        deliveries.groupBy("supplier_id", "days_late")
        .agg(count("*").alias("that_late"))
        .withColumn(
            "no_later", F.sum("that_late").over(supplier_window.orderBy("days_late"))
        )
        .withColumn("packs", F.sum("that_late").over(supplier_window))
        .groupBy("supplier_id", "packs")
        .agg(
            *(
                expr(
                    f"min(IF(100 * no_later >= {p} * packs, days_late, NULL)) p{p}_days_late"
                )
                for p in percentiles
            )
        )
    )
