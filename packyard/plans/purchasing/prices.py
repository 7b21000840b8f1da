"""Purchase price trends and outliers per article group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from packyard.functions.dates import month_start
from packyard.operators.joins import lookup
from packyard.operators.ordered import weighted_median
from packyard.plans.purchasing.spend import filter_priced_lines
from packyard.sources.folders import materialize

GROUP_COLUMN = "article_group_id"

OUTLIER_DEVIATIONS = 5
MIN_GROUP_LINES = 5


def compute_price_trend(lines: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price per article group and contract month.

    `price_ratio` compares it with the group's most recent earlier month that has a price.
    """
    group_window = Window.partitionBy(GROUP_COLUMN).orderBy("contract_month")
    return (
        filter_priced_lines(lines)
        .filter(f"{GROUP_COLUMN} IS NOT NULL")
        .groupBy(
            GROUP_COLUMN, month_start("contract_sent_date").alias("contract_month")
        )
        .agg(
            count("*").alias("priced_lines"),
            F.sum("ordered_volume").alias("ordered_m3"),
            expr(
                "double(sum(ordered_volume * price_m3)) / sum(ordered_volume) AS avg_price_m3"
            ),
        )
        .withColumn("previous_month", lag("contract_month").over(group_window))
        .withColumn(
            "price_ratio", col("avg_price_m3") / lag("avg_price_m3").over(group_window)
        )
    )


def find_price_outliers(
    lines: DataFrame,
    mad_threshold: int = OUTLIER_DEVIATIONS,
    min_lines: int = MIN_GROUP_LINES,
) -> DataFrame:
    """Find lines priced over `mad_threshold` median absolute deviations (MAD) from the group median.

    Medians are used because the errors being detected, such as a misplaced decimal point, would
    skew a mean. The median and MAD are both exact and are computed from line counts per price.
    Groups with fewer than `min_lines` priced lines or a MAD of zero are skipped.
    """
    priced_lines = lines.filter(f"price_m3 IS NOT NULL AND {GROUP_COLUMN} IS NOT NULL")
    priced_lines = materialize(
        priced_lines.select("order_line_id", GROUP_COLUMN, "price_m3"), "line-prices"
    )
    price_counts = priced_lines.groupBy(GROUP_COLUMN, "price_m3").agg(
        count("*").alias("lines")
    )
    median_prices = materialize(
        weighted_median(price_counts, [GROUP_COLUMN], "price_m3", "lines")
        .filter(f"observations >= {min_lines}")
        .selectExpr(GROUP_COLUMN, "median AS median_price"),
        "median-prices",
    )
    deviation_counts = (
        lookup(price_counts, median_prices, GROUP_COLUMN, how="inner")
        .groupBy(
            GROUP_COLUMN,
            "median_price",
            expr("abs(price_m3 - median_price) AS distance"),
        )
        .agg(F.sum("lines").alias("lines"))
    )
    group_stats = (
        weighted_median(
            deviation_counts, [GROUP_COLUMN, "median_price"], "distance", "lines"
        )
        .filter("median > 0")
        .selectExpr(GROUP_COLUMN, "median_price", "median AS median_deviation")
    )
    return lookup(priced_lines, group_stats, GROUP_COLUMN, how="inner").filter(
        f"abs(price_m3 - median_price) > {mad_threshold} * median_deviation"
    )
