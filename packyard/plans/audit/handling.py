"""Approximate distinct counts of packs handled, computed from mergeable monthly summaries.

Distinct counts are not additive across months, and recounting a year means rescanning its log.
HyperLogLog sketches are mergeable and take only a few kilobytes per month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from packyard.functions.dates import month_start

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def build_monthly_summaries(log: DataFrame) -> DataFrame:
    """Aggregate the log by `month` into a count of `entries` and an HLL `sketch` of pack ids."""
    return (
        log.filter("product_id IS NOT NULL AND wr_created IS NOT NULL")
        .groupBy(month_start("wr_created").alias("month"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("product_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def packs_handled(summaries: DataFrame) -> DataFrame:
    """Roll up entry counts and estimated distinct packs by month, by year and overall ("all").

    A month may have several summaries, such as a second one for late-arriving entries.
    """
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        summaries.withColumn("period", expr(f"explode({periods})"))
        .groupBy("period")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("packs_estimate"),
        )
    )
