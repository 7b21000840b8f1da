"""Data profiling helpers for exploring unfamiliar tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, spark_partition_id
from pyspark.sql.types import NumericType

from packyard.functions.text import contains_any
from packyard.functions.values import safe_percent
from packyard.operators.shaping import quoted, sort_descending, unpivot_columns

# The error of a frequent-items sketch is less than 3.5 / SKETCH_ITEMS of its input row count.
SKETCH_ITEMS = 10_000
SKETCH_MERGE_FAN_IN = 256


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute null counts and percentages per column in one scan. Empty input returns no rows."""
    column_names = list(columns or df.columns)
    counts = df.selectExpr(
        "count(*) AS _rows",
        *(f"count_if({quoted(c)} IS NULL) AS {quoted(c)}" for c in column_names),
    )
    return (
        unpivot_columns(
            counts.filter("_rows > 0"), column_names, ["_rows"], "null_count", "bigint"
        )
        .selectExpr("column_name", "_rows AS total_rows", "null_count")
        .withColumn("null_pct", safe_percent("null_count", "total_rows"))
    )


def keyword_frequency(df: DataFrame, column: str, keywords: Iterable[str]) -> DataFrame:
    """Count (`cnt`) each distinct value that contains any of the keywords, most frequent first."""
    matching_df = df.filter(contains_any(column, keywords))
    counts = matching_df.groupBy(column).agg(count("*").alias("cnt"))
    return sort_descending(counts, "cnt", ties_by=column)


def unpivot_matching_measures(
    df: DataFrame, keys: Sequence[str], pattern: str = "vol", value_name: str = "value"
) -> DataFrame:
    """Unpivot all numeric columns whose name contains `pattern`, dropping null values."""
    measure_cols = [
        field.name.lower()
        for field in df.schema
        if pattern.lower() in field.name.lower()
        and isinstance(field.dataType, NumericType)
    ]
    if not measure_cols:
        return df.selectExpr(*keys, "'' AS column_name", f"0D AS {value_name}").filter(
            "false"
        )
    unpivoted_df = unpivot_columns(df, measure_cols, keys, value_name, "double")
    return unpivoted_df.filter(f"{value_name} IS NOT NULL")


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values whose estimated share of a column's non-null entries is at least `min_share`.

    Returns `estimated_count` and the exact `total_entries`. Each scan task reduces its rows to one
    fixed-size sketch, so the long tail of unique values is never shuffled. Sketches are merged in
    a two-level tree aggregation, so that no single task has to merge all of them.
    """
    if min_share * SKETCH_ITEMS < 10:
        raise ValueError(
            f"shares below {10 / SKETCH_ITEMS} drown in the sketch's error"
        )
    merge_exprs = [
        expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS}) AS sketch"),
        expr("sum(total_entries) AS total_entries"),
    ]
    return (
        df.filter(f"{column} IS NOT NULL")
        .withColumn(
            "_merge_group", pmod(spark_partition_id(), lit(SKETCH_MERGE_FAN_IN))
        )
        .groupBy("_merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {SKETCH_ITEMS}) AS sketch"),
            count("*").alias("total_entries"),
        )
        .groupBy(lit("all"))
        .agg(*merge_exprs)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))",
            "total_entries",
        )
        .filter(f"count >= total_entries * {min_share}")
        .selectExpr(f"item AS {column}", "count AS estimated_count", "total_entries")
    )
