"""Helpers for sorting, unioning, reshaping and casting results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc_nulls_last,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from packyard.functions.dates import timestamp_ntz_literal
from packyard.functions.values import ColumnOrName, first_non_null


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def cast_report_types(rows: DataFrame) -> DataFrame:
    """Cast integers to bigint and decimals to double. Apply only after all exact arithmetic."""
    return rows.selectExpr(*report_cast_expressions(rows.schema))


def report_cast_expressions(schema: StructType) -> list[str]:
    """Return the SQL expressions that `cast_report_types` applies to the given schema."""

    def to_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, IntegralType):
            return f"CAST({name} AS bigint) AS {name}"
        if isinstance(field.dataType, FractionalType):
            return f"CAST({name} AS double) AS {name}"
        return name

    return list(map(to_cast_expr, schema))


def sort_ascending(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last; Spark's default puts them first."""
    return rows.orderBy(*map(asc_nulls_last, keys))


def sort_descending(rows: DataFrame, key: str, ties_by: str) -> DataFrame:
    """Sort by `key` descending. The `ties_by` tiebreaker lets a skewed value span several tasks."""
    return rows.orderBy(desc_nulls_last(key), ties_by)


def top_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str],
    count_as: str = "row_count",
) -> DataFrame:
    """Return the top row per key, ordered by `greatest` descending, and the key's row count.

    Nulls rank lowest. Only the listed columns are returned, all from the same row; columns listed
    after a unique one do not affect the ranking. This uses an aggregate rather than a window, so
    skewed keys are partially aggregated before the shuffle and streaming input is supported.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*greatest)).alias("_first"), count("*").alias(count_as))
        .selectExpr(*keys, "_first.*", count_as)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_segments(
    segments: Mapping[str, DataFrame], tag_col: str = "segment"
) -> DataFrame:
    """Union named DataFrames, adding each row's segment name as the first column, `tag_col`."""
    return union_all(
        rows.select(lit(name).alias(tag_col), "*") for name, rows in segments.items()
    )


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value_name: str = "col_val",
    value_type: str = "string",
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and value, keeping nulls."""
    casts = (
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in columns
    )
    return rows.selectExpr(*id_cols, *casts).unpivot(
        list(id_cols), [quoted(name) for name in columns], "column_name", value_name
    )


def null_placeholders(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add typed null columns to align the DataFrame with a shared schema."""
    return rows.selectExpr(
        "*",
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items()),
    )


def spec_fallbacks(rows: DataFrame, **candidates: Sequence[ColumnOrName]) -> DataFrame:
    """Set each named column to its first non-null candidate."""
    return rows.withColumns(
        {name: first_non_null(*cols) for name, cols in candidates.items()}
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal values without starting Python workers."""
    struct_type = StructType.fromDDL(schema)

    def to_literal(value: object) -> Column:
        return (
            timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)
        )

    structs = array(*(struct(*map(to_literal, row)).cast(struct_type) for row in rows))
    return spark.range(0, 1, 1, 1).select(inline(structs.cast(ArrayType(struct_type))))
