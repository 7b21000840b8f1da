"""Conform an extract to the column names, order and types of a declared schema."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)

from packyard.functions.dates import timestamp_ntz_literal
from packyard.operators.shaping import quoted

Schema = StructType | str

# Patterns that strings must fully match for types where Spark's cast would silently truncate.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TEXT_PATTERNS = {
    DateType: f"{_DATE_PATTERN}([ T]00:00(:00([.]0*)?)?)?",
    TimestampNTZType: _DATE_PATTERN
    + "([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{0,6}0*)?)?)?",
}


class SchemaMismatch(ValueError):
    """Raised when an extract's columns cannot be matched to the declared schema."""


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `SchemaMismatch` on case-insensitive duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaMismatch(
            f"columns occur more than once, ignoring case: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def conform_schema(
    df: DataFrame, schema: Schema, keep_others: bool = False
) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them to their declared types.

    Types are never inferred from the data. A missing column raises `SchemaMismatch` immediately.
    A value that cannot be cast, or would lose precision or a time zone, fails the job that reads
    it, regardless of the session's ANSI mode. Undeclared columns are dropped unless `keep_others`
    is set, in which case they are appended without casting.
    """
    df = lowercase_columns(df)
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {field.name.lower(): field.dataType for field in as_struct(schema)}
    missing = [name for name in target_types if name not in source_types]
    if missing:
        raise SchemaMismatch(f"the extract lacks the columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            _build_checked_cast(name, source_types[name], dtype)
            for name, dtype in target_types.items()
        ),
        *(
            quoted(name)
            for name in source_types
            if keep_others and name not in target_types
        ),
    )


def select_schema_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the declared columns without validation, for values known to fit."""
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) {quoted(field.name)}"
            for field in as_struct(schema)
        )
    )


def stamp_load_time(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add `etl_loaded_at` as a literal, so it is identical across rows and task retries."""
    return df.withColumn("etl_loaded_at", timestamp_ntz_literal(loaded_at))


def _build_checked_cast(name: str, source_type: DataType, target_type: DataType) -> str:
    column = quoted(name)
    if source_type == target_type:
        return column
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    is_valid = f"{cast_expr} IS NOT NULL"
    if isinstance(source_type, StringType):
        if pattern := _get_text_pattern(target_type):
            is_valid += f" AND trim({column}) RLIKE '^{pattern}$'"
    elif not isinstance(source_type, NullType):
        is_valid += (
            f" AND try_cast({cast_expr} AS {source_type.simpleString()}) = {column}"
        )
    error_message = (
        f"Column {name} has a value that does not fit {target_type.simpleString()}: "
    )
    error_expr = f"raise_error(concat({error_message!r}, CAST({column} AS string)))"
    return f"IF({column} IS NULL OR {is_valid}, {cast_expr}, {error_expr}) AS {column}"


def _get_text_pattern(target_type: DataType) -> str | None:
    if isinstance(target_type, DecimalType):
        return f"[-+]?[0-9]*([.][0-9]{{0,{target_type.scale}}}0*)?"
    return _TEXT_PATTERNS.get(type(target_type))
