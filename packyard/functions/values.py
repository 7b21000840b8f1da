"""Helpers for null handling, casting and exact rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_non_null(*candidates: ColumnOrName) -> Column:
    """Return the first non-null candidate. Empty strings count as non-null."""
    return coalesce(*candidates)


def convert_type(value: ColumnOrName, data_type: str) -> Column:
    """Cast a value to `data_type`. Integer casts truncate toward zero; decimal casts round."""
    return as_column(value).cast(data_type)


def round_measure(value: ColumnOrName, scale: int) -> Column:
    """Round half away from zero. The result is exact for decimal input."""
    return F.round(value, scale)


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Divide integers or decimals and round exactly; null if the denominator is zero."""
    decimal_numerator = as_column(numerator) * lit(Decimal(1))
    return round_measure(try_divide(decimal_numerator, denominator), scale)


def safe_percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 1) -> Column:
    """Return `part` as an exactly rounded percentage of `whole`; null if `whole` is zero."""
    return safe_ratio(as_column(part) * lit(Decimal(100)), whole, scale)
