"""Row filters shared by tables and views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packyard.operators.joins import null_safe_join
from packyard.operators.pack_rules import FREE

# A pack is purchased, rather than made in-house, if it references a purchase line or a waybill.
IS_PURCHASED = (
    "(purchase_contract_row_id IS NOT NULL OR purchase_waybill_id IS NOT NULL)"
)

IS_OPEN_SUPPLY = (
    "is_active = 1 AND pending_meters > 0 AND purchase_contract_archived IS NOT TRUE"
)


def filter_purchase_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose `purchase` flag is true."""
    return lines.filter("purchase")


def filter_unarchived(lines: DataFrame) -> DataFrame:
    """Return lines whose `archived` flag is false; lines with a null flag are dropped too."""
    return lines.filter("NOT archived")


def filter_open_sales_lines(lines: DataFrame) -> DataFrame:
    """Return sales lines that are not marked as finished or archived."""
    return lines.filter(
        "NOT purchase AND finished IS NOT TRUE AND archived IS NOT TRUE"
    )


def filter_purchased_packs(packs: DataFrame) -> DataFrame:
    """Return purchased packs in any state, including those with a waybill but no order line."""
    return packs.filter(IS_PURCHASED)


def filter_free_stock(packs: DataFrame) -> DataFrame:
    """Return unallocated packs, whose material status is `FREE`."""
    return packs.filter(f"material_status = '{FREE}'")


def filter_open_supply(lines: DataFrame) -> DataFrame:
    """Return active lines with pending metres, excluding those on archived contracts."""
    return lines.filter(IS_OPEN_SUPPLY)


def filter_overdue(lines: DataFrame) -> DataFrame:
    """Return lines that are past due and not fully received."""
    return lines.filter("is_overdue = 1")


def filter_dated_arrivals(packs: DataFrame) -> DataFrame:
    """Return packs whose arrival date can be compared with a due date."""
    return packs.filter("days_late IS NOT NULL")


def lookup_by_key(df: DataFrame, key: str, values: DataFrame | Iterable) -> DataFrame:
    """Return the rows whose `key` is in `values`, with all their columns.

    A Python list is pushed down to the scan. A single-column DataFrame may be of any size.
    """
    if isinstance(values, DataFrame):
        return null_safe_join(
            df, values.toDF(key).dropna().distinct(), [key], "left_semi"
        )
    return df.filter(col(key).isin(list(values)))
