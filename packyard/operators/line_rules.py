"""Order line progress metrics derived from quantities, counters and dates.

Values are not clamped: over-delivery gives negative pending amounts and fulfillment above 100%.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from packyard.functions.dates import days_between, timestamp_ntz_literal
from packyard.functions.values import round_measure, safe_percent

VOLUME_SCALE = 4


def order_progress(lines: DataFrame) -> DataFrame:
    """Add received, stock, shipped, pending and balance amounts in packs and in metres.

    Null counters default to 0. Pending is ordered minus received; balance is ordered minus shipped.
    """
    amount_exprs = []
    for unit, zero in (("packs", "0L"), ("meters", "0")):
        received, stock, shipped = (
            f"coalesce({unit}_{counter}, {zero})"
            for counter in ("done", "stock", "shipped")
        )
        amount_exprs += [
            f"{received} AS received_{unit}",
            f"{stock} AS stock_{unit}",
            f"{shipped} AS shipped_{unit}",
            f"ordered_{unit} - {received} AS pending_{unit}",
            f"ordered_{unit} - {shipped} AS balance_{unit}",
        ]
    return lines.selectExpr("*", *amount_exprs)


def order_volumes(lines: DataFrame) -> DataFrame:
    """Add received, stock and pending volumes in cubic metres, rounding only the final values."""
    volume_exprs = {
        "received_volume": "volume_coef * received_meters",
        "stock_volume": "volume_coef * stock_meters",
        "pending_volume": "ordered_volume - volume_coef * received_meters",
    }
    return lines.withColumns(
        {
            name: round_measure(F.expr(expr), VOLUME_SCALE)
            for name, expr in volume_exprs.items()
        }
    )


def fulfillment_pct(lines: DataFrame) -> DataFrame:
    """Add the percentage of ordered metres received; null unless `ordered_meters` is positive."""
    ordered_meters = F.expr("IF(ordered_meters > 0, ordered_meters, NULL)")
    return lines.withColumn(
        "fulfillment_pct", safe_percent("received_meters", ordered_meters)
    )


def active_flag(finished: str, ordered: str, shipped: str, in_stock: str) -> Column:
    """Return true unless the line was closed manually or all its packs are shipped or in stock.

    A null amount leaves the line active, so the result depends on whether the caller passes raw
    counters or counters coalesced to 0.
    """
    is_fulfilled = f"{ordered} <= bigint({shipped}) + {in_stock}"
    return F.expr(f"({finished} OR {is_fulfilled}) IS NOT TRUE")


def add_due_ageing(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Add `snapshot_date` (set to `as_of`) and `days_since_due`, including for finished lines."""
    snapshot_ts = timestamp_ntz_literal(as_of)
    return lines.withColumns(
        {
            "snapshot_date": snapshot_ts,
            "days_since_due": days_between("order_due_date", snapshot_ts),
        }
    )


def add_overdue_flag(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Add `is_overdue`: 1 if an open line is past due with metres pending.

    The flag is null for an open line without a due date. The comparison uses timestamps, not
    dates, so a line due at midnight is overdue by 0 days that morning.
    """
    is_open = F.expr("is_finished IS NOT TRUE")
    is_overdue = (
        is_open
        & (col("order_due_date") < timestamp_ntz_literal(as_of))
        & F.expr("pending_meters > 0")
    )
    is_status_known = F.expr("is_finished OR order_due_date IS NOT NULL")
    return lines.withColumn("is_overdue", when(is_overdue, 1).when(is_status_known, 0))
