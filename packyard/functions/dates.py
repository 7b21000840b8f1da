"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, trunc

from packyard.functions.values import ColumnOrName


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit(moment)` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat()}'")


def date_literal(day: date) -> Column:
    """Return a DATE literal."""
    return expr(f"DATE '{day.isoformat()}'")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from `start` to `end`.

    The time of day is ignored, so 23:59 to 00:01 the next day counts as 1.
    """
    return datediff(end, start)


def month_start(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(moment, "month")


def week_start(moment: ColumnOrName) -> Column:
    """Truncate to the Monday on or before the given date."""
    return trunc(moment, "week")


def get_week_start(day: date) -> date:
    """Return the Monday on or before `day`. This is the plain Python version of `week_start`."""
    return day - timedelta(days=day.weekday())
