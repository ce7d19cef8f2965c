"""Helpers for date and ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_ym_interval, month, to_date, trunc, year

from tracktally.functions.arithmetic import as_column


def add_months(timestamp: Column | str, months: int) -> Column:
    """Add calendar months to a date or timestamp, clamping to month end and keeping the time."""
    return as_column(timestamp) + make_ym_interval(months=lit(months))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the given day as a date."""
    return trunc(to_date(timestamp), "week")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between ``start`` and ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def completed_months_between(start: Column | str, end: Column | str) -> Column:
    """Count full months elapsed; each completes at the day of month and time of ``start``."""
    is_partial_month = _time_since_month_start(end) < _time_since_month_start(start)
    return calendar_months_between(start, end) - is_partial_month.cast("int")


def _time_since_month_start(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("timestamp_ntz") - month_start(timestamp).cast(
        "timestamp_ntz"
    )
