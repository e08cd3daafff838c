"""Date arithmetic. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, date_sub, datediff, floor, lit

from stocklens.functions.quantities import column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days between two dates or timestamps, ignoring the time of day."""
    return datediff(cast_to_date(end), cast_to_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (column(end) - column(start)).cast("decimal(20,6)")


def in_days_before(date_col: Column | str, as_of: date | Column, days: int) -> Column:
    """Check whether `date_col` is in [as_of - days, as_of). A literal `as_of` allows predicate pushdown."""
    return (column(date_col) >= date_sub(lit(as_of), days)) & (
        column(date_col) < lit(as_of)
    )


def in_days_starting(date_col: Column | str, start: date | Column, days: int) -> Column:
    """Check whether `date_col` is in [start, start + days)."""
    return (column(date_col) >= lit(start)) & (
        column(date_col) < date_add(lit(start), days)
    )


def weeks_since(date_col: Column | str, start: date) -> Column:
    """Return the number of whole weeks from `start` to `date_col`."""
    return floor(days_between(lit(start), date_col) / 7).cast("int")


def week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def month_starts(start: date, end: date) -> list[date]:
    """Return all month start dates between `start` and `end`, inclusive."""
    months = (end.year - start.year) * 12 + end.month - start.month
    candidates = (
        add_months(start.replace(day=1), offset) for offset in range(months + 1)
    )
    return [month_start for month_start in candidates if month_start >= start]
