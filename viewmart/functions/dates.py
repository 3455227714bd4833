"""Calendar arithmetic on date columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmart.window import ReportingWindow


def parse_day_prefix(text: Column) -> Column:
    """Parse the ``yyyyMMdd`` prefix of a string known to start with eight digits. Return null for an invalid date."""
    return F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def parse_day(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date in year 1 or later. Return null for anything else."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), parse_day_prefix(text))


def format_day(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.lpad(
        (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("string"),
        8,
        "0",
    )


def window_days(start: Column, end: Column) -> Column:
    """Count the days from start to end, inclusive. The result is zero or negative if start is after end."""
    return F.datediff(end, start) + 1


def day_sequence(start: Column, end: Column) -> Column:
    """Return the dates from start to end, inclusive, or null (which explodes to no rows) if start is after end."""
    return F.when(start <= end, F.sequence(start, end))


def is_in_window(window: ReportingWindow, day: str = "Date") -> Column:
    """Check whether a row's date is in the reporting window. The predicate is pushed down to the scan."""
    return F.col(day).between(window.start, window.end)


def month_start(day: str = "Date") -> Column:
    return F.trunc(day, "month").alias("month_start")


def week_start(day: Column | str = "Date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week").alias("week_start")


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))
