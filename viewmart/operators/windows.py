"""Validate and expand reporting windows stored as rows, and derive the date range of a log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.functions.dates import day_sequence, format_day, parse_day, window_days
from viewmart.operators.skew import spread_for_unpacking
from viewmart.window import ReportingWindow

_DAYS_PER_CHUNK = 1_024
_PLACEHOLDER_DAY = date(1970, 1, 1)


def validate_windows(requests: DataFrame) -> DataFrame:
    """Parse the raw ``start_day`` and ``end_day`` strings and add ``start_date, end_date, window_days, status``.

    ``status`` is the first match among ``bad_start``, ``bad_end``, ``reversed`` and ``ok``. Invalid rows never raise.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    status = (
        F.when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(start > end, "reversed")
    )
    date_columns = {
        "start_date": parse_day(F.col("start_day")),
        "end_date": parse_day(F.col("end_day")),
    }
    validation_columns = {
        "window_days": window_days(start, end),
        "status": status.otherwise("ok"),
    }
    return requests.withColumns(date_columns).withColumns(validation_columns)


def filter_valid_windows(requests: DataFrame) -> DataFrame:
    """Validate the requests and return those with status ``ok``."""
    return validate_windows(requests).filter(F.col("window_days") > 0)


def expand_windows(requests: DataFrame) -> DataFrame:
    """Explode each valid window into one ``request_id, day_text, day_no`` row per day.

    Windows are chunked and repartitioned first, so a very long window does not cause a straggler task.
    """
    length = F.col("window_days")
    chunk_start = F.col("first")
    chunk_starts = F.explode(F.sequence(F.lit(1), length, F.lit(_DAYS_PER_CHUNK)))
    chunks = filter_valid_windows(requests).select(
        "request_id", "start_date", length, chunk_starts.alias("first")
    )
    days = spread_for_unpacking(chunks, "request_id", "first").withColumn(
        "day_no",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + (_DAYS_PER_CHUNK - 1), length)
            )
        ),
    )
    day = F.date_add("start_date", F.col("day_no") - 1)
    return days.select("request_id", format_day(day).alias("day_text"), "day_no")


def get_log_window(log: DataFrame) -> ReportingWindow:
    """Return the window spanning the log's dates. An empty log gets a placeholder day, which matches no rows."""
    min_date, max_date = log.agg(F.min("Date"), F.max("Date")).first()
    return ReportingWindow(min_date or _PLACEHOLDER_DAY, max_date or _PLACEHOLDER_DAY)


def latest_day(log: DataFrame) -> Column:
    """Return the log's latest date as a scalar subquery."""
    return log.agg(F.max("Date")).scalar()


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one ``Date`` row per day from the earliest to the latest date in ``df``, including days with no data."""
    bounds = df.agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    return bounds.select(
        F.explode(day_sequence(F.col("first"), F.col("last"))).alias("Date")
    )
