"""Parsing and validation of user-supplied reporting windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import windows
from viewmart.queries import sql_parts as sql
from viewmart.sources.tables import read_table


def validate_report_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's parsed dates, window length and validation status."""
    validated_df = windows.validate_windows(
        read_table(spark, sf_dir, "report_requests")
    )
    return validated_df.select(
        "request_id", "start_date", "end_date", "window_days", "status"
    )


REPORT_WINDOW_CHECK_SQL = f"""
SELECT request_id, {sql.parse_date_sql("start_day")} AS start_date, {sql.parse_date_sql("end_day")} AS end_date,
       (end_date - start_date + 1)::INT AS window_days,
       CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
            WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status
FROM report_requests
"""


def parse_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each request's start and end dates, returning null for values that are not valid ``yyyyMMdd`` dates."""
    return validate_report_windows(spark, sf_dir).select(
        "request_id", "start_date", "end_date"
    )


PARSE_DAY_SQL = (
    f"SELECT request_id, start_date, end_date FROM ({REPORT_WINDOW_CHECK_SQL})"
)


def window_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of days in each valid window, which is the denominator of ``ActiveNess``."""
    return windows.filter_valid_windows(
        read_table(spark, sf_dir, "report_requests")
    ).select("request_id", "window_days")


WINDOW_DAYS_SQL = f"SELECT request_id, window_days FROM ({REPORT_WINDOW_CHECK_SQL}) WHERE status = 'ok'"


def calendar_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each request's window into one row per calendar day."""
    return windows.expand_windows(read_table(spark, sf_dir, "report_requests"))


CALENDAR_DAYS_SQL = f"""
SELECT request_id, lpad(strftime(start_date + day_no - 1, '%Y%m%d'), 8, '0') AS day_text, day_no
FROM (SELECT *, unnest(generate_series(1, window_days))::INT AS day_no FROM ({REPORT_WINDOW_CHECK_SQL}))
"""
