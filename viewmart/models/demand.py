"""Forecast daily record counts per category as a recent level multiplied by weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.dates import is_in_window
from viewmart.operators.usage import categorize
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.window import ReportingWindow


def forecast(
    log: DataFrame,
    cutoff: date,
    horizon: int = 14,
    level_days: int = 28,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``Category, Date, predicted_records, actual_records`` for the ``horizon`` days after the cutoff.

    Seasonality is the median volume per weekday, totalled across categories. A category's level is its median ratio to
    that volume over the last ``level_days``. Medians make both robust to match-day spikes and outages. After the first
    aggregation there is one row per category and day, so the window partitions are small.
    """
    forecast_window = ReportingWindow.after(cutoff, horizon)
    day = F.col("Date")
    records = F.col("records")
    seasonal = F.col("pattern")
    daily_counts = (
        categorize(log.filter(day <= forecast_window.end), rules)
        .groupBy("Category", "Date")
        .count()
        .groupBy("Category")
        .agg(
            F.min(day).alias("first_day"),
            F.map_from_entries(F.collect_list(F.struct(day, "count"))).alias("counts"),
        )
        .filter(F.col("first_day") <= cutoff)
        .withColumn(
            "Date", F.explode(F.sequence("first_day", F.lit(forecast_window.end)))
        )
        .select(
            "Category",
            day,
            F.coalesce(F.try_element_at("counts", day), F.lit(0)).alias("records"),
        )
        .withColumn(
            "known_volume",
            F.when(day <= cutoff, F.sum(records).over(Window.partitionBy(day))),
        )
        .withColumn(
            "pattern", F.median("known_volume").over(Window.partitionBy(F.weekday(day)))
        )
    )
    recent_ratio = F.when(
        is_in_window(ReportingWindow.ending_on(cutoff, level_days)),
        F.try_divide(records, seasonal),
    )
    predicted = F.coalesce(
        F.median(recent_ratio).over(Window.partitionBy("Category")) * seasonal,
        F.lit(0.0),
    )
    forecasts = daily_counts.select(
        "Category",
        day,
        predicted.alias("predicted_records"),
        records.alias("actual_records"),
    )
    return forecasts.filter(is_in_window(forecast_window))


def evaluate(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error and its ratio to the total actual records (WAPE)."""
    absolute_error = F.sum(F.abs(F.col("predicted_records") - F.col("actual_records")))
    wape = F.try_divide(absolute_error, F.sum("actual_records"))
    return (
        forecasts.agg(
            absolute_error.alias("absolute_error"), wape.alias("relative_error")
        )
        .first()
        .asDict()
    )
