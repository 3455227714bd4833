"""Predict each contract's activeness in the month after a cutoff, training on the two months up to the cutoff."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.attributes import activeness
from viewmart.models.features import (
    activity_by_period,
    build_training_set,
    with_features,
)
from viewmart.models.storage import save_model
from viewmart.operators.profiles import contract_activeness
from viewmart.window import ReportingWindow


def _month_length(day: date) -> int:
    return calendar.monthrange(day.year, day.month)[1]


def train(log: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a linear model predicting active days in the cutoff's month from the prior equal-length period."""
    period_days = _month_length(cutoff)
    period, mask = F.col("period"), F.col("mask")
    target_active_days = F.coalesce(
        F.bit_count(F.max(F.when(period == 0, mask))), F.lit(0)
    )
    examples = (
        activity_by_period(log, cutoff, period_days, 2)
        .groupBy("Contract")
        .agg(
            F.max(F.when(period == 1, mask)).alias("mask"),
            target_active_days.alias("label"),
        )
        .filter(mask.isNotNull())
    )
    regression = LinearRegression(weightCol="weight", regParam=0.03, solver="normal")
    training_set = build_training_set(
        examples,
        period_days,
        idle_label=0,
        daily_label=period_days,
        average_labels=True,
    )
    save_model(log.sparkSession, regression.fit(training_set), model_path)


def score(log: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return ``Contract, predicted_activeness`` for every contract active in the month ending on the cutoff."""
    period_days = _month_length(cutoff)
    features = with_features(
        activity_by_period(log, cutoff, period_days, 1), period_days
    )
    predicted_days = F.least(F.greatest("prediction", F.lit(0)), F.lit(period_days))
    percentage = activeness(predicted_days, period_days).alias("predicted_activeness")
    return (
        LinearRegressionModel.load(model_path)
        .transform(features)
        .select("Contract", percentage)
    )


def with_actual_activeness(
    predictions: DataFrame, log: DataFrame, cutoff: date
) -> DataFrame:
    """Add the ``actual_activeness`` of the month after the cutoff."""
    next_month = ReportingWindow.after(
        cutoff, _month_length(cutoff + timedelta(days=1))
    )
    actuals = contract_activeness(log, next_month).select(
        "Contract", F.col("ActiveNess").alias("actual_activeness")
    )
    return predictions.join(actuals, "Contract", "left").fillna(
        {"actual_activeness": 0.0}
    )


def evaluate(results: DataFrame) -> dict[str, float | None]:
    """Return the RMSE and the standard deviation of the actuals, which is the baseline RMSE of predicting the mean."""
    error = F.col("predicted_activeness") - F.col("actual_activeness")
    metrics = results.agg(
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.stddev_pop("actual_activeness").alias("spread"),
    )
    return metrics.first().asDict()
