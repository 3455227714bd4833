"""Predict the probability that an active contract is cancelled within 30 days, training on past cancellations."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.models.features import (
    activity_by_period,
    build_training_set,
    with_features,
)
from viewmart.models.storage import save_model

HORIZON_DAYS = 30


def _label_active_contracts(
    subscribers: DataFrame, cutoff: date, periods: list[int]
) -> DataFrame:
    """Return the contracts active at the end of each period, with ``label`` 1 if they churned within the horizon."""
    period_end = F.date_sub(F.lit(cutoff), F.col("period") * HORIZON_DAYS)
    cancelled_on = F.col("cancelled_on")
    label = (
        (cancelled_on <= F.date_add(period_end, HORIZON_DAYS))
        .eqNullSafe(True)
        .cast("int")
    )
    return (
        subscribers.withColumn("period", F.explode(F.lit(periods)))
        .filter(
            (F.col("signed_on") <= period_end)
            & (cancelled_on.isNull() | (cancelled_on > period_end))
        )
        .select("Contract", "period", label.alias("label"))
    )


def train(
    log: DataFrame,
    subscribers: DataFrame,
    cutoff: date,
    model_path: str,
    n_periods: int = 2,
) -> None:
    """Fit and save a logistic regression on the last ``n_periods`` periods whose labels were known by the cutoff."""
    activity = activity_by_period(log, cutoff, HORIZON_DAYS, n_periods + 1)
    examples = _label_active_contracts(
        subscribers, cutoff, list(range(1, n_periods + 1))
    ).join(activity, ["Contract", "period"], "left")
    regression = LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=30, tol=1e-4
    )
    training_set = build_training_set(
        examples, HORIZON_DAYS, idle_label=1, daily_label=0
    )
    save_model(log.sparkSession, regression.fit(training_set), model_path)


def score(
    log: DataFrame, subscribers: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return ``Contract, churn_probability`` for every contract active on the cutoff, even with no viewing records."""
    activity = activity_by_period(log, cutoff, HORIZON_DAYS, 1)
    contracts = (
        _label_active_contracts(subscribers, cutoff, [0])
        .select("Contract")
        .join(activity, "Contract", "left")
    )
    scored = LogisticRegressionModel.load(model_path).transform(
        with_features(contracts, HORIZON_DAYS)
    )
    return scored.select(
        "Contract", vector_to_array("probability")[1].alias("churn_probability")
    )


def evaluate(
    scores: DataFrame, subscribers: DataFrame, cutoff: date
) -> dict[str, float | None]:
    """Return the ROC AUC and the predicted and actual churn rates for the horizon after the cutoff."""
    probability = F.col("churn_probability")
    churned = F.col("churned")
    retained = F.col("stayed")
    # The unpartitioned window is safe: it has one row per distinct score, and the features allow only a few thousand.
    retained_below = F.sum(retained).over(Window.orderBy(probability)) - retained / 2
    counts_by_score = (
        scores.join(_label_active_contracts(subscribers, cutoff, [0]), "Contract")
        .groupBy(probability)
        .agg(F.sum("label").alias("churned"), F.sum(1 - F.col("label")).alias("stayed"))
        .withColumn("stayed_below", retained_below)
    )
    n_contracts = F.sum(churned + retained)
    metrics = counts_by_score.agg(
        F.try_divide(
            F.sum(churned * F.col("stayed_below")),
            F.sum(churned) * 1.0 * F.sum(retained),
        ).alias("roc_area"),
        F.try_divide(F.sum(probability * (churned + retained)), n_contracts).alias(
            "predicted_rate"
        ),
        F.try_divide(F.sum(churned), n_contracts).alias("true_rate"),
    )
    return metrics.first().asDict()
