"""Similarity search, clustering, anomaly detection and prediction reports.

Each prediction is a backtest: it trains on data up to a cutoff date, scores with the model reloaded from storage and
reports evaluation metrics on data after the cutoff.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmart.models import (
    activeness,
    anomalies,
    churn,
    demand,
    habits,
    recommendation,
    tastes,
)
from viewmart.models.storage import save_metrics
from viewmart.operators.neighbours import find_nearest_neighbours, viewing_mix
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize, generate_scratch_path
from viewmart.sources.tables import mobile_log, read_table, viewing_log

logger = logging.getLogger(__name__)


def similar_contracts(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each contract's five nearest neighbours by category mix."""
    return find_nearest_neighbours(
        viewing_mix(viewing_log(spark, sf_dir), rules), rules=rules
    )


def taste_clusters(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refine the most-watched-category segments with ten iterations of k-means on category mix."""
    features = materialize(viewing_mix(viewing_log(spark, sf_dir), rules), "mix")
    centroids_path = target or generate_scratch_path(spark, "centres")
    tastes.train(features, centroids_path, rules=rules)
    return tastes.assign(features, centroids_path, rules)


def viewing_habit_segments(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster contracts into four segments by hourly viewing pattern."""
    features = materialize(habits.hourly_habits(viewing_log(spark, sf_dir)), "habits")
    model_path = target or generate_scratch_path(spark, "habit-model")
    habits.train(features, model_path)
    return habits.assign(features, model_path)


def abnormal_use_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each contract for anomalies (resale, bots, faulty devices), with a likely reason for those flagged."""
    signals = anomalies.behaviour_signals(
        viewing_log(spark, sf_dir), read_table(spark, sf_dir, "subscribers")
    )
    return anomalies.score(materialize(signals, "signals"))


def mobile_abnormal_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each contract's most anomalous week of mobile and web usage, so brief misuse is not averaged out."""
    return anomalies.find_most_anomalous_weeks(
        mobile_log(spark, sf_dir), read_table(spark, sf_dir, "subscribers")
    )


def churn_prediction(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2022, 5, 31),
    target: str | None = None,
) -> DataFrame:
    """Predict the 30-day churn probability for each contract subscribed as of the cutoff."""
    log = viewing_log(spark, sf_dir)
    subscribers = read_table(spark, sf_dir, "subscribers")
    model_path = target or generate_scratch_path(spark, "churn-model")
    churn.train(log, subscribers, cutoff, model_path)
    scores = materialize(
        churn.score(log, subscribers, cutoff, model_path), "churn-scores"
    )
    save_metrics(spark, model_path, cutoff, churn.evaluate(scores, subscribers, cutoff))
    return scores


def activeness_forecast(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2022, 4, 30),
    target: str | None = None,
) -> DataFrame:
    """Return predicted and actual activeness in the month after the cutoff for contracts active the month before."""
    log = viewing_log(spark, sf_dir)
    model_path = target or generate_scratch_path(spark, "activeness-model")
    activeness.train(log, cutoff, model_path)
    forecasts = materialize(
        activeness.with_actual_activeness(
            activeness.score(log, cutoff, model_path), log, cutoff
        ),
        "forecast",
    )
    save_metrics(spark, model_path, cutoff, activeness.evaluate(forecasts))
    return forecasts


def next_category_recommendation(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2022, 3, 31),
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend each contract's most likely next category among those it had not watched by the cutoff."""
    first_uses = materialize(
        recommendation.first_uses(viewing_log(spark, sf_dir), rules), "first-uses"
    )
    model_path = target or generate_scratch_path(spark, "recommendation-model")
    recommendation.train(first_uses, cutoff, model_path, rules)
    save_metrics(
        spark,
        model_path,
        cutoff,
        recommendation.evaluate(first_uses, cutoff, model_path, rules),
    )
    return recommendation.recommend(first_uses, cutoff, model_path, rules)


def category_demand_forecast(
    spark: SparkSession,
    sf_dir: str,
    cutoff: date = date(2022, 5, 17),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return predicted and actual record counts per category for the two weeks after the cutoff."""
    forecasts = materialize(
        demand.forecast(viewing_log(spark, sf_dir), cutoff, rules=rules), "demand"
    )
    logger.info(
        "demand in the two weeks after %s: %s", cutoff, demand.evaluate(forecasts)
    )
    return forecasts
