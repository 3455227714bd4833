"""Recency and frequency features shared by the churn and activeness models."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.functions.dates import is_in_window
from viewmart.functions.day_masks import bit_at
from viewmart.operators.usage import drop_null_contracts
from viewmart.sources.scratch import materialize
from viewmart.window import ReportingWindow

FEATURES = ["days_active", "days_in_fortnight", "days_in_week", "days_idle", "unseen"]


def activity_by_period(
    log: DataFrame, cutoff: date, period_days: int, n_periods: int
) -> DataFrame:
    """Return ``Contract, period, mask`` for consecutive periods of ``period_days``, with period 0 ending on the cutoff.

    Bit ``n`` of the mask is set if the contract was active ``n`` days before the end of the period. Rows after the
    cutoff are excluded.
    """
    age_days = F.datediff(F.lit(cutoff), "Date")
    return (
        drop_null_contracts(log)
        .filter(
            is_in_window(ReportingWindow.ending_on(cutoff, period_days * n_periods))
        )
        .groupBy("Contract", (age_days / period_days).cast("int").alias("period"))
        .agg(F.bit_or(bit_at(age_days % period_days)).alias("mask"))
    )


def _feature_columns(period_days: int) -> dict[str, Column]:
    mask = F.coalesce("mask", F.lit(0))
    trailing_zeros_mask = F.bitwise_not(mask).bitwiseAND(mask - 1)
    feature_exprs = [
        F.bit_count(mask),
        F.bit_count(mask.bitwiseAND(2**14 - 1)),
        F.bit_count(mask.bitwiseAND(2**7 - 1)),
        F.least(F.bit_count(trailing_zeros_mask), F.lit(period_days)),
        (mask == 0).cast("int"),
    ]
    return dict(zip(FEATURES, feature_exprs, strict=True))


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def with_features(df: DataFrame, period_days: int) -> DataFrame:
    """Add the ``features`` vector derived from ``mask``. A null mask means the contract had no activity."""
    return _assemble_features(df.withColumns(_feature_columns(period_days)))


def build_training_set(
    examples: DataFrame,
    period_days: int,
    idle_label: int,
    daily_label: int,
    average_labels: bool = False,
) -> DataFrame:
    """Aggregate examples with a ``mask`` and an integer ``label`` into ``features, label, weight`` rows.

    Examples with identical features become one row per label or, with ``average_labels``, one row with the mean label,
    which is sufficient for least squares. Features are small day counts, so only a few thousand rows remain regardless
    of the number of contracts. The rows are sorted, so fitting is both cheap and deterministic. Two synthetic prior
    examples, one never active and one active every day, keep the fit well defined when there is no history yet.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") * (2**period_days - 1)).alias("mask"),
        F.when(F.col("id") == 0, idle_label).otherwise(daily_label).alias("label"),
    )
    features = (
        examples.select(prior.columns)
        .union(prior)
        .withColumns(_feature_columns(period_days))
    )
    weight = F.count("*").alias("weight")
    if average_labels:
        weighted = features.groupBy(FEATURES).agg(
            (F.sum("label") / F.count("*")).alias("label"), weight
        )
    else:
        weighted = features.groupBy(*FEATURES, "label").agg(weight)
    return _assemble_features(
        materialize(
            weighted.repartition(1).sortWithinPartitions(*FEATURES, "label"), "examples"
        )
    )
