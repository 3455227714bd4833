"""Segment contracts by their hour-of-day viewing distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.models.storage import save_model
from viewmart.operators.usage import drop_null_contracts


def hourly_habits(log: DataFrame, min_records: int = 20) -> DataFrame:
    """Return ``Contract, records, by_hour`` (counts per ``started_at`` hour) for contracts reaching ``min_records``."""
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    return (
        drop_null_contracts(log)
        .filter(F.col("started_at").isNotNull())
        .withColumn("hour", F.hour("started_at"))
        .groupBy("Contract")
        .agg(F.count("*").alias("records"), hourly_counts.alias("by_hour"))
        .filter(F.col("records") >= min_records)
    )


def _with_hourly_shares(habits: DataFrame) -> DataFrame:
    return habits.withColumn(
        "features",
        array_to_vector(F.transform("by_hour", lambda n: n / F.col("records"))),
    )


def train(
    habits: DataFrame,
    model_path: str,
    n_segments: int = 4,
    n_init: int = 2,
    seed: int = 0,
) -> None:
    """Fit k-means on hourly shares ``n_init`` times and save the lowest-cost model. Input should be materialised."""
    if habits.isEmpty():
        # K-means fails on empty input, so fall back to a single uniform segment until a contract has enough records.
        habits = habits.sparkSession.range(1).select(
            F.lit(24).alias("records"), F.lit([1] * 24).alias("by_hour")
        )
    features = _with_hourly_shares(habits)
    # The block solver fails when there are fewer distinct points than segments.
    models = [
        KMeans(k=n_segments, seed=seed + run, tol=1e-3, solver="row").fit(features)
        for run in range(n_init)
    ]
    save_model(
        habits.sparkSession,
        min(models, key=lambda model: model.summary.trainingCost),
        model_path,
    )


def assign(habits: DataFrame, model_path: str) -> DataFrame:
    """Return ``Contract, records, peak_hour, segment``. Ties for the peak hour go to the earliest hour."""
    peak_hour = (F.array_position("by_hour", F.array_max("by_hour")) - 1).cast("int")
    assigned = KMeansModel.load(model_path).transform(_with_hourly_shares(habits))
    return assigned.select(
        "Contract",
        "records",
        peak_hour.alias("peak_hour"),
        F.col("prediction").alias("segment"),
    )
