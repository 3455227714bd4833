"""Unsupervised anomaly detection that scores contracts for resale, bots and faulty devices.

Each signal is converted to a robust z-score relative to the population median. Signals are grouped by suspected cause,
so each flagged contract is reported with a likely cause and its top contributing signal for an analyst to
investigate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_or_zero, sum_columns
from viewmart.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from viewmart.functions.dates import week_start
from viewmart.functions.day_masks import bit_at
from viewmart.operators.usage import drop_null_contracts
from viewmart.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0
_MAX_ARRIVAL_LAG_DAYS = 60
_PRIOR_RECORDS = 20
_TYPICAL_DEVICE_COUNT = 2
_NORMAL_P75 = 0.6745
_MIN_MARGIN = 0.1


@dataclass(frozen=True)
class Signal:
    """A column whose high values indicate the anomaly type in ``suspicion``.

    ``implausible`` is a value that no normal household reaches. It sets a floor on the signal's scale, so lower values
    cannot flag a contract on their own. This avoids flagging heavy viewers as bots when population variance is low.
    """

    name: str
    suspicion: str
    implausible: float


SIGNALS = (
    Signal("devices", "resale", 12),
    Signal("hours_per_day", "resale", 24),
    Signal("outside_contract", "resale", 0.9),
    Signal("records_per_day", "bot", 100),
    Signal("clock_hours_per_day", "bot", 20),
    Signal("uniform_durations", "bot", 0.6),
    Signal("impossible_durations", "faulty_device", 0.25),
    Signal("wrong_clock", "faulty_device", 0.25),
)

# Weekly signals for phones and browsers, where a contract typically has one or two devices and few records.
MOBILE_WEEK_SIGNALS = (
    Signal("extra_devices", "resale", 2),
    Signal("records_per_device_day", "bot", 9),
    Signal("clock_hours_per_device_day", "bot", 7),
    Signal("uniform_durations", "bot", 0.15),
    Signal("impossible_durations", "faulty_device", 0.08),
)


def behaviour_signals(
    log: DataFrame, subscribers: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the log into ``Contract``, any ``period_cols``, ``plan_name, records`` and one column per signal.

    Rates are per active day. Record fractions are smoothed towards zero to avoid false positives on small samples.
    """
    keys = ["Contract", *period_cols]
    duration = F.col("TotalDuration")
    started_at = F.col("started_at")
    valid_duration = F.when(duration.between(0, SECONDS_PER_DAY), duration)
    daily_stats = (
        drop_null_contracts(log)
        .groupBy(*keys, "Date")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero(valid_duration).alias("seconds"),
            F.coalesce(
                F.bit_count(F.bit_or(bit_at(F.hour(started_at)))), F.lit(0)
            ).alias("clock_hours"),
            F.when(F.min(duration) == F.max(duration), F.count(duration) - 1)
            .otherwise(0)
            .alias("uniform"),
            (F.count(duration) - F.count(valid_duration)).alias("impossible"),
            F.count_if(
                ~F.datediff("Date", started_at.cast("date")).between(
                    0, _MAX_ARRIVAL_LAG_DAYS
                )
            ).alias("mistimed"),
        )
        .join(subscribers.withColumn("registered", F.lit(True)), "Contract", "left")
    )
    day = F.col("Date")
    is_outside_contract = (
        F.col("registered").isNull()
        | (day < F.col("signed_on"))
        | (day >= F.col("cancelled_on"))
    )
    contract_stats = daily_stats.groupBy(*keys, "plan_name").agg(
        F.count("*").alias("days"),
        sum_or_zero(F.when(is_outside_contract, F.col("records"))).alias("outside"),
        *sum_columns(
            "records", "seconds", "clock_hours", "uniform", "impossible", "mistimed"
        ),
    )
    device_counts = log.groupBy(keys).agg(
        F.count_distinct("device_id").alias("devices")
    )

    def per_day(total: Column) -> Column:
        return total / F.col("days")

    def smoothed_fraction(count_col: str) -> Column:
        return F.col(count_col) / (F.col("records") + _PRIOR_RECORDS)

    return contract_stats.join(device_counts, keys).select(
        *keys,
        "plan_name",
        "records",
        "devices",
        per_day(F.col("seconds") / SECONDS_PER_HOUR).alias("hours_per_day"),
        smoothed_fraction("outside").alias("outside_contract"),
        per_day(F.col("records")).alias("records_per_day"),
        per_day(F.col("clock_hours")).alias("clock_hours_per_day"),
        smoothed_fraction("uniform").alias("uniform_durations"),
        smoothed_fraction("impossible").alias("impossible_durations"),
        smoothed_fraction("mistimed").alias("wrong_clock"),
    )


def score(
    df: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Add ``anomaly_score`` and ``flagged`` and, for flagged contracts, ``suspicion`` and ``main_signal``.

    The score is the L2 norm of the positive robust z-scores of the log-scaled signals. ``df`` should be materialised.
    """
    quartiles = df.agg(
        *[F.percentile_approx(F.log1p(signal.name), [0.5, 0.75]) for signal in signals]
    ).first()
    squared_z = {}
    for signal, signal_quartiles in zip(signals, quartiles):
        median, p75 = signal_quartiles or (0.0, 0.0)
        min_scale = (
            max(math.log1p(signal.implausible) - median, _MIN_MARGIN)
            / ANOMALY_THRESHOLD
        )
        scale = max((p75 - median) / _NORMAL_P75, min_scale)
        squared_z[signal] = F.pow(
            F.greatest((F.log1p(signal.name) - median) / scale, F.lit(0.0)), 2
        )

    def get_top_contributor(scores: dict[str, Column]) -> Column:
        candidates = [
            F.struct(value.alias("square"), F.lit(name).alias("name"))
            for name, value in scores.items()
        ]
        return F.when(F.col("flagged"), F.greatest(*candidates)["name"])

    suspicions = dict.fromkeys(signal.suspicion for signal in signals)
    by_suspicion = {
        name: reduce(add, [squared_z[s] for s in signals if s.suspicion == name])
        for name in suspicions
    }
    return (
        df.withColumn("anomaly_score", F.sqrt(reduce(add, squared_z.values())))
        .withColumn("flagged", F.col("anomaly_score") >= threshold)
        .withColumn("suspicion", get_top_contributor(by_suspicion))
        .withColumn(
            "main_signal",
            get_top_contributor(
                {signal.name: value for signal, value in squared_z.items()}
            ),
        )
    )


def find_most_anomalous_weeks(
    log: DataFrame, subscribers: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each contract's highest-scoring week (the latest on ties) with its number of ``flagged_weeks``.
    Rates are normalised for extra devices, so that account sharing is not misclassified as bot activity.
    """
    signals = behaviour_signals(
        log.select("*", week_start()), subscribers, ["week_start"]
    )
    n_extra = F.greatest(F.col("devices") - _TYPICAL_DEVICE_COUNT, F.lit(0))
    rates = {
        f"{name}_per_device_day": F.col(f"{name}_per_day") / (n_extra + 1)
        for name in ("records", "clock_hours")
    }
    signals = signals.withColumns({"extra_devices": n_extra, **rates})
    weekly_scores = score(
        materialize(signals, "signals"), threshold, MOBILE_WEEK_SIGNALS
    )
    worst_week = F.max_by(
        F.struct(weekly_scores.columns[1:]), F.struct("anomaly_score", "week_start")
    ).alias("worst")
    contract_scores = weekly_scores.groupBy("Contract").agg(
        worst_week, F.count_if("flagged").alias("flagged_weeks")
    )
    return contract_scores.select("Contract", "worst.*", "flagged_weeks")
