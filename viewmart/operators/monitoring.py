"""Pipeline monitoring metrics: delivery lag, the impact of malformed app names, and profile drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import measure_sums, sum_or_zero, normalize_code
from viewmart.operators.corrections import deduplicate_records
from viewmart.operators.profiles import monthly_profiles, with_taste
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules

# A device clock restarts from 1970 or 2000 after a reset.
CLOCK_RESET_BEFORE = date(2001, 1, 1)
MONITORED_ATTRIBUTES = ["Type_Contract", "Most_Watch", "Group"]


def delivery_lags(log: DataFrame, reset_before: date = CLOCK_RESET_BEFORE) -> DataFrame:
    """Aggregate record counts and duration by the lag in days from playback start to first delivery.

    The cumulative share ``delivered`` shows how long a report or watermark has to wait; the lag is not capped. Records
    whose ``clock`` is ``unknown``, ``future`` or ``reset`` rather than ``timed`` have no measurable lag, so each of
    those statuses gets one row with null ``lag_days`` and ``delivered``.
    """
    event_date = F.col("began")
    lag_days = F.col("lag_days")
    clock_status = (
        F.when(event_date.isNull(), "unknown")
        .when(event_date > F.col("Date"), "future")
        .when(event_date < reset_before, "reset")
        .otherwise("timed")
    )
    lags = (
        deduplicate_records(
            log.select(
                "record_id",
                "Date",
                "TotalDuration",
                F.to_date("started_at").alias("began"),
            )
        )
        .groupBy(
            clock_status.alias("clock"),
            F.when(clock_status == "timed", F.datediff("Date", event_date)).alias(
                "lag_days"
            ),
        )
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("TotalDuration").alias("total_duration"),
        )
    )
    # The unpartitioned windows only process one row per day of lag.
    timed_count = F.sum(F.when(lag_days.isNotNull(), F.col("records")))
    return lags.withColumn(
        "delivered",
        timed_count.over(Window.orderBy(lag_days))
        / timed_count.over(Window.partitionBy()),
    )


def measure_app_normalization_impact(
    log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find contracts whose tier or favourite would change if app names were trimmed and matched case-insensitively.

    Both sets of measures come from one aggregation, so the comparison needs no join.
    """
    app_columns = {"now": F.col("AppName"), "repaired": F.col("repaired_app")}
    normalized_app = F.when(
        app_columns["now"].isin(rules.apps), app_columns["now"]
    ).otherwise(normalize_code(app_columns["now"]))
    contracts = (
        drop_null_contracts(log)
        .withColumn("repaired_app", normalized_app)
        .groupBy("Contract")
        .agg(
            *[
                F.struct(measure_sums(rules, app)).alias(scenario)
                for scenario, app in app_columns.items()
            ]
        )
    )
    for scenario in app_columns:
        profile = with_taste(
            contracts.select("Contract", *app_columns, f"{scenario}.*"), rules
        )
        contracts = profile.withColumn(
            scenario, F.struct("total_duration", "Type_Contract", "Most_Watch")
        )
    comparison = contracts.select(
        "Contract",
        (F.col("repaired.total_duration") - F.col("now.total_duration")).alias(
            "recovered_duration"
        ),
        *[
            F.col(f"{scenario}.Type_Contract").alias(f"tier_{scenario}")
            for scenario in app_columns
        ],
        *[
            F.col(f"{scenario}.Most_Watch").alias(f"favourite_{scenario}")
            for scenario in app_columns
        ],
    )
    return comparison.filter(
        "tier_now <> tier_repaired OR favourite_now <> favourite_repaired"
    )


def attribute_drift(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure month-over-month drift in the distribution of each profile attribute.

    ``shift`` is the total variation distance: the share of contracts that would have to change value for the two
    distributions to match. A spike can reveal a renamed app or missing files before the problem shows up in a mart.
    """
    month = F.col("month_start")
    previous_share = F.col("earlier")
    current_share = F.col("later")
    month_total = F.sum("count").over(Window.partitionBy(month, "attribute"))
    shares = (
        monthly_profiles(log, rules)
        .unpivot("month_start", MONITORED_ATTRIBUTES, "attribute", "value")
        .groupBy(month, "attribute", "value")
        .count()
        .select(
            month, "attribute", "value", (F.col("count") / month_total).alias("share")
        )
    )
    month_offset = F.col("months_ahead")
    paired_shares = (
        shares.withColumn("months_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months(month, month_offset).alias("month_start"), "attribute", "value"
        )
        .agg(
            sum_or_zero(F.when(month_offset == 1, F.col("share"))).alias("earlier"),
            sum_or_zero(F.when(month_offset == 0, F.col("share"))).alias("later"),
        )
    )
    has_both_months = (F.max(previous_share) > 0) & (F.max(current_share) > 0)
    drift = F.when(has_both_months, F.sum(F.abs(current_share - previous_share)) / 2)
    return paired_shares.groupBy(month, "attribute").agg(drift.alias("shift")).dropna()
