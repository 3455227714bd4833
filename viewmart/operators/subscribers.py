"""Operators that combine the log with the subscriber table, which has one row per ``Contract``.

The subscriber table grows with the business, so it is never explicitly broadcast. The log is aggregated before each
join, so even a hot contract contributes at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import measure_sums, sum_or_zero, sum_columns
from viewmart.functions.dates import month_start
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize


def _join_subscribers(df: DataFrame, subscribers: DataFrame) -> DataFrame:
    joined = df.join(
        subscribers.withColumn("registered", F.lit(True)), "Contract", "left"
    )
    return joined.fillna({"registered": False})


def area_plan_usage(
    log: DataFrame, subscribers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate monthly contract counts and measures by area and plan, which are null for unregistered contracts."""
    monthly = (
        drop_null_contracts(log)
        .groupBy(month_start(), "Contract")
        .agg(*measure_sums(rules))
    )
    return (
        _join_subscribers(monthly, subscribers)
        .groupBy("month_start", "registered", "area", "plan_name")
        .agg(F.count("*").alias("contracts"), *sum_columns(*rules.measures))
    )


def find_dormant_contracts(
    log: DataFrame, subscribers: DataFrame, min_idle_days: int = 30
) -> DataFrame:
    """Return contracts still subscribed on the last log date that have no records in the final ``min_idle_days``."""
    as_of_date = F.col("today")
    days_idle = F.col("days_idle")
    signed_on = F.col("signed_on")
    cancelled_on = F.col("cancelled_on")
    last_seen = materialize(
        log.groupBy("Contract").agg(F.max("Date").alias("last_seen")), "last-seen"
    )
    return (
        subscribers.withColumn("today", last_seen.agg(F.max("last_seen")).scalar())
        .filter(
            (signed_on.isNull() | (signed_on <= as_of_date))
            & (cancelled_on.isNull() | (cancelled_on > as_of_date))
        )
        .join(last_seen, "Contract", "left")
        .select(
            "Contract",
            "area",
            "plan_name",
            "last_seen",
            F.datediff(as_of_date, "last_seen").alias("days_idle"),
        )
        .filter(days_idle.isNull() | (days_idle >= min_idle_days))
    )


def unentitled_viewing(log: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Aggregate viewing without a valid subscription by contract and ``reason``.

    ``reason`` is ``unregistered``, ``before_signing`` or ``after_cancelling``.
    """
    daily = (
        drop_null_contracts(log)
        .groupBy("Contract", "Date")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("TotalDuration").alias("total_duration"),
        )
    )
    reason = (
        F.when(~F.col("registered"), "unregistered")
        .when(F.col("Date") < F.col("signed_on"), "before_signing")
        .when(F.col("Date") >= F.col("cancelled_on"), "after_cancelling")
    )
    return (
        _join_subscribers(daily, subscribers)
        .filter(reason.isNotNull())
        .groupBy("Contract", reason.alias("reason"))
        .agg(
            *sum_columns("records", "total_duration"),
            F.min("Date").alias("first_day"),
            F.max("Date").alias("last_day"),
        )
    )


def survival_by_plan(subscribers: DataFrame, step_days: int = 30) -> DataFrame:
    """Estimate each plan's Kaplan-Meier survival curve in steps of ``step_days`` of tenure.

    Survival is computed daily and reported at the end of each step, up to the plan's longest tenure. Contracts still
    active on the latest date in ``subscribers`` are right-censored at their current tenure. Contracts with no signing
    date, or cancelled before it, are excluded.
    """
    as_of_date = subscribers.agg(
        F.greatest(F.max("signed_on"), F.max("cancelled_on"))
    ).scalar()
    plan_window = Window.partitionBy("plan_name")
    age_step = (F.col("age") / step_days).cast("int")
    risk_table = (
        subscribers.withColumn(
            "age", F.datediff(F.coalesce("cancelled_on", as_of_date), "signed_on")
        )
        .filter(F.col("age") >= 0)
        .groupBy("plan_name", "age")
        .agg(F.count("*").alias("leaving"), F.count("cancelled_on").alias("cancelled"))
        .withColumn(
            "at_risk", F.sum("leaving").over(plan_window.orderBy(F.desc("age")))
        )
        .withColumn(
            "first_step",
            F.least(
                F.lag(age_step, 1, -1).over(plan_window.orderBy("age")) + 1, age_step
            ),
        )
    )
    # Each row also backfills preceding steps with no cancellations or censoring.
    cancelled = F.when(F.col("step") == age_step, F.col("cancelled")).otherwise(0)
    steps = (
        risk_table.withColumn("step", F.explode(F.sequence("first_step", age_step)))
        .groupBy("plan_name", "step")
        .agg(
            F.sum(cancelled).alias("cancelled"),
            F.max("at_risk").alias("at_risk"),
            F.product(1 - cancelled / F.col("at_risk")).alias("survival"),
        )
    )
    return steps.withColumn(
        "survival", F.product("survival").over(plan_window.orderBy("step"))
    )
