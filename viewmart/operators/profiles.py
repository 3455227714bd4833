"""Behaviour profiles: viewing frequency, content preferences and engagement per contract.

A day is active if it has any record, regardless of app or duration, and activeness is measured against all days in the
window. Rows with a null contract are included in the usage summary but excluded from profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions import attributes
from viewmart.functions.categories import measure_sums, sum_columns
from viewmart.functions.dates import (
    day_sequence,
    days_in_month,
    month_start,
    is_in_window,
)
from viewmart.functions.day_masks import (
    count_days_in_mask,
    count_distinct_days,
    day_block,
    day_mask,
)
from viewmart.operators.skew import salted_join
from viewmart.operators.usage import summarize, drop_null_contracts
from viewmart.operators.windows import get_log_window, filter_valid_windows
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.window import ReportingWindow

# Column order of the published tables.
KEYED_COLUMNS = [
    "Contract",
    "ActiveNess",
    "Most_Watch",
    "Type_Contract",
    "Customer_Taste",
    "Group",
]
KEYLESS_COLUMNS = [
    "ActiveNess",
    "Most_Watch",
    "Customer_Taste",
    "Type_Contract",
    "Group",
]
TASTE_COLUMNS = ["Most_Watch", "Customer_Taste", "Type_Contract"]


def usage_aggregates(
    window: ReportingWindow, rules: Rules = DEFAULT_RULES
) -> list[Column]:
    """Return aggregate expressions for the measures and ``active_days`` over a reporting window's log rows."""
    return [
        *measure_sums(rules),
        count_distinct_days(F.col("Date"), window).alias("active_days"),
    ]


def window_usage(
    log: DataFrame, window: ReportingWindow, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate all profile inputs (the measures and ``active_days``) per contract in one scan and one shuffle."""
    return (
        log.filter(is_in_window(window))
        .groupBy("Contract")
        .agg(*usage_aggregates(window, rules))
    )


def with_taste(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``peak_duration, total_duration, Most_Watch, Customer_Taste, Type_Contract``, derived from the measures."""
    total = attributes.total_duration(rules)
    return summary.withColumns(
        {
            "peak_duration": attributes.peak_duration(rules),
            "total_duration": total,
            "Most_Watch": attributes.most_watched(rules),
            "Customer_Taste": attributes.customer_taste(rules),
            "Type_Contract": attributes.engagement_tier(total, rules),
        }
    )


def with_activeness(
    usage: DataFrame, window_days: Column | int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``ActiveNess`` and ``Group``, derived from ``active_days``."""
    percentage = attributes.activeness(F.col("active_days"), window_days)
    return usage.withColumns(
        {
            "ActiveNess": percentage,
            "Group": attributes.activity_group(percentage, rules),
        }
    )


def build_profiles(
    usage: DataFrame, window_days: Column | int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute all profile attributes for each non-null contract in ``usage``.

    Use ``select_keyed``, ``select_keyless`` or ``wide`` to select the output columns.
    """
    return with_activeness(
        with_taste(drop_null_contracts(usage), rules), window_days, rules
    )


def window_profiles(
    log: DataFrame, window: ReportingWindow, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a profile for each non-null contract with rows in the reporting window."""
    return build_profiles(window_usage(log, window, rules), window.length, rules)


def select_keyed(profiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Select any extra key columns, such as the month, followed by the contract and its attributes."""
    return profiles.select(*extra_keys, *KEYED_COLUMNS)


def select_keyless(profiles: DataFrame) -> DataFrame:
    """Select only the attributes. Duplicates are kept, so there is still one row per contract."""
    return profiles.select(KEYLESS_COLUMNS)


def wide(profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the contract, its measures and its attributes, excluding the activity group."""
    return profiles.select("Contract", *rules.measures, "ActiveNess", *TASTE_COLUMNS)


def contract_activeness(
    log: DataFrame, window: ReportingWindow, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``Contract, active_days, ActiveNess, Group`` without reading the app or duration columns."""
    return window_profiles(log, window, rules).select(
        "Contract", "active_days", "ActiveNess", "Group"
    )


def join_activeness(summary: DataFrame, activeness: DataFrame) -> DataFrame:
    """Inner join separately stored summary and activeness tables on ``Contract``. Null contracts are dropped."""
    return summary.join(activeness.select("Contract", "ActiveNess"), "Contract")


def monthly_profiles(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a profile per ``month_start`` and contract, using each calendar month as the reporting window."""
    active_days = count_days_in_mask(F.col("Date")).alias("active_days")
    usage = log.groupBy(month_start(), "Contract").agg(
        *measure_sums(rules), active_days
    )
    return build_profiles(usage, days_in_month("month_start"), rules)


def rolling_profiles(
    log: DataFrame, length: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a profile per contract and ``window_end`` for each ``length``-day window fully within the log's date range.

    Each day is added to the running sums once and subtracted once, and the sums are constant between these deltas. Each
    active day is therefore shuffled once rather than once per window, and the date range bounds the size of a
    contract's partition.
    """
    log_window = get_log_window(log)
    sum_cols = [*rules.measures, "active_days"]
    daily = summarize(drop_null_contracts(log), ["Contract", "Date"], rules).withColumn(
        "active_days", F.lit(1)
    )
    sign = F.col("sign")
    deltas = (
        daily.repartition("Contract")
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("Date", F.date_add("Date", F.when(sign > 0, 0).otherwise(length)))
    )
    contract_window = Window.partitionBy("Contract").orderBy("Date")
    running_totals = deltas.select(
        "Contract",
        F.greatest("Date", F.date_add(F.lit(log_window.start), length - 1)).alias(
            "holds_from"
        ),
        F.least(
            F.date_sub(F.lead("Date").over(contract_window), 1), F.lit(log_window.end)
        ).alias("holds_to"),
        *[
            F.sum(F.col(name) * sign).over(contract_window).alias(name)
            for name in sum_cols
        ],
    ).filter(F.col("active_days") > 0)
    window_end = F.explode(day_sequence(F.col("holds_from"), F.col("holds_to")))
    return (
        build_profiles(running_totals, length, rules)
        .withColumn("window_end", window_end)
        .drop("holds_from", "holds_to")
    )


def requested_profiles(
    requests: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a profile for each request whose window is valid and contains rows for its contract.

    The log is aggregated to one row per contract and day before the join. Frequently requested contracts are salted.
    """
    valid_requests = filter_valid_windows(drop_null_contracts(requests))
    daily = summarize(log, ["Contract", "Date"], rules)
    usage = (
        salted_join(valid_requests, daily, "Contract", "request_id")
        .filter(F.col("Date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("request_id", "Contract", "window_days")
        .agg(*sum_columns(*rules.measures), F.count("*").alias("active_days"))
    )
    return build_profiles(usage, F.col("window_days"), rules)


def household_profiles(
    log: DataFrame,
    households: DataFrame,
    window: ReportingWindow,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a profile per ``household`` across all its contracts, counting each active day once.

    ``households`` has one ``Contract, household, household_size`` row per contract. The log is aggregated to one row
    per contract and 64-day block before the join.
    """
    day = F.col("Date")
    measure_aggs = sum_columns(*rules.measures)
    keys = ["household", "household_size"]
    usage = (
        log.filter(is_in_window(window))
        .groupBy("Contract", day_block(day).alias("block"))
        .agg(*measure_sums(rules), day_mask(day).alias("days"))
        .join(households, "Contract")
        .groupBy(*keys, "block")
        .agg(*measure_aggs, F.bit_count(F.bit_or("days")).alias("active_days"))
        .groupBy(keys)
        .agg(*measure_aggs, *sum_columns("active_days"))
    )
    return with_activeness(with_taste(usage, rules), window.length, rules)
