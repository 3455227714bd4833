"""Viewing time per contract and category, in long and wide format. Null contracts form their own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import (
    app_category,
    mapped_duration,
    measure_sums,
    sum_or_zero,
)
from viewmart.functions.dates import month_start, week_start
from viewmart.operators.skew import BROADCAST_ROWS, first_row_per_group, salted_join
from viewmart.rules import DEFAULT_RULES, Rules


def categorize(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``Category`` column derived from ``AppName``."""
    return log.withColumn("Category", app_category(F.col("AppName"), rules))


def category_usage(
    log: DataFrame, daily: bool = False, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum ``TotalDuration`` by contract, category and optionally day. The sum is null if all durations are null."""
    keys = ["Contract", "Category", "Date"] if daily else ["Contract", "Category"]
    return (
        categorize(log, rules)
        .groupBy(keys)
        .agg(F.sum("TotalDuration").alias("TotalDuration"))
    )


def pivot_categories(
    usage: DataFrame, keys: Sequence[str] = ("Contract",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot long-format usage to one column per category label, with null for unwatched categories."""
    category = F.col("Category")
    duration = F.col("TotalDuration")
    sums = [
        F.sum(F.when(category == label, duration)).alias(label)
        for label in rules.all_labels
    ]
    return usage.groupBy(*keys).agg(*sums)


def rename_measures(pivoted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rename category columns to their measure names and drop the column for unknown apps."""
    return pivoted.drop(rules.other_label).withColumnsRenamed(
        dict(zip(rules.labels, rules.measures))
    )


def fill_null_measures(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill null measures with 0, leaving key columns unchanged."""
    return summary.fillna(0, subset=rules.measures)


def pivot_usage(
    usage: DataFrame, keys: Sequence[str] = ("Contract",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot a stored long-format table to the wide format that ``summarize`` builds directly from a log."""
    return fill_null_measures(
        rename_measures(pivot_categories(usage, keys, rules), rules), rules
    )


def summarize(
    log: DataFrame, keys: Sequence[str] = ("Contract",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the measures by key. Unknown apps contribute to no measure, but their keys still get a row."""
    return log.groupBy(*keys).agg(*measure_sums(rules))


def summarize_with_rejects(
    parsed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate parsed lines by contract, grouping rejected lines separately by text and day.

    A single scan yields both the summary and, via ``extract_rejects``, the lines to quarantine.
    """
    reject_date = F.when(F.col("rejected_line").isNotNull(), F.col("Date")).alias(
        "Date"
    )
    grouped = parsed.groupBy("Contract", "status", reject_date, "rejected_line")
    return grouped.agg(*measure_sums(rules), F.count("*").alias("records"))


def extract_rejects(aggregated: DataFrame) -> DataFrame:
    """Return ``Date, status, rejected_line, copies`` for the rejects in the output of ``summarize_with_rejects``."""
    rejects = aggregated.filter(F.col("rejected_line").isNotNull())
    return rejects.select(
        "Date", "status", "rejected_line", F.col("records").alias("copies")
    )


def drop_null_contracts(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``Contract``. The empty string counts as a valid contract."""
    return df.filter(F.col("Contract").isNotNull())


def contract_totals(
    log: DataFrame, monthly: bool = False, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``total_duration``, the viewing time used for tiers, by non-null contract and optionally month."""
    keys = [month_start(), "Contract"] if monthly else ["Contract"]
    return (
        drop_null_contracts(log)
        .groupBy(*keys)
        .agg(sum_or_zero(mapped_duration(rules)).alias("total_duration"))
    )


def weekly_trend(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each category's weekly viewing time, distinct contracts, share and week-over-week ratio."""
    total = F.col("total_duration")
    weekly = (
        categorize(log, rules)
        .groupBy(week_start(), "Category")
        .agg(
            sum_or_zero("TotalDuration").alias("total_duration"),
            F.count_distinct("Contract").alias("contracts"),
        )
    )
    previous_week = (
        Window.partitionBy("Category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.withColumns(
        {
            "share": F.try_divide(
                total, F.sum(total).over(Window.partitionBy("week_start"))
            ),
            "growth_ratio": F.try_divide(total, F.sum(total).over(previous_week)),
        }
    )


def categorize_as_of(
    log: DataFrame,
    rule_history: DataFrame,
    rules: Rules = DEFAULT_RULES,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add the ``Category`` in effect for each row's app and date, using an as-of join to ``rule_history``.

    ``rule_history`` has ``rule_id, AppName, Category, valid_from``; same-day ties go to the highest id. Each app's
    rules become validity intervals that cover all dates, so each log row appears exactly once. Up to
    ``broadcast_limit`` rules are broadcast; above that, the join is salted by ``record_id`` to handle skewed apps.
    """
    app_window = Window.partitionBy("AppName").orderBy("valid_from")
    day = F.col("Date")
    intervals = first_row_per_group(
        rule_history, ["AppName", "valid_from"], [F.desc("rule_id")]
    ).withColumns(
        {
            "follows": F.lag("valid_from").over(app_window),
            "replaced_on": F.lead("valid_from").over(app_window),
        }
    )
    if rule_history.count() <= broadcast_limit:
        joined = log.join(F.broadcast(intervals), "AppName", "left")
    else:
        joined = salted_join(log, intervals, "AppName", "record_id", "left")
    has_started = day >= F.col("valid_from")
    valid_to = F.col("replaced_on")
    in_interval = (F.col("follows").isNull() | has_started) & (
        valid_to.isNull() | (day < valid_to)
    )
    category = F.coalesce(
        F.when(has_started, F.col("Category")), F.lit(rules.other_label)
    )
    return joined.filter(in_interval).select(*log.columns, category.alias("Category"))
