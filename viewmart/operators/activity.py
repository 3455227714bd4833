"""Activity metrics based on the days each contract is active.

Window functions run over one row per contract and day, so partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_or_zero
from viewmart.functions.dates import week_start
from viewmart.functions.day_masks import DAYS_PER_WORD, day_block, day_mask
from viewmart.operators.skew import spread_for_unpacking
from viewmart.operators.usage import drop_null_contracts
from viewmart.operators.windows import build_date_spine, latest_day

AUDIENCE_WINDOW_DAYS = (1, 7, 30)


def active_days(log: DataFrame) -> DataFrame:
    """Return the distinct ``Contract, Date`` pairs for non-null contracts, partitioned by contract.

    Days are packed into 64-bit masks for both shuffles and unpacked afterwards.
    """
    day = F.col("Date")
    return (
        drop_null_contracts(log)
        .groupBy("Contract", day_block(day).alias("block"))
        .agg(day_mask(day).alias("mask"))
        .transform(spread_for_unpacking, "Contract")
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WORD - 1)))
        )
        .filter(F.bit_get("mask", F.col("position")) == 1)
        .select(
            "Contract",
            F.date_from_unix_date(
                F.col("block") * DAYS_PER_WORD + F.col("position")
            ).alias("Date"),
        )
    )


def daily_audience(log: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active contract counts and ``stickiness`` for each date.

    Each contract is counted through its most recent active day, which avoids a distinct count. Active days are
    aggregated by how long they remain the most recent, and that small aggregate is exploded over the dates it covers.
    """
    max_window_days = max(AUDIENCE_WINDOW_DAYS)
    next_active_day = F.lead("Date").over(
        Window.partitionBy("Contract").orderBy("Date")
    )
    counts_by_age = (
        active_days(log)
        .select(
            "Date",
            F.least(F.datediff(next_active_day, "Date"), F.lit(max_window_days)).alias(
                "lasts"
            ),
        )
        .groupBy("Date", "lasts")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .select(F.date_add("Date", "age").alias("Date"), "age", "count")
    )
    audience_aggs = [
        sum_or_zero(F.when(F.col("age") < n, F.col("count"))).alias(f"active_{n}d")
        for n in AUDIENCE_WINDOW_DAYS
    ]
    daily_counts = (
        build_date_spine(log)
        .join(counts_by_age, "Date", "left")
        .groupBy("Date")
        .agg(*audience_aggs)
    )
    return daily_counts.withColumn(
        "stickiness", F.try_divide("active_1d", f"active_{max_window_days}d")
    )


def streaks(log: DataFrame) -> DataFrame:
    """Summarize each contract's streaks of consecutive active days, longest break and days since last activity."""
    contract_window = Window.partitionBy("Contract").orderBy("Date")
    days_off = F.col("days_off")
    is_streak_start = days_off.isNull() | (days_off > 0)
    streak_days = (
        active_days(log)
        .withColumn(
            "days_off", F.datediff("Date", F.lag("Date").over(contract_window)) - 1
        )
        .withColumn(
            "began", F.max(F.when(is_streak_start, F.col("Date"))).over(contract_window)
        )
    )
    streak_length = F.datediff("Date", "began").cast("bigint") + 1
    contract_stats = streak_days.groupBy("Contract").agg(
        F.count("*").alias("active_days"),
        F.count_if(is_streak_start).alias("streaks"),
        F.max(streak_length).alias("longest_streak"),
        F.min(F.struct(-streak_length, "began"))["began"].alias("streak_start"),
        F.coalesce(F.max(days_off), F.lit(0)).cast("bigint").alias("longest_break"),
        F.max("Date").alias("last_day"),
    )
    return contract_stats.withColumn(
        "days_idle", F.datediff(latest_day(log), "last_day").cast("bigint")
    ).drop("last_day")


def weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention through the log's last week, with contracts grouped into cohorts by first active week."""
    weeks_later = F.col("weeks_later")
    active_by_week = F.col("active")
    cohorts = (
        active_days(log.withColumn("Date", week_start()))
        .withColumn("cohort_week", F.min("Date").over(Window.partitionBy("Contract")))
        .groupBy(
            "cohort_week",
            (F.datediff("Date", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(weeks_later, "count"))).alias(
                "active"
            )
        )
        .withColumn(
            "weeks_observed",
            (F.datediff(latest_day(log), "cohort_week") / 7).cast("int"),
        )
    )
    cohort_weeks = cohorts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), "weeks_observed"))
    ).select(
        "cohort_week",
        weeks_later,
        active_by_week[0].alias("cohort_size"),
        F.coalesce(F.try_element_at(active_by_week, weeks_later), F.lit(0)).alias(
            "active_contracts"
        ),
    )
    return cohort_weeks.withColumn(
        "retention", F.col("active_contracts") / F.col("cohort_size")
    )


def usage_spikes(
    log: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 7,
    factor: float = 5,
) -> DataFrame:
    """Find days on which a contract's usage exceeds ``factor`` times the median of its recent active days."""
    daily_totals = (
        drop_null_contracts(log)
        .groupBy("Contract", "Date")
        .agg(sum_or_zero("TotalDuration").alias("day_total"))
    )
    lookback_window = (
        Window.partitionBy("Contract")
        .orderBy(F.unix_date("Date"))
        .rangeBetween(-lookback_days, -1)
    )
    history = F.col("history")
    history_size = F.size("history")
    baseline = F.col("usual_total")
    median = (
        F.get(history, F.shiftright(history_size - 1, 1))
        + F.get(history, F.shiftright(history_size, 1))
    ) / 2
    return (
        daily_totals.withColumn(
            "history", F.collect_list("day_total").over(lookback_window)
        )
        .filter(
            (history_size >= min_history_days)
            & (F.col("day_total") > F.array_min(history) * factor)
        )
        .withColumn("history", F.sort_array(history))
        .select(
            "Contract",
            "Date",
            "day_total",
            history_size.cast("bigint").alias("history_days"),
            median.alias("usual_total"),
        )
        .filter((baseline > 0) & (F.col("day_total") > baseline * factor))
    )
