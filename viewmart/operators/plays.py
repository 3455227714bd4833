"""Interval operators for playback records: sessionization, device concurrency and service load.

These operators require the archive's ``record_id``, ``device_id`` and ``started_at``. To limit skew, rows for a hot
contract or device are pre-aggregated by time or split into time blocks before any window function is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_columns
from viewmart.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_seconds,
    to_seconds,
)
from viewmart.operators.corrections import deduplicate_records
from viewmart.operators.skew import compute_skew_stats
from viewmart.operators.usage import categorize, drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules

SESSION_GAP_SECONDS = 1_800
# Partitioning by contract is only balanced when each task receives many contracts.
_MIN_CONTRACTS_PER_TASK = 64


def extract_plays(log: DataFrame) -> DataFrame:
    """Return ``Contract, device_id, start, end`` for each deduplicated record lasting one second to one day.

    Times are in whole seconds and ``end`` is exclusive.
    """
    start = F.when(
        F.col("TotalDuration").between(1, SECONDS_PER_DAY),
        to_seconds(F.col("started_at")),
    )
    records = log.select(
        "record_id",
        "Date",
        "Contract",
        "device_id",
        start.alias("start"),
        "TotalDuration",
    )
    valid_records = deduplicate_records(records).filter(F.col("start").isNotNull())
    return valid_records.select(
        "Contract",
        "device_id",
        "start",
        (F.col("start") + F.col("TotalDuration")).alias("end"),
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals, starting a new one when ``start`` is more than ``gap`` after every earlier ``end``.

    Intervals starting in the same ``gap``-sized slot always merge, so they are combined first by a map-side
    aggregation. The window function then processes at most one row per key and slot.
    """
    merge_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *sum_columns(*sum_cols),
    ]
    slots = intervals.groupBy(
        key, F.call_function("div", F.col("start"), F.lit(gap + 1)).alias("slot")
    ).agg(*merge_aggs)
    key_window = Window.partitionBy(key).orderBy("start")
    latest_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn(
            "opens", F.when(F.col("start") - latest_end <= gap, 0).otherwise(1)
        )
        .withColumn(
            "number",
            F.sum("opens").over(key_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "number")
        .agg(*merge_aggs)
        .drop("number")
    )


def contract_sessions(log: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each contract's plays across devices, merging those that overlap or are within ``gap`` seconds."""
    metrics = {"plays": F.lit(1), "watched_seconds": F.col("end") - F.col("start")}
    return merge_intervals(
        drop_null_contracts(extract_plays(log)).withColumns(metrics),
        "Contract",
        gap,
        list(metrics),
    ).select(
        "Contract",
        from_seconds(F.col("start")).alias("session_start"),
        from_seconds(F.col("end")).alias("session_end"),
        "plays",
        "watched_seconds",
    )


def _split_intervals(
    intervals: DataFrame, block_seconds: int, only: Column | None = None
) -> DataFrame:
    """Split intervals at multiples of ``block_seconds`` and add ``block``, so blocks can be processed independently.

    If the condition ``only`` is given, intervals that do not match it are left unsplit with a null block.
    """
    start = F.col("start")
    end = F.col("end")
    block = F.col("block")
    blocks = F.sequence(start - start % block_seconds, end - 1, F.lit(block_seconds))
    exploded = intervals.withColumn(
        "block",
        F.explode(blocks) if only is None else F.explode_outer(F.when(only, blocks)),
    )
    return exploded.withColumns(
        {"start": F.greatest(start, block), "end": F.least(end, block + block_seconds)}
    )


def _edges() -> Column:
    """Return a generator expression emitting two ``at, change`` events per interval: +1 at its start, -1 at its end."""
    return F.inline(
        F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
        )
    )


def _concurrent_count(keys: Sequence[str]) -> Column:
    """Count active intervals per key after each event. Ends sort first, so adjacent intervals are not concurrent."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("at", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("change").over(cumulative_window)


def _sweep_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a sweep line over each key's intervals, returning one row per boundary second ``at``.

    Each row has the number of starts (``began``), the net ``change`` and the active count (``running``).
    """
    changes_by_second = (
        intervals.select(*keys, _edges())
        .groupBy(*keys, "at")
        .agg(F.count_if(F.col("change") > 0).alias("began"), *sum_columns("change"))
    )
    return changes_by_second.withColumn("running", _concurrent_count(keys))


def _rebalance_by_day(records: DataFrame, second: str) -> DataFrame:
    """Rebalance records by the day of the column named by ``second``. Adaptive execution splits skewed days.

    Deduplication leaves records partitioned by ``record_id``. Grouping by second in that stage would make each task
    cover the full date range, gain little from partial aggregation, and hold all those groups in memory alongside its
    sorted records.
    """
    return (
        records.withColumn("day", F.floor(F.col(second) / SECONDS_PER_DAY))
        .hint("rebalance", "day")
        .drop("day")
    )


def hourly_load(log: DataFrame) -> DataFrame:
    """Return the number of active plays, seconds watched and peak concurrent plays for each clock hour."""
    seconds_left = F.col("block") + SECONDS_PER_HOUR - F.col("at")
    hourly = (
        _sweep_intervals(
            _split_intervals(
                _rebalance_by_day(extract_plays(log), "start"), SECONDS_PER_HOUR
            ),
            ["block"],
        )
        .groupBy("block")
        .agg(
            F.sum("began").alias("plays"),
            F.sum(F.col("change") * seconds_left).alias("watched_seconds"),
            F.max("running").alias("peak_plays"),
        )
    )
    return hourly.select(
        from_seconds(F.col("block")).alias("hour_start"),
        "plays",
        "watched_seconds",
        "peak_plays",
    )


def _trim_overlaps(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove overlaps by trimming each play to the part not covered by earlier plays with the same keys."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = plays.withColumn(
        "covered_until", F.max("end").over(preceding_window)
    )
    return with_coverage.withColumn(
        "start", F.greatest("start", "covered_until")
    ).filter("start < end")


def _peak_concurrency() -> Column:
    """Aggregate to a struct of the maximum ``running`` (negated) and the earliest second it was reached (``at``)."""
    return F.min(F.struct((-F.col("running")).alias("negated"), "at")).alias("peak")


def count_concurrent_devices(
    log: DataFrame, block_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count a contract's active devices at each start event, returning ``Contract, block, device_id, at, running``.

    After each device's overlapping plays are trimmed, the active play count equals the active device count. Both steps
    share one shuffle. Hot contracts, detected from the log's skew stats, are split into time blocks to spread them
    across tasks. Every other contract's plays go unsplit to a single task, which keeps that task's output small.
    """
    is_hot_key = (
        compute_skew_stats(log, "Contract", _MIN_CONTRACTS_PER_TASK).parts_of(
            F.col("Contract")
        )
        > 1
    )
    intervals = _split_intervals(
        extract_plays(log).dropna(), block_seconds, only=is_hot_key
    ).repartition("block", "Contract")
    events = _trim_overlaps(intervals, ["block", "Contract", "device_id"]).select(
        "Contract", "block", "device_id", _edges()
    )
    return (
        events.withColumn("running", _concurrent_count(["block", "Contract"]))
        .filter(F.col("change") > 0)
        .drop("change")
    )


def peak_device_concurrency(
    log: DataFrame, block_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return each contract's peak concurrent devices, when that peak first occurred, and its distinct device count."""
    device_peaks = (
        count_concurrent_devices(log, block_seconds)
        .groupBy("Contract", "device_id")
        .agg(_peak_concurrency())
    )
    contract_peaks = device_peaks.groupBy("Contract").agg(
        F.min("peak").alias("peak"), F.count("*").alias("devices")
    )
    peak_devices = -F.col("peak.negated")
    peak_at = from_seconds(F.col("peak.at"))
    return contract_peaks.select(
        "Contract",
        peak_devices.alias("peak_devices"),
        peak_at.alias("peak_at"),
        "devices",
    )


def category_switches(
    log: DataFrame, gap: int = SESSION_GAP_SECONDS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count category transitions between consecutive starts on the same device within ``gap`` seconds.

    Each deduplicated record counts as one start. Starts in the same second are grouped by category, and the categories
    are ordered by their lowest ``record_id``. The window is partitioned by device and day, so the first ``gap`` seconds
    of each day are copied into the previous day's partition to let ``lead`` cross the boundary.
    """
    event_time, day = F.col("at"), F.col("day")
    category_index = (
        F.array_position(F.lit(rules.all_labels), F.col("Category"))
        .cast("int")
        .alias("from")
    )
    start_second = to_seconds(F.col("started_at")).alias("at")
    device_window = Window.partitionBy("device_id", day).orderBy(
        event_time, "first_record"
    )
    transitions = (
        deduplicate_records(
            categorize(log, rules).select(
                "record_id", "Date", "device_id", start_second, category_index
            )
        )
        .dropna()
        .transform(_rebalance_by_day, "at")
        .groupBy("device_id", "at", "from")
        .agg(
            F.min("record_id").alias("first_record"),
            (F.count("*") - 1).alias("repeats"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.floor((event_time - gap) / SECONDS_PER_DAY),
                    F.floor(event_time / SECONDS_PER_DAY),
                )
            ),
        )
        .withColumn(
            "next",
            F.when(
                F.lead(event_time).over(device_window) - event_time <= gap,
                F.lead("from").over(device_window),
            ),
        )
        .filter(day == F.floor(event_time / SECONDS_PER_DAY))
        .select(
            "from",
            F.stack(F.lit(2), "next", F.lit(1).cast("bigint"), "from", "repeats").alias(
                "to", "switches"
            ),
        )
    )
    switches = (
        transitions.filter("to IS NOT NULL AND switches > 0")
        .groupBy("from", "to")
        .agg(*sum_columns("switches"))
    )
    return switches.select(
        *[
            F.element_at(F.lit(rules.all_labels), F.col(side)).alias(f"{side}_category")
            for side in ("from", "to")
        ],
        "switches",
        (F.col("switches") / F.sum("switches").over(Window.partitionBy("from"))).alias(
            "share"
        ),
    )
