"""Incremental sessionization of streaming log records by device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from viewmart.functions.dates import week_start
from viewmart.operators.plays import SESSION_GAP_SECONDS, merge_intervals
from viewmart.sources.state_table import StateTable
from viewmart.streaming.runtime import StreamJob, merge_into_table
from viewmart.streaming.usage import is_on_time
from viewmart.window import ReportingWindow

_SCHEMA = (
    "device_id bigint, first_start timestamp_ntz, last_start timestamp_ntz, records bigint, total_duration bigint, "
    "week_start date"
)


def keep_device_sittings(
    log: DataFrame,
    path: str,
    *,
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamJob:
    """Group each device's on-time records into sessions with at most ``gap`` seconds between consecutive starts.

    Spark's session windows either emit a session only after it closes or keep all sessions in state indefinitely.
    This job uses the output table as its state instead, merging each micro-batch with the weekly partitions it can
    affect. Open sessions are therefore visible, a late record can merge the sessions before and after it, and older
    partitions are neither read nor written.
    """
    table = StateTable(log.sparkSession, path, _SCHEMA, partition_by="week_start")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookback_start = F.min("first_start") - F.make_dt_interval(secs=F.lit(gap))
        first_week, last_day = batch_df.agg(
            week_start(lookback_start.cast("date")), F.max("last_start").cast("date")
        ).first()
        if first_week:
            date_range = ReportingWindow(
                first_week, max([last_day, *table.partitions()])
            )
            weeks = date_range.days[::7]
            table.commit(
                _merge_sessions(
                    table.read(weeks).drop("week_start").unionByName(batch_df), gap
                ),
                weeks,
                batch=batch_id,
            )

    initial_sessions = log.filter(is_on_time() & F.col("device_id").isNotNull()).select(
        "device_id",
        F.col("started_at").alias("first_start"),
        F.col("started_at").alias("last_start"),
        F.lit(1).alias("records"),
        F.coalesce("TotalDuration", F.lit(0)).alias("total_duration"),
    )
    return StreamJob(
        [merge_into_table(initial_sessions, table, merge_batch, interval)],
        lambda: table.read().drop("week_start"),
    )


def _merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each device's sessions at most ``gap`` seconds apart and derive ``week_start`` from ``last_start``."""
    sum_cols = ["records", "total_duration"]
    intervals = sessions.withColumns(
        {
            "start": to_micros(F.col("first_start")),
            "end": to_micros(F.col("last_start")),
        }
    )
    first_start = from_micros(F.col("start"))
    last_start = from_micros(F.col("end"))
    return merge_intervals(
        intervals, "device_id", gap * MICROS_PER_SECOND, sum_cols
    ).select(
        "device_id",
        first_start.alias("first_start"),
        last_start.alias("last_start"),
        *sum_cols,
        week_start(last_start.cast("date")),
    )
