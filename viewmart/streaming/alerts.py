"""Alerts for contracts that reach high engagement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import mapped_duration, sum_or_zero
from viewmart.functions.dates import month_start
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import read_or_empty
from viewmart.sources.state_table import StateTable
from viewmart.streaming.runtime import StreamJob, cached, merge_into_table

_KEYS = ["month_start", "Contract"]
_TOTALS_SCHEMA = (
    "Contract string, Date date, seconds bigint, alerted boolean, month_start date"
)
_ALERT_SCHEMA = (
    "month_start date, Contract string, alert_date date, running_total bigint"
)


def raise_tier_alerts(
    log: DataFrame,
    path: str,
    *,
    whole_days: bool = True,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Append an alert to ``<path>/alerts`` when a contract's monthly total first exceeds the high threshold.

    Days must arrive in order. Unless ``whole_days`` guarantees that batches contain complete days, the latest day stays
    open and its alerts are deferred until a later day arrives, because its remaining rows could still reduce a total.

    Running totals are partitioned by month, so a batch rewrites only the affected months. Each batch writes its alerts
    to its own folder before committing its totals, which makes retries idempotent.
    """
    spark = log.sparkSession
    totals_table = StateTable(spark, path, _TOTALS_SCHEMA, partition_by="month_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_days = [
            day
            for _, day in batch_df.groupBy("month_start").agg(F.max("Date")).collect()
        ]
        if previous_open_day := totals_table.progress().get("open_day"):
            latest_days.append(date.fromisoformat(previous_open_day))
        months = {day.replace(day=1) for day in latest_days}
        open_day = None if whole_days else max(latest_days, default=None)
        is_open = (F.col("Date") == F.lit(open_day)).eqNullSafe(True)

        daily_df = (
            drop_null_contracts(batch_df)
            .groupBy(*_KEYS, "Date")
            .agg(sum_or_zero("seconds").alias("seconds"))
        )
        combined_df = daily_df.withColumn("alerted", F.lit(False)).unionByName(
            totals_table.read(months)
        )
        with cached(
            _update_running_totals(combined_df.filter(~is_open), rules.high_above)
        ) as totals_df:
            exceeded_threshold = F.col("alert_date").isNotNull()
            alerts_df = totals_df.filter(exceeded_threshold & ~F.col("alerted")).select(
                *_KEYS, "alert_date", "running_total"
            )
            alerts_df.write.mode("overwrite").parquet(f"{path}/alerts/batch={batch_id}")
            closed_df = totals_df.select(
                *_KEYS,
                "seconds",
                (F.col("alerted") | exceeded_threshold).alias("alerted"),
            )
            state_df = closed_df.unionByName(
                combined_df.filter(is_open), allowMissingColumns=True
            )
            totals_table.commit(
                state_df, months, batch=batch_id, open_day=str(open_day or "")
            )

    usage_df = log.select(
        month_start(), "Contract", "Date", mapped_duration(rules).alias("seconds")
    )
    query = merge_into_table(usage_df, totals_table, process_batch, interval)
    return StreamJob(
        [query],
        lambda: read_or_empty(spark, f"{path}/alerts", _ALERT_SCHEMA).drop("batch"),
    )


def _update_running_totals(daily_df: DataFrame, threshold: int) -> DataFrame:
    """Add daily totals to each stored monthly total (null ``Date``) and find the first day it exceeds the threshold."""
    running_total = F.col("running_total")
    cumulative_window = Window.partitionBy(*_KEYS).orderBy(F.asc_nulls_first("Date"))
    date_above_threshold = F.when(running_total > threshold, F.col("Date"))
    return (
        daily_df.withColumn("running_total", F.sum("seconds").over(cumulative_window))
        .groupBy(*_KEYS)
        .agg(
            F.sum("seconds").alias("seconds"),
            F.bool_or("alerted").alias("alerted"),
            F.min(date_above_threshold).alias("alert_date"),
            F.min_by(running_total, date_above_threshold).alias("running_total"),
        )
    )
