"""Streaming usage aggregations by contract, playback hour and service area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.categories import measure_sums, sum_or_zero, sum_columns
from viewmart.functions.clock import SECONDS_PER_HOUR, from_seconds, to_seconds
from viewmart.functions.dates import week_start
from viewmart.functions.day_masks import day_block, day_mask
from viewmart.operators.parsing import LOG_COLUMNS, parse_json_lines
from viewmart.operators.profiles import with_taste
from viewmart.operators.usage import (
    categorize,
    extract_rejects,
    summarize_with_rejects,
    drop_null_contracts,
)
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.daily_files import stream_lines
from viewmart.sources.keyed_table import KeyedTable
from viewmart.sources.state_table import StateTable
from viewmart.streaming.runtime import (
    StreamJob,
    upsert_running_totals,
    append_to_table,
    cached,
    merge_into_table,
)

MAX_LATENESS_DAYS = 7

_PROFILE_SCHEMA = (
    "Contract string, first_day date, last_day date, active_days bigint, "
    "Most_Watch string, Customer_Taste string, Type_Contract string"
)
_HOUR_SCHEMA = "hour_start timestamp_ntz, Category string, records bigint, total_duration bigint, week_start date"
_AREA_SCHEMA = "window_end date, area string, records bigint, total_duration bigint"


def is_on_time(days: int = MAX_LATENESS_DAYS) -> Column:
    """Check whether playback started on ``Date`` or at most ``days`` days earlier; false if ``started_at`` is null."""
    return (
        F.datediff("Date", F.col("started_at").cast("date"))
        .between(0, days)
        .eqNullSafe(True)
    )


def _build_usage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("records"),
        sum_or_zero("TotalDuration").alias("total_duration"),
    ]


def keep_usage_summary(
    spark: SparkSession,
    log_folder: str,
    path: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Stream a folder of daily JSON files and upsert each contract's measures and record count into a ``KeyedTable``.

    Malformed lines are counted under the null contract and also written to ``<path>/quarantine``.
    """
    table = KeyedTable.at(
        spark, path, f"Contract string, {rules.measure_schema}, records bigint"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            summarize_with_rejects(parse_json_lines(batch_df, rules), rules)
        ) as summary:
            extract_rejects(summary).write.mode("overwrite").parquet(
                f"{path}/quarantine/batch={batch_id}"
            )
            combined = summary.unionByName(
                table.rows_for(summary), allowMissingColumns=True
            )
            table.upsert(
                combined.groupBy("Contract").agg(
                    *sum_columns(*rules.measures, "records")
                ),
                batch=batch_id,
            )

    lines = stream_lines(spark, log_folder, "json", files_per_batch)
    return StreamJob(
        [merge_into_table(lines, table, merge_batch, interval)], table.read
    )


def keep_contract_profiles(
    log: DataFrame,
    path: str,
    *,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain a cumulative profile for each contract in a ``KeyedTable``, regardless of row arrival order.

    In addition to its attributes, each profile stores measure totals and an active-day bitmask per 64-day block.
    Bitmasks are merged with bitwise OR, so a day that spans micro-batches is counted once and each batch can be
    partially aggregated before the shuffle.
    """
    block_type = f"struct<block int, days bigint, first_day date, last_day date, {rules.measure_schema}>"
    table = KeyedTable.at(
        log.sparkSession, path, f"{_PROFILE_SCHEMA}, blocks array<{block_type}>"
    )
    aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        *sum_columns(*rules.measures),
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = F.col("Date")
        batch_blocks = batch_df.groupBy("Contract", day_block(day).alias("block")).agg(
            day_mask(day).alias("days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            *measure_sums(rules),
        )
        with cached(batch_blocks):
            combined = batch_blocks.unionByName(
                table.rows_for(batch_blocks).select("Contract", F.inline("blocks"))
            )
            merged_blocks = combined.groupBy("Contract", "block").agg(
                F.bit_or("days").alias("days"), *aggs
            )
            usage = merged_blocks.groupBy("Contract").agg(
                *aggs,
                F.sum(F.bit_count("days")).alias("active_days"),
                F.collect_list(F.struct(merged_blocks.columns[1:])).alias("blocks"),
            )
            table.upsert(with_taste(usage, rules), batch=batch_id)

    stream_df = drop_null_contracts(log).select(LOG_COLUMNS)
    return StreamJob(
        [merge_into_table(stream_df, table, merge_batch, interval)],
        lambda: table.read().drop("blocks"),
    )


def keep_hourly_usage(
    log: DataFrame,
    path: str,
    *,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain record counts and total duration by category and playback start hour, regardless of row arrival order.

    On-time rows are aggregated into hourly buckets; all other rows are appended to ``<path>/set_aside``.
    """
    table = StateTable(log.sparkSession, path, _HOUR_SCHEMA, partition_by="week_start")
    start_secs = to_seconds(F.col("started_at"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.groupBy(
            from_seconds(start_secs - start_secs % SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "Category",
        )
        increments = by_hour.agg(*_build_usage_aggregates()).select(
            "*", week_start(F.col("hour_start").cast("date"))
        )
        upsert_running_totals(
            table, increments, ["week_start", "hour_start", "Category"], batch_id
        )

    on_time_df = categorize(log.filter(is_on_time()), rules).select(
        "started_at", "Category", "TotalDuration"
    )
    usage_query = merge_into_table(on_time_df, table, merge_batch, interval)
    rejects_job = append_to_table(
        log.filter(~is_on_time()), f"{path}/set_aside", interval
    )
    return StreamJob(
        [usage_query, *rejects_job.queries], lambda: table.read().drop("week_start")
    )


def keep_area_windows(
    log: DataFrame,
    subscribers: DataFrame,
    path: str,
    *,
    length: int = 7,
    interval: str | None = None,
) -> StreamJob:
    """Maintain record counts and total duration by service area over ``length``-day windows that slide by one day.

    The subscriber table is too large to broadcast reliably, and a stream-static join would cause skew by sending all
    rows for a high-volume contract to one task. Each micro-batch is therefore pre-aggregated by contract and day
    before the join.
    """
    table = StateTable(log.sparkSession, path, _AREA_SCHEMA)
    sum_exprs = sum_columns("records", "total_duration")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.groupBy("Contract", "Date")
            .agg(*_build_usage_aggregates())
            .join(subscribers.select("Contract", "area"), "Contract", "left")
            .groupBy("Date", "area")
            .agg(*sum_exprs)
            .withColumn(
                "window_end",
                F.explode(F.sequence("Date", F.date_add("Date", length - 1))),
            )
            .groupBy("window_end", "area")
            .agg(*sum_exprs)
        )
        upsert_running_totals(table, increments, ["window_end", "area"], batch_id)

    stream_df = log.select("Contract", "Date", "TotalDuration")
    return StreamJob(
        [merge_into_table(stream_df, table, merge_batch, interval)], table.read
    )
