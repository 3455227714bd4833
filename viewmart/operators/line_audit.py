"""Data quality checks on raw JSON log lines, before a schema is applied.

``archived`` is a table of log files, with one row of ``line_id, file_name, line_text`` per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_or_zero
from viewmart.functions.evaluation import with_pushdown_barrier
from viewmart.functions.json_lines import (
    is_blank,
    is_json_object,
    json_type,
    extract_raw_text,
)
from viewmart.operators.parsing import OK, with_payload
from viewmart.operators.usage import drop_null_contracts
from viewmart.sources.daily_files import parse_file_date


def _filter_daily_files(rows: DataFrame, extension: str) -> DataFrame:
    file_date = with_pushdown_barrier(parse_file_date(F.col("file_name"), extension))
    return rows.withColumn("Date", file_date).filter(F.col("Date").isNotNull())


def daily_lines(archived: DataFrame, extension: str) -> DataFrame:
    """Return ``Date, line`` from a table of ``file_name, line_text``, keeping only daily files."""
    return _filter_daily_files(archived, extension).select(
        "Date", F.col("line_text").alias("line")
    )


def records_per_day(archived: DataFrame, extension: str) -> DataFrame:
    """Return ``Date, file_found, records`` for each day from the first daily file to the last, ignoring blank lines."""
    counts = (
        archived.groupBy("file_name")
        .agg(F.count_if(~is_blank(F.col("line_text"))).alias("records"))
        .transform(_filter_daily_files, extension)
    )
    # The unpartitioned window only processes one row per file; each covers its own date and any missing dates after it.
    end_date = F.coalesce(
        F.date_sub(F.lead("Date").over(Window.orderBy("Date")), 1), "Date"
    )
    days = counts.withColumn("until", end_date).select(
        "records", F.posexplode(F.sequence("Date", "until"))
    )
    file_found = F.col("pos") == 0
    record_count = F.when(file_found, F.col("records")).otherwise(0)
    return days.select(
        F.col("col").alias("Date"),
        file_found.alias("file_found"),
        record_count.alias("records"),
    )


def audit_lines(archived: DataFrame) -> DataFrame:
    """Count lines by ``file_name`` and first failed check, and report the first ``line_id`` in each group."""
    line = F.col("line")
    parsed = with_payload(
        archived.withColumnRenamed("line_text", "line"),
        "struct<Contract variant, TotalDuration variant>",
    )
    typed = parsed.withColumn("contract_type", json_type(F.col("payload.Contract")))
    parse_error = (
        F.when(is_blank(line), "blank")
        .when(is_json_object(line), "no_source")
        .otherwise("broken")
    )
    status = (
        F.when(F.col("payload").isNull(), parse_error)
        .when(F.col("contract_type") == "null", "no_contract")
        .when(F.col("contract_type") != "string", "contract_type")
        .when(
            ~json_type(F.col("payload.TotalDuration")).isin("null", "integer"),
            "duration_type",
        )
        .otherwise(OK)
    )
    return typed.groupBy("file_name", status.alias("verdict")).agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def schema_drift(archived: DataFrame) -> DataFrame:
    """Count each daily file's payload members by name and JSON type, with the date each pair first appeared."""
    members = with_payload(
        archived.withColumnRenamed("line_text", "line"), "map<string, variant>"
    ).select("file_name", "line", F.explode("payload").alias("field_name", "value"))
    # A variant cannot distinguish integers beyond 64 bits from fractions, so these rare members are reparsed as text.
    raw_text = F.from_json("line", "_source map<string, string>")["_source"][
        F.col("field_name")
    ]
    number_type = F.when(raw_text.rlike(r"\A-?[0-9]+\z"), "integer").otherwise(
        "fraction"
    )
    type_name = F.col("kind")
    counts = (
        members.withColumn("kind", json_type(F.col("value")))
        .groupBy(
            "file_name",
            "field_name",
            F.when(type_name == "number", number_type)
            .otherwise(type_name)
            .alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"))
        .transform(_filter_daily_files, "json")
        .select("Date", "field_name", "json_type", "line_count")
    )
    return counts.withColumn(
        "first_seen", F.min("Date").over(Window.partitionBy("field_name", "json_type"))
    )


def compare_coerced_usage(lines: DataFrame) -> DataFrame:
    """Compare each contract's integer-only duration total with the total after coercing fractional and quoted numbers."""
    payloads = with_payload(
        lines, "struct<Contract string, TotalDuration variant>"
    ).select(
        extract_raw_text(F.col("payload"), F.col("line"), "Contract").alias("Contract"),
        "payload.TotalDuration",
    )
    duration = F.col("TotalDuration")
    type_name = F.col("kind")
    duration_text = duration.cast("string")
    is_coercible = (type_name == "number") | (
        (type_name == "string") & duration_text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    )
    durations = (
        drop_null_contracts(payloads)
        .withColumn("kind", json_type(duration))
        .select(
            "Contract",
            F.when(type_name == "integer", duration.cast("bigint")).alias("strict"),
            F.when(is_coercible, duration.cast("double")).alias("recovered"),
        )
    )
    return durations.groupBy("Contract").agg(
        sum_or_zero("strict").alias("strict_total"),
        (sum_or_zero("strict") + sum_or_zero("recovered")).alias("widened_total"),
        F.count("recovered").alias("recovered_records"),
    )
