"""Readers for source tables stored as ``<name>.parquet``, with columns renamed to the library's conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.sources.daily_files import build_file_stream_reader

_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "viewing_log": (
        "record_id bigint, contract string, app_name string, total_duration bigint, log_date date, "
        "device_id bigint, started_at timestamp_ntz"
    ),
    "json_log_lines": _LINES_SCHEMA,
    "csv_log_lines": _LINES_SCHEMA,
    "late_records": (
        "record_id bigint, revision int, log_date date, sent_at timestamp_ntz, "
        "_source struct<AppName string, TotalDuration bigint, Contract string, Quality string>"
    ),
    "summary_exports": (
        "export_id bigint, period_start date, period_end date, contract string, tv_duration bigint, "
        "movie_duration bigint, child_duration bigint, sport_duration bigint, relax_duration bigint"
    ),
    "report_requests": "request_id bigint, contract string, start_day string, end_day string",
    "subscribers": (
        "contract string, area string, plan_name string, signed_on date, cancelled_on date, previous_contract string"
    ),
    "app_taxonomy": "rule_id bigint, app_name string, category string, valid_from date",
}

# Maps stored column names to the names used by operators and reports.
REPORT_NAMES = {
    "contract": "Contract",
    "app_name": "AppName",
    "total_duration": "TotalDuration",
    "log_date": "Date",
    "category": "Category",
    "tv_duration": "TVDuration",
    "movie_duration": "MovieDuration",
    "child_duration": "ChildDuration",
    "sport_duration": "SportDuration",
    "relax_duration": "RelaxDuration",
}
_STORED_NAMES = {report: stored for stored, report in REPORT_NAMES.items()}


def with_report_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[REPORT_NAMES.get(column, column) for column in df.columns])


def with_stored_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[_STORED_NAMES.get(column, column) for column in df.columns])


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a source table from a data folder, using its declared schema to avoid schema inference."""
    return with_report_names(
        spark.read.schema(SCHEMAS[table_name]).parquet(f"{folder}/{table_name}.parquet")
    )


def viewing_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log archive: ``record_id, Contract, AppName, TotalDuration, Date, device_id, started_at``."""
    return read_table(spark, folder, "viewing_log")


def mobile_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the mobile and browser feed, which has the same schema as the log archive."""
    return with_report_names(
        spark.read.schema(SCHEMAS["viewing_log"]).parquet(
            f"{folder}/mobile_log.parquet"
        )
    )


def stream_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log archive. The braces make the path a glob pattern, so it can be either a file or a folder."""
    return stream_table(spark, f"{folder}/{{viewing_log.parquet}}", "viewing_log")


def stream_table(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` and its subfolders, using the named table's schema."""
    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", "true")
    )
    return with_report_names(reader.parquet(input_path))
