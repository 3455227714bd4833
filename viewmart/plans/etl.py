"""ETL jobs that read a window of daily log files and write summaries and profiles to CSV and a database.

Each job scans the logs once. Its per-contract aggregate is materialized in the shared scratch space and reused for
every sink and reported count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.categories import measure_sums, sum_or_zero
from viewmart.operators import profiles
from viewmart.operators.audit import count_category_days
from viewmart.operators.parsing import OK, parse_csv_lines, parse_json_lines
from viewmart.operators.usage import categorize, extract_rejects, summarize_with_rejects
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.csv_exports import CsvExport
from viewmart.sources.daily_files import DailyFiles
from viewmart.sources.database import Database
from viewmart.sources.files import contains
from viewmart.sources.parquet_tables import replace_partitions, replace_table
from viewmart.sources.scratch import materialize
from viewmart.window import ReportingWindow, day_to_text

logger = logging.getLogger(__name__)

# The database tables that downstream reports read.
PROFILE_TABLE = "CONTRACTS"
SUMMARY_TABLE = "etl_log_content"
KEYLESS_TABLE = "etl_log_content_most_watch"


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, reported row counts and skipped days."""

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    skipped_days: list[date] = field(default_factory=list)


def _prepare(
    spark: SparkSession,
    log_folder: str,
    window: ReportingWindow,
    targets: Sequence[CsvExport | str],
    skip_missing: bool,
    extension: str = "json",
) -> DailyFiles:
    """Find the window's files and validate the output targets, so a bad request fails before any processing."""
    daily_files = DailyFiles.find(spark, log_folder, extension, window, skip_missing)
    folders = [
        target if isinstance(target, str) else target.folder for target in targets
    ]
    for parent, child in [*product(folders, [log_folder]), *permutations(folders, 2)]:
        if contains(spark, parent, child):
            raise ValueError(
                f"the logs and the outputs need a folder each, but {parent} would hold {child}"
            )
    for target in targets:
        if isinstance(target, CsvExport):
            target.check_target(spark)
    return daily_files


def read_json_logs(files: DailyFiles, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read JSON log files. A line without a parseable payload becomes a record with all payload fields null."""
    return parse_json_lines(files.lines(), rules).drop("status", "rejected_line")


def run_contract_profile(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    database: Database,
    wide_export: CsvExport,
    summary_export: CsvExport,
    table: str = PROFILE_TABLE,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Profile every contract, export the wide profile and the usage summary, and append the profile to the database.

    The append runs last, so an earlier failure leaves the table unchanged. Returns the table read back after writing.
    """
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(
        spark, log_folder, window, [wide_export, summary_export], skip_missing
    )

    usage = materialize(
        profiles.window_usage(read_json_logs(files, rules), window, rules), "usage"
    )
    profile = profiles.build_profiles(usage, window.length, rules)
    wide_export.write(profiles.wide(profile, rules))
    summary_export.write(usage.select("Contract", *rules.measures))
    database.append(profiles.select_keyed(profile), table)
    stored = database.query(
        spark,
        f"SELECT * FROM {table}",
        "ActiveNess",
        database.even_cuts(profile, "ActiveNess"),
    )
    return JobResult(stored, skipped_days=files.skipped)


def run_usage_summary(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    database: Database,
    export: CsvExport,
    table: str = SUMMARY_TABLE,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Export viewing time per contract and append it to the database.

    Reports the record count of each file, with the total under ``all``.
    """
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(spark, log_folder, window, [export], skip_missing)

    by_contract_or_day = read_json_logs(files, rules).groupingSets(
        [["Contract"], ["Date"]], "Contract", "Date"
    )
    aggregated = materialize(
        by_contract_or_day.agg(*measure_sums(rules), F.count("*").alias("records")),
        "usage",
    )
    daily_counts = dict(
        aggregated.filter(F.col("Date").isNotNull()).select("Date", "records").collect()
    )
    counts = {day_to_text(day): daily_counts.get(day, 0) for day in files.days} | {
        "all": sum(daily_counts.values())
    }
    logger.info("records per file: %s", counts)

    summary = aggregated.filter(F.col("Date").isNull()).select(
        "Contract", *rules.measures
    )
    export.write(summary)
    database.append(summary, table)
    return JobResult(summary, counts, files.skipped)


def run_keyless_profile(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    database: Database,
    export: CsvExport,
    table: str = KEYLESS_TABLE,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Export profiles without the contract key and append them to the database.

    Reports row counts for the ``merged`` and ``daily_sums`` stages.
    """
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(spark, log_folder, window, [export], skip_missing)

    metrics = {"merged": F.count("*"), "daily_sums": count_category_days(window, rules)}
    aggregates = [
        *profiles.usage_aggregates(window, rules),
        *[count.alias(name) for name, count in metrics.items()],
    ]
    usage = materialize(
        categorize(read_json_logs(files, rules), rules)
        .groupBy("Contract")
        .agg(*aggregates),
        "usage",
    )
    counts = (
        usage.agg(*[sum_or_zero(name).alias(name) for name in metrics]).first().asDict()
    )
    logger.info("rows per stage: %s", counts)

    profile = profiles.select_keyless(
        profiles.build_profiles(usage, window.length, rules)
    )
    export.write(profile)
    database.append(profile, table)
    return JobResult(profile, counts, files.skipped)


def run_wide_profile(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    export: CsvExport,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Export each contract's measures and attributes, then read back and return the export."""
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(spark, log_folder, window, [export], skip_missing)
    profile = profiles.wide(
        profiles.window_profiles(read_json_logs(files, rules), window, rules), rules
    )
    export.write(profile)
    return JobResult(export.read(spark, profile.schema), skipped_days=files.skipped)


def run_activeness(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Compute each contract's activeness. Skipped and empty days still count in the denominator."""
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(spark, log_folder, window, [], skip_missing)
    activeness = profiles.contract_activeness(
        read_json_logs(files, rules), window, rules
    )
    return JobResult(activeness, skipped_days=files.skipped)


def run_csv_summary(
    spark: SparkSession,
    log_folder: str,
    start_day: str,
    end_day: str,
    *,
    export: CsvExport,
    table_path: str,
    quarantine_path: str,
    skip_missing: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> JobResult:
    """Sum viewing time from CSV logs, quarantine rejects by day, export the summary and return the stored table."""
    window = ReportingWindow.parse(start_day, end_day)
    files = _prepare(
        spark,
        log_folder,
        window,
        [export, table_path, quarantine_path],
        skip_missing,
        "csv",
    )

    aggregated = materialize(
        summarize_with_rejects(parse_csv_lines(files.lines()), rules), "usage"
    )
    summary = aggregated.filter(F.col("status") == OK).select(
        "Contract", *rules.measures
    )
    replace_partitions(
        extract_rejects(aggregated),
        quarantine_path,
        ["Date"],
        [(day,) for day in files.days],
    )
    export.write(summary)
    return JobResult(replace_table(summary, table_path), skipped_days=files.skipped)
