"""Reports on incremental loads, duplicates and late-arriving corrections, and their impact on stored results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators import corrections, parsing
from viewmart.operators.line_audit import daily_lines
from viewmart.operators.windows import get_log_window
from viewmart.plans.incremental import CorrectedLog, SlidingSummary
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, viewing_log


def flatten_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the payload of late-arriving records into top-level columns."""
    return parsing.flatten_source(read_table(spark, sf_dir, "late_records"))


FLATTEN_SOURCE_SQL = (
    "SELECT record_id, revision, log_date AS Date, sent_at, _source.* FROM late_records"
)


def union_days(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the archived log with the parsed JSON lines. Overlapping days are not deduplicated."""
    json_log = parsing.parse_json_lines(
        daily_lines(read_table(spark, sf_dir, "json_log_lines"), "json"), rules
    )
    return parsing.union_logs([viewing_log(spark, sf_dir), json_log]).select(
        "record_id", *parsing.LOG_COLUMNS
    )


UNION_DAYS_SQL = f"""
SELECT record_id, contract AS Contract, app_name AS AppName, total_duration AS TotalDuration, log_date AS Date
FROM viewing_log
UNION ALL SELECT NULL, contract, app_name, total_duration, log_date FROM {sql.JSON_RECORDS}
"""


def union_log_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the daily and late feeds into one flat table without merging or dropping rows."""
    feeds = {
        "daily": viewing_log(spark, sf_dir),
        "late": read_table(spark, sf_dir, "late_records"),
    }
    columns = [
        "feed",
        "record_id",
        "Date",
        *parsing.PAYLOAD_FIELDS,
        "device_id",
        "revision",
        "Quality",
    ]
    return (
        parsing.union_feeds(feeds).select(columns).withColumnRenamed("Date", "log_date")
    )


UNION_LOG_FEEDS_SQL = """
SELECT 'daily' AS feed, record_id, log_date, contract AS Contract, app_name AS AppName, total_duration AS TotalDuration,
       device_id, NULL::INT AS revision, NULL::VARCHAR AS Quality
FROM viewing_log
UNION ALL
SELECT 'late', record_id, log_date, _source.Contract, _source.AppName, _source.TotalDuration, NULL, revision,
       _source.Quality
FROM late_records
"""


def incremental_window_summary(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Initialize the 30-day summary as of two days before the archive ends, then update it one day at a time."""
    log = viewing_log(spark, sf_dir)
    last_day = get_log_window(log).end
    summary = SlidingSummary(
        spark, generate_scratch_path(spark, "sliding-summary"), rules
    )
    summary.start(log, last_day - timedelta(days=2))
    summary.advance(log, last_day - timedelta(days=1))
    summary.advance(log, last_day)
    return summary.rows()


INCREMENTAL_WINDOW_SUMMARY_SQL = f"""
SELECT contract AS Contract, {sql.MEASURES}, count(DISTINCT log_date) AS active_days
FROM viewing_log WHERE log_date > {sql.LAST_DAY} - 30 GROUP BY ALL
"""


def late_record_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the log, merge the corrections in two batches split by send date, and return the corrected log."""
    late_records = read_table(spark, sf_dir, "late_records")
    sent_date = F.col("sent_at").cast("date")
    is_first_batch = (
        sent_date
        <= late_records.agg(F.percentile_approx(sent_date, 0.5, 100)).first()[0]
    )
    table = CorrectedLog(spark, generate_scratch_path(spark, "corrected-log"))
    table.start(viewing_log(spark, sf_dir))
    table.apply(late_records.filter(is_first_batch))
    table.apply(late_records.filter(~is_first_batch))
    table.compact()
    return table.rows()


_CORRECTED_LOG = f"""
    (SELECT record_id, 0 AS revision, log_date, contract, app_name, total_duration
     FROM {sql.DEDUPLICATED_LOG} ANTI JOIN late_records USING (record_id)
     UNION ALL
     SELECT record_id, revision, log_date, _source.Contract, _source.AppName, _source.TotalDuration FROM late_records
     QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1 AND _source IS NOT NULL)"""

LATE_RECORD_MERGE_SQL = f"""
SELECT record_id, revision, log_date AS Date, contract AS Contract, app_name AS AppName, total_duration AS TotalDuration
FROM {_CORRECTED_LOG}
"""


def late_record_restatement(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly totals and tiers restated by late-arriving corrections."""
    return corrections.restate_monthly_totals(
        viewing_log(spark, sf_dir), read_table(spark, sf_dir, "late_records"), rules
    )


LATE_RECORD_RESTATEMENT_SQL = f"""
WITH earlier AS (
    SELECT {sql.MONTH} AS month_start, contract, {sql.MAPPED_TOTAL} AS total FROM {sql.DEDUPLICATED_LOG} GROUP BY ALL),
later AS (
    SELECT {sql.MONTH} AS month_start, contract, {sql.MAPPED_TOTAL} AS total FROM {_CORRECTED_LOG} GROUP BY ALL)
SELECT month_start, contract AS Contract, coalesce(earlier.total, 0) AS total_before,
       coalesce(later.total, 0) AS total_after,
       {sql.tier("total_before")} AS tier_before, {sql.tier("total_after")} AS tier_after
FROM earlier FULL JOIN later USING (month_start, contract)
WHERE contract IS NOT NULL AND total_before <> total_after
"""


def deduplicated_usage(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each contract's total duration and tier before and after deduplication."""
    return corrections.measure_duplicate_impact(viewing_log(spark, sf_dir), rules)


DEDUPLICATED_USAGE_SQL = f"""
WITH raw AS (SELECT contract, count(*) AS n, {sql.MAPPED_TOTAL} AS total FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL),
clean AS (SELECT contract, count(*) AS n, {sql.MAPPED_TOTAL} AS total FROM {sql.DEDUPLICATED_LOG} GROUP BY ALL)
SELECT contract AS Contract, raw.n - coalesce(clean.n, 0) AS dropped_rows, raw.total AS raw_total,
       coalesce(clean.total, 0) AS clean_total,
       {sql.tier("raw_total")} AS raw_tier, {sql.tier("clean_total")} AS clean_tier
FROM raw LEFT JOIN clean USING (contract)
"""
