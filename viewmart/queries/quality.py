"""Completeness and data quality reports for the viewing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import audit, line_audit
from viewmart.plans.ingest import apply_quality_gate
from viewmart.queries import sql_parts as sql
from viewmart.queries.usage import CATEGORIZE_APPS_SQL, categorize_apps
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, viewing_log


def preview_rows(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first 20 rows of the categorised log, ordered by date and record ID."""
    return audit.preview(categorize_apps(spark, sf_dir, rules), ["Date", "record_id"])


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY Date, record_id))::INT AS row_no, * FROM ({CATEGORIZE_APPS_SQL})
QUALIFY row_no <= 20
"""


def stage_row_counts(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows at each pipeline stage, from the log to the profile."""
    return audit.stage_counts(viewing_log(spark, sf_dir), rules)


STAGE_ROW_COUNTS_SQL = f"""
SELECT 'merged' AS stage, count(*) AS row_count FROM viewing_log
UNION ALL SELECT 'by_category_day', count(*) FROM (SELECT DISTINCT contract, {sql.CATEGORY}, log_date FROM viewing_log)
UNION ALL SELECT 'by_day', count(*) FROM (SELECT DISTINCT contract, log_date FROM viewing_log)
UNION ALL SELECT 'summary', count(*) FROM (SELECT DISTINCT contract FROM viewing_log)
UNION ALL SELECT 'profile', count(DISTINCT contract) FROM viewing_log
"""


def duration_reconciliation(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each day's input duration against its null-contract, unmapped-app and profiled totals."""
    return audit.reconcile_durations(viewing_log(spark, sf_dir), rules)


DURATION_RECONCILIATION_SQL = f"""
SELECT Date, input_total, no_contract_total, input_total - no_contract_total - profiled_total AS other_app_total,
       profiled_total
FROM (SELECT log_date AS Date, {sql.ALL_APPS_TOTAL} AS input_total,
             coalesce(sum(total_duration) FILTER (contract IS NULL), 0)::BIGINT AS no_contract_total,
             coalesce(sum(total_duration) FILTER (contract IS NOT NULL AND {sql.IS_MAPPED_APP}), 0)::BIGINT AS profiled_total
      FROM viewing_log GROUP BY ALL)
"""


def unmapped_app_report(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report app names that are not mapped to a category in the taxonomy."""
    return audit.unmapped_apps(viewing_log(spark, sf_dir), rules)


UNMAPPED_APP_REPORT_SQL = f"""
SELECT app_name AS AppName, count(*) AS records, count(DISTINCT contract) AS contracts,
       {sql.ALL_APPS_TOTAL} AS total_duration, min(log_date) AS first_seen, max(log_date) AS last_seen,
       CASE WHEN regexp_full_match(app_name, '[ -~]*')
             AND regexp_full_match(upper(app_name), ' *(KPLUS|RELAX|FIMS|CHILD|SPORT|CHANNEL|VOD) *')
            THEN upper(trim(app_name)) END AS likely_app
FROM viewing_log WHERE NOT coalesce({sql.IS_MAPPED_APP}, false) GROUP BY app_name
"""


def log_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run quality checks on each day, release or quarantine its rows, and return the check results."""
    return apply_quality_gate(
        viewing_log(spark, sf_dir), generate_scratch_path(spark, "gate")
    )


LOG_QUALITY_GATE_SQL = """
WITH marked AS (
    SELECT *, contract IS NULL OR contract = '' AS no_contract, app_name IS NULL OR app_name = '' AS no_app,
           total_duration IS NULL OR total_duration < 0 OR total_duration > 86400 AS no_duration
    FROM viewing_log),
days AS (
    SELECT log_date AS Date, count(*) AS records, count(*) FILTER (no_contract) AS bad_contract,
           count(*) FILTER (no_app) AS bad_app, count(*) FILTER (no_duration) AS bad_duration,
           count(*) FILTER (no_contract OR no_app OR no_duration) AS faulty,
           count(*) - count(DISTINCT record_id) AS repeats, count(*) FILTER (started_at::DATE < log_date) AS late
    FROM marked GROUP BY ALL)
SELECT *, faulty * 20 <= records AND records * 2 >= avg(records) OVER () AS passed FROM days
"""


def daily_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each daily JSON file, including days whose file is missing or empty."""
    return line_audit.records_per_day(
        read_table(spark, sf_dir, "json_log_lines"), "json"
    )


DAILY_ROW_COUNTS_SQL = f"""
WITH lines AS {sql.daily_lines_sql("json")},
days AS (SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS Date FROM lines)
SELECT Date, count(line_text) > 0 AS file_found, count(*) FILTER (trim(line_text, ' ') <> '') AS records
FROM days LEFT JOIN lines ON log_date = Date GROUP BY ALL
"""


def json_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each file's lines by validation result: valid, blank, malformed, missing field or type mismatch."""
    return line_audit.audit_lines(read_table(spark, sf_dir, "json_log_lines"))


JSON_LINE_AUDIT_SQL = f"""
SELECT file_name,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN {sql.JSON_OBJECT} IS NULL THEN 'broken'
            WHEN payload IS NULL THEN 'no_source'
            WHEN coalesce(json_type(payload, '$.Contract'), 'NULL') = 'NULL' THEN 'no_contract'
            WHEN json_type(payload, '$.Contract') <> 'VARCHAR' THEN 'contract_type'
            WHEN json_type(payload, '$.TotalDuration') <> 'NULL' AND {sql.STRICT_DURATION} IS NULL THEN 'duration_type'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM (SELECT *, {sql.JSON_PAYLOAD} AS payload FROM json_log_lines) GROUP BY ALL
"""


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the payload's fields and types in each daily file, with the date each combination first appeared."""
    return line_audit.schema_drift(read_table(spark, sf_dir, "json_log_lines"))


JSON_SCHEMA_DRIFT_SQL = f"""
WITH members AS (
    SELECT log_date, unnest(json_keys(payload)) AS field_name, unnest(payload -> '$.*')::VARCHAR AS text
    FROM {sql.JSON_RECORDS}),
counts AS (
    SELECT log_date AS Date, field_name,
           CASE WHEN coalesce(text, 'null') = 'null' THEN 'null' WHEN text IN ('true', 'false') THEN 'boolean'
                WHEN text LIKE '"%' THEN 'string' WHEN text LIKE '[%' THEN 'array' WHEN text LIKE '{{%' THEN 'object'
                WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer' ELSE 'fraction' END AS json_type,
           count(*) AS line_count
    FROM members GROUP BY ALL)
SELECT *, min(Date) OVER (PARTITION BY field_name, json_type) AS first_seen FROM counts
"""
