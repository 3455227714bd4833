"""Reports built from the exported usage summaries, for periods whose raw logs are no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators import exports, usage
from viewmart.operators.profiles import TASTE_COLUMNS, with_taste
from viewmart.operators.windows import get_log_window
from viewmart.plans import marts
from viewmart.plans.incremental import CurrentUsage
from viewmart.plans.star import StarSchema
from viewmart.plans.warehouse import Warehouse
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, HIGH_TIER, Rules
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, viewing_log


def _read_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "summary_exports")


def _build_warehouse(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> Warehouse:
    warehouse = Warehouse(spark, generate_scratch_path(spark, "warehouse"), rules)
    warehouse.import_rows(_read_exports(spark, sf_dir))
    return warehouse


def fill_missing_measures(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate the exported rows and fill null measures with 0."""
    filled_df = usage.fill_null_measures(_read_exports(spark, sf_dir).distinct(), rules)
    return filled_df.select(*filled_df.drop("export_id").columns, "export_id")


FILL_ZERO_SQL = f"SELECT * FROM {sql.EXPORTS}"


def compute_summary_attributes(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute peak and total duration, most-watched category, taste and tier for each distinct exported row."""
    attributes_df = with_taste(fill_missing_measures(spark, sf_dir, rules), rules)
    return attributes_df.select(
        "export_id", "Contract", "peak_duration", "total_duration", *TASTE_COLUMNS
    )


SUMMARY_ATTRIBUTES_SQL = f"""
SELECT export_id, Contract, {sql.PEAK_DURATION} AS peak_duration, {sql.TOTAL_DURATION} AS total_duration, {sql.MOST_WATCH} AS Most_Watch,
       {sql.TASTE} AS Customer_Taste, {sql.tier()} AS Type_Contract
FROM {sql.EXPORTS}
"""


def load_warehouse(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load each period's latest export into a warehouse and return its rows."""
    return _build_warehouse(spark, sf_dir, rules).rows()


WAREHOUSE_SQL = f"SELECT * FROM {sql.WAREHOUSE}"


def transform_warehouse(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the high tier's share of contracts and viewing time per period, without publishing the result."""
    tables = {
        "warehouse": with_taste(
            exports.get_current_snapshot(_read_exports(spark, sf_dir), rules), rules
        )
    }
    return marts.run_procedure(
        spark, marts.TIER_SHARE_PROCEDURE, tables, {"tier": HIGH_TIER}
    )


TIER_SHARE_SQL = f"""
SELECT period_start, period_end, avg(({sql.TOTAL_DURATION} > 50000)::INT) AS contract_share,
       sum(if({sql.TOTAL_DURATION} > 50000, {sql.TOTAL_DURATION}, 0)) / nullif(sum({sql.TOTAL_DURATION}), 0) AS duration_share
FROM {sql.WAREHOUSE} GROUP BY ALL
"""


def publish_mart(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish a de-identified mart of each warehouse row's period and attributes, without contract IDs or measures."""
    mart_path = generate_scratch_path(spark, "keyless-mart")
    return marts.publish(
        _build_warehouse(spark, sf_dir, rules), marts.KEYLESS_PROCEDURE, mart_path
    )


KEYLESS_MART_SQL = f"""
SELECT period_start, period_end, {sql.MOST_WATCH} AS Most_Watch, {sql.TASTE} AS Customer_Taste,
       {sql.tier()} AS Type_Contract
FROM {sql.WAREHOUSE}
"""


def publish_segment_mart(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the warehouse, publish its audience segments and return the mart."""
    return marts.publish_segments(
        _build_warehouse(spark, sf_dir, rules),
        generate_scratch_path(spark, "segment-mart"),
    )


SEGMENT_MART_SQL = f"""
SELECT period_start, period_end, {sql.tier()} AS Type_Contract, {sql.MOST_WATCH} AS Most_Watch,
       count(*) AS contracts, sum({sql.TOTAL_DURATION})::BIGINT AS total_duration
FROM {sql.WAREHOUSE} GROUP BY ALL
"""


def run_warehouse_procedure(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the contracts that watched at least 10,000 seconds in at least three periods."""
    parameters = {"min_total": 10_000, "min_periods": 3}
    warehouse = _build_warehouse(spark, sf_dir, rules)
    mart_path = generate_scratch_path(spark, "steady-contracts")
    return marts.publish(
        warehouse, marts.STEADY_CONTRACTS_PROCEDURE, mart_path, parameters
    )


STEADY_CONTRACTS_SQL = f"""
SELECT Contract, count(*) AS periods, sum({sql.TOTAL_DURATION})::BIGINT AS total_duration,
       first(period_start ORDER BY {sql.TOTAL_DURATION} DESC, period_start) AS best_period_start
FROM {sql.WAREHOUSE} WHERE {sql.TOTAL_DURATION} >= 10000 GROUP BY Contract HAVING count(*) >= 3
"""


def upsert_current_summary(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the exports in two batches, oldest first, into a table with one row per contract."""
    exports_df = _read_exports(spark, sf_dir)
    midpoint_id = exports_df.agg(
        F.shiftright(F.min("export_id") + F.max("export_id"), 1)
    ).first()[0]
    table = CurrentUsage(spark, generate_scratch_path(spark, "current-usage"), rules)
    table.upsert(exports_df.filter(F.col("export_id") <= midpoint_id))
    table.upsert(exports_df.filter(F.col("export_id") > midpoint_id))
    return table.rows()


CURRENT_SUMMARY_SQL = f"""
SELECT Contract, period_end, export_id, {sql.MEASURE_NAMES} FROM {sql.EXPORTS} WHERE Contract IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Contract ORDER BY period_end DESC, export_id DESC) = 1
"""


def tier_history(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each contract's tier history as SCD Type 2 validity intervals and return the table."""
    history_df = exports.build_tier_history(
        exports.get_current_snapshot(_read_exports(spark, sf_dir), rules), rules
    )
    return replace_table(
        history_df, target or generate_scratch_path(spark, "tier-history")
    )


TIER_HISTORY_SQL = f"""
WITH tiers AS (SELECT *, {sql.tier()} AS Type_Contract FROM {sql.WAREHOUSE}),
marked AS (
    SELECT *, lag(Type_Contract) OVER w = Type_Contract AND lag(period_end) OVER w + 1 = period_start AS continues
    FROM tiers WINDOW w AS (PARTITION BY Contract ORDER BY period_start, period_end)),
numbered AS (
    SELECT *, (sum(if(continues, 0, 1)) OVER (PARTITION BY Contract ORDER BY period_start, period_end))::INT AS run_no
    FROM marked)
SELECT Contract, run_no, Type_Contract, first(period_start ORDER BY period_start, period_end) AS valid_from,
       last(period_end ORDER BY period_start, period_end) AS valid_to, count(*) AS periods,
       run_no = max(run_no) OVER (PARTITION BY Contract) AS is_latest
FROM numbered GROUP BY Contract, run_no, Type_Contract
"""


def export_rerun_diff(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the contracts added, removed or changed between each period's two latest exports."""
    return exports.diff_latest_runs(_read_exports(spark, sf_dir), rules)


EXPORT_RERUN_DIFF_SQL = f"""
WITH runs AS (
    SELECT *, [{sql.MEASURE_NAMES}] AS measures, {sql.TOTAL_DURATION} AS total,
           dense_rank() OVER (PARTITION BY period_start, period_end ORDER BY export_id DESC) AS age
    FROM {sql.EXPORTS}
    QUALIFY count(DISTINCT export_id) OVER (PARTITION BY period_start, period_end) > 1 AND Contract IS NOT NULL)
SELECT period_start, period_end, Contract,
       CASE WHEN earlier.total IS NULL THEN 'added' WHEN later.total IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       earlier.total AS old_total, later.total AS new_total
FROM (FROM runs WHERE age = 2) earlier FULL JOIN (FROM runs WHERE age = 1) later
USING (period_start, period_end, Contract)
WHERE earlier.measures IS DISTINCT FROM later.measures
"""


def compute_usage_trend(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each contract's linear trend in monthly viewing time, from the earliest export to the latest log."""
    return exports.usage_trends(
        exports.get_current_snapshot(_read_exports(spark, sf_dir), rules),
        viewing_log(spark, sf_dir),
        rules,
    )


USAGE_TREND_SQL = f"""
WITH sources AS (
    SELECT Contract, month_start, total_duration AS total, 1 AS preference FROM {sql.MONTHLY_PROFILES}
    UNION ALL
    SELECT Contract, if(day(period_start) = 1 AND period_end = last_day(period_start), period_start, NULL),
           {sql.TOTAL_DURATION}, 2
    FROM {sql.WAREHOUSE}),
contracts AS (
    SELECT Contract, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*) - count(month_start) AS other_periods
    FROM sources GROUP BY ALL),
series AS (
    SELECT Contract, date_diff('month', first_month, month_start) AS x, coalesce(arg_min(total, preference), 0) AS y
    FROM contracts JOIN (SELECT DISTINCT month_start FROM sources) ON month_start >= first_month
    LEFT JOIN sources USING (Contract, month_start) GROUP BY ALL)
SELECT Contract, count(x) AS months, first_month, last_month, coalesce(sum(y), 0)::BIGINT AS total_duration,
       (months * sum(x * y) - sum(x) * sum(y)) / nullif(months * sum(x * x) - sum(x) * sum(x), 0) AS change_per_month,
       other_periods
FROM contracts LEFT JOIN series USING (Contract) GROUP BY Contract, first_month, last_month, other_periods
"""


def load_star_schema(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the log into a star schema in two batches split by date, oldest first, and return the joined rows."""
    log_df = viewing_log(spark, sf_dir)
    star = StarSchema(spark, target or generate_scratch_path(spark, "star"), rules)
    log_window = get_log_window(log_df)
    is_first_half = (
        F.col("Date") <= log_window.start + (log_window.end - log_window.start) / 2
    )
    for date_filter in (is_first_half, ~is_first_half):
        star.load(log_df.filter(date_filter), read_table(spark, sf_dir, "subscribers"))
    return star.rows()


# Surrogate keys are excluded because their values depend on load order.
STAR_ROWS_SQL = f"""
SELECT log_date AS Date, v.contract AS Contract, app_name AS AppName, s.contract IS NOT NULL AS registered, area,
       plan_name, {sql.CATEGORY} AS Category, count(*) AS records, {sql.ALL_APPS_TOTAL} AS total_duration
FROM viewing_log v LEFT JOIN subscribers s ON v.contract = s.contract GROUP BY ALL
"""
