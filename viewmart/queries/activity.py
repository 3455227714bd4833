"""Activity reports: active contracts, streaks, cohort retention and usage spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import activity
from viewmart.queries import sql_parts as sql
from viewmart.sources.tables import viewing_log

_ACTIVE_DAYS = f"(SELECT DISTINCT contract, log_date FROM {sql.LOG_WITH_CONTRACT})"


def active_contracts_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active contract counts for each day."""
    return activity.daily_audience(viewing_log(spark, sf_dir))


ACTIVE_CONTRACTS_DAILY_SQL = f"""
SELECT day AS Date, count(DISTINCT contract) FILTER (log_date = day) AS active_1d,
       count(DISTINCT contract) FILTER (log_date > day - 7) AS active_7d, count(DISTINCT contract) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM {sql.CALENDAR} LEFT JOIN {_ACTIVE_DAYS} ON log_date BETWEEN day - 29 AND day GROUP BY day
"""


def activity_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contract's longest streak, longest gap and days since last activity."""
    return activity.streaks(viewing_log(spark, sf_dir))


ACTIVITY_STREAKS_SQL = f"""
WITH islands AS (
    SELECT *, log_date - (row_number() OVER (PARTITION BY contract ORDER BY log_date))::INT AS island
    FROM {_ACTIVE_DAYS}),
runs AS (
    SELECT contract, min(log_date) AS began, max(log_date) AS ended, count(*) AS days,
           min(log_date) - lag(max(log_date)) OVER (PARTITION BY contract ORDER BY island) - 1 AS pause
    FROM islands GROUP BY contract, island)
SELECT contract AS Contract, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
       first(began ORDER BY days DESC, began) AS streak_start, coalesce(max(pause), 0) AS longest_break,
       {sql.LAST_DAY} - max(ended) AS days_idle
FROM runs GROUP BY contract
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly retention rates for cohorts defined by first active week."""
    return activity.weekly_retention(viewing_log(spark, sf_dir))


COHORT_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT contract, {sql.WEEK} AS week FROM {sql.LOG_WITH_CONTRACT}),
cohorts AS (SELECT contract, min(week) AS cohort_week FROM weeks GROUP BY ALL),
grid AS (SELECT *, unnest(generate_series(0, ({sql.LAST_DAY} - cohort_week) // 7))::INT AS weeks_later FROM cohorts)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(week) AS active_contracts,
       count(week) / count(*) AS retention
FROM grid LEFT JOIN weeks ON weeks.contract = grid.contract AND week = cohort_week + 7 * weeks_later GROUP BY ALL
"""


def daily_usage_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a contract's usage exceeded five times its trailing median."""
    return activity.usage_spikes(viewing_log(spark, sf_dir))


DAILY_USAGE_SPIKES_SQL = f"""
WITH days AS (SELECT contract, log_date, {sql.ALL_APPS_TOTAL} AS day_total FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL)
SELECT d.contract AS Contract, d.log_date AS Date, d.day_total, count(*) AS history_days,
       median(h.day_total) AS usual_total
FROM days d JOIN days h ON h.contract = d.contract AND h.log_date BETWEEN d.log_date - 28 AND d.log_date - 1
GROUP BY 1, 2, 3 HAVING history_days >= 7 AND usual_total > 0 AND d.day_total > 5 * usual_total
"""
