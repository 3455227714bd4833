"""Pipeline monitoring reports: delivery lag, app name quality and profile drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import monitoring
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.tables import viewing_log


def delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative share of records delivered, by days since playback started."""
    return monitoring.delivery_lags(viewing_log(spark, sf_dir))


DELIVERY_LAG_SQL = f"""
WITH lags AS (
    SELECT clock, if(clock = 'timed', log_date - started_at::DATE, NULL)::INT AS lag_days, count(*) AS records,
           {sql.ALL_APPS_TOTAL} AS total_duration
    FROM (SELECT *, CASE WHEN started_at IS NULL THEN 'unknown' WHEN started_at::DATE > log_date THEN 'future'
                         WHEN year(started_at) <= 2000 THEN 'reset' ELSE 'timed' END AS clock
          FROM {sql.DEDUPLICATED_LOG}) GROUP BY ALL)
SELECT *, (SELECT sum(records) FROM lags sooner WHERE sooner.lag_days <= lags.lag_days)
          / (SELECT sum(records) FROM lags WHERE lag_days IS NOT NULL) AS delivered
FROM lags
"""


def app_repair_impact(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find contracts whose tier or most-watched category changes after normalizing app name case and whitespace."""
    return monitoring.measure_app_normalization_impact(
        viewing_log(spark, sf_dir), rules
    )


_REPAIRED_LOG = """
    (SELECT * REPLACE (if(regexp_full_match(app_name, '[ -~]*'), upper(trim(app_name)), app_name) AS app_name)
     FROM viewing_log)"""

APP_REPAIR_IMPACT_SQL = f"""
SELECT Contract, b.total_duration - a.total_duration AS recovered_duration,
       a.Type_Contract AS tier_now, b.Type_Contract AS tier_repaired,
       a.Most_Watch AS favourite_now, b.Most_Watch AS favourite_repaired
FROM {sql.profiles("viewing_log", "1")} a JOIN {sql.profiles(_REPAIRED_LOG, "1")} b USING (Contract)
WHERE tier_now <> tier_repaired OR favourite_now <> favourite_repaired
"""


def profile_drift(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure month-over-month drift in the distributions of tier, most-watched category and activity group."""
    return monitoring.attribute_drift(viewing_log(spark, sf_dir), rules)


PROFILE_DRIFT_SQL = f"""
WITH later AS (
    SELECT month_start, attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY month_start, attribute) AS share
    FROM {sql.MONTHLY_PROFILES} UNPIVOT (value FOR attribute IN (Type_Contract, Most_Watch, "Group"))
    GROUP BY 1, 2, 3),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later)
SELECT month_start, attribute, sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS shift
FROM earlier FULL JOIN later USING (month_start, attribute, value)
GROUP BY ALL HAVING count(earlier.share) > 0 AND count(later.share) > 0
"""
