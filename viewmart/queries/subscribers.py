"""Reports that join viewing data to the subscribers table and resolve links between contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import graphs, profiles, subscribers
from viewmart.operators.exports import get_current_snapshot
from viewmart.operators.windows import get_log_window
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, viewing_log


def _read_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subscribers")


def area_plan_mart(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish monthly viewing totals per service area and plan."""
    usage_df = subscribers.area_plan_usage(
        viewing_log(spark, sf_dir), _read_subscribers(spark, sf_dir), rules
    )
    return replace_table(
        usage_df, target or generate_scratch_path(spark, "area-plan-mart")
    )


AREA_PLAN_MART_SQL = f"""
SELECT {sql.MONTH} AS month_start, s.contract IS NOT NULL AS registered, area, plan_name,
       count(DISTINCT v.contract) AS contracts, {sql.MEASURES}
FROM {sql.LOG_WITH_CONTRACT} v LEFT JOIN subscribers s ON s.contract = v.contract GROUP BY ALL
"""


def find_dormant_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active contracts with no viewing in the last 30 days of the log."""
    return subscribers.find_dormant_contracts(
        viewing_log(spark, sf_dir), _read_subscribers(spark, sf_dir)
    )


DORMANT_SUBSCRIBERS_SQL = f"""
SELECT contract AS Contract, area, plan_name, last_seen, ({sql.LAST_DAY} - last_seen)::INT AS days_idle
FROM subscribers LEFT JOIN (SELECT contract, max(log_date) AS last_seen FROM viewing_log GROUP BY ALL) USING (contract)
WHERE (signed_on IS NULL OR signed_on <= {sql.LAST_DAY}) AND (cancelled_on IS NULL OR cancelled_on > {sql.LAST_DAY})
  AND (last_seen IS NULL OR last_seen < {sql.LAST_DAY} - 29)
"""


def viewing_outside_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report viewing by contracts that are unregistered, not yet signed or already cancelled."""
    return subscribers.unentitled_viewing(
        viewing_log(spark, sf_dir), _read_subscribers(spark, sf_dir)
    )


VIEWING_OUTSIDE_CONTRACT_SQL = f"""
SELECT v.contract AS Contract,
       CASE WHEN s.contract IS NULL THEN 'unregistered' WHEN log_date < signed_on THEN 'before_signing'
            WHEN log_date >= cancelled_on THEN 'after_cancelling' END AS reason,
       count(*) AS records, {sql.ALL_APPS_TOTAL} AS total_duration,
       min(log_date) AS first_day, max(log_date) AS last_day
FROM {sql.LOG_WITH_CONTRACT} v LEFT JOIN subscribers s ON s.contract = v.contract WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def find_household_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each contract to a household using connected components of the shared-device graph."""
    return graphs.resolve_households(viewing_log(spark, sf_dir))


HOUSEHOLD_COMPONENTS_SQL = f"""
WITH RECURSIVE seen AS (
    SELECT * FROM (SELECT DISTINCT contract, device_id FROM {sql.LOG_WITH_CONTRACT} WHERE device_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY contract) <= 10),
links AS (SELECT DISTINCT a.contract AS member, b.contract AS other FROM seen a JOIN seen b USING (device_id)),
reached AS (
    SELECT DISTINCT contract, contract AS member FROM {sql.LOG_WITH_CONTRACT}
    UNION SELECT contract, other FROM reached JOIN links USING (member))
SELECT contract AS Contract, min(member) AS household, count(*) AS household_size FROM reached GROUP BY ALL
"""


def household_profile(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per household, so a family with several contracts is not counted as several light users."""
    log_df = viewing_log(spark, sf_dir)
    profile_df = profiles.household_profiles(
        log_df, graphs.resolve_households(log_df), get_log_window(log_df), rules
    )
    return profile_df.select(
        "household", "household_size", "total_duration", *profiles.KEYLESS_COLUMNS
    )


_LOG_BY_HOUSEHOLD = f"""
    (SELECT * REPLACE (household AS contract) FROM viewing_log JOIN ({HOUSEHOLD_COMPONENTS_SQL}) USING (contract))"""

HOUSEHOLD_PROFILE_SQL = f"""
SELECT Contract AS household, household_size, total_duration, ActiveNess, Most_Watch, Customer_Taste, Type_Contract,
       "Group"
FROM {sql.profiles(_LOG_BY_HOUSEHOLD, f"{sql.LAST_DAY} - {sql.FIRST_DAY} + 1", "household_size,")}
"""


def compute_subscriber_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival rate of each plan's contracts at 30-day tenure intervals."""
    return subscribers.survival_by_plan(_read_subscribers(spark, sf_dir))


SUBSCRIBER_SURVIVAL_SQL = """
WITH ages AS (
    SELECT *, coalesce(cancelled_on, max(greatest(signed_on, cancelled_on)) OVER ()) - signed_on AS age
    FROM subscribers QUALIFY age >= 0),
days AS (
    SELECT plan_name, age, count(cancelled_on) AS cancelled,
           (SELECT count(*) FROM ages older WHERE older.plan_name IS NOT DISTINCT FROM ages.plan_name
                                              AND older.age >= ages.age) AS at_risk
    FROM ages GROUP BY plan_name, age),
steps AS (SELECT plan_name AS plan, unnest(range(max(age) // 30 + 1))::INT AS step FROM ages GROUP BY plan_name)
SELECT plan_name, step, sum(if(age // 30 = step, cancelled, 0))::BIGINT AS cancelled,
       max(at_risk) FILTER (age // 30 >= step) AS at_risk,
       product(if(age // 30 <= step, 1 - cancelled / at_risk, 1)) AS survival
FROM steps JOIN days ON plan_name IS NOT DISTINCT FROM plan GROUP BY plan_name, step
"""


def compute_contract_lineage_usage(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the root of each contract's renewal chain and the cumulative viewing time along that chain."""
    snapshot_df = get_current_snapshot(
        read_table(spark, sf_dir, "summary_exports"), rules
    )
    return graphs.renewal_chains(_read_subscribers(spark, sf_dir), snapshot_df, rules)


CONTRACT_LINEAGE_USAGE_SQL = f"""
WITH RECURSIVE watched AS (
    SELECT s.*, (SELECT coalesce(sum({sql.TOTAL_DURATION}), 0) FROM {sql.WAREHOUSE} w WHERE w.Contract = s.contract) AS seconds
    FROM subscribers s),
chains AS (
    SELECT contract, contract AS origin_contract, 0 AS renewals, signed_on AS customer_since, seconds FROM watched
    WHERE previous_contract IS NULL OR previous_contract NOT IN (SELECT contract FROM subscribers)
    UNION ALL
    SELECT w.contract, origin_contract, renewals + 1, customer_since, c.seconds + w.seconds
    FROM chains c JOIN watched w ON w.previous_contract = c.contract)
SELECT contract AS Contract, origin_contract, renewals, customer_since, seconds::BIGINT AS chain_duration,
       origin_contract IS NULL AS in_loop
FROM subscribers LEFT JOIN chains USING (contract)
"""
