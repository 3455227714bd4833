"""Contract profiles over the full archive and over monthly, rolling and requested windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import profiles
from viewmart.operators.usage import summarize
from viewmart.operators.windows import get_log_window
from viewmart.plans.backfill import MonthlyProfiles
from viewmart.queries import sql_parts as sql
from viewmart.queries.usage import USAGE_SUMMARY_SQL
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, viewing_log

_ARCHIVE_PROFILES = sql.profiles("viewing_log", f"{sql.LAST_DAY} - {sql.FIRST_DAY} + 1")


def _archive_profiles(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    log = viewing_log(spark, sf_dir)
    return profiles.window_profiles(log, get_log_window(log), rules)


def _archive_tastes(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return profiles.with_taste(
        summarize(viewing_log(spark, sf_dir), rules=rules), rules
    )


def contract_profile(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's full-archive activeness, most-watched category, tier, taste and activity group."""
    return profiles.select_keyed(_archive_profiles(spark, sf_dir, rules))


CONTRACT_PROFILE_SQL = f"""
SELECT Contract, ActiveNess, Most_Watch, Type_Contract, Customer_Taste, "Group" FROM {_ARCHIVE_PROFILES}
"""


def keyless_profile(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full-archive profiles without the ``Contract`` column."""
    return profiles.select_keyless(_archive_profiles(spark, sf_dir, rules))


KEYLESS_PROFILE_SQL = f'SELECT ActiveNess, Most_Watch, Customer_Taste, Type_Contract, "Group" FROM {_ARCHIVE_PROFILES}'


def wide_profile(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return full-archive profiles with their measure columns."""
    return profiles.wide(_archive_profiles(spark, sf_dir, rules), rules)


WIDE_PROFILE_SQL = f"""
SELECT Contract, {sql.MEASURE_NAMES}, ActiveNess, Most_Watch, Customer_Taste, Type_Contract FROM {_ARCHIVE_PROFILES}
"""


def activeness(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the number and percentage of archive days on which each contract has at least one record."""
    return _archive_profiles(spark, sf_dir, rules).select(
        "Contract", "active_days", "ActiveNess"
    )


ACTIVENESS_SQL = f"SELECT Contract, active_days, ActiveNess FROM {_ARCHIVE_PROFILES}"


def activity_group(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each contract to an activity group based on its activeness."""
    return _archive_profiles(spark, sf_dir, rules).select("Contract", "Group")


ACTIVITY_GROUP_SQL = f'SELECT Contract, "Group" FROM {_ARCHIVE_PROFILES}'


def join_usage_activeness(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the usage summary with separately computed activeness."""
    log = viewing_log(spark, sf_dir)
    return profiles.join_activeness(
        summarize(log, rules=rules),
        profiles.contract_activeness(log, get_log_window(log), rules),
    )


JOIN_USAGE_ACTIVENESS_SQL = (
    f"SELECT Contract, {sql.MEASURE_NAMES}, ActiveNess FROM {_ARCHIVE_PROFILES}"
)


def peak_duration(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's maximum duration across categories."""
    return _archive_tastes(spark, sf_dir, rules).select("Contract", "peak_duration")


PEAK_DURATION_SQL = (
    f"SELECT Contract, {sql.PEAK_DURATION} AS peak_duration FROM ({USAGE_SUMMARY_SQL})"
)


def total_duration(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's total duration across categories."""
    return _archive_tastes(spark, sf_dir, rules).select("Contract", "total_duration")


TOTAL_DURATION_SQL = f"SELECT Contract, {sql.TOTAL_DURATION} AS total_duration FROM ({USAGE_SUMMARY_SQL})"


def most_watched(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's most-watched category."""
    return _archive_tastes(spark, sf_dir, rules).select("Contract", "Most_Watch")


MOST_WATCHED_SQL = (
    f"SELECT Contract, {sql.MOST_WATCH} AS Most_Watch FROM ({USAGE_SUMMARY_SQL})"
)


def customer_taste(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the categories watched by each contract."""
    return _archive_tastes(spark, sf_dir, rules).select("Contract", "Customer_Taste")


CUSTOMER_TASTE_SQL = (
    f"SELECT Contract, {sql.TASTE} AS Customer_Taste FROM ({USAGE_SUMMARY_SQL})"
)


def engagement_tier(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each contract to an engagement tier based on its total duration."""
    return _archive_tastes(spark, sf_dir, rules).select("Contract", "Type_Contract")


ENGAGEMENT_TIER_SQL = (
    f"SELECT Contract, {sql.tier()} AS Type_Contract FROM ({USAGE_SUMMARY_SQL})"
)


def project_keyed(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the key and attribute columns from the monthly profiles."""
    return profiles.select_keyed(
        profiles.monthly_profiles(viewing_log(spark, sf_dir), rules), "month_start"
    )


MONTHLY_KEYED_SQL = f"""
SELECT month_start, Contract, ActiveNess, Most_Watch, Type_Contract, Customer_Taste, "Group" FROM {sql.MONTHLY_PROFILES}
"""


def project_keyless(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select only the attribute columns from the monthly profiles, keeping duplicate rows."""
    return profiles.select_keyless(
        profiles.monthly_profiles(viewing_log(spark, sf_dir), rules)
    )


MONTHLY_KEYLESS_SQL = f"""
SELECT ActiveNess, Most_Watch, Customer_Taste, Type_Contract, "Group" FROM {sql.MONTHLY_PROFILES}
"""


def monthly_profile_backfill(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the monthly profile table for all months and return its rows."""
    table = MonthlyProfiles(
        spark, generate_scratch_path(spark, "monthly-profiles"), rules
    )
    table.backfill(viewing_log(spark, sf_dir))
    return table.rows()


def rolling_contract_profile(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's rolling 30-day profile as of each day."""
    rolling_df = profiles.rolling_profiles(viewing_log(spark, sf_dir), rules=rules)
    return rolling_df.select(
        "window_end",
        "Contract",
        "total_duration",
        "ActiveNess",
        "Most_Watch",
        "Type_Contract",
    )


_ROWS_PER_WINDOW = f"""
    (SELECT * FROM {sql.CALENDAR} JOIN viewing_log ON log_date BETWEEN day - 29 AND day
     WHERE day - 29 >= {sql.FIRST_DAY})"""

ROLLING_CONTRACT_PROFILE_SQL = f"""
SELECT window_end, Contract, total_duration, ActiveNess, Most_Watch, Type_Contract
FROM {sql.profiles(_ROWS_PER_WINDOW, "30", "day AS window_end,")}
"""


def requested_window_profiles(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a profile for each report request, using that request's contract and date range."""
    requests = read_table(spark, sf_dir, "report_requests")
    profiles_df = profiles.requested_profiles(
        requests, viewing_log(spark, sf_dir), rules
    )
    return profiles_df.select(
        "request_id",
        "Contract",
        "total_duration",
        "ActiveNess",
        *profiles.TASTE_COLUMNS,
    )


_ROWS_PER_REQUEST = f"""
    (SELECT * FROM (SELECT *, {sql.parse_date_sql("start_day")} AS first, {sql.parse_date_sql("end_day")} AS last FROM report_requests)
     JOIN viewing_log USING (contract) WHERE log_date BETWEEN first AND last)"""

REQUESTED_WINDOW_PROFILES_SQL = f"""
SELECT request_id, Contract, total_duration, ActiveNess, Most_Watch, Customer_Taste, Type_Contract
FROM {sql.profiles(_ROWS_PER_REQUEST, "last - first + 1", "request_id,")}
"""
