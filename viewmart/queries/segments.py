"""Audience segments and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import ranking, segments
from viewmart.operators.exports import get_current_snapshot
from viewmart.plans.audience import AudienceTables
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, Category, Rules
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import read_table, stream_log_archive, viewing_log


def segment_cube_mart(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a monthly audience cube by tier, most-watched category and activity group, with subtotals."""
    cube = segments.segment_cube(viewing_log(spark, sf_dir), rules)
    return replace_table(cube, target or generate_scratch_path(spark, "cube-mart"))


SEGMENT_CUBE_SQL = f"""
SELECT month_start, coalesce(tier, 'ALL') AS Type_Contract, coalesce(favourite, 'ALL') AS Most_Watch,
       coalesce(band, 'ALL') AS activity_group, count(*) AS contracts, sum(total)::BIGINT AS total_duration,
       avg(ActiveNess) AS mean_activeness
FROM (SELECT month_start, Type_Contract AS tier, Most_Watch AS favourite, left("Group", 6) AS band,
             total_duration AS total, ActiveNess
      FROM {sql.MONTHLY_PROFILES})
GROUP BY month_start, CUBE (tier, favourite, band)
"""


def taste_mart_release(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish profile counts per period, pooling rare profiles that could re-identify a contract."""
    counts = segments.suppress_rare_tastes(
        get_current_snapshot(read_table(spark, sf_dir, "summary_exports"), rules),
        rules=rules,
    )
    return replace_table(counts, target or generate_scratch_path(spark, "taste-mart"))


TASTE_MART_SQL = f"""
WITH counts AS (
    SELECT period_start, period_end, {sql.MOST_WATCH} AS Most_Watch, {sql.TASTE} AS Customer_Taste,
           {sql.tier()} AS Type_Contract, count(*) AS contracts
    FROM {sql.WAREHOUSE} GROUP BY ALL)
SELECT * FROM counts WHERE contracts >= 5
UNION ALL
SELECT period_start, period_end, NULL, NULL, NULL, sum(contracts)::BIGINT FROM counts WHERE contracts < 5 GROUP BY 1, 2
"""


def count_tier_transitions(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count contracts by month-over-month engagement tier transition."""
    return segments.tier_moves(viewing_log(spark, sf_dir), rules)


TIER_TRANSITIONS_SQL = f"""
WITH later AS (SELECT month_start, Contract, Type_Contract FROM {sql.MONTHLY_PROFILES}),
earlier AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, Contract, Type_Contract FROM later),
moves AS (
    SELECT month_start, coalesce(earlier.Type_Contract, 'Inactive') AS from_tier,
           coalesce(later.Type_Contract, 'Inactive') AS to_tier, count(*) AS contracts
    FROM earlier FULL JOIN later USING (month_start, Contract) GROUP BY ALL)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY month_start, from_tier) AS share FROM moves
WHERE month_start > (SELECT min(month_start) FROM later) AND month_start <= (SELECT max(month_start) FROM later)
"""


def taste_affinity(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mine association rules between watched categories, with their confidence and lift."""
    return segments.mine_association_rules(viewing_log(spark, sf_dir), rules)


TASTE_AFFINITY_SQL = f"""
WITH RECURSIVE baskets AS (SELECT string_split(Customer_Taste, '-') AS items FROM {sql.MONTHLY_PROFILES}),
names AS (SELECT unnest(string_split('{sql.MEASURE_NAMES}', ', ')) AS name, unnest(range(5)) AS number),
sets AS (
    SELECT [name] AS given, number AS highest FROM names
    UNION ALL SELECT list_append(given, name), number FROM sets JOIN names ON number > highest),
counts AS (
    SELECT given, name, count(*) FILTER (list_has_all(items, given) AND list_contains(items, name)) AS together,
           count(*) FILTER (list_has_all(items, given)) AS with_given, avg(list_contains(items, name)::INT) AS base_rate
    FROM sets, names, baskets WHERE NOT list_contains(given, name) GROUP BY ALL)
SELECT array_to_string(given, '-') AS given_taste, name AS also_watches, together AS baskets,
       together / with_given AS confidence, together / with_given / base_rate AS lift
FROM counts WHERE together > 0
"""


def get_top_contracts_by_category(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten contracts by viewing time for each category and month."""
    return ranking.top_contracts(viewing_log(spark, sf_dir), rules=rules)


TOP_CONTRACTS_SQL = f"""
SELECT month_start, Category,
       (row_number() OVER (PARTITION BY month_start, Category ORDER BY TotalDuration DESC, Contract))::INT AS place,
       Contract, TotalDuration
FROM (SELECT {sql.MONTH} AS month_start, {sql.CATEGORY} AS Category, contract AS Contract,
             sum(total_duration)::BIGINT AS TotalDuration
      FROM {sql.LOG_WITH_CONTRACT} WHERE total_duration IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def rank_contracts_by_engagement(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank contracts by viewing time, with their decile and cumulative share of the total."""
    return ranking.rank_contracts(viewing_log(spark, sf_dir), rules)


ENGAGEMENT_RANKING_SQL = f"""
SELECT *, rank() OVER w AS place, (1 + 10 * (rank() OVER w - 1) // count(*) OVER ())::INT AS decile,
       (sum(total_duration) OVER w)::BIGINT AS running_total,
       sum(total_duration) OVER w / nullif(sum(total_duration) OVER (), 0) AS running_share
FROM (SELECT contract AS Contract, {sql.MAPPED_TOTAL} AS total_duration FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL)
WINDOW w AS (ORDER BY total_duration DESC)
"""


def sample_contract_panel(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a deterministic, weighted 10% sample of contracts, stratified by tier."""
    return ranking.stratified_panel(viewing_log(spark, sf_dir), rules=rules)


# Custom rules that categorise apps by programme type, with lower tier thresholds and three activity groups.
PROGRAMME_RULES = Rules(
    categories=(
        Category("Live", "Live", ("CHANNEL", "KPLUS")),
        Category("Cinema", "Cinema", ("VOD", "FIMS")),
        Category("Family", "Family", ("CHILD", "LEARN", "ARCADE")),
        Category("Arena", "Arena", ("SPORT",)),
    ),
    low_below=5_000,
    high_above=30_000,
    group_cuts=(25, 50),
    group_labels=("light", "regular", "devoted"),
)


def run_custom_rules_job(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = PROGRAMME_RULES,
) -> DataFrame:
    """Publish monthly profiles, segment sizes and tier alerts using one rule set, and return the joined result."""
    tables = AudienceTables(spark, target or generate_scratch_path(spark, "audience"))
    tables.publish(viewing_log(spark, sf_dir), stream_log_archive(spark, sf_dir), rules)
    return tables.rows()


PROGRAMME_AUDIENCE_SQL = f"""
WITH days AS (
    SELECT {sql.MONTH} AS month_start, contract, log_date,
           coalesce(sum(total_duration) FILTER (app_name IN ('CHANNEL', 'KPLUS')), 0) AS a,
           coalesce(sum(total_duration) FILTER (app_name IN ('VOD', 'FIMS')), 0) AS b,
           coalesce(sum(total_duration) FILTER (app_name IN ('CHILD', 'LEARN', 'ARCADE')), 0) AS c,
           coalesce(sum(total_duration) FILTER (app_name = 'SPORT'), 0) AS d
    FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL),
months AS (
    SELECT month_start, contract, [sum(a), sum(b), sum(c), sum(d)] AS measures,
           count(*) / day(last_day(month_start)) * 100 AS ActiveNess, min(log_date) FILTER (so_far > 30000) AS alerted
    FROM (SELECT *, sum(a + b + c + d) OVER (PARTITION BY month_start, contract ORDER BY log_date) AS so_far FROM days)
    GROUP BY month_start, contract),
profiles AS (
    SELECT month_start, contract AS Contract, list_sum(measures)::BIGINT AS total_duration, ActiveNess,
           titles[list_position(measures, list_max(measures))] AS Most_Watch,
           coalesce(array_to_string(list_where(titles, [m <> 0 FOR m IN measures]), '-'), '') AS Customer_Taste,
           CASE WHEN total_duration < 5000 THEN 'Low_Engagement' WHEN total_duration > 30000 THEN 'High_Engagement'
                ELSE 'Normal_Engagement' END AS Type_Contract,
           CASE WHEN ActiveNess < 25 THEN 'light' WHEN ActiveNess < 50 THEN 'regular' ELSE 'devoted' END AS "Group",
           alerted
    FROM (SELECT *, ['Live', 'Cinema', 'Family', 'Arena'] AS titles FROM months))
SELECT * EXCLUDE (alerted), count(*) OVER (PARTITION BY month_start, Type_Contract, Most_Watch) AS segment_size,
       alerted AS alert_date
FROM profiles
"""
