"""Approximate audience metrics from sketches. The tests verify the stated error bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import sketches
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.scratch import generate_scratch_path
from viewmart.sources.tables import viewing_log


def approx_audience_reach(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write one sketch per day and category, then merge them to estimate monthly distinct contracts within 5%."""
    sketch_df = sketches.audience_sketches(viewing_log(spark, sf_dir), rules)
    return sketches.monthly_reach(
        replace_table(
            sketch_df, target or generate_scratch_path(spark, "audience-sketches")
        )
    )


def approx_rolling_device_reach(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct devices per category over the 30-day window ending on each day, within 5%."""
    return sketches.rolling_device_reach(viewing_log(spark, sf_dir), rules=rules)


def approx_audience_overlap(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate weekly contract overlap for each category pair, within 5% of their combined audience."""
    return sketches.weekly_overlap(viewing_log(spark, sf_dir), rules)


def approx_duration_quantiles(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper quantiles of record duration per month and category, within 0.2% rank error."""
    return sketches.duration_quantiles(viewing_log(spark, sf_dir), rules)


def approx_tier_thresholds(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the thresholds that split each month's contracts into tertiles, within 0.2% rank error."""
    return sketches.tier_thresholds(viewing_log(spark, sf_dir), rules)


def approx_heavy_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: contracts that account for more than 1% of a day's records."""
    return sketches.find_heavy_hitters(viewing_log(spark, sf_dir))
