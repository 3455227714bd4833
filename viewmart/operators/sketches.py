"""Approximate aggregations using fixed-size sketches. Sketches are shuffled instead of raw log rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.dates import month_start, week_start
from viewmart.operators.segments import ALL
from viewmart.operators.usage import categorize, contract_totals, drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules

# 2^14 registers or entries give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 5_000


def _contract_hash() -> Column:
    """Hash the contract ID, since the empty string is a valid ID that sketches would otherwise ignore."""
    return F.xxhash64("Contract")


def audience_sketches(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a HyperLogLog sketch of contracts (``audience``, at most 16 kB) per ``Date`` and ``Category``."""
    audience = F.hll_sketch_agg(_contract_hash(), SKETCH_BITS).alias("audience")
    return (
        categorize(drop_null_contracts(log), rules)
        .groupBy("Date", "Category")
        .agg(audience)
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts per month and category from daily sketches. ``ALL`` and a null month mark totals."""
    reach = F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach")
    cube = (
        sketches.withColumn("month_start", month_start())
        .cube("month_start", "Category")
        .agg(reach)
    )
    return cube.fillna({"Category": ALL})


def rolling_device_reach(
    log: DataFrame, window_days: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct devices per category over the trailing ``window_days`` for each day up to the last log date."""
    daily = (
        categorize(log, rules)
        .groupBy("Date", "Category")
        .agg(
            F.hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch"),
            F.count("device_id").alias("rows"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day and category.
    last_window_end = F.least(
        F.date_add("Date", window_days - 1), F.max("Date").over(Window.partitionBy())
    )
    return (
        daily.withColumn("last_window", last_window_end)
        .filter(F.col("rows") > 0)
        .withColumn("window_end", F.explode(F.sequence("Date", "last_window")))
        .groupBy("window_end", "Category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"))
    )


def weekly_overlap(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the contracts shared by each pair of categories per week by intersecting theta sketches."""
    weekly_sketches = (
        categorize(drop_null_contracts(log), rules)
        .groupBy(week_start(), "Category")
        .agg(F.theta_sketch_agg(_contract_hash(), SKETCH_BITS).alias("sketch"))
        .groupBy("week_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("Category", "sketch"))).alias(
                "sketches"
            )
        )
    )
    label_pairs = [
        F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"))
        for a, b in combinations(sorted(rules.all_labels), 2)
    ]
    sketch_a, sketch_b = (
        F.try_element_at("sketches", F.col(side))
        for side in ("category_a", "category_b")
    )
    return (
        weekly_sketches.select("*", F.inline(F.array(*label_pairs)))
        .filter(sketch_a.isNotNull() & sketch_b.isNotNull())
        .withColumn(
            "shared_contracts",
            F.theta_sketch_estimate(F.theta_intersection(sketch_a, sketch_b)),
        )
        .drop("sketches")
    )


def duration_quantiles(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of record duration per month and category."""
    quantiles = F.percentile_approx(
        "TotalDuration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        categorize(log.filter(F.col("TotalDuration").isNotNull()), rules)
        .groupBy(month_start(), "Category")
        .agg(
            F.count("*").alias("records"),
            *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def tier_thresholds(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return monthly contract counts by the fixed tier thresholds, plus approximate tertiles of total duration."""
    total = F.col("total_duration")
    tertiles = F.percentile_approx(total, [1 / 3, 2 / 3], QUANTILE_ACCURACY)
    return (
        contract_totals(log, monthly=True, rules=rules)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(total < rules.low_below).alias("low_contracts"),
            F.count_if(total > rules.high_above).alias("high_contracts"),
            tertiles[0].alias("low_cut"),
            tertiles[1].alias("high_cut"),
        )
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every contract with more than ``min_share`` of a day's records, and none with less than half that share.

    A frequent-items sketch tracking ``30 / min_share`` contracts has an error below ``min_share / 10`` of the day's
    records, so a threshold midway between the two bounds satisfies both.
    """
    max_items_tracked = int(30 / min_share)
    top_k = int(2 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("Contract"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        drop_null_contracts(log)
        .groupBy("Date")
        .agg(F.count("*").alias("records"), frequent_items.alias("frequent"))
        .select(
            "Date",
            "records",
            F.inline("frequent").alias("Contract", "estimated_records"),
        )
        .filter(F.col("estimated_records") > F.col("records") * min_share * 0.75)
        .drop("records")
    )
