"""Audience segments: contract counts by profile attribute, with no contract IDs in the output."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.attributes import activeness, engagement_tier
from viewmart.functions.categories import sum_columns
from viewmart.functions.dates import days_in_month, month_start
from viewmart.operators.exports import PERIOD_KEYS
from viewmart.operators.profiles import TASTE_COLUMNS, monthly_profiles, with_taste
from viewmart.operators.usage import contract_totals, summarize, drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules

ALL = "ALL"
INACTIVE = "Inactive"


def segment_cube(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate monthly audiences by tier, most-watched category and activity group, labelling subtotals ``ALL``.

    Contracts are pre-aggregated to the finest segment grain, so the cube expands only a few dozen rows per month.
    """
    dimensions = ["Type_Contract", "Most_Watch", "activity_group"]
    base_segments = (
        monthly_profiles(log, rules)
        .withColumn("activity_group", F.substring_index("Group", ":", 1))
        .groupBy("month_start", *dimensions)
        .agg(
            F.count("*").alias("contracts"),
            *sum_columns("total_duration", "active_days"),
        )
    )
    cube = base_segments.cube("month_start", *dimensions).agg(
        *sum_columns("contracts", "total_duration", "active_days")
    )
    return cube.filter(F.col("month_start").isNotNull()).select(
        "month_start",
        *[
            F.coalesce(dimension, F.lit(ALL)).alias(dimension)
            for dimension in dimensions
        ],
        "contracts",
        "total_duration",
        activeness(
            F.col("active_days") / F.col("contracts"), days_in_month("month_start")
        ).alias("mean_activeness"),
    )


def suppress_rare_tastes(
    warehouse: DataFrame, min_group_size: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count contracts per period and profile, merging groups below ``min_group_size`` into one null profile."""
    counts = (
        with_taste(warehouse, rules)
        .groupBy(*PERIOD_KEYS, *TASTE_COLUMNS)
        .agg(F.count("*").alias("contracts"))
    )
    masked_cols = [
        F.when(F.col("contracts") >= min_group_size, F.col(name)).alias(name)
        for name in TASTE_COLUMNS
    ]
    return counts.groupBy(*PERIOD_KEYS, *masked_cols).agg(*sum_columns("contracts"))


def tier_moves(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count contracts for each month-over-month tier transition, including to and from ``Inactive``."""
    month, tier = F.col("month_start"), F.col("tier")
    contract_window = Window.partitionBy("Contract").orderBy(month)
    was_active = F.lag(month).over(contract_window) == F.add_months(month, -1)
    monthly_tiers = (
        contract_totals(log, monthly=True, rules=rules)
        .withColumn("tier", engagement_tier(F.col("total_duration"), rules))
        .select(
            month,
            tier,
            F.when(was_active, F.lag(tier).over(contract_window))
            .otherwise(INACTIVE)
            .alias("came_from"),
            F.lead(month)
            .over(contract_window)
            .eqNullSafe(F.add_months(month, 1))
            .alias("stays"),
        )
    )
    # An unpartitioned window is safe here: the aggregation leaves at most 24 rows per month.
    all_months = Window.partitionBy()
    counts = (
        monthly_tiers.groupBy(monthly_tiers.columns)
        .count()
        .withColumns(
            {
                "first": F.min(month).over(all_months),
                "last": F.max(month).over(all_months),
            }
        )
    )
    inbound_transition = F.when(
        month > F.col("first"), _transition_struct(month, F.col("came_from"), tier)
    )
    churn_transition = F.when(
        ~F.col("stays") & (month < F.col("last")),
        _transition_struct(F.add_months(month, 1), tier, F.lit(INACTIVE)),
    )
    transitions = (
        counts.select(
            "count",
            F.inline(F.array_compact(F.array(inbound_transition, churn_transition))),
        )
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(F.sum("count").alias("contracts"))
    )
    from_tier_total = F.sum("contracts").over(
        Window.partitionBy("month_start", "from_tier")
    )
    return transitions.withColumn("share", F.col("contracts") / from_tier_total)


def _transition_struct(month: Column, from_tier: Column, to_tier: Column) -> Column:
    return F.struct(
        month.alias("month_start"),
        from_tier.alias("from_tier"),
        to_tier.alias("to_tier"),
    )


def mine_association_rules(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mine single-consequent association rules between watched categories, with one basket per contract and month.

    Each basket is a bitmask of measures, so the log is reduced to one count per itemset before rules are generated.
    """
    bits = {measure: 1 << position for position, measure in enumerate(rules.measures)}
    basket = reduce(
        add,
        [
            F.when(F.col(measure) != 0, bit).otherwise(0)
            for measure, bit in bits.items()
        ],
    )
    antecedent = F.col("given")
    consequent = F.col("further")
    support = F.col("support")
    support_counts = (
        summarize(
            drop_null_contracts(log).withColumn("month_start", month_start()),
            ["month_start", "Contract"],
            rules,
        )
        .groupBy(basket.alias("basket"))
        .count()
        .withColumn("given", F.explode(F.sequence(F.lit(0), "basket")))
        .filter(antecedent.bitwiseAND(F.col("basket")) == antecedent)
        .groupBy(antecedent)
        .agg(F.sum("count").alias("baskets"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(antecedent, "baskets"))).alias(
                "support"
            )
        )
    )
    bit_by_name = F.map_from_arrays(F.lit(list(bits)), F.lit(list(bits.values())))
    candidates = (
        support_counts.withColumn("given", F.explode(F.map_keys(support)))
        .select("*", F.explode(bit_by_name).alias("name", "further"))
        .withColumn("baskets", F.try_element_at(support, antecedent + consequent))
        .filter(
            (antecedent > 0)
            & (antecedent.bitwiseAND(consequent) == 0)
            & F.col("baskets").isNotNull()
        )
    )
    confidence = F.col("baskets") / support[antecedent]
    return candidates.select(
        F.concat_ws(
            "-",
            *[
                F.when(antecedent.bitwiseAND(bit) > 0, name)
                for name, bit in bits.items()
            ],
        ).alias("given_taste"),
        F.col("name").alias("also_watches"),
        "baskets",
        confidence.alias("confidence"),
        (confidence / (support[consequent] / support[0])).alias("lift"),
    )
