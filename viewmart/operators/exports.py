"""Operators for exported usage summaries: rows of ``export_id, period_start, period_end, Contract`` and the measures.

A period may have been exported several times; a higher ``export_id`` is a later run. Rows with the same export and
contract are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.attributes import total_duration
from viewmart.functions.categories import sum_or_zero
from viewmart.operators.profiles import with_taste
from viewmart.operators.skew import (
    broadcast_if_few,
    first_row_per_group,
    top_n_per_group,
)
from viewmart.operators.usage import (
    contract_totals,
    fill_null_measures,
    drop_null_contracts,
)
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize

PERIOD_KEYS = ["period_start", "period_end"]
EXPORT_KEYS = [*PERIOD_KEYS, "export_id"]


def _latest_runs(exports: DataFrame, num_runs: int) -> DataFrame:
    """Return the latest ``num_runs`` runs per period, ranked by ``place`` (1 is newest), with their count in ``runs``.

    One export can hold a large share of all rows, so the runs are counted and, if few enough, broadcast to avoid skew.
    """
    runs = top_n_per_group(
        exports.select(EXPORT_KEYS).distinct(),
        PERIOD_KEYS,
        [F.desc("export_id")],
        num_runs,
    )
    materialized_runs = materialize(
        runs.withColumn("runs", F.count("*").over(Window.partitionBy(PERIOD_KEYS))),
        "runs",
    )
    return broadcast_if_few(materialized_runs)


def get_current_snapshot(exports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the warehouse snapshot: each period's latest export, one row per non-null contract, null measures filled."""
    latest_exports = drop_null_contracts(exports).join(
        _latest_runs(exports, 1), EXPORT_KEYS, "left_semi"
    )
    return fill_null_measures(latest_exports, rules).distinct()


def diff_latest_runs(exports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the contracts ``added``, ``removed`` or ``changed`` between each period's two latest runs."""
    reruns = _latest_runs(exports, 2).filter(F.col("runs") == 2)
    rerun_rows = fill_null_measures(drop_null_contracts(exports), rules).join(
        reruns, EXPORT_KEYS
    )
    has_changed = F.greatest(
        *[F.min(measure) != F.max(measure) for measure in rules.measures]
    )
    comparison = rerun_rows.groupBy(*PERIOD_KEYS, "Contract").agg(
        has_changed.alias("differs"),
        F.max(F.when(F.col("place") == 2, total_duration(rules))).alias("old_total"),
        F.max(F.when(F.col("place") == 1, total_duration(rules))).alias("new_total"),
    )
    change_kind = (
        F.when(F.col("old_total").isNull(), "added")
        .when(F.col("new_total").isNull(), "removed")
        .when(F.col("differs"), "changed")
    )
    changes = comparison.filter(change_kind.isNotNull())
    return changes.select(
        *PERIOD_KEYS,
        "Contract",
        change_kind.alias("change_kind"),
        "old_total",
        "new_total",
    )


def get_latest_per_contract(
    exports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest row for each non-null contract, by period and then by run."""
    cleaned = fill_null_measures(drop_null_contracts(exports), rules).select(
        "Contract", "period_end", "export_id", *rules.measures
    )
    return first_row_per_group(
        cleaned, ["Contract"], [F.desc("period_end"), F.desc("export_id")]
    )


def build_tier_history(warehouse: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build each contract's SCD Type 2 tier history. A tier change or non-contiguous period starts a new interval."""
    contract_window = Window.partitionBy("Contract").orderBy(*PERIOD_KEYS)
    is_same_tier = F.lag("Type_Contract").over(contract_window) == F.col(
        "Type_Contract"
    )
    is_contiguous = (
        F.datediff("period_start", F.lag("period_end").over(contract_window)) == 1
    )
    return (
        with_taste(warehouse, rules)
        .select(
            "Contract",
            "Type_Contract",
            *PERIOD_KEYS,
            F.when(is_same_tier & is_contiguous, 0).otherwise(1).alias("opens_run"),
            F.row_number().over(contract_window).alias("position"),
            F.lead("period_end").over(contract_window).isNull().alias("is_last"),
        )
        .withColumn("run_no", F.sum("opens_run").over(contract_window).cast("int"))
        .groupBy("Contract", "run_no", "Type_Contract")
        .agg(
            F.min("period_start").alias("valid_from"),
            F.max_by("period_end", "position").alias("valid_to"),
            F.count("*").alias("periods"),
            F.bool_or("is_last").alias("is_latest"),
        )
    )


def usage_trends(
    warehouse: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the least-squares slope of each contract's monthly viewing time across the warehouse and the log.

    ``months`` counts every month covered by either source from the contract's ``first_month`` onwards. Months without
    usage count as 0, so a contract that is inactive after its ``last_month`` shows a decline. The slope is null for a
    single month. The log takes precedence when both sources have the same contract and month. Periods that are not
    calendar months are counted in ``other_periods``.
    """
    is_calendar_month = (F.dayofmonth("period_start") == 1) & (
        F.col("period_end") == F.last_day("period_start")
    )
    warehouse_month = F.when(is_calendar_month, F.col("period_start")).alias(
        "month_start"
    )
    warehouse_totals = warehouse.select(
        warehouse_month, "Contract", total_duration(rules).alias("stored")
    )
    monthly_totals = (
        contract_totals(log, monthly=True, rules=rules)
        .unionByName(warehouse_totals, allowMissingColumns=True)
        .groupBy("Contract", "month_start")
        .agg(
            F.coalesce(F.max("total_duration"), F.max("stored")).alias("total"),
            F.count("*").alias("periods"),
        )
    )
    monthly_totals = materialize(monthly_totals, "months")
    month = F.col("month_start")
    x = F.year(month) * 12 + F.month(month)
    y = F.when(month.isNotNull(), F.col("total"))
    covered_months = F.lit(monthly_totals.agg(F.collect_set(x)).first()[0]).cast(
        "array<int>"
    )
    contract_months = F.filter(
        covered_months, lambda month_index: month_index >= F.col("first_x")
    )
    contract_stats = monthly_totals.groupBy("Contract").agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.min(x).alias("first_x"),
        sum_or_zero(y).alias("total_duration"),
        F.sum(x * y.cast("decimal(19)")).alias("sum_xy"),
        sum_or_zero(F.when(month.isNull(), F.col("periods"))).alias("other_periods"),
    )
    slope = _slope(contract_months, F.col("total_duration"), F.col("sum_xy")).alias(
        "change_per_month"
    )
    num_months = F.size(contract_months).cast("bigint").alias("months")
    return contract_stats.select(
        "Contract",
        num_months,
        "first_month",
        "last_month",
        "total_duration",
        slope,
        "other_periods",
    )


def _slope(xs: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Compute the least-squares slope of integer data. Unlike ``regr_slope``, it does not depend on row order."""
    zero = F.lit(0).cast("bigint")
    sum_x = F.aggregate(xs, zero, lambda acc, x: acc + x)
    sum_xx = F.aggregate(xs, zero, lambda acc, x: acc + (x + zero) * x)
    numerator = F.size(xs) * sum_xy - sum_x * sum_y.cast("decimal(19)")
    denominator = F.size(xs) * sum_xx - sum_x * sum_x
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
