"""Rank and sample all contracts without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.attributes import engagement_tier
from viewmart.functions.categories import sum_columns
from viewmart.functions.dates import month_start
from viewmart.operators.skew import top_n_per_group, salted_join
from viewmart.operators.usage import categorize, contract_totals, drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize

_BANDS_PER_DOUBLING = 256
_SAMPLE_BUCKET_BITS = 12


def top_contracts(
    log: DataFrame, n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``n`` contracts by duration per month and category, with ties in contract code point order."""
    usage = (
        categorize(
            drop_null_contracts(log).filter(F.col("TotalDuration").isNotNull()), rules
        )
        .groupBy(month_start(), "Category", "Contract")
        .agg(*sum_columns("TotalDuration"))
    )
    top = top_n_per_group(
        usage, ["month_start", "Category"], [F.desc("TotalDuration"), "Contract"], n
    )
    return top.select("month_start", "Category", "place", "Contract", "TotalDuration")


def _log_band(total: Column) -> Column:
    """Map a total to a non-decreasing logarithmic band. All 64-bit totals fit into about 32,000 bands."""
    return (
        F.signum(total) * F.log2(F.abs(total.cast("double")) + 1) * _BANDS_PER_DOUBLING
    ).cast("int")


def rank_contracts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank contracts by descending total duration, with ``place``, ``decile`` and a running total that includes ties.

    Running sums are computed over distinct totals within each band in parallel, then offset by the higher bands. Only
    the per-band sums are moved to a single partition.
    """
    total = F.col("total_duration")
    totals = materialize(contract_totals(log, rules=rules), "totals")
    distinct_totals = (
        totals.groupBy(total)
        .agg(F.count("*").alias("contracts"), F.sum(total).alias("seconds"))
        .withColumn("band", _log_band(total))
    )
    higher_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bands = higher_bands.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        distinct_totals.groupBy("band")
        .agg(*sum_columns("contracts", "seconds"))
        .select(
            "band",
            F.coalesce(F.sum("contracts").over(higher_bands), F.lit(0)).alias(
                "contracts_above"
            ),
            F.coalesce(F.sum("seconds").over(higher_bands), F.lit(0)).alias(
                "seconds_above"
            ),
            F.sum("contracts").over(all_bands).alias("all_contracts"),
            F.sum("seconds").over(all_bands).alias("all_seconds"),
        )
    )
    band_window = Window.partitionBy("band").orderBy(total.desc())
    num_higher = (
        F.col("contracts_above")
        + F.sum("contracts").over(band_window)
        - F.col("contracts")
    )
    running_total = F.col("seconds_above") + F.sum("seconds").over(band_window)
    ranks = distinct_totals.join(F.broadcast(band_offsets), "band").select(
        total,
        (num_higher + 1).alias("place"),
        (F.call_function("div", num_higher * 10, F.col("all_contracts")) + 1)
        .cast("int")
        .alias("decile"),
        running_total.alias("running_total"),
        F.try_divide(running_total, F.col("all_seconds")).alias("running_share"),
    )
    return salted_join(totals, ranks, "total_duration", "Contract").select(
        "Contract", *ranks.columns
    )


def stratified_panel(
    log: DataFrame, one_in_n: int = 10, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample exactly ``ceil(tier_size / one_in_n)`` contracts from each tier and add their sampling ``weight``.

    The contracts with the lowest seeded hashes are selected, so the sample is unaffected by input order or task
    retries. Hashes are assigned to 4,096 buckets by their leading bits. Bucket counts determine which buckets are
    selected in full, so contracts are only ranked within a bucket.
    """
    contract_hash = F.xxhash64(F.lit(seed), "Contract")
    contracts = materialize(contract_totals(log, rules=rules), "totals").withColumns(
        {
            "Type_Contract": engagement_tier(F.col("total_duration"), rules),
            "lot": F.shiftright(contract_hash, 64 - _SAMPLE_BUCKET_BITS),
        }
    )
    tier_window = Window.partitionBy("Type_Contract")
    tier_size = F.sum("count").over(tier_window)
    sample_size = F.ceil(tier_size / one_in_n)
    bucket_offset = F.sum("count").over(tier_window.orderBy("lot")) - F.col("count")
    bucket_quotas = (
        contracts.groupBy("Type_Contract", "lot")
        .count()
        .select(
            "Type_Contract",
            "lot",
            (sample_size - bucket_offset).alias("seats"),
            (tier_size / sample_size).alias("weight"),
        )
        .filter(F.col("seats") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("Type_Contract", "lot").orderBy(contract_hash, "Contract")
    )
    return (
        contracts.join(F.broadcast(bucket_quotas), ["Type_Contract", "lot"])
        .withColumn("seat", rank_in_bucket)
        .filter(F.col("seat") <= F.col("seats"))
        .select("Contract", "Type_Contract", "total_duration", "weight")
    )
