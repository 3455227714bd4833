"""Deduplicate redelivered records and apply late-arriving corrections.

A correction has ``record_id, revision, Date, _source``. Only a record's highest revision applies: it upserts the
record, or deletes it if ``_source`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.attributes import engagement_tier
from viewmart.functions.categories import mapped_duration, sum_or_zero
from viewmart.functions.dates import month_start
from viewmart.operators.parsing import LOG_COLUMNS, flatten_source
from viewmart.operators.skew import first_row_per_group
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules


def deduplicate_records(log: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the row with the earliest date."""
    return first_row_per_group(log, ["record_id"], ["Date"])


def flatten_corrections(corrections: DataFrame) -> DataFrame:
    """Flatten corrections into log rows with ``record_id``, ``revision`` and ``withdrawn``."""
    flattened = flatten_source(
        corrections.withColumn("withdrawn", F.col("_source").isNull())
    )
    return flattened.select("record_id", "revision", "withdrawn", *LOG_COLUMNS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the flattened correction with the highest revision for each record."""
    return first_row_per_group(
        flatten_corrections(corrections), ["record_id"], [F.desc("revision")]
    )


def measure_duplicate_impact(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each contract's total and tier before and after deduplication, and count the dropped rows."""
    records = log.select(
        "record_id", "Date", "Contract", mapped_duration(rules).alias("duration")
    )
    is_raw, duration = F.col("raw"), F.col("duration")
    combined = records.withColumn("raw", F.lit(True)).unionByName(
        deduplicate_records(records).withColumn("raw", F.lit(False))
    )
    totals = (
        drop_null_contracts(combined)
        .groupBy("Contract")
        .agg(
            (F.count_if(is_raw) - F.count_if(~is_raw)).alias("dropped_rows"),
            sum_or_zero(F.when(is_raw, duration)).alias("raw_total"),
            sum_or_zero(F.when(~is_raw, duration)).alias("clean_total"),
        )
    )
    tiers = {
        f"{prefix}_tier": engagement_tier(F.col(f"{prefix}_total"), rules)
        for prefix in ("raw", "clean")
    }
    return totals.withColumns(tiers)


def restate_monthly_totals(
    log: DataFrame, corrections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly totals changed by corrections, with the tier before and after.

    Both sides are partitioned by ``record_id`` once they are deduplicated, so joining them adds no shuffle.
    """
    entry = F.struct(
        month_start(), "Contract", mapped_duration(rules).alias("duration")
    )
    logged = deduplicate_records(log).select("record_id", entry.alias("logged"))
    corrected = get_latest_corrections(corrections).select(
        "record_id", entry.alias("corrected")
    )
    versions = F.posexplode(F.array("logged", F.coalesce("corrected", "logged"))).alias(
        "side", "entry"
    )
    entries = (
        logged.join(corrected, "record_id", "full")
        .select(versions)
        .select("side", "entry.*")
    )
    total_before = F.col("total_before")
    total_after = F.col("total_after")
    return (
        drop_null_contracts(entries)
        .groupBy("month_start", "Contract")
        .agg(
            sum_or_zero(F.when(F.col("side") == 0, F.col("duration"))).alias(
                "total_before"
            ),
            sum_or_zero(F.when(F.col("side") == 1, F.col("duration"))).alias(
                "total_after"
            ),
        )
        .filter(total_before != total_after)
        .withColumns(
            {
                "tier_before": engagement_tier(total_before, rules),
                "tier_after": engagement_tier(total_after, rules),
            }
        )
    )
