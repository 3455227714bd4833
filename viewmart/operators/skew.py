"""Grouping and join helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
LEAST_HOT_ROWS = 10_000
_SHARES_PER_TASK = 4
_SAMPLES_PER_SHARE = 200


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows. Larger inputs
    use a shuffle join, where adaptive execution splits oversized partitions."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


@dataclass(frozen=True)
class KeySkewStats:
    """A table's row count and the number of salt buckets for each hot key (a key too frequent for one task)."""

    rows: int
    hot_keys: dict[object, int]

    def parts_of(self, key: Column) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        keys_by_num_buckets = defaultdict(list)
        for value, num_buckets in self.hot_keys.items():
            if value is not None:
                keys_by_num_buckets[num_buckets].append(value)
        case_expr = F.when(key.isNull(), self.hot_keys.get(None, 1))
        for num_buckets, values in keys_by_num_buckets.items():
            case_expr = case_expr.when(key.isin(values), num_buckets)
        return case_expr.otherwise(1)


def compute_skew_stats(
    rows: DataFrame, key: str, shares_per_task: int = _SHARES_PER_TASK
) -> KeySkewStats:
    """Compute the exact row count and detect hot keys, reading only the key column.

    By default, a key is hot if it has over a quarter of the rows of an average shuffle task, so at most about four keys
    per task are collected. Each gets a power-of-two number of salt buckets that brings it below that threshold. Key
    frequencies are estimated from a sample of 800 rows per task; sampling error affects load balance but never results.
    Raising ``shares_per_task`` above four lowers the threshold and proportionally increases the sample size and the
    number of keys collected.
    """
    row_count = rows.count()
    if row_count <= LEAST_HOT_ROWS:
        return KeySkewStats(row_count, {})
    hot_threshold = max(
        LEAST_HOT_ROWS, row_count // (shares_per_task * get_shuffle_partitions(rows))
    )
    sample_threshold = min(hot_threshold, _SAMPLES_PER_SHARE)
    hot_key_counts = (
        rows.select(key)
        .sample(sample_threshold / hot_threshold, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") > sample_threshold)
    )
    return KeySkewStats(
        row_count,
        {
            value: 2 ** (count // sample_threshold).bit_length()
            for value, count in hot_key_counts.collect()
        },
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    census: KeySkewStats | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys in ``facts`` to spread them across tasks.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries. A hot key's ``lookup`` rows are
    replicated to each salt bucket. Skew stats are computed unless passed as ``census``; this rescans ``facts``, so it
    should be materialized.
    """
    census = census or compute_skew_stats(facts, key)
    if not census.hot_keys:
        return facts.join(lookup, key, how)
    num_buckets = census.parts_of(F.col(key))
    salted_facts = facts.withColumn("salt", F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "salt"], how).drop("salt")


def spread_for_unpacking(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions.

    The explicit count stops adaptive execution from coalescing partitions based on their size before unpacking.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)
