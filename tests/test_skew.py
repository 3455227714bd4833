"""Skew handling distributes hot keys across tasks without changing the results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import april, make_timestamp, get_physical_plan, table
from tests.comparison import assert_rows_equal
from viewmart.operators import skew
from viewmart.operators.corrections import deduplicate_records
from viewmart.operators.plays import (
    category_switches,
    peak_device_concurrency,
    hourly_load,
    count_concurrent_devices,
)
from viewmart.operators.usage import categorize_as_of
from viewmart.queries import plays, profiles
from viewmart.sources.tables import read_table, viewing_log


@pytest.fixture
def many_hot_keys(monkeypatch, configure):
    """Simulate a large table by lowering the hot key threshold and disabling automatic broadcast joins."""
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _make_short_plays(spark, offset_sql):
    """Build 6,000 ten-second plays. ``offset_sql`` is SQL over ``id`` giving the start in seconds from 1 April 00:00."""
    return spark.range(6_000).selectExpr(
        "id AS record_id",
        "'A' AS Contract",
        "'VOD' AS AppName",
        "10L AS TotalDuration",
        "DATE '2022-04-30' AS Date",
        "id % 7 AS device_id",
        f"TIMESTAMP_NTZ '2022-04-01' + ({offset_sql}) * INTERVAL 1 SECOND AS started_at",
    )


def _capture_rows_grouped_by_second(monkeypatch, operator, log_df):
    """Capture the input to the operator's first groupBy on ``at`` (seconds), with each row's partition ID as ``task``."""
    original_group_by = type(log_df).groupBy
    captured_dfs = []

    def group_by_spy(df, *keys):
        if "at" in map(str, keys):
            captured_dfs.append(df)
        return original_group_by(df, *keys)

    with monkeypatch.context() as patch:
        patch.setattr(type(log_df), "groupBy", group_by_spy)
        operator(log_df)
    return captured_dfs[0].select("at", F.spark_partition_id().alias("task"))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, configure, hot_key
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 500)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "20")
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    facts_df = spark.range(90_000).withColumn("key", join_key)
    lookup_df = spark.range(45_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(facts_df, lookup_df, "key", "id", "left")
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 90_000 / 10
    )
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", "left").collect())


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, monkeypatch, configure):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 1)
    df = spark.range(200_000).select(F.greatest("id", F.lit(14)).alias("key"))
    for num_partitions, hot_keys in (("8", set()), ("10000", {14})):
        configure("spark.sql.shuffle.partitions", num_partitions)
        assert skew.compute_skew_stats(df, "key").hot_keys.keys() == hot_keys


def test_hot_contract_does_not_skew_concurrency_partitions(
    spark, configure, small_data
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "20")
    log_df = spark.range(60_000).selectExpr(
        "id AS record_id",
        "if(id % 3 = 0, 'guest', string(id % 5000)) AS Contract",
        "600L AS TotalDuration",
        "DATE '2022-04-01' AS Date",
        "id % 7 AS device_id",
        "TIMESTAMP_NTZ '2022-03-01' + id * INTERVAL 30 SECOND AS started_at",
    )
    partition_sizes = [
        row["count"]
        for row in count_concurrent_devices(log_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 20
    assert (
        get_physical_plan(plays.concurrent_devices(spark, small_data)).count("Exchange")
        == 4
    )


def test_only_hot_contract_plays_are_split_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 500)
    configure("spark.sql.adaptive.enabled", "false")
    contract = F.expr("if(record_id % 3 = 0, 'guest', string(record_id % 100))")
    log_df = _make_short_plays(spark, "id * 3600 - 5").withColumn("Contract", contract)
    by_contract = (
        count_concurrent_devices(log_df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("Contract")
    )
    distribution_df = by_contract.agg(F.count("*"), F.count_distinct("task"))
    assert_rows_equal(
        distribution_df, [("guest", 4_000, 8), *[(str(i), 40, 1) for i in range(100)]]
    )


def test_medium_sized_contracts_are_balanced_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 1)
    configure("spark.sql.adaptive.enabled", "false")
    log_df = _make_short_plays(spark, "id * 3600").withColumn(
        "Contract", F.expr("string(record_id % 33)")
    )
    partition_sizes = [
        row["count"]
        for row in count_concurrent_devices(log_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1.15 * sum(partition_sizes) / 8


@pytest.mark.parametrize("hot_rows", [1, skew.LEAST_HOT_ROWS], ids=["cut", "whole"])
def test_nulls_and_duplicates_do_not_inflate_device_concurrency(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", hot_rows)
    rows = 2 * [
        (1, "A", "VOD", 7_200, april(1), 1, make_timestamp(1)),
        (2, "A", "VOD", 60, april(1), 2, make_timestamp(1, 3_590)),
        (2, "A", "VOD", 60, april(2), 3, make_timestamp(1)),
        (3, None, "VOD", 60, april(1), 4, make_timestamp(1)),
        (3, "A", "VOD", 60, april(2), 4, make_timestamp(1)),
        (4, "A", "VOD", 60, april(1), None, make_timestamp(1)),
        (5, "A", "VOD", None, april(1), 5, make_timestamp(1)),
        (6, "A", "VOD", 60, april(1), 6, None),
        (7, "", "VOD", 60, april(1), 1, make_timestamp(1)),
    ]
    assert_rows_equal(
        peak_device_concurrency(table(spark, "viewing_log", rows)),
        [("A", 2, make_timestamp(1, 3_590), 2), ("", 1, make_timestamp(1), 1)],
    )
    assert_rows_equal(peak_device_concurrency(table(spark, "viewing_log", [])), [])


@pytest.mark.parametrize("operator", [hourly_load, category_switches])
def test_per_second_aggregation_input_is_partitioned_by_day(
    spark, monkeypatch, configure, operator
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = _capture_rows_grouped_by_second(
        monkeypatch, operator, _make_short_plays(spark, "id % 30 * 86400 + id")
    ).collect()
    assert len({(row.task, row.at // 86_400) for row in rows}) == 30
    assert len({row.task for row in rows}) >= 4


def test_hourly_load_splits_skewed_day_and_preserves_totals(
    spark, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100b")
    log_df = _make_short_plays(spark, "3590 + id % 3 * 5").repartition(8)
    partition_counts_df = (
        _capture_rows_grouped_by_second(monkeypatch, hourly_load, log_df)
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert_rows_equal(
        hourly_load(log_df),
        [
            (make_timestamp(1), 4_000, 30_000, 4_000),
            (make_timestamp(1, 3_600), 4_000, 30_000, 4_000),
        ],
    )


def test_as_of_join_uses_shuffle_above_broadcast_limit(
    spark, awkward_data, many_hot_keys
):
    log_df = viewing_log(spark, awkward_data)
    taxonomy_df = read_table(spark, awkward_data, "app_taxonomy")
    shuffled_df = categorize_as_of(log_df, taxonomy_df, broadcast_limit=5)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_rows_equal(shuffled_df, categorize_as_of(log_df, taxonomy_df).collect())


def test_duplicates_are_dropped_before_shuffle(spark, small_data):
    pre_shuffle_plan = get_physical_plan(
        deduplicate_records(viewing_log(spark, small_data))
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
