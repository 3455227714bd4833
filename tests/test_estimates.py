"""Tests that approximate aggregates, samples and nearest neighbours stay within their stated error bounds."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, connect_duckdb
from viewmart import DEFAULT_RULES
from viewmart.operators import sketches
from viewmart.operators.neighbours import find_nearest_neighbours, viewing_mix
from viewmart.operators.ranking import stratified_panel
from viewmart.queries import estimates
from viewmart.queries import sql_parts as sql
from viewmart.queries.learning import similar_contracts
from viewmart.queries.segments import sample_contract_panel
from viewmart.sources.tables import viewing_log

parametrize_datasets = pytest.mark.parametrize(
    "data", ["medium", "awkward"], indirect=True
)


def _query_exact_values(data_dir, query):
    """Run a query in DuckDB and return its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in connect_duckdb(data_dir).sql(query).fetchall()
    }


def _assert_close_counts(actual, expected):
    actual = {tuple(key): value for *key, value in actual.collect()}
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - expected[key]) <= max(2, 0.05 * expected[key])
        for key in expected
    )


def _assert_quantile(values, estimate, quantile, tolerance):
    values = np.array(values)
    assert estimate in values
    assert (
        np.mean(values < estimate) <= quantile + tolerance
        and np.mean(values <= estimate) >= quantile - tolerance
    )


@parametrize_datasets
def test_audience_reach(spark, data):
    query = f"""
        SELECT month, coalesce(label, 'ALL'), count(DISTINCT contract)
        FROM (SELECT {sql.MONTH} AS month, {sql.CATEGORY} AS label, contract FROM {sql.LOG_WITH_CONTRACT})
        GROUP BY CUBE (month, label)"""
    _assert_close_counts(
        estimates.approx_audience_reach(spark, data), _query_exact_values(data, query)
    )


@parametrize_datasets
def test_rolling_device_reach(spark, data):
    query = f"""
        SELECT day, {sql.CATEGORY}, count(DISTINCT device_id)
        FROM {sql.CALENDAR} JOIN viewing_log ON log_date BETWEEN day - 29 AND day
        WHERE device_id IS NOT NULL GROUP BY ALL"""
    _assert_close_counts(
        estimates.approx_rolling_device_reach(spark, data),
        _query_exact_values(data, query),
    )


@parametrize_datasets
def test_audience_overlap(spark, data):
    audiences = _query_exact_values(
        data,
        f"SELECT {sql.WEEK}, {sql.CATEGORY}, list(contract) FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL",
    )
    actual = {
        tuple(key): overlap
        for *key, overlap in estimates.approx_audience_overlap(spark, data).collect()
    }
    assert actual.keys() == {
        (*a, b[1]) for a, b in combinations(sorted(audiences), 2) if a[0] == b[0]
    }
    for (week, a, b), overlap in actual.items():
        audience_a = set(audiences[week, a])
        audience_b = set(audiences[week, b])
        assert abs(overlap - len(audience_a & audience_b)) <= max(
            2, 0.05 * len(audience_a | audience_b)
        )


@parametrize_datasets
def test_duration_quantiles(spark, data):
    query = f"""
        SELECT {sql.MONTH}, {sql.CATEGORY}, list(total_duration)
        FROM viewing_log WHERE total_duration IS NOT NULL GROUP BY ALL"""
    durations_by_group = _query_exact_values(data, query)
    for (
        month,
        category,
        record_count,
        *quantiles,
    ) in estimates.approx_duration_quantiles(spark, data).collect():
        durations = durations_by_group.pop((month, category))
        assert record_count == len(durations)
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99)):
            _assert_quantile(durations, estimate, quantile, 0.002)
    assert not durations_by_group


@parametrize_datasets
def test_tier_thresholds(spark, data):
    totals_by_month = _query_exact_values(
        data,
        f"SELECT month_start, list(total_duration) FROM {sql.MONTHLY_PROFILES} GROUP BY ALL",
    )
    for (
        month,
        *counts,
        low_threshold,
        high_threshold,
    ) in estimates.approx_tier_thresholds(spark, data).collect():
        totals = np.array(totals_by_month.pop((month,)))
        assert counts == [len(totals), sum(totals < 10_000), sum(totals > 50_000)]
        _assert_quantile(totals, low_threshold, 1 / 3, 0.002)
        _assert_quantile(totals, high_threshold, 2 / 3, 0.002)
    assert not totals_by_month


@parametrize_datasets
def test_heavy_contracts(spark, data):
    counts = _query_exact_values(
        data,
        f"SELECT log_date, contract, count(*) FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL",
    )
    daily_totals = _query_exact_values(
        data, f"SELECT log_date, count(*) FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL"
    )
    actual = {
        tuple(key): record_count
        for *key, record_count in estimates.approx_heavy_contracts(
            spark, data
        ).collect()
    }
    assert {
        key for key in counts if counts[key] > 0.01 * daily_totals[key[:1]]
    } <= actual.keys()
    assert all(
        abs(actual[key] - counts[key]) <= 0.005 * daily_totals[key[:1]] <= counts[key]
        for key in actual
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    log_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 99 = 0 THEN 'heavy' WHEN id % 201 = 0 THEN 'light' ELSE string(id) END AS Contract",
        "explode(array('VOD', if(id < 100000, 'FIMS', 'VOD'))) AS AppName",
        "DATE '2022-04-01' AS Date",
    )
    total_reach, film_reach = (
        df.select("Contract").distinct().count()
        for df in (log_df, log_df.filter("AppName = 'FIMS'"))
    )
    sketches_df = sketches.audience_sketches(log_df)
    assert max(len(row.audience) for row in sketches_df.collect()) < 17_000
    assert sketches.monthly_reach(sketches_df).filter(
        "Category = 'ALL'"
    ).first().reach == pytest.approx(total_reach, rel=0.05)
    assert sketches.weekly_overlap(log_df).first().shared_contracts == pytest.approx(
        film_reach, abs=0.05 * total_reach
    )
    assert_rows_equal(
        sketches.find_heavy_hitters(log_df).select("Contract"), [("heavy",)]
    )


@parametrize_datasets
def test_panel_is_representative_ten_percent_sample_of_each_tier(spark, data):
    totals_sql = f"(SELECT contract, {sql.MAPPED_TOTAL} AS total FROM {sql.LOG_WITH_CONTRACT} GROUP BY ALL)"
    tiers = _query_exact_values(
        data,
        f"SELECT {sql.tier('total')}, list((contract, total)) FROM {totals_sql} GROUP BY ALL",
    )
    panel = sample_contract_panel(spark, data).collect()
    for (tier,), members in tiers.items():
        sampled_rows = [row for row in panel if row.Type_Contract == tier]
        assert (
            len(sampled_rows)
            == len({row.Contract for row in sampled_rows})
            == math.ceil(len(members) / 10)
        )
        assert all(
            (row.Contract, row.total_duration) in members for row in sampled_rows
        )
        assert {row.weight for row in sampled_rows} == {
            len(members) / len(sampled_rows)
        }
        population, sample = np.array([total for _, total in members]), np.array(
            [row.total_duration for row in sampled_rows]
        )
        assert max(
            abs(np.mean(population <= x) - np.mean(sample <= x)) for x in population
        ) <= 2.5 / math.sqrt(len(sampled_rows))


def test_panel_depends_on_seed_but_not_row_order(spark, medium_data):
    log_df = viewing_log(spark, medium_data)
    panel = stratified_panel(log_df, seed=1).collect()
    assert_rows_equal(
        stratified_panel(log_df.repartition(5, "TotalDuration"), seed=1), panel
    )
    assert set(stratified_panel(log_df, seed=2).collect()) != set(panel)


def _assert_near_neighbours(actual_df, mix_rows):
    contracts = [row[0] for row in mix_rows]
    points = np.array([row[1:] for row in mix_rows])
    index = {contract: position for position, contract in enumerate(contracts)}
    k = min(5, len(mix_rows) - 1)
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    sorted_distances = np.sort(distances)
    rows = sorted(actual_df.collect())
    assert [row[:2] for row in rows] == [
        (contract, i + 1) for contract in sorted(contracts) for i in range(k)
    ]
    assert len(
        {(row.Contract, row.neighbour) for row in rows if row.Contract != row.neighbour}
    ) == len(rows)
    for contract, rank, neighbour, distance in rows:
        assert distance == pytest.approx(
            distances[index[contract], index[neighbour]], abs=1e-9
        )
        assert distance == pytest.approx(
            sorted_distances[index[contract], rank], abs=1e-9
        )
    assert all(
        a.distance <= b.distance
        for a, b in zip(rows, rows[1:])
        if a.Contract == b.Contract
    )


@parametrize_datasets
def test_similar_contracts(spark, data):
    _assert_near_neighbours(
        similar_contracts(spark, data), viewing_mix(viewing_log(spark, data)).collect()
    )


@pytest.mark.parametrize("count", [1, 2, 6, 1_500])
def test_nearest_neighbours_with_outliers_dense_clusters_and_duplicate_points(
    spark, count
):
    rng = np.random.default_rng(6)
    duplicate_points = np.tile([1.0, 0, 0, 0, 0], (500, 1))
    dense_cluster = rng.dirichlet([3_000] * 5, 500)
    points = np.vstack(
        [np.eye(5), duplicate_points, dense_cluster, rng.dirichlet([0.3] * 5, 495)]
    )[:count]
    mix_rows = [(f"K{i}", *point) for i, point in enumerate(points.tolist())]
    schema = ", ".join(
        [
            "Contract string",
            *[f"{measure} double" for measure in DEFAULT_RULES.measures],
        ]
    )
    neighbours_df = find_nearest_neighbours(make_dataframe(spark, mix_rows, schema))
    _assert_near_neighbours(neighbours_df, mix_rows)
    assert neighbours_df.groupBy("neighbour").count().filter("count > 20").isEmpty()
