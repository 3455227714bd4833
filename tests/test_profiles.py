"""Tests for usage summaries and profiles: golden results, a Python reference implementation and physical plans."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import golden
from tests.builders import april, make_dataframe, get_physical_plan
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES, Category, ReportingWindow, Rules
from viewmart.functions import attributes
from viewmart.operators import profiles, usage
from viewmart.sources.tables import viewing_log

logs = st.lists(
    st.tuples(
        st.sampled_from([None, "", "A", "a", "B "]),
        st.sampled_from([*DEFAULT_RULES.apps, "vod", None]),
        st.none() | st.integers(-(2**33), 2**33),
        st.integers(1, 30).map(april),
    ),
    max_size=40,
)
few_examples = settings(max_examples=10, deadline=None, derandomize=True)


def test_profile_layouts_match_golden_results(spark):
    profiles_df = profiles.window_profiles(
        make_dataframe(spark, golden.LOG), golden.APRIL
    )
    assert (
        sorted(map(tuple, profiles.select_keyed(profiles_df).collect()))
        == golden.PROFILES
    )
    assert_rows_equal(profiles.select_keyless(profiles_df), golden.PROFILE_ATTRIBUTES)
    assert_rows_equal(profiles.wide(profiles_df), golden.WIDE_PROFILES)


def test_single_day_window_gives_full_activeness(spark):
    profiles_df = profiles.window_profiles(
        make_dataframe(spark, golden.LOG), ReportingWindow(april(1), april(1))
    )
    assert_rows_equal(
        profiles_df.select("ActiveNess", "Group"), [(100.0, golden.VERY_HEAVY)] * 12
    )


def test_activeness_matches_python_floats_exactly(spark):
    rows = spark.range(1, 31).select(attributes.activeness(F.col("id"), 30)).collect()
    assert [row[0] for row in rows] == [days / 30 * 100 for days in range(1, 31)]


@pytest.mark.parametrize("length", [63, 64, 65, 128, 129, 1_024, 1_025])
def test_active_days_are_exact_for_windows_of_any_length(spark, length):
    days = {
        "daily": range(1, length + 1),
        "every 64th": range(1, length + 1, 64),
        "last": [length],
    }
    log_df = make_dataframe(
        spark,
        [(name, None, None, april(day)) for name in days for day in [*days[name]] * 2],
    )
    activeness_df = profiles.contract_activeness(
        log_df, ReportingWindow(april(1), april(length))
    )
    assert_rows_equal(
        activeness_df.select("Contract", "active_days"),
        [(name, len(days[name])) for name in days],
    )


def test_null_measures_get_fallback_labels(spark):
    nulls_df = make_dataframe(
        spark, [(None,) * 6], f"{DEFAULT_RULES.measure_schema}, active_days bigint"
    )
    profiles_df = profiles.with_activeness(profiles.with_taste(nulls_df), 30)
    assert_rows_equal(
        profiles.select_keyless(profiles_df),
        [(None, "Khác", "", golden.NORMAL, "Khác")],
    )


def test_custom_rules_change_columns_and_thresholds(spark):
    categories = (
        Category("Film", "Film", ("FIMS", "VOD")),
        Category("Live", "Live", ("CHANNEL",)),
    )
    rules = Rules(
        categories,
        low_below=5,
        high_above=8,
        group_cuts=(50,),
        group_labels=("rare", "regular"),
    )
    log_df = make_dataframe(
        spark,
        [
            ("A", "VOD", 4, april(1)),
            ("A", "CHANNEL", 5, april(2)),
            ("B", "SPORT", 9, april(2)),
        ],
    )
    profiles_df = profiles.window_profiles(
        log_df, ReportingWindow(april(1), april(4)), rules
    )
    assert_rows_equal(
        profiles.select_keyed(profiles_df),
        [
            ("A", 50.0, "Live", golden.HIGH, "Film-Live", "regular"),
            ("B", 25.0, "Film", golden.LOW, "", "rare"),
        ],
    )


@few_examples
@given(rows=logs)
def test_window_usage_matches_python_reference_after_repartition(spark, rows):
    totals = defaultdict(lambda: [0] * 5)
    active_days = defaultdict(set)
    for contract, app, duration, day in rows:
        active_days[contract].add(day)
        for index, category in enumerate(DEFAULT_RULES.categories):
            totals[contract][index] += (duration or 0) * (app in category.apps)
    usage_df = profiles.window_usage(
        make_dataframe(spark, rows).repartition(3), golden.APRIL
    )
    assert_rows_equal(
        usage_df,
        [
            (contract, *totals[contract], len(active_days[contract]))
            for contract in active_days
        ],
    )


@few_examples
@given(rows=logs)
def test_single_aggregation_matches_pivot_and_join(spark, rows):
    log_df = make_dataframe(spark, rows)
    pivoted_df = usage.pivot_usage(usage.category_usage(log_df, daily=True))
    joined_df = profiles.join_activeness(
        pivoted_df, profiles.contract_activeness(log_df, golden.APRIL)
    )
    assert_rows_equal(
        profiles.window_profiles(log_df, golden.APRIL).select(joined_df.columns),
        joined_df.collect(),
    )


@few_examples
@given(rows=logs)
def test_duplicating_log_doubles_durations_but_not_active_days(spark, rows):
    baseline = profiles.window_usage(
        make_dataframe(spark, rows), golden.APRIL
    ).collect()
    expected = [
        (contract, *[2 * duration for duration in durations], days)
        for contract, *durations, days in baseline
    ]
    assert_rows_equal(
        profiles.window_usage(make_dataframe(spark, rows * 2), golden.APRIL), expected
    )


def test_profile_plan_has_one_pruned_scan_and_one_shuffle(spark, small_data, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        profiles.select_keyed(
            profiles.window_profiles(viewing_log(spark, small_data), golden.APRIL)
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(log_date,2022-04-01)" in plan and "partial_sum" in plan
    assert not any(
        unwanted in plan for unwanted in ("Join", "Sort", "Python", "device_id")
    )
