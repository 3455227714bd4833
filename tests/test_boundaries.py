"""Boundary condition tests for the operators, with hand-computed expected results."""

import random
from datetime import date, datetime

import pytest

from tests.builders import april, make_dataframe, make_timestamp, table
from tests.comparison import assert_rows_equal
from tests.golden import HIGH, LOW, NORMAL
from viewmart.operators import (
    activity,
    exports,
    monitoring,
    plays,
    profiles,
    ranking,
    segments,
    skew,
    subscribers,
)
from viewmart.operators.usage import categorize_as_of


def _make_playback_log(spark, spans):
    """Build a single-contract log from ``(device, start, seconds)``, with starts in seconds from 00:00 on 1 April."""
    rows = [
        (record_id, "A", "VOD", span[2], april(1), span[0], make_timestamp(1, span[1]))
        for record_id, span in enumerate(spans)
    ]
    return table(spark, "viewing_log", rows)


def _make_viewing_log(spark, records):
    """Build a viewing log from ``(contract, day, seconds)`` tuples."""
    return make_dataframe(
        spark,
        [(contract, "VOD", seconds, april(day)) for contract, day, seconds in records],
    )


def test_session_allows_30_minute_gap_after_latest_play_end(spark):
    log = _make_playback_log(
        spark,
        [(1, 0, 9_000), (2, 10, 5), (1, 10_800.9, 1), (1, 12_602, 1), (1, 12_000, 0)],
    )
    assert_rows_equal(
        plays.contract_sessions(log),
        [
            ("A", make_timestamp(1), make_timestamp(1, 10_801), 3, 9_006),
            ("A", make_timestamp(1, 12_602), make_timestamp(1, 12_603), 1, 1),
        ],
    )


@pytest.mark.parametrize("hot_rows", [1, skew.LEAST_HOT_ROWS], ids=["cut", "whole"])
@pytest.mark.parametrize("block_seconds", [7, 3_600, 10**6])
def test_adjacent_and_same_device_plays_are_not_concurrent(
    spark, monkeypatch, block_seconds, hot_rows
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", hot_rows)
    log = _make_playback_log(
        spark, [(1, 0, 10), (1, 5, 10), (2, 15, 86_400), (3, 86_414, 9), (1, 86_415, 9)]
    )
    assert_rows_equal(
        plays.peak_device_concurrency(log, block_seconds),
        [("A", 2, make_timestamp(2, 14), 3)],
    )


def test_hourly_load_counts_play_only_in_overlapping_hours(spark):
    load = plays.hourly_load(
        _make_playback_log(spark, [(1, 3_599, 7_201), (2, 7_200, 10), (3, 7_210, 10)])
    )
    assert_rows_equal(
        load,
        [
            (make_timestamp(1), 1, 1, 1),
            (make_timestamp(1, 3_600), 1, 3_600, 1),
            (make_timestamp(1, 7_200), 3, 3_620, 2),
        ],
    )


def test_category_switch_across_midnight_counts_once(spark):
    log = _make_playback_log(
        spark, [(1, -900, 1), (1, 900, 1), (1, 1_000, 1), (1, 2_801, 1)]
    )
    assert plays.category_switches(log).first().switches == 2


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    log = _make_viewing_log(
        spark,
        [
            *[("A", day, None) for day in [1, *range(3, 73), *range(80, 150)]],
            (None, 152, 1),
        ],
    )
    assert_rows_equal(activity.streaks(log), [("A", 141, 3, 70, april(3), 7, 3)])


def test_spike_requires_seven_recent_days_and_usage_above_five_times_median(spark):
    baseline_records = [
        (contract, day, day)
        for contract in ("above", "equal", "stale")
        for day in range(1, 8)
    ]
    log = _make_viewing_log(
        spark,
        [*baseline_records, ("above", 29, 21), ("equal", 29, 20), ("stale", 30, 99)],
    )
    assert_rows_equal(activity.usage_spikes(log), [("above", april(29), 21, 7, 4.0)])


def test_rolling_profile_retains_each_day_for_window_length(spark):
    log = _make_viewing_log(
        spark, [("A", 1, 1), ("A", 4, 10), ("A", 5, -10), (None, 9, 1)]
    )
    rolling = profiles.rolling_profiles(log, length=3).select(
        "window_end", "total_duration", "active_days"
    )
    assert_rows_equal(
        rolling,
        [
            (april(3), 1, 1),
            (april(4), 10, 1),
            (april(5), 0, 2),
            (april(6), 0, 2),
            (april(7), -10, 1),
        ],
    )


def test_tied_contracts_share_rank_and_running_total(spark):
    ranks = ranking.rank_contracts(
        _make_viewing_log(spark, [("A", 1, 6), ("B", 1, 3), ("C", 1, 3), ("D", 1, -2)])
    )
    assert_rows_equal(
        ranks,
        [
            ("A", 6, 1, 1, 6, 0.6),
            ("B", 3, 2, 3, 12, 1.2),
            ("C", 3, 2, 3, 12, 1.2),
            ("D", -2, 4, 8, 10, 1.0),
        ],
    )


def test_month_without_rows_is_inactive(spark):
    transitions = segments.tier_moves(
        _make_viewing_log(spark, [("A", 0, 50_001), ("A", 31, None)])
    )
    assert_rows_equal(
        transitions,
        [(april(1), HIGH, "Inactive", 1, 1.0), (april(31), "Inactive", LOW, 1, 1.0)],
    )


def test_categorize_as_of_uses_last_rule_for_latest_effective_date(spark):
    rules = [
        (1, "VOD", None, april(4)),
        (2, "VOD", "first", april(2)),
        (3, "VOD", "second", april(2)),
    ]
    log = _make_viewing_log(spark, [("A", day, 1) for day in (1, 2, 3, 4)])
    categorized = categorize_as_of(log, table(spark, "app_taxonomy", rules))
    assert [row.Category for row in categorized.orderBy("Date").collect()] == [
        "Khác",
        "second",
        "second",
        "Khác",
    ]


def test_app_normalization_is_reported_only_when_profile_changes(spark):
    records = [
        ("A", "VOD", 9_999),
        ("A", " Sport", 1),
        ("B", "VOD", 9_998),
        ("B", " Sport", 1),
    ]
    log = make_dataframe(spark, [(*record, april(1)) for record in records])
    assert_rows_equal(
        monitoring.measure_app_normalization_impact(log),
        [("A", 1, LOW, NORMAL, "RelaxDuration", "RelaxDuration")],
    )


def test_active_contracts_are_censored_without_lowering_survival(spark):
    spans = [(0, 10), (0, 70), (0, None), (35, None)]
    subscriber_rows = [
        (str(i), None, "basic", april(start_day), end_day and april(end_day), None)
        for i, (start_day, end_day) in enumerate(spans)
    ]
    survival = subscribers.survival_by_plan(
        table(spark, "subscribers", subscriber_rows)
    )
    assert_rows_equal(
        survival,
        [("basic", 0, 1, 4, 0.75), ("basic", 1, 0, 3, 0.75), ("basic", 2, 1, 2, 0.375)],
    )


def test_survival_matches_daily_kaplan_meier_reference(spark):
    rng = random.Random(0)
    observations = [
        (rng.choice([rng.randrange(70), 200]), rng.random() < 0.5) for _ in range(80)
    ] + [(0, True)]
    subscriber_rows = [
        ("", None, None, april(-tenure), april(0) if is_cancelled else None, None)
        for tenure, is_cancelled in observations
    ]
    survival_probability, expected = 1.0, []
    for day in range(210):
        survival_probability *= 1 - observations.count((day, True)) / max(
            1, sum(tenure >= day for tenure, _ in observations)
        )
        expected += [(day // 30, survival_probability)] * (day % 30 == 29)
    assert_rows_equal(
        subscribers.survival_by_plan(table(spark, "subscribers", subscriber_rows))[
            "step", "survival"
        ],
        expected,
    )


def test_usage_trends_prefer_log_over_exports_and_report_non_monthly_periods(spark):
    january = (date(2022, 1, 1), date(2022, 1, 31))
    part_of_february = (date(2022, 2, 1), date(2022, 2, 9))
    rows = [
        (*january, "A", 40),
        (*part_of_february, "A", 9),
        (april(1), april(30), "A", 9),
    ]
    rows.append((*part_of_february, "B", 9))
    warehouse = table(spark, "summary_exports", [(1, *row, 0, 0, 0, 0) for row in rows])
    trends = exports.usage_trends(
        warehouse, _make_viewing_log(spark, [("A", 0, 20), ("A", 1, 10)])
    )
    assert_rows_equal(
        trends,
        [
            ("A", 3, date(2022, 1, 1), april(1), 70, -10.0, 1),
            ("B", 0, None, None, 0, None, 1),
        ],
    )


def test_usage_trends_include_all_contracts_and_decline_when_usage_stops(spark):
    march, may = date(2022, 3, 1), date(2022, 5, 1)
    log = _make_viewing_log(
        spark,
        [
            ("stopped", 0, 10),
            ("stopped", 1, 10),
            ("two", 1, 1),
            ("two", 31, 4),
            ("new", 31, 7),
        ],
    )
    assert_rows_equal(
        exports.usage_trends(table(spark, "summary_exports", []), log).drop(
            "other_periods"
        ),
        [
            ("stopped", 3, march, april(1), 20, -5.0),
            ("two", 2, april(1), may, 5, 3.0),
            ("new", 1, may, may, 7, None),
        ],
    )


def test_delivery_lags_include_long_lags_and_exclude_redeliveries(spark):
    deliveries = [
        (1, 1, make_timestamp(1)),
        (1, 30, make_timestamp(1)),
        (2, 1, make_timestamp(-89)),
        (3, 1, None),
        (4, 1, make_timestamp(2)),
    ]
    deliveries.append((5, 1, datetime(2000, 1, 1)))
    log = table(
        spark,
        "viewing_log",
        [
            (record_id, "A", "VOD", record_id, april(day), 1, start_time)
            for record_id, day, start_time in deliveries
        ],
    )
    expected_untimed = [
        ("unknown", None, 1, 3, None),
        ("future", None, 1, 4, None),
        ("reset", None, 1, 5, None),
    ]
    assert_rows_equal(
        monitoring.delivery_lags(log),
        [("timed", 0, 1, 1, 0.5), ("timed", 90, 1, 2, 1.0), *expected_untimed],
    )


def test_category_switches_count_same_second_starts_and_exclude_redeliveries(spark):
    starts = [
        (1, "SPORT", 1, 0),
        (2, "FIMS", 1, 0.5),
        (2, "FIMS", 2, 0.5),
        (3, "SPORT", 1, 0.7),
        (4, "FIMS", 1, 9),
    ]
    log = table(
        spark,
        "viewing_log",
        [
            (record_id, "A", app, 1, april(day), 1, make_timestamp(1, offset))
            for record_id, app, day, offset in starts
        ],
    )
    sport, films = "Thể thao", "Phim ảnh"
    assert_rows_equal(
        plays.category_switches(log),
        [(sport, sport, 1, 0.5), (sport, films, 1, 0.5), (films, films, 1, 1.0)],
    )
