"""Test reports on small inputs against expected results calculated by hand from each report's specification."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import april, make_timestamp, write_table
from tests.comparison import assert_rows_equal
from tests.golden import HIGH, LOW, NORMAL
from viewmart import DEFAULT_RULES
from viewmart.plans import audience
from viewmart.queries import (
    activity,
    changes,
    monitoring,
    profiles,
    quality,
    segments,
    subscribers,
    warehouse,
    windows,
)

APRIL, MAY = date(2022, 4, 1), date(2022, 5, 1)
FILMS, SPORT = "MovieDuration", "SportDuration"


@pytest.fixture
def over(spark, tmp_path):
    """Provide a function that writes the given input tables and runs a report on them."""

    def run_report(report, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return report(spark, str(tmp_path))

    return run_report


def _make_record(contract, day, seconds=1, app="FIMS", record_id=0, device=None):
    return record_id, contract, app, seconds, april(day), device, None


def _make_export(export_id, first_day, last_day, contract, *measures):
    return (
        export_id,
        april(first_day),
        april(last_day),
        contract,
        *measures,
        *[0] * (5 - len(measures)),
    )


def test_active_contracts_use_exact_7_and_30_day_windows(over):
    log = [
        _make_record("A", 1),
        _make_record("A", 1),
        _make_record("a", 7, None),
        _make_record(None, 37),
    ]
    expected = {
        1: (1, 1, 1, 1.0),
        7: (1, 2, 2, 0.5),
        8: (0, 1, 2, 0.0),
        30: (0, 0, 2, 0.0),
        31: (0, 0, 1, 0.0),
    }
    actual = {
        row.Date: row[1:]
        for row in over(activity.active_contracts_daily, viewing_log=log).collect()
    }
    assert (
        len(actual) == 37
        and {day: actual[april(day)] for day in expected} == expected
        and actual[april(37)] == (0, 0, 0, None)
    )


def test_cohorts_start_on_monday_and_include_empty_weeks(over):
    log = [
        _make_record("A", 3),
        _make_record("B", 3),
        _make_record("C", 4),
        _make_record("A", 11),
    ]
    first_cohort = [
        (april(-3), 0, 2, 2, 1.0),
        (april(-3), 1, 2, 0, 0.0),
        (april(-3), 2, 2, 1, 0.5),
    ]
    second_cohort = [(april(4), 0, 1, 1, 1.0), (april(4), 1, 1, 0, 0.0)]
    assert_rows_equal(
        over(activity.cohort_retention, viewing_log=log), first_cohort + second_cohort
    )


def test_usage_is_deduplicated_by_record_id_only(over):
    log = [
        _make_record("A", day, 25_000, record_id=record_id)
        for day, record_id in [(1, 1), (9, 1), (1, 2)]
    ]
    log += [_make_record("B", 1, 7, "other", 3)] * 2 + [
        _make_record(None, 1, record_id=4)
    ]
    expected = [("A", 1, 75_000, 50_000, HIGH, NORMAL), ("B", 1, 0, 0, LOW, LOW)]
    assert_rows_equal(over(changes.deduplicated_usage, viewing_log=log), expected)


def test_highest_revision_restates_usage_across_contracts_and_months(over):
    log = [
        _make_record("A", 30, 10_000, record_id=1),
        _make_record("C", 1, 5, record_id=2),
        _make_record("D", 1, 6, record_id=3),
    ]
    revisions = [
        (1, 2, 31, "B", 50_001),
        (1, 1, 30, "A", 1),
        (2, 1, 2, "C", 5),
        (3, 1, 1, None, 0),
        (4, 1, 1, None, 0),
    ]
    late_records = [
        (
            record_id,
            revision,
            april(day),
            make_timestamp(40),
            contract
            and {"Contract": contract, "AppName": "VOD", "TotalDuration": duration},
        )
        for record_id, revision, day, contract, duration in revisions
    ]
    assert_rows_equal(
        over(
            changes.late_record_restatement, viewing_log=log, late_records=late_records
        ),
        [
            (APRIL, "A", 10_000, 0, NORMAL, LOW),
            (MAY, "B", 0, 50_001, LOW, HIGH),
            (APRIL, "D", 6, 0, LOW, LOW),
        ],
    )


def test_rerun_diff_compares_each_measure_with_previous_export(over):
    old_rows = [
        _make_export(1, 1, 30, "oldest"),
        _make_export(2, 1, 30, "moved", 1, 2),
        _make_export(2, 1, 30, "left", 4),
    ]
    new_rows = [
        _make_export(5, 1, 30, "moved", 2, 1),
        _make_export(5, 1, 30, "came", 0),
        _make_export(5, 1, 30, None, 9),
    ]
    unchanged_rows = [
        _make_export(2, 1, 30, "same", None),
        _make_export(5, 1, 30, "same", 0),
        _make_export(3, 31, 61, "only run"),
    ]
    result_df = over(
        warehouse.export_rerun_diff,
        summary_exports=old_rows + new_rows * 2 + unchanged_rows,
    ).drop("period_start", "period_end")
    assert_rows_equal(
        result_df,
        [
            ("moved", "changed", 3, 3),
            ("left", "removed", 4, None),
            ("came", "added", None, 0),
        ],
    )


def test_tier_history_starts_new_version_on_tier_change_or_gap(over):
    periods = [(1, 5, 10_000), (6, 9, 50_000), (11, 12, 10_000), (13, 14, 9_999)]
    exports = [
        _make_export(start, start, end, "A", total) for start, end, total in periods
    ]
    versions = [
        (1, NORMAL, 1, 9, 2, False),
        (2, NORMAL, 11, 12, 1, False),
        (3, LOW, 13, 14, 1, True),
    ]
    expected = [
        ("A", version, tier, april(start), april(end), *rest)
        for version, tier, start, end, *rest in versions
    ]
    assert_rows_equal(over(warehouse.tier_history, summary_exports=exports), expected)


def test_requested_window_has_inclusive_bounds_and_counts_all_days(over):
    log = [
        _make_record("A", 1, 4_000),
        _make_record("A", 4, 6_000, "SPORT"),
        _make_record("A", 5, 1, "other"),
    ]
    date_ranges = [
        ("20220401", "20220404"),
        ("20220405", "20220414"),
        ("20220404", "20220401"),
        (" 20220401", "20220404"),
    ]
    requests = [
        (request_id, "A", *window)
        for request_id, window in enumerate([*date_ranges, ("20220402", "20220403")])
    ]
    assert_rows_equal(
        over(
            profiles.requested_window_profiles,
            viewing_log=log,
            report_requests=requests,
        ),
        [
            (0, "A", 10_000, 50.0, SPORT, f"{FILMS}-{SPORT}", NORMAL),
            (1, "A", 0, 10.0, "TVDuration", "", LOW),
        ],
    )


def test_empty_baskets_count_towards_lift(over):
    log = [
        _make_record("A", 1),
        _make_record("A", 2, -1, "SPORT"),
        _make_record("A", 31),
        _make_record("B", 1, 0),
        _make_record("C", 1, 1, "x"),
    ]
    expected = [(FILMS, SPORT, 1, 0.5, 2.0), (SPORT, FILMS, 1, 1.0, 2.0)]
    assert_rows_equal(over(segments.taste_affinity, viewing_log=log), expected)


def test_segments_with_fewer_than_five_contracts_are_pooled(over):
    exports = [
        _make_export(1, 1, 30, str(contract_id), total)
        for contract_id, total in enumerate([1] * 5 + [60_000] * 4 + [0] * 2)
    ]
    result_df = over(segments.taste_mart_release, summary_exports=exports * 2).drop(
        "period_start", "period_end"
    )
    assert_rows_equal(
        result_df, [("TVDuration", "TVDuration", LOW, 5), (None, None, None, 6)]
    )


def test_service_period_includes_signing_date_and_excludes_cancellation_date(over):
    subscriber_rows = [
        ("A", None, None, april(2), april(4), None),
        ("undated", None, None, None, None, None),
    ]
    log = [_make_record("A", day, day) for day in range(1, 6)] + [
        _make_record(contract, 1, None) for contract in ("a", "undated", None)
    ]
    expected = [
        ("A", "before_signing", 1, 1, 1, 1),
        ("A", "after_cancelling", 2, 9, 4, 5),
    ]
    expected.append(("a", "unregistered", 1, 0, 1, 1))
    result_df = over(
        subscribers.viewing_outside_contract,
        viewing_log=log,
        subscribers=subscriber_rows,
    )
    assert_rows_equal(
        result_df,
        [
            (*row, april(first_day), april(last_day))
            for *row, first_day, last_day in expected
        ],
    )


def test_calendar_days_handles_leap_years(over):
    date_ranges = [
        ("20240228", "20240301"),
        ("19000228", "19000301"),
        ("20230229", "20230301"),
        ("20220402", "20220401"),
    ]
    result_df = over(
        windows.calendar_days,
        report_requests=[(n, None, *window) for n, window in enumerate(date_ranges)],
    )
    leap_year_rows = [(0, "20240228", 1), (0, "20240229", 2), (0, "20240301", 3)]
    assert_rows_equal(
        result_df, [*leap_year_rows, (1, "19000228", 1), (1, "19000301", 2)]
    )


def test_daily_counts_are_zero_for_missing_or_blank_files_and_skip_invalid_dates(over):
    lines = [
        ("20220401.json", "{}"),
        ("20220401.json", "cut"),
        ("20220403.json", "  "),
        ("20220431.json", "{}"),
    ]
    result_df = over(
        quality.daily_row_counts,
        json_log_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    assert_rows_equal(
        result_df, [(april(1), True, 2), (april(2), False, 0), (april(3), True, 0)]
    )


def test_household_profile_sums_durations_and_counts_distinct_days(over):
    log = [
        _make_record("B", 1, 5_000, device=1),
        _make_record("A", 1, 5_000, device=1),
        _make_record("C", 4, 1, device=2),
    ]
    result_df = over(subscribers.household_profile, viewing_log=log).drop(
        "Most_Watch", "Customer_Taste", "Group"
    )
    assert_rows_equal(
        result_df, [("A", 2, 10_000, 25.0, NORMAL), ("C", 1, 1, 25.0, LOW)]
    )


def test_profile_drift_is_total_variation_distance(over):
    log = [
        _make_record("A", 0),
        *[_make_record(contract, 1) for contract in "ABC"],
        _make_record("D", 1, 1, "SPORT"),
    ]
    expected = [
        (APRIL, "Most_Watch", 0.25),
        (APRIL, "Type_Contract", 0.0),
        (APRIL, "Group", 0.0),
    ]
    assert_rows_equal(over(monitoring.profile_drift, viewing_log=log), expected)


def test_rerun_with_new_rules_overwrites_all_outputs(spark, tmp_path, stopped_at):
    write_table(
        tmp_path / "viewing_log.parquet",
        "viewing_log",
        [_make_record("A", 1, 30_001), _make_record("A", 2, -1)],
    )
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "audience")
    initial_profile = (
        APRIL,
        "A",
        30_000,
        2 / 30 * 100,
        "Cinema",
        "Cinema",
        NORMAL,
        "light",
        1,
        april(1),
    )
    assert_rows_equal(
        segments.run_custom_rules_job(spark, data_dir, output_dir), [initial_profile]
    )

    stricter_rules = replace(DEFAULT_RULES, low_below=40_000)
    with stopped_at(audience, "replace_table", passes=1):
        segments.run_custom_rules_job(spark, data_dir, output_dir, stricter_rules)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        audience.AudienceTables(spark, output_dir).rows()
    assert (
        segments.run_custom_rules_job(spark, data_dir, output_dir, stricter_rules)
        .first()
        .alert_date
        is None
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/segments"), [(APRIL, LOW, FILMS, 1)]
    )
    assert spark.read.parquet(f"{output_dir}/alerts").isEmpty()
