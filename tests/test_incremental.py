"""Tests that incrementally updated tables reach the same state regardless of batching, replays or interruptions."""

import random

import pytest

from tests import golden
from tests.builders import (
    april,
    list_part_files,
    make_dataframe,
    make_timestamp,
    read_table_rows,
    table,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from viewmart import ReportingWindow
from viewmart.operators.profiles import select_keyed, monthly_profiles, window_usage
from viewmart.plans.backfill import MonthlyProfiles
from viewmart.plans.incremental import CorrectedLog, CurrentUsage, SlidingSummary
from viewmart.queries.changes import LATE_RECORD_MERGE_SQL
from viewmart.queries.warehouse import CURRENT_SUMMARY_SQL
from viewmart.sources import files
from viewmart.sources.tables import viewing_log


def _make_shuffled_batches(spark, data_dir, table_name):
    """Split a table into three random batches and append a replay of the first."""
    rows = read_table_rows(data_dir, table_name)
    random.Random(1).shuffle(rows)
    return [table(spark, table_name, rows[offset::3]) for offset in (0, 1, 2, 0)]


def _make_correction(spark, record_id, revision, day, duration):
    payload = (
        None
        if duration is None
        else {"Contract": "A", "AppName": "VOD", "TotalDuration": duration}
    )
    return table(
        spark,
        "late_records",
        [(record_id, revision, april(day), make_timestamp(40), payload)],
    )


def test_advance_requires_only_new_and_expired_days(spark, tmp_path):
    summary = SlidingSummary(spark, str(tmp_path))
    log_df = make_dataframe(spark, golden.LOG)
    summary.start(log_df, april(30))
    assert summary.advance(
        make_dataframe(
            spark, [row for row in golden.LOG if row[3] in (april(1), april(31))]
        ),
        april(31),
    )
    assert summary.window() == ReportingWindow(april(2), april(31))
    assert_rows_equal(summary.rows(), window_usage(log_df, summary.window()).collect())
    contracts = {row.Contract for row in summary.rows().collect()}
    assert {"K13", "K07"} <= contracts and "K01" not in contracts


def test_advance_is_resumable_and_idempotent_but_rejects_date_gaps(
    spark, tmp_path, stopped_at
):
    summary = SlidingSummary(spark, str(tmp_path))
    log_df = make_dataframe(spark, golden.LOG)
    summary.start(log_df, april(3), length=3)
    with stopped_at(files, "create_text"):
        summary.advance(log_df, april(4))
    assert [summary.advance(log_df, april(4)) for _ in range(2)] == [True, False]
    with pytest.raises(ValueError, match="skip"):
        summary.advance(log_df, april(6))
    assert_rows_equal(
        summary.rows(),
        window_usage(log_df, ReportingWindow(april(2), april(4))).collect(),
    )


def test_exports_can_be_upserted_in_any_order(spark, tmp_path, awkward_data):
    current_usage = CurrentUsage(spark, str(tmp_path))
    for batch_df in _make_shuffled_batches(spark, awkward_data, "summary_exports"):
        current_usage.upsert(batch_df)
    assert_matches_sql(current_usage.rows(), CURRENT_SUMMARY_SQL, awkward_data)


@pytest.mark.parametrize("compact_after", [(), (1,), (0, 1, 2, 3)])
def test_corrections_can_be_applied_and_compacted_in_any_order(
    spark, tmp_path, awkward_data, compact_after
):
    corrected_log = CorrectedLog(spark, str(tmp_path))
    corrected_log.start(viewing_log(spark, awkward_data))
    for batch_index, batch_df in enumerate(
        _make_shuffled_batches(spark, awkward_data, "late_records")
    ):
        corrected_log.apply(batch_df)
        if batch_index in compact_after:
            corrected_log.compact()
    assert_matches_sql(corrected_log.rows(), LATE_RECORD_MERGE_SQL, awkward_data)


def test_compaction_rewrites_only_affected_weeks_and_resumes_after_interruption(
    spark, tmp_path, stopped_at
):
    corrected_log = CorrectedLog(spark, str(tmp_path))
    corrected_log.start(
        table(
            spark,
            "viewing_log",
            [(day, "A", "VOD", 1, april(day), None, None) for day in (4, 11, 18)],
        )
    )
    corrected_log.apply(_make_correction(spark, 4, 1, 12, 7))
    assert corrected_log.compact() == [april(4), april(11)]

    corrected_log.apply(_make_correction(spark, 11, 2, 11, None))
    with stopped_at(files, "create_text", passes=1):
        corrected_log.compact()
    corrected_log.compact()
    corrected_log.apply(
        _make_correction(spark, 11, 1, 11, 9).union(
            _make_correction(spark, 4, 1, 12, 7)
        )
    )
    assert corrected_log.compact() == []
    assert_rows_equal(
        corrected_log.rows(),
        [(4, 1, april(12), "A", "VOD", 7), (18, 0, april(18), "A", "VOD", 1)],
    )


def test_backfill_builds_only_incomplete_stale_and_requested_months(
    spark, tmp_path, stopped_at
):
    profiles = MonthlyProfiles(spark, str(tmp_path))
    log_df = make_dataframe(spark, [*golden.LOG, ("K14", "VOD", 1, april(0))])
    with stopped_at(files, "mark", passes=1):
        profiles.backfill(log_df, months_per_step=1)
    march_files = list_part_files(tmp_path / "month_start=2022-03-01")
    assert profiles.backfill(log_df) == [april(1), april(31)]
    assert profiles.backfill(log_df) == []

    updated_df = log_df.replace("K01", "K99").union(
        make_dataframe(spark, [("K15", "VOD", 1, april(32))])
    )
    assert profiles.backfill(updated_df) == [april(31)]
    assert profiles.backfill(updated_df, rebuild=[april(9)]) == [april(1)]
    assert_rows_equal(
        profiles.rows(),
        select_keyed(monthly_profiles(updated_df), "month_start").collect(),
    )
    assert march_files and march_files <= list_part_files(tmp_path)


def test_late_arriving_mid_month_data_rebuilds_month(spark, tmp_path):
    profiles = MonthlyProfiles(spark, str(tmp_path))
    for days in ([1, 1, 30], [1, 15, 30], [1, 15, 15, 30], [1, 1, 30]):
        assert profiles.backfill(
            make_dataframe(spark, [("A", "VOD", 1, april(day)) for day in days])
        ) == [april(1)]
        assert profiles.rows().first().ActiveNess == len(set(days)) / 30 * 100
