"""Tests for the jobs that read a window of daily files: outputs, reported counts and validation."""

import logging
from functools import partial

import pytest

from tests import golden
from tests.builders import (
    april,
    list_part_files,
    envelope,
    table,
    write_json_logs,
    write_lines,
)
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES, ReportingWindow
from viewmart.plans import etl
from viewmart.plans.ingest import IngestedLog, apply_quality_gate
from viewmart.plans.warehouse import WIDE_PROFILE_ATTRIBUTES
from viewmart.sources.csv_exports import CsvExport
from viewmart.sources.daily_files import DailyFiles

APRIL = ("20220401", "20220430")
SUMMARY_SCHEMA = f"Contract string, {DEFAULT_RULES.measure_schema}"
APRIL_LOG = [row for row in golden.LOG if row[3] <= april(30)]


@pytest.fixture
def export(tmp_path):
    return CsvExport(str(tmp_path / "out" / "export"))


def test_export_cannot_overwrite_input_logs(spark, tmp_path):
    log_dir = write_json_logs(tmp_path / "logs", golden.LOG)
    with pytest.raises(ValueError, match="a folder each"):
        etl.run_wide_profile(
            spark, log_dir, *APRIL, export=CsvExport(str(tmp_path), replace=True)
        )


def test_contract_profile_writes_all_three_targets(
    spark, golden_logs, tmp_path, database, export
):
    wide_export = CsvExport(str(tmp_path / "wide"))
    run_job = partial(
        etl.run_contract_profile,
        spark,
        golden_logs,
        *APRIL,
        database=database,
        wide_export=wide_export,
    )
    with pytest.raises(ValueError, match="a folder each"):
        run_job(summary_export=wide_export)
    assert_rows_equal(run_job(summary_export=export).rows, golden.PROFILES)
    assert_rows_equal(database.query(spark, "SELECT * FROM CONTRACTS"), golden.PROFILES)
    assert_rows_equal(
        wide_export.read(spark, f"{SUMMARY_SCHEMA}, {WIDE_PROFILE_ATTRIBUTES}"),
        golden.WIDE_PROFILES,
    )
    assert_rows_equal(export.read(spark, SUMMARY_SCHEMA), golden.SUMMARY)


def test_usage_summary_counts_rows_per_file_and_appends_on_each_run(
    spark, golden_logs, tmp_path, database
):
    export = CsvExport(str(tmp_path), single_file=True, replace=True)
    for _ in range(2):
        result = etl.run_usage_summary(
            spark, golden_logs, *APRIL, database=database, export=export
        )
    counts_by_file = {
        f"{day:%Y%m%d}": sum(row[3] == day for row in APRIL_LOG)
        for day in golden.APRIL.days
    }
    assert result.counts == counts_by_file | {"all": len(APRIL_LOG)}
    assert len(list_part_files(tmp_path)) == 1
    assert_rows_equal(export.read(spark, SUMMARY_SCHEMA), golden.SUMMARY)
    assert_rows_equal(
        database.query(spark, "SELECT * FROM etl_log_content"), golden.SUMMARY * 2
    )


def test_keyless_profile_reports_stage_counts_and_omits_contract(
    spark, golden_logs, database, export
):
    result = etl.run_keyless_profile(
        spark, golden_logs, *APRIL, database=database, export=export
    )
    # K03, K09 and K11 each have two records with the same category and date.
    assert result.counts == {"merged": len(APRIL_LOG), "daily_sums": len(APRIL_LOG) - 3}
    assert_rows_equal(export.read(spark, result.rows.schema), golden.PROFILE_ATTRIBUTES)
    assert_rows_equal(
        database.query(spark, "SELECT * FROM etl_log_content_most_watch"),
        golden.PROFILE_ATTRIBUTES,
    )


def test_activeness_denominator_includes_skipped_and_empty_days(
    spark, tmp_path, caplog
):
    log_dir = write_json_logs(tmp_path, [("A", None, None, april(1))])
    write_lines(tmp_path / "20220402.json", [""])
    with caplog.at_level(logging.WARNING):
        result = etl.run_activeness(
            spark, log_dir, "20220401", "20220404", skip_missing=True
        )
    assert (
        result.skipped_days == [april(3), april(4)]
        and "20220403, 20220404" in caplog.text
    )
    assert_rows_equal(result.rows, [("A", 1, 25.0, golden.AVERAGE)])


def test_csv_summary_quarantines_malformed_lines_by_date(spark, tmp_path, export):
    # The malformed lines are synthetic test data.
    write_lines(
        tmp_path / "20220401.csv",
        ["Contract,AppName,TotalDuration", "A,VOD,5", "A,VOD,n/a", "A,VOD,n/a"],
    )
    write_lines(tmp_path / "20220402.csv", ['"A",VOD,"-1"', "B,VOD"])
    paths = {
        "table_path": str(tmp_path / "table"),
        "quarantine_path": str(tmp_path / "quarantine"),
    }
    etl.run_csv_summary(
        spark, str(tmp_path), "20220401", "20220402", export=export, **paths
    )
    for stored_df in (
        spark.read.parquet(paths["table_path"]),
        export.read(spark, SUMMARY_SCHEMA),
    ):
        assert_rows_equal(stored_df, [("A", 0, 0, 0, 0, 4)])
    quarantined = [
        ("bad_duration", "A,VOD,n/a", 2, april(1)),
        ("bad_shape", "B,VOD", 1, april(2)),
    ]
    assert_rows_equal(spark.read.parquet(paths["quarantine_path"]), quarantined)

    write_lines(tmp_path / "20220402.csv", ["B,VOD,1"])
    write_lines(tmp_path / "20220403.csv", ["C"])
    etl.run_csv_summary(
        spark,
        str(tmp_path),
        "20220402",
        "20220403",
        export=CsvExport(f"{tmp_path}/later"),
        **paths,
    )
    assert_rows_equal(
        spark.read.parquet(paths["quarantine_path"]),
        [quarantined[0], ("bad_shape", "C", 1, april(3))],
    )


def test_reloading_corrected_day_overwrites_its_records_and_clears_its_quarantine(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    ingested_log = IngestedLog(spark, str(tmp_path / "table"))
    # The malformed lines are synthetic test data.
    write_lines(log_dir / "20220401.json", [envelope("A", "VOD", 1), '{"_source":'])
    write_lines(log_dir / "20220402.json", [envelope("B", "VOD", 2), "{}"])
    ingested_log.load(DailyFiles.find(spark, str(log_dir), "json"))
    assert_rows_equal(
        ingested_log.quarantine(),
        [(april(1), "broken", '{"_source":'), (april(2), "no_source", "{}")],
    )

    write_lines(log_dir / "20220401.json", [envelope("A", "VOD", 3)])
    ingested_log.load(
        DailyFiles.find(
            spark, str(log_dir), "json", ReportingWindow(april(1), april(1))
        )
    )
    assert_rows_equal(
        ingested_log.records(), [("A", "VOD", 3, april(1)), ("B", "VOD", 2, april(2))]
    )
    assert_rows_equal(ingested_log.quarantine(), [(april(2), "no_source", "{}")])


def test_quality_gate_quarantines_high_error_and_low_volume_days_until_they_pass(
    spark, tmp_path
):
    def run_quality_gate(*daily_counts):
        rows = [
            (
                record_id,
                "" if record_id < invalid_count else "A",
                "VOD",
                1,
                april(day),
                None,
                None,
            )
            for day, (record_count, invalid_count) in enumerate(daily_counts, 1)
            for record_id in range(record_count)
        ]
        apply_quality_gate(table(spark, "viewing_log", rows), str(tmp_path))
        output_dfs = [
            spark.read.parquet(f"{tmp_path}/{name}")
            for name in ("released", "quarantine")
        ]
        return [
            {day.day: count for day, count in df.groupBy("Date").count().collect()}
            for df in output_dfs
        ]

    assert run_quality_gate((20, 1), (39, 2), (10, 0), (9, 0), (22, 0)) == [
        {1: 20, 3: 10, 5: 22},
        {2: 39, 4: 9},
    ]
    assert run_quality_gate((20, 2), (40, 2)) == [{2: 40, 3: 10, 5: 22}, {1: 20, 4: 9}]
