"""Streaming jobs match a batch reference result regardless of micro-batch boundaries, failures and restarts."""

import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import golden
from tests.builders import (
    april,
    list_part_files,
    envelope,
    make_timestamp,
    read_table_rows,
    write_json_logs,
    write_lines,
    write_table,
)
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES
from viewmart.operators.profiles import window_profiles
from viewmart.operators.windows import get_log_window
from viewmart.sources import files
from viewmart.sources.state_table import StateTable
from viewmart.sources.tables import read_table, stream_table, viewing_log
from viewmart.streaming import alerts, records, sittings, usage

LABELS = {
    app: category.label
    for category in DEFAULT_RULES.categories
    for app in category.apps
}


class Inbox:
    """Test harness that manages a streaming job's input and output directories."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.path = str(folder / "job")

    def deliver(self, rows, table_name="viewing_log"):
        write_table(
            self.folder
            / table_name
            / f"{len(list(self.folder.glob(f'{table_name}/*')))}.parquet",
            table_name,
            rows,
        )

    def stream(self, table_name="viewing_log"):
        (self.folder / table_name).mkdir(exist_ok=True)
        return stream_table(self.spark, str(self.folder / table_name), table_name)

    def replay(self, job, batches):
        """Run the job after writing each batch, reprocessing all but the last to simulate crash recovery."""
        for batch in batches:
            self.forget_last_batch()
            self.deliver(batch)
            result_df = job(self.stream(), path=self.path).wait()
        return result_df

    def forget_last_batch(self):
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in self.folder.rglob("_checkpoint/commits"):
            last_batch_id = max(
                (entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()),
                key=int,
            )
            for file_name in (last_batch_id, f".{last_batch_id}.crc"):
                (commits_dir / file_name).unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return Inbox(spark, tmp_path)


@pytest.fixture(scope="module")
def log(awkward_data):
    return read_table_rows(awkward_data, "viewing_log")


def _split_batches_by_day(log):
    cutoffs = (april(-18), april(-17))
    return [
        [row for row in log if sum(row[4] > cutoff for cutoff in cutoffs) == batch_id]
        for batch_id in range(3)
    ]


def _split_batches_randomly(rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


def _filter_on_time_rows(log):
    return [row for row in log if row[6] and 0 <= (row[4] - row[6].date()).days <= 7]


def _count_and_sum_by_key(keyed_durations):
    groups = defaultdict(list)
    for key, duration in keyed_durations:
        groups[key].append(duration or 0)
    return [(*key, len(durations), sum(durations)) for key, durations in groups.items()]


def _reference_correction_join(log, late_records):
    return {
        (
            record_id,
            revision,
            row[4],
            row[3],
            payload and payload["TotalDuration"],
            payload is None,
        )
        for record_id, revision, _, sent_at, payload in late_records
        for row in log
        if row[0] == record_id and 0 <= (sent_at.date() - row[4]).days <= 7
    }


def test_streaming_profiles_match_batch_profiles(spark, inbox, log, awkward_data):
    days = defaultdict(list)
    for row in log:
        days[row[1]].append(row[4])
    batch_df = window_profiles(
        viewing_log(spark, awkward_data),
        get_log_window(viewing_log(spark, awkward_data)),
    )
    rows = batch_df.select(
        "Contract", "active_days", "Most_Watch", "Customer_Taste", "Type_Contract"
    ).collect()
    expected = [
        (contract, min(days[contract]), max(days[contract]), *rest)
        for contract, *rest in rows
    ]
    assert_rows_equal(
        inbox.replay(usage.keep_contract_profiles, _split_batches_randomly(log)),
        expected,
    )


@pytest.mark.parametrize(
    "job", [usage.keep_contract_profiles, records.pass_records_once]
)
def test_missing_checkpoint_raises_instead_of_skipping_rows(inbox, tmp_path, job):
    batches = [[(day, "A", "VOD", 1, april(day), None, None)] for day in (1, 2)]
    inbox.replay(job, batches)
    shutil.copytree(
        inbox.path, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="older than its rows"):
        job(inbox.stream(), str(tmp_path / "restored")).wait()


def test_hourly_usage_aggregates_on_time_rows_and_quarantines_the_rest(
    spark, inbox, log
):
    hourly_durations = [
        (
            (
                started_at.replace(minute=0, second=0, microsecond=0),
                LABELS.get(app, "Khác"),
            ),
            duration,
        )
        for _, _, app, duration, _, _, started_at in _filter_on_time_rows(log)
    ]
    assert_rows_equal(
        inbox.replay(usage.keep_hourly_usage, _split_batches_randomly(log)),
        _count_and_sum_by_key(hourly_durations),
    )
    assert_rows_equal(
        spark.read.parquet(f"{inbox.path}/set_aside"),
        (Counter(log) - Counter(_filter_on_time_rows(log))).elements(),
    )


def test_hourly_usage_includes_row_at_max_allowed_lateness(inbox):
    batches = [
        [(n, "A", "VOD", 1, april(9), 1, started_at)]
        for n, started_at in enumerate(
            [make_timestamp(10, -0.000001), make_timestamp(2)]
        )
    ]
    assert inbox.replay(usage.keep_hourly_usage, batches).count() == 2


def test_single_contract_batch_writes_one_row(spark, inbox, tmp_path):
    logs_dir = tmp_path / "logs"
    summary_dir = tmp_path / "summary"
    for day, contracts in ((1, range(3_000)), (2, [7])):
        inbox.replay(
            usage.keep_contract_profiles,
            [[(n, str(n), "VOD", 1, april(day), None, None) for n in contracts]],
        )
        write_json_logs(logs_dir, [(str(n), "VOD", 1, april(day)) for n in contracts])
        usage.keep_usage_summary(spark, str(logs_dir), str(summary_dir)).wait()
    for folder in (Path(inbox.path), summary_dir):
        assert (
            sum(pq.read_metadata(file).num_rows for file in list_part_files(folder))
            == 3_001
        )


def test_hourly_usage_includes_pre_epoch_timestamps(inbox):
    pre_epoch_row = (
        1,
        "A",
        "VOD",
        1,
        date(1970, 1, 1),
        1,
        datetime(1969, 12, 31, 23, 30),
    )
    result_df = inbox.replay(usage.keep_hourly_usage, [[pre_epoch_row]])
    assert_rows_equal(result_df, [(datetime(1969, 12, 31, 23), LABELS["VOD"], 1, 1)])


def test_area_sliding_windows_match_reference(spark, inbox, log, awkward_data):
    area_by_contract = {
        row[0]: row[1] for row in read_table_rows(awkward_data, "subscribers")
    }
    window_durations = [
        ((row[4] + timedelta(days=offset), area_by_contract.get(row[1])), row[3])
        for row in log
        for offset in range(7)
    ]
    job = partial(
        usage.keep_area_windows,
        subscribers=read_table(spark, awkward_data, "subscribers"),
    )
    assert_rows_equal(
        inbox.replay(job, _split_batches_randomly(log)),
        _count_and_sum_by_key(window_durations),
    )


@pytest.mark.parametrize("cut", [_split_batches_by_day, _split_batches_randomly])
def test_device_sessions_match_reference(inbox, log, cut):
    expected = []
    for device, started_at, duration in sorted(
        (row[5], row[6], row[3] or 0)
        for row in _filter_on_time_rows(log)
        if row[5] is not None
    ):
        if (
            not expected
            or expected[-1][0] != device
            or (started_at - expected[-1][2]).total_seconds() > 1_800
        ):
            expected.append((device, started_at, started_at, 0, 0))
        _, session_start, _, count, total = expected[-1]
        expected[-1] = (device, session_start, started_at, count + 1, total + duration)
    assert_rows_equal(inbox.replay(sittings.keep_device_sittings, cut(log)), expected)


def test_late_record_merges_sessions_across_week_boundary(inbox):
    sunday_row, late_row, monday_row = [
        (n, "A", "VOD", 1, april(4), 1, make_timestamp(4, 1_800 * n))
        for n in (-1, 0, 1)
    ]
    result_df = inbox.replay(
        sittings.keep_device_sittings, [[sunday_row, monday_row], [late_row]]
    )
    assert_rows_equal(result_df, [(1, sunday_row[6], monday_row[6], 3, 3)])


def test_tier_alerts_match_reference(inbox, log):
    monthly_usage, expected = defaultdict(Counter), []
    for _, contract, app, duration, day, *_ in log:
        monthly_usage[day.replace(day=1), contract][day] += (duration or 0) * (
            app in LABELS and contract is not None
        )
    for key, daily_totals in monthly_usage.items():
        running_totals = zip(
            sorted(daily_totals),
            accumulate(daily_totals[day] for day in sorted(daily_totals)),
        )
        expected += [
            (*key, day, total) for day, total in running_totals if total > 50_000
        ][:1]
    assert_rows_equal(
        inbox.replay(alerts.raise_tier_alerts, _split_batches_by_day(log)), expected
    )


def test_alert_fires_once_despite_restart_and_recrossing_threshold(inbox, stopped_at):
    batches = [
        [(day, "A", "VOD", duration, april(day), None, None)]
        for day, duration in enumerate([50_000, 1, -9, 99], 1)
    ]
    inbox.replay(alerts.raise_tier_alerts, batches[:1])
    inbox.deliver(batches[1])
    with stopped_at(StateTable, "commit"):
        alerts.raise_tier_alerts(inbox.stream(), inbox.path).wait()
    inbox.deliver(batches[2] + batches[3])
    assert_rows_equal(
        alerts.raise_tier_alerts(inbox.stream(), inbox.path).wait(),
        [(april(1), "A", april(2), 50_001)],
    )


def test_deduplicates_records_across_batches(inbox, log):
    assert_rows_equal(
        inbox.replay(records.pass_records_once, _split_batches_randomly(log)),
        {(*row[:4], *row[5:]) for row in log},
    )


def test_day_split_across_batches_raises_no_false_alert(inbox):
    batches = [
        [("A", 50_001, 30), ("B", 50_000, 30)],
        [("A", -10, 30), ("B", 2, 30)],
        [("B", 1, 30)],
        [(None, 1, 31)],
    ]
    log = [
        [
            (1, contract, "VOD", duration, april(day), None, None)
            for contract, duration, day in batch
        ]
        for batch in batches
    ]
    result_df = inbox.replay(partial(alerts.raise_tier_alerts, whole_days=False), log)
    assert_rows_equal(result_df, [(april(1), "B", april(30), 50_003)])


def test_correction_join_is_independent_of_arrival_order(inbox, log, awkward_data):
    late_records = read_table_rows(awkward_data, "late_records")
    job = partial(records.match_corrections, corrections=inbox.stream("late_records"))
    for log_batch, correction_batch in zip(
        _split_batches_randomly(log), _split_batches_randomly(late_records)
    ):
        inbox.deliver(correction_batch, "late_records")
        result_df = inbox.replay(job, [log_batch])
    assert_rows_equal(result_df, _reference_correction_join(log, late_records))


def test_correction_join_on_ordered_streams_uses_no_state_store(
    inbox, log, awkward_data
):
    late_records = sorted(
        read_table_rows(awkward_data, "late_records"), key=lambda row: row[3]
    )
    for log_batch, correction_batch in zip(
        [*_split_batches_by_day(log), []],
        (late_records[:20], late_records[20:400], late_records[400:], []),
    ):
        inbox.deliver(log_batch)
        inbox.deliver(correction_batch, "late_records")
        job = records.match_corrections(
            inbox.stream(), inbox.stream("late_records"), inbox.path
        )
        result_df = job.wait()
    assert_rows_equal(result_df, _reference_correction_join(log, late_records))
    assert not job.queries[0].lastProgress.stateOperators


def test_usage_summary_counts_each_file_exactly_once(
    spark, inbox, tmp_path, stopped_at
):
    logs_dir = tmp_path / "logs"
    start_job = partial(
        usage.keep_usage_summary, spark, str(logs_dir), inbox.path, files_per_batch=20
    )
    write_json_logs(
        logs_dir, [row for row in golden.LOG if april(5) < row[3] <= april(30)]
    )
    with stopped_at(files, "create_text", passes=1):
        start_job().wait()
    start_job().wait()
    inbox.forget_last_batch()

    write_json_logs(logs_dir, [row for row in golden.LOG if row[3] <= april(5)])
    for invalid_name in ("20220431.json", "00000101.json", "20220401.json.tmp"):
        write_lines(logs_dir / invalid_name, [envelope("stray", "VOD", 1)])
    # The malformed line is synthetic test data.
    write_lines(logs_dir / "20220101.json", ["", '{"_source":{"Contr'])
    counts = Counter(row[0] for row in golden.LOG) + Counter([None])
    assert_rows_equal(
        start_job().wait(), [(*row, counts[row[0]]) for row in golden.SUMMARY]
    )
    quarantine_df = spark.read.parquet(f"{inbox.path}/quarantine")
    assert_rows_equal(
        quarantine_df.select("status", "rejected_line"),
        [("broken", '{"_source":{"Contr')],
    )


def test_job_with_trigger_interval_keeps_running(spark, inbox, tmp_path):
    (tmp_path / "logs").mkdir()
    job = usage.keep_usage_summary(
        spark, str(tmp_path / "logs"), inbox.path, interval="100 milliseconds"
    )
    try:
        assert job.rows().isEmpty()
        write_lines(tmp_path / "upload", [envelope("A", "VOD", 5)])
        (tmp_path / "upload").rename(tmp_path / "logs" / "20220401.json")
        for _ in range(2):
            job.queries[0].processAllAvailable()
        assert_rows_equal(job.rows(), [("A", 0, 0, 0, 0, 5, 1)])
    finally:
        job.queries[0].stop()
