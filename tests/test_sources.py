"""Tests for daily files, CSV exports, Parquet tables and scratch storage."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.clustering import KMeans

from tests.builders import (
    LOG_SCHEMA,
    april,
    list_part_files,
    envelope,
    make_dataframe,
    write_lines,
)
from tests.comparison import assert_rows_equal
from viewmart import ReportingWindow, Rules
from viewmart.models.storage import save_model
from viewmart.operators.parsing import parse_csv_lines
from viewmart.plans.etl import read_json_logs
from viewmart.plans.ingest import load_inferred
from viewmart.sources import keyed_table
from viewmart.sources.csv_exports import CsvExport
from viewmart.sources.daily_files import DailyFiles, MissingDaysError
from viewmart.sources.keyed_table import KeyedTable
from viewmart.sources.parquet_tables import (
    read_or_empty,
    replace_partitions,
    replace_table,
)
from viewmart.sources.scratch import materialize, get_checkpoint_folder
from viewmart.sources.state_table import RETAINED_COMMITS, StateTable

THREE_DAYS = ReportingWindow(april(1), april(3))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    "\\",
    "\\N",
    "null",
    "#a",
    "a\nb",
    "a\r\nb",
    "Nhóm 😀",
    "x" * 40_000,
]


def test_reads_only_files_in_window_and_derives_date_from_path(spark, tmp_path):
    folder = tmp_path / "logs of 20200101"
    write_lines(folder / "20220401.json", [envelope("file", "VOD", 1)])
    write_lines(folder / "20220402.json" / "part-0.json", [envelope("part", "VOD", 2)])
    write_lines(folder / "20220403.json", [])
    for ignored_name in (
        "20220404.json",
        "20220402.json.tmp",
        "copy_20220401.json",
        "20220431.json",
        "20220401.csv",
    ):
        write_lines(folder / ignored_name, [envelope("stray", "VOD", 4)])
    log_df = read_json_logs(DailyFiles.find(spark, str(folder), "json", THREE_DAYS))
    assert len(log_df.inputFiles()) == 3
    assert_rows_equal(
        log_df, [("file", "VOD", 1, april(1)), ("part", "VOD", 2, april(2))]
    )


def test_missing_day_raises_unless_skip_missing_is_set(spark, tmp_path):
    for name in ("20220401.json", "20220403.json"):
        write_lines(tmp_path / name, [])
    with pytest.raises(MissingDaysError, match="20220402"):
        DailyFiles.find(spark, str(tmp_path), "json", THREE_DAYS)
    files = DailyFiles.find(spark, str(tmp_path), "json", THREE_DAYS, skip_missing=True)
    assert (files.days, files.skipped) == ([april(1), april(3)], [april(2)])


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "20220401.csv").write_bytes(
        "Contract,AppName,TotalDuration\r\nHĐ,VOD,5\r\n".encode("utf-8-sig")
    )
    lines_df = DailyFiles.find(spark, str(tmp_path), "csv").lines()
    assert_rows_equal(
        parse_csv_lines(lines_df), [("HĐ", "VOD", 5, april(1), "ok", None)]
    )


def test_duration_type_is_widened_by_rules_or_schema_inference(spark, tmp_path):
    write_lines(tmp_path / "20220401.json", [envelope("A", "VOD", 1.5)])
    files = DailyFiles.find(spark, str(tmp_path), "json")
    assert read_json_logs(files).first().TotalDuration is None
    assert_rows_equal(
        read_json_logs(files, Rules(widen_durations=True)),
        [("A", "VOD", 1.5, april(1))],
    )
    load_inferred(files, f"{tmp_path}/table")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/table/records"), [("VOD", "A", 1.5, april(1))]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips(spark, tmp_path, single_file):
    texts = [*EDGE_CASE_TEXTS, *map("".join, product('a ,"\\#\0\r\n', repeat=3))]
    rows = [
        *[(text, 2**63 - 1, 1 / 30 * 100, text) for text in texts],
        (None, None, None, None),
    ]
    df = make_dataframe(
        spark, rows, "first string, time bigint, share double, last string"
    ).repartition(3)
    export = CsvExport(str(tmp_path / "out"), single_file)
    export.write(df)
    assert_rows_equal(export.read(spark, df.schema), rows)
    headers = [
        part.read_text(encoding="utf-8").partition("\n")[0]
        for part in list_part_files(tmp_path)
    ]
    assert headers == ["first,time,share,last"] * (1 if single_file else 3)


def test_existing_export_raises_unless_replace_is_set(spark, tmp_path):
    export = CsvExport(str(tmp_path / "out"))
    export.write(spark.range(1))
    with pytest.raises(FileExistsError):
        export.check_target(spark)
    with pytest.raises(FileExistsError):
        export.write(spark.range(2))
    CsvExport(export.folder, replace=True).write(spark.range(5, 6))
    assert_rows_equal(export.read(spark, "id bigint"), [(5,)])


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    write_lines(tmp_path / "data" / "notes.txt", ["keep"])
    for overwrite in (
        lambda: CsvExport(str(tmp_path), replace=True).write(spark.range(1)),
        lambda: replace_table(spark.range(1), str(tmp_path)),
        lambda: replace_table(spark.range(1), str(tmp_path / "data" / "notes.txt")),
        lambda: save_model(spark, KMeans(), str(tmp_path)),
    ):
        with pytest.raises(FileExistsError, match="no job wrote"):
            overwrite()
    assert (tmp_path / "data" / "notes.txt").read_text() == "keep\n"


def test_export_read_raises_on_header_mismatch(spark, tmp_path):
    write_lines(tmp_path / "part-0.csv", ["b,a", "1,2"])
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        CsvExport(str(tmp_path)).read(spark, "a int, b int").collect()


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    spark, tmp_path
):
    path = tmp_path / "table"
    replace_partitions(
        make_dataframe(spark, [("old", None, 1, april(n)) for n in (1, 2, 3)]),
        str(path),
        ["Date"],
        [],
    )
    untouched_files = list_part_files(path / "Date=2022-04-03")
    replace_partitions(
        make_dataframe(spark, [("new", None, 1, april(1))]),
        str(path),
        ["Date"],
        [(april(1),), (april(2),)],
    )
    assert_rows_equal(
        read_or_empty(spark, str(path), LOG_SCHEMA),
        [("new", None, 1, april(1)), ("old", None, 1, april(3))],
    )
    assert untouched_files <= list_part_files(path)


def test_failed_commit_leaves_rows_and_progress_unchanged(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id bigint")
    assert not table.exists() and table.read().isEmpty()
    table.commit(spark.range(2), step=1)
    with pytest.raises(PySparkException):
        table.commit(spark.range(8).selectExpr("8 div (id - 7) AS id"), step=2)
    assert table.progress() == {"step": 1}
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_commit_overwrites_only_specified_partitions(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), LOG_SCHEMA, partition_by="Date")
    table.commit(make_dataframe(spark, [("old", None, 1, april(n)) for n in (1, 2, 3)]))
    table.commit(
        make_dataframe(spark, [("new", None, 1, april(1))]), [april(1), april(2)]
    )
    with pytest.raises(ValueError, match="2022-04-03"):
        table.commit(make_dataframe(spark, [("stray", None, 1, april(3))]), [april(1)])
    assert_rows_equal(
        table.read(), [("new", None, 1, april(1)), ("old", None, 1, april(3))]
    )
    assert_rows_equal(table.read([april(2), april(3)]), [("old", None, 1, april(3))])


def test_state_table_enforces_schema(spark, tmp_path):
    StateTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    with pytest.raises(ValueError, match="do not fit"):
        StateTable(spark, str(tmp_path), "id bigint").commit(
            make_dataframe(spark, [("1",)], "id string")
        )
    with pytest.raises(ValueError, match="holds"):
        StateTable(spark, str(tmp_path), "id bigint, extra int").read()


def test_writer_expires_only_its_own_superseded_folders(spark, tmp_path):
    StateTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    previous_run_files = list_part_files(tmp_path)
    table = StateTable(spark, str(tmp_path), "id bigint")
    for _ in range(RETAINED_COMMITS + 2):
        table.commit(table.read().selectExpr("id + 1 AS id"))
    assert_rows_equal(table.read(), [(RETAINED_COMMITS + 2,)])
    assert previous_run_files <= list_part_files(tmp_path)
    assert len(table.superseded_folders()) == RETAINED_COMMITS


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 3 and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize("folder", ["viewlogs.json", "20200101.json"])
def test_daily_file_date_ignores_parent_folder_name(spark, tmp_path, folder):
    write_lines(tmp_path / folder / "20220401.json", [envelope("A", "VOD", 1)])
    assert_rows_equal(
        read_json_logs(DailyFiles.find(spark, str(tmp_path / folder), "json")),
        [("A", "VOD", 1, april(1))],
    )


def test_failed_write_preserves_table_and_removes_staging_dir(spark, tmp_path):
    mart_path = str(tmp_path / "mart")
    replace_table(spark.range(2), mart_path)
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        replace_table(
            spark.range(9, numPartitions=1).selectExpr("1 div (id - 5) AS id"),
            mart_path,
        )
    assert_rows_equal(spark.read.parquet(mart_path), [(0,), (1,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["mart"]


def test_upserts_write_deltas_and_rarely_trigger_full_compaction(
    spark, tmp_path, monkeypatch
):
    def upsert(changes):
        table = KeyedTable.at(spark, str(tmp_path), "key bigint, value bigint")
        table.upsert(
            make_dataframe(spark, changes.items(), "key bigint, value bigint").coalesce(
                1
            )
        )
        expected.update(changes)

    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 4)
    expected = {}
    upsert(dict.fromkeys([None, *range(1_000)], 0))
    for run in range(1, 11):
        upsert({[None, 1, 2_000][run % 3]: run})
    assert_rows_equal(KeyedTable.open(spark, str(tmp_path)).read(), expected.items())
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_part_files(tmp_path))
        < 1_030
    )

    upsert(dict.fromkeys(range(500, 1_500), 99))
    assert_rows_equal(
        StateTable.open(spark, str(tmp_path)).read(),
        [(*row, 0) for row in expected.items()],
    )
