"""Tests that erasure deletes exactly the targeted rows from every file, even when interrupted and resumed."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    april,
    list_part_files,
    make_timestamp,
    read_table_rows,
    write_table,
)
from tests.comparison import assert_rows_equal
from viewmart.operators import skew
from viewmart.plans.erasure import TABLES, Erasure
from viewmart.sources import files

ROWS = {
    "subscribers": [
        ("Gone ", None, None, None, april(30), "other"),
        ("GONE", None, None, None, None, None),
        ("heir", None, None, None, april(31), " gone"),
        ("other", None, None, None, None, "heir"),
    ],
    "viewing_log": [
        (record_id, contract, "VOD", 1, april(day), None, None)
        for record_id, contract, day in [
            (1, "gone", 1),
            (1, "gone", 1),
            (2, "heir", 2),
            (3, "heir", 2),
            (4, None, 2),
        ]
    ],
    "late_records": [
        (1, 1, april(1), make_timestamp(3), {"Contract": "other"}),
        (2, 1, april(1), make_timestamp(3), {"Contract": " GONE"}),
        (3, 1, april(1), make_timestamp(3), None),
    ],
    "summary_exports": [
        (1, april(1), april(30), contract, 1, 1, 1, 1, 1)
        for contract in ("gone", "other", None)
    ],
}
EXPECTED_AUDIT = [
    ("subscribers", None, 2, 2, 2, 1),
    ("viewing_log", april(1), 2, 0, 0, 0),
    ("viewing_log", april(2), 1, 2, 1, 0),
    ("late_records", april(1), 2, 1, 0, 0),
    ("summary_exports", april(1), 1, 2, 1, 0),
]


@pytest.fixture
def erasure(spark, tmp_path):
    for name in TABLES:
        write_table(tmp_path / f"{name}.parquet", name, ROWS[name])
    return Erasure(spark, str(tmp_path), str(tmp_path / "erasures"))


def _read_all_stored_text(data_dir):
    parquet_files = [path for path in data_dir.rglob("*.parquet") if path.is_file()]
    return str([pq.read_table(path).to_pylist() for path in parquet_files]).lower()


@pytest.mark.parametrize("steps_done", [0, 2, 5])
def test_resumed_erasure_produces_same_audit(erasure, tmp_path, stopped_at, steps_done):
    with stopped_at(files, "mark", steps_done):
        erasure.run(april(30))
    assert_rows_equal(erasure.run(april(30)), EXPECTED_AUDIT)
    assert read_table_rows(str(tmp_path), "viewing_log") == ROWS["viewing_log"][3:]
    assert "gone" not in _read_all_stored_text(tmp_path)


def test_erasure_is_idempotent_and_later_run_leaves_no_stale_copies(
    erasure, tmp_path, stopped_at
):
    with stopped_at(files, "mark", passes=1):
        erasure.run(april(30))
    erasure.run(april(30))
    files_before_rerun = list_part_files(tmp_path)
    assert_rows_equal(erasure.run(april(30)), EXPECTED_AUDIT)
    assert list_part_files(tmp_path) == files_before_rerun
    erasure.run(april(31))
    assert "heir" not in _read_all_stored_text(tmp_path) and not list_part_files(
        tmp_path / "erasures" / "kept"
    )
    assert read_table_rows(str(tmp_path), "subscribers") == [
        ("other", None, None, None, None, None)
    ]


def test_log_is_scanned_once_for_audit_and_once_for_deletion(
    erasure, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    input_files = []

    def spy_on_write(writer, *args, **kwargs):
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    assert_rows_equal(erasure.run(april(30)), EXPECTED_AUDIT)
    assert input_files.count((tmp_path / "viewing_log.parquet").as_uri()) == 2


def test_audit_handles_duplicates_nulls_and_empty_table_without_broadcast(
    erasure, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    versions = 2 * [
        (1, "gone", 1),
        (1, " GONE", 2),
        (1, None, 2),
        (2, None, 2),
        (3, "", 2),
        (4, "gone", None),
    ]
    log_rows = [
        (record_id, contract, "VOD", 1, day and april(day), None, None)
        for record_id, contract, day in versions
    ]
    write_table(tmp_path / "viewing_log.parquet", "viewing_log", log_rows)
    write_table(tmp_path / "late_records.parquet", "late_records", [])
    daily_counts = [(april(1), 2, 0, 0, 0), (april(2), 4, 4, 1, 0), (None, 2, 0, 0, 0)]
    assert_rows_equal(
        erasure.run(april(30)),
        [
            EXPECTED_AUDIT[0],
            *[("viewing_log", *row) for row in daily_counts],
            EXPECTED_AUDIT[-1],
        ],
    )


def test_targeted_row_without_record_id_aborts_before_modifying_tables(
    erasure, tmp_path
):
    write_table(
        tmp_path / "viewing_log.parquet",
        "viewing_log",
        [(None, "gone", "VOD", 1, april(1), None, None)],
    )
    with pytest.raises(
        RuntimeError, match="viewing_log would still name a due contract"
    ):
        erasure.run(april(30))
    assert all((tmp_path / f"{name}.parquet").is_file() for name in TABLES)
