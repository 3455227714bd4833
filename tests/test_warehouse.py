"""Tests for warehouse imports, SQL procedures, data marts and the logs-to-mart pipeline."""

from functools import partial

import pytest

from tests import golden
from tests.builders import (
    april,
    list_part_files,
    make_dataframe,
    write_json_logs,
    write_lines,
)
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES, Rules
from viewmart.plans import chain, marts
from viewmart.plans.warehouse import Export, Warehouse
from viewmart.sources import files

APRIL = (april(1), april(30))
MAY = (april(31), april(61))

SEGMENTS = [
    (*APRIL, golden.LOW, "TVDuration", 6, 10_149),
    (*APRIL, golden.LOW, "MovieDuration", 2, 9),
    (*APRIL, golden.LOW, "ChildDuration", 1, 1_800),
    (*APRIL, golden.NORMAL, "TVDuration", 1, 10_000),
    (*APRIL, golden.NORMAL, "RelaxDuration", 1, 50_000),
    (*APRIL, golden.HIGH, "MovieDuration", 1, 50_001),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a CSV export for the warehouse to import and returns the exports root."""

    def write_export(period, export_id, *lines, finished=True):
        exports_root = str(tmp_path / "exports")
        export_dir = tmp_path / Export(*period, export_id).folder(exports_root)
        write_lines(
            export_dir / "part-0.csv",
            [",".join(["Contract", *DEFAULT_RULES.measures]), *lines],
        )
        if finished:
            (export_dir / "_SUCCESS").touch()
        return exports_root

    return write_export


@pytest.fixture
def run_chain(spark, golden_logs, tmp_path):
    output_paths = {
        name: str(tmp_path / name)
        for name in ("exports_root", "warehouse_path", "mart_path")
    }
    return partial(
        chain.run_logs_to_mart,
        spark,
        golden_logs,
        "20220401",
        "20220430",
        **output_paths,
    )


def test_import_deduplicates_fills_nulls_and_quarantines_null_contracts(
    warehouse, deliver
):
    warehouse.import_csv(
        deliver(APRIL, 1, "A,1,,-3,4,5", "A,1,,-3,4,5", '"",,,,,', ",9,9,9,9,9")
    )
    assert_rows_equal(
        warehouse.rows(),
        [(*APRIL, "A", 1, 0, -3, 4, 5, 1), (*APRIL, "", 0, 0, 0, 0, 0, 1)],
    )
    assert_rows_equal(warehouse.quarantine(), [(*APRIL, None, 9, 9, 9, 9, 9, 1)])


def test_rerun_overwrites_only_its_period_partition(warehouse, deliver, tmp_path):
    deliver(APRIL, 1, "A,1,0,0,0,0", "B,1,0,0,0,0", ",1,0,0,0,0")
    warehouse.import_csv(deliver(MAY, 2, "A,2,0,0,0,0"))
    may_files = list_part_files(
        tmp_path / "warehouse" / "zone=usage" / "period_start=2022-05-01"
    )
    assert warehouse.import_csv(deliver(APRIL, 10, "A,3,0,0,0,0")) == [
        Export(*APRIL, 10)
    ]
    assert_rows_equal(
        warehouse.rows(),
        [(*APRIL, "A", 3, 0, 0, 0, 0, 10), (*MAY, "A", 2, 0, 0, 0, 0, 2)],
    )
    assert warehouse.quarantine().isEmpty()
    assert may_files and may_files <= list_part_files(tmp_path)


def test_import_skips_loaded_stale_and_incomplete_exports(warehouse, deliver):
    warehouse.import_csv(deliver(APRIL, 10, "A,1,0,0,0,0"))
    deliver(APRIL, 9, "older,1,0,0,0,0")
    assert (
        warehouse.import_csv(deliver(APRIL, 11, "unfinished,1,0,0,0,0", finished=False))
        == []
    )
    assert_rows_equal(warehouse.rows().select("Contract"), [("A",)])


def test_interrupted_import_can_be_resumed(warehouse, deliver, stopped_at):
    deliver(APRIL, 1, "A,1,0,0,0,0")
    exports_root = deliver(MAY, 2, "A,2,0,0,0,0")
    with stopped_at(files, "mark", passes=1):
        warehouse.import_csv(exports_root)
    assert warehouse.import_csv(exports_root) == [Export(*MAY, 2)]
    assert_rows_equal(warehouse.rows().select("TVDuration"), [(1,), (2,)])


def test_procedure_parameters_prevent_sql_injection(spark):
    # The SQL injection payload is synthetic test data.
    injection = "x' OR '1' = '1"
    tables = {
        "names": make_dataframe(
            spark, [("aa",), (injection,), ("{names}",)], "name string"
        )
    }
    for value in (injection, "{names}"):
        result_df = marts.run_procedure(
            spark,
            "SELECT * FROM {names} WHERE name = :wanted",
            tables,
            {"wanted": value},
        )
        assert_rows_equal(result_df, [(value,)])
    assert_rows_equal(
        marts.run_procedure(
            spark, "SELECT * FROM {names} WHERE name RLIKE 'a{2}'", tables
        ),
        [("aa",)],
    )


def test_publish_overwrites_mart_and_rejects_paths_overlapping_warehouse(
    warehouse, deliver, tmp_path
):
    warehouse.import_csv(deliver(APRIL, 1, "A,5,0,0,0,0", "B,9,0,0,0,0"))
    publish = partial(
        marts.publish,
        warehouse,
        marts.STEADY_CONTRACTS_PROCEDURE,
        str(tmp_path / "mart"),
    )
    assert publish({"min_total": 5, "min_periods": 1}).count() == 2
    assert_rows_equal(
        publish({"min_total": 6, "min_periods": 1}), [("B", 1, 9, april(1))]
    )
    for overlapping_path in (
        str(tmp_path),
        warehouse.path,
        f"file:{warehouse.path}/mart",
        f"{tmp_path}/mart/../warehouse",
    ):
        with pytest.raises(ValueError, match="apart"):
            marts.publish_segments(warehouse, overlapping_path)


def test_failed_procedure_leaves_mart_unchanged(spark, warehouse, deliver, tmp_path):
    warehouse.import_csv(deliver(APRIL, 1, "A,5,0,0,0,0"))
    mart_path = str(tmp_path / "mart")
    original_rows = marts.publish_segments(warehouse, mart_path).collect()
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        marts.publish(
            warehouse,
            "SELECT TVDuration / SportDuration AS ratio FROM {warehouse}",
            mart_path,
        )
    assert_rows_equal(spark.read.parquet(mart_path), original_rows)


def test_pipeline_runs_once_per_export_id(run_chain):
    all_stages = ["export", "warehouse", "mart"]
    for export_id, expected_stages in ((1, all_stages), (1, []), (2, all_stages)):
        result = run_chain(export_id=export_id)
        assert result.stages_run == expected_stages
        assert_rows_equal(result.mart, SEGMENTS)


@pytest.mark.parametrize(
    ("owner", "step", "passes", "left_to_do"),
    [
        (Warehouse, "import_csv", 0, ["warehouse", "mart"]),
        (files, "mark", 0, ["warehouse", "mart"]),
        (chain, "publish_segments", 0, ["mart"]),
        (files, "mark", 1, ["mart"]),
    ],
)
def test_interrupted_pipeline_runs_only_remaining_stages(
    run_chain, stopped_at, owner, step, passes, left_to_do
):
    with stopped_at(owner, step, passes):
        run_chain()
    result = run_chain()
    assert result.stages_run == left_to_do
    assert_rows_equal(result.mart, SEGMENTS)


def test_widened_durations_propagate_to_mart(spark, tmp_path):
    log = [
        ("A", "VOD", duration, april(1))
        for duration in (1, 0.5, "2", "-0.25", 1e7, "NaN", "n/a", True, None)
    ]
    logs_dir = write_json_logs(tmp_path / "logs", log)
    rules = Rules(widen_durations=True)
    output_paths = {
        name: str(tmp_path / name)
        for name in ("exports_root", "warehouse_path", "mart_path")
    }
    result = chain.run_logs_to_mart(
        spark, logs_dir, "20220401", "20220401", rules=rules, **output_paths
    )
    assert_rows_equal(
        result.mart,
        [(april(1), april(1), golden.HIGH, "RelaxDuration", 1, 10_000_003.25)],
    )


def test_partial_export_is_rewritten(run_chain, tmp_path):
    write_lines(
        tmp_path / Export(*APRIL, 1).folder("exports_root") / "part-0.csv",
        ["Contract,TVDur"],
    )
    assert_rows_equal(run_chain().mart, SEGMENTS)
