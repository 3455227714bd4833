"""End-to-end tests for every CLI command, from argument parsing to persisted output."""

import shlex
import shutil

import pytest

from tests import golden
from tests.builders import april, write_lines, write_table
from tests.comparison import assert_rows_equal
from viewmart.cli import main
from viewmart.plans.warehouse import Export
from viewmart.queries import profiles, warehouse
from viewmart.sources.keyed_table import KeyedTable
from viewmart.sources.state_table import StateTable


@pytest.fixture
def run(spark, configure, database, golden_logs, small_data, tmp_path):
    """Return a CLI runner that expands the ``{april}``, ``{logs}``, ``{data}`` and ``{out}`` placeholders."""
    configure("spark.viewmart.jdbc.url", database.url)
    configure("spark.sql.shuffle.partitions", "2")
    placeholders = {
        "april": f"{golden_logs} 20220401 20220430",
        "logs": golden_logs,
        "data": small_data,
        "out": tmp_path,
    }
    return lambda line: main(shlex.split(line.format(**placeholders)))


def test_profile_jobs(spark, run, database, tmp_path):
    (tmp_path / "rules.json").write_text('{"low_below": 0, "high_above": 0}')
    run("contract-profile {april} --wide-csv {out}/wide --summary-csv {out}/summary")
    run("keyless-profile {april} --csv {out}/keyless --single-file")
    run("wide-profile {april} --csv {out}/wide --replace --rules {out}/rules.json")
    assert_rows_equal(database.query(spark, "SELECT * FROM CONTRACTS"), golden.PROFILES)
    assert_rows_equal(
        database.query(spark, "SELECT * FROM etl_log_content_most_watch"),
        golden.PROFILE_ATTRIBUTES,
    )
    assert (
        spark.read.csv(f"{tmp_path}/wide", header=True)
        .filter(f"Type_Contract = '{golden.HIGH}'")
        .count()
        == 7
    )


def test_individual_stages_produce_same_mart_as_full_pipeline(
    spark, run, database, tmp_path
):
    run(
        f"usage-summary {{april}} --csv {Export(april(1), april(30), 1).folder('{out}/exports')}"
    )
    run("load-warehouse --exports {out}/exports --warehouse {out}/warehouse")
    run(
        "publish --warehouse {out}/warehouse --mart {out}/mart --database-table segments"
    )
    run(
        "logs-to-mart {april} --exports {out}/chain/exports --warehouse {out}/chain/warehouse --mart {out}/chain/mart"
    )
    pipeline_rows = spark.read.parquet(f"{tmp_path}/chain/mart").collect()
    assert sum(row.contracts for row in pipeline_rows) == len(golden.PROFILES)
    assert_rows_equal(database.query(spark, "SELECT * FROM segments"), pipeline_rows)


def test_csv_jobs(spark, run, tmp_path):
    write_lines(tmp_path / "logs" / "20220401.csv", ["A,VOD,5"])
    run(
        "csv-summary {out}/logs 20220401 20220402 --skip-missing --csv {out}/a --table {out}/b --quarantine {out}/c"
    )
    run("ingest {out}/logs --format csv --days 20220401 20220401 --table {out}/log")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/b"), [("A", 0, 0, 0, 0, 5)])
    assert (
        spark.read.parquet(f"{tmp_path}/log/zone=accepted").first().TotalDuration == 5
    )


def test_streaming_jobs(spark, run, small_data, tmp_path):
    for name in ("viewing_log", "late_records"):
        (tmp_path / name).mkdir()
        shutil.copyfile(
            f"{small_data}/{name}.parquet", tmp_path / name / "delivery.parquet"
        )
    run("watch {logs} --table {out}/summary --files-per-batch 20")
    run("stream-records --inbox {out}/viewing_log --table {out}/records")
    run("stream profiles --inbox {out}/viewing_log --table {out}/profiles")
    run("stream-areas --inbox {out}/viewing_log --data {data} --table {out}/areas")
    run(
        "stream-corrections --inbox {out}/viewing_log --corrections {out}/late_records --table {out}/match"
    )
    tables = [
        KeyedTable.open(spark, f"{tmp_path}/{name}").read()
        for name in ("summary", "profiles")
    ]
    tables.append(StateTable.open(spark, f"{tmp_path}/areas").read())
    append_only_tables = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("records", "match/pairs")
    ]
    assert not any(df.isEmpty() for df in tables + append_only_tables)


def test_reports_and_streams_apply_custom_rules(spark, run, tmp_path):
    (tmp_path / "rules.json").write_text('{"low_below": 1, "high_above": 4}')
    write_table(
        tmp_path / "data" / "viewing_log.parquet",
        "viewing_log",
        [(1, "A", "VOD", 5, april(1), None, None)],
    )
    run(
        "report engagement_tier --data {out}/data --out {out}/tiers --rules {out}/rules.json"
    )
    run("audience --data {out}/data --out {out}/audience --rules {out}/rules.json")
    for name in ("profiles", "alerts"):
        run(
            f"stream {name} --inbox {{out}}/data --table {{out}}/{name} --rules {{out}}/rules.json"
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/tiers"), [("A", golden.HIGH)])
    assert (
        KeyedTable.open(spark, f"{tmp_path}/profiles").read().first().Type_Contract
        == golden.HIGH
    )
    for table in ("alerts", "audience"):
        assert (
            spark.read.parquet(f"{tmp_path}/{table}/alerts").first().running_total == 5
        )


def test_star_schema_inferred_ingestion_and_erasure_jobs(
    spark, run, small_data, tmp_path, capsys
):
    for name in ("subscribers", "viewing_log", "late_records", "summary_exports"):
        shutil.copyfile(f"{small_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    run("erase 20220430 --data {out} --account {out}/erasures")
    run("load-star --data {out} --warehouse {out}/star --days 20220401 20220402")
    run("ingest-inferred {logs} --table {out}/inferred")
    run("superseded --table {out}/star/apps")
    assert (
        spark.read.parquet(f"{tmp_path}/subscribers.parquet")
        .filter("cancelled_on < '2022-05-01'")
        .isEmpty()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/star/facts").select("Date").distinct(),
        [(april(1),), (april(2),)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/inferred/fields").count() == 3 * 31
        and not capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "wide-profile {logs} 20220401 20220502 --csv {out}/wide",
            "no log for 20220502",
        ),
        ("wide-profile {april} --csv {out}", "already exists"),
        (
            "report usage_summary --data {data} --out {out}/summary --cutoff 20220401",
            "takes no cutoff",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert message in capsys.readouterr().err
