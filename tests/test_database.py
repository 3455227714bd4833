"""Tests for JDBC loads and queries against an embedded database."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import make_dataframe, get_physical_plan
from tests.comparison import assert_rows_equal
from viewmart.sources.database import Database

SCHEMA = "Contract string, Time bigint"
ROWS = [
    (None, None),
    ("", 0),
    (" padded ", -(2**63)),
    ("Nhóm 😀", 2**63 - 1),
    ("x" * 40_000, 5),
]


def _stored(spark, database):
    return database.query(spark, "SELECT * FROM viewing")


def _list_tables(spark, database):
    tables_df = database.query(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return [row[0] for row in tables_df.collect()]


def _simulate_retried_writes(monkeypatch, num_writes):
    """Duplicate the next `num_writes` non-empty writes to simulate a task being retried after it commits."""
    original_write = Database._write
    remaining_retries = iter(range(num_writes))

    def write_twice(self, df, table, mode):
        original_write(self, df, table, mode)
        if not df.isEmpty() and next(remaining_retries, None) is not None:
            original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "_write", write_twice)


def test_append_creates_table_accumulates_rows_and_preserves_values(spark, database):
    for _ in range(2):
        database.append(make_dataframe(spark, ROWS, SCHEMA), "viewing")
    assert_rows_equal(_stored(spark, database), ROWS * 2)
    assert _list_tables(spark, database) == ["VIEWING"]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    _simulate_retried_writes(monkeypatch, 1)
    database.append(make_dataframe(spark, ROWS, SCHEMA), "viewing")
    assert_rows_equal(_stored(spark, database), ROWS)


def test_exhausted_retries_leave_database_unchanged(spark, database, monkeypatch):
    database.append(make_dataframe(spark, ROWS[:1], SCHEMA), "viewing")
    _simulate_retried_writes(monkeypatch, 99)
    with pytest.raises(RuntimeError, match="unchanged"):
        database.replace(make_dataframe(spark, ROWS, SCHEMA), "viewing")
    assert_rows_equal(_stored(spark, database), ROWS[:1])
    assert _list_tables(spark, database) == ["VIEWING"]


def test_large_append_commits_in_chunks_and_resumes_after_interruption(
    spark, database, stopped_at
):
    rows = [(str(i % 7), i % 30) for i in range(40)]
    with stopped_at(Database, "_load", passes=1):
        database.append(make_dataframe(spark, rows, SCHEMA), "viewing", chunk_rows=15)
    assert 0 < _stored(spark, database).count() < len(rows)
    for append_count in (1, 2):
        database.append(
            make_dataframe(spark, rows[::-1], SCHEMA), "viewing", chunk_rows=15
        )
        assert_rows_equal(_stored(spark, database), rows * append_count)
    assert _list_tables(spark, database) == ["VIEWING"]


def test_even_cuts_balances_rows_across_connections(spark, database):
    assert database.even_cuts(spark.range(1, 101).selectExpr("id * id AS x"), "x") == [
        25**2,
        50**2,
        75**2,
    ]


def test_replace_is_atomic(spark, database):
    database.append(make_dataframe(spark, [("old", 1)], SCHEMA), "viewing")
    database._execute(spark, 'ALTER TABLE viewing ADD CHECK ("Time" > 0)')
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.replace(
            make_dataframe(spark, [("new", 1), ("refused", 0)], SCHEMA), "viewing"
        )
    assert_rows_equal(_stored(spark, database), [("old", 1)])
    database.replace(make_dataframe(spark, [("new", 1)], SCHEMA), "viewing")
    assert_rows_equal(_stored(spark, database), [("new", 1)])


def test_partitioned_query_returns_each_row_once(spark, database):
    database.append(make_dataframe(spark, ROWS, SCHEMA), "viewing")
    partitioned_df = database.query(spark, "SELECT * FROM viewing", "Time", [5, 0, 5])
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert_rows_equal(partitioned_df, ROWS)
    assert_rows_equal(partitioned_df.filter("Contract = ''"), [("", 0)])


def test_from_settings_reads_session_config_and_hides_credentials(
    spark, database, configure
):
    # Dummy password, used only in this test.
    password = "made-up-password"
    assert Database.from_settings(spark) is None
    for key, value in {
        "url": f"{database.url};password={password}",
        "password": password,
        "connections": "2",
    }.items():
        configure(f"spark.viewmart.jdbc.{key}", value)
    configured_db = Database.from_settings(spark)
    assert (configured_db.properties, configured_db.connections) == (
        {"password": password},
        2,
    )
    configured_db.append(make_dataframe(spark, ROWS, SCHEMA), "viewing")
    assert password not in repr(configured_db) + get_physical_plan(
        _stored(spark, configured_db)
    )


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.viewmart.jdbc.url"):
        Database.embedded(SimpleNamespace(sparkContext=SimpleNamespace(master="yarn")))
