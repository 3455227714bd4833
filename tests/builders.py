"""Helpers for building small test DataFrames, tables and log folders."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart.sources.tables import SCHEMAS, with_report_names

LOG_SCHEMA = "Contract string, AppName string, TotalDuration bigint, Date date"


def april(day: int) -> date:
    """Return the date for ``day``, where day 1 is 1 April 2022. The result may fall before or after April."""
    return date(2022, 3, 31) + timedelta(days=day)


def make_timestamp(day: int, seconds: float = 0) -> datetime:
    return datetime.combine(april(day), datetime.min.time()) + timedelta(
        seconds=seconds
    )


def _make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named source table's schema, then apply the library's column names."""
    return with_report_names(make_dataframe(spark, rows, SCHEMAS[name]))


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file with the named source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(rows, SCHEMAS[name]), path)


def read_table_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def envelope(contract: str | None, app: str | None, duration: object) -> str:
    return json.dumps(
        {"_source": {"Contract": contract, "AppName": app, "TotalDuration": duration}}
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_json_logs(folder: Path, log: list[tuple]) -> str:
    """Write the log rows to one JSON file per day."""
    for day in {row[3] for row in log}:
        write_lines(
            folder / f"{day:%Y%m%d}.json",
            [envelope(*row[:3]) for row in log if row[3] == day],
        )
    return str(folder)


def list_part_files(folder: Path) -> set[Path]:
    """List part files recursively. Spark never reuses their names, so equal sets mean nothing was rewritten."""
    return set(folder.rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
