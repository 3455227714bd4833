"""Plain Parquet tables that can be rebuilt from their source, so a failed write is repaired by rerunning it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmart.sources import files
from viewmart.sources.scratch import materialize


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return the stored rows.

    The data is first staged in scratch storage. If staging fails, the table is left unchanged.
    """
    files.check_safe_to_overwrite(df.sparkSession, path)
    materialize(df, "draft").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_all_days(df: DataFrame, path: str) -> None:
    """Overwrite all partitions of a table partitioned by ``Date``. A failed write leaves the table unchanged."""
    names = files.list_names(df.sparkSession, path)
    partitions = [
        (name.removeprefix("Date="),) for name in names if name.startswith("Date=")
    ]
    replace_partitions(df, path, ["Date"], partitions)


def replace_partitions(
    df: DataFrame, path: str, columns: Sequence[str], partitions: Iterable[tuple]
) -> None:
    """Overwrite the listed partitions with ``df`` and leave all others untouched.

    Dynamic partition overwrite skips partitions that receive no rows, which would leave stale data such as the
    quarantined lines of a day that has since been fixed. Listed partitions with unchanged files are therefore emptied.
    """
    spark = df.sparkSession
    folders = [f"{path}/{partition_folder(columns, values)}" for values in partitions]
    files_before = (
        {folder: files.list_names(spark, folder) for folder in folders}
        if files.exists(spark, path)
        else {}
    )
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *columns
    ).parquet(path)
    for folder, names in files_before.items():
        if names and names == files.list_names(spark, folder):
            df.drop(*columns).limit(0).write.mode("overwrite").parquet(folder)


def partition_folder(columns: Sequence[str], values: Sequence) -> str:
    """Return a partition's relative path. Values are not escaped, so they must be dates, numbers or plain words."""
    return "/".join(
        f"{column}={value}" for column, value in zip(columns, values, strict=True)
    )
