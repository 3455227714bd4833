"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from viewmart.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent, "viewmart")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this application's scratch folder."""
    return f"{_get_run_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage in iterative jobs, lets several consumers share one computation, and gives the optimizer
    accurate size statistics so that it broadcasts the data only if it is small.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
