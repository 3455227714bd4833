"""Batch and streaming readers for daily log files named ``<yyyyMMdd>.json`` or ``<yyyyMMdd>.csv``.

Each day is either a single file or a folder of part files with that name. Records have no date field, so the date
is derived from the file path.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from viewmart.functions.dates import parse_day_prefix, parse_day
from viewmart.functions.evaluation import with_pushdown_barrier
from viewmart.sources import files
from viewmart.window import ReportingWindow, day_from_text, day_to_text

logger = logging.getLogger(__name__)


class MissingDaysError(FileNotFoundError):
    """Raised when days in the requested window have no log file."""

    def __init__(self, folder: str, days: list[date]) -> None:
        super().__init__(f"{folder} has no log for {', '.join(map(day_to_text, days))}")
        self.days = days


def parse_file_date(file_name: Column, extension: str) -> Column:
    """Parse the date from a daily file name, returning null for any other name."""
    return F.when(
        F.substr(file_name, F.lit(9)) == f".{extension}",
        parse_day(file_name.substr(1, 8)),
    )


def _with_file_date(df: DataFrame, extension: str) -> DataFrame:
    """Add ``Date`` to a file scan, parsed from the daily file name or, for part files, the parent folder name."""
    file_name = F.col("_metadata.file_name")
    folder_and_file = F.substring_index("_metadata.file_path", "/", -2)
    in_daily_folder = folder_and_file.substr(9, len(extension) + 2) == f".{extension}/"
    is_daily_file = (F.octet_length(file_name) == len(extension) + 9) & file_name.rlike(
        rf"[0-9]{{8}}\.{extension}"
    )
    named_df = df.withColumn(
        "day_name",
        F.when(in_daily_folder & ~is_daily_file, folder_and_file).otherwise(file_name),
    )
    return named_df.withColumn(
        "Date", with_pushdown_barrier(parse_day_prefix(F.col("day_name")))
    ).drop("day_name")


@dataclass(frozen=True)
class DailyFiles:
    """A job's daily input files, along with any missing days that were skipped."""

    spark: SparkSession
    folder: str
    extension: str
    days: list[date]
    skipped: list[date]

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str,
        extension: str,
        window: ReportingWindow | None = None,
        skip_missing: bool = False,
    ) -> DailyFiles:
        """List the folder once and select the daily files in ``window``, or all of them if no window is given."""
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"the log folder {folder} does not exist")
        available_days = set()
        for name in files.list_names(spark, folder):
            if name.endswith(f".{extension}"):
                with suppress(ValueError):
                    available_days.add(
                        day_from_text(name.removesuffix(f".{extension}"))
                    )
        requested_days = set(window.days) if window else available_days
        missing_days = sorted(requested_days - available_days)
        if missing_days and not skip_missing:
            raise MissingDaysError(folder, missing_days)
        if missing_days:
            logger.warning(
                "skipping days without a log: %s",
                ", ".join(map(day_to_text, missing_days)),
            )
        return cls(
            spark,
            folder,
            extension,
            sorted(requested_days & available_days),
            missing_days,
        )

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.folder}/{day_to_text(day)}.{self.extension}" for day in self.days
        ]

    def lines(self) -> DataFrame:
        """Read the files as ``Date, line`` rows in a single scan, splitting large files across tasks."""
        return _to_dated_lines(self.spark.read.text(self.paths), self.extension)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age. By default, Spark skips files over a week behind."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_lines(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream daily files as ``Date, line`` rows. Files may arrive in any order; invalid dates are filtered out."""
    text_df = build_file_stream_reader(spark, files_per_batch).text(
        f"{folder}/{'[0-9]' * 8}.{extension}"
    )
    return _to_dated_lines(text_df, extension).filter(F.year("Date") > 0)


def _to_dated_lines(text_df: DataFrame, extension: str) -> DataFrame:
    return _with_file_date(text_df, extension).select(
        "Date", F.col("value").alias("line")
    )
