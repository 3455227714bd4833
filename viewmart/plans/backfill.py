"""Backfill monthly profiles from a full log archive."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.dates import month_start
from viewmart.functions.day_masks import day_mask
from viewmart.operators.profiles import select_keyed, monthly_profiles
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources import files
from viewmart.sources.parquet_tables import read_or_empty, replace_partitions

_SCHEMA = (
    "Contract string, ActiveNess double, Most_Watch string, Type_Contract string, Customer_Taste string, "
    "Group string, month_start date"
)


@dataclass(frozen=True)
class MonthlyProfiles:
    """A Parquet table of contract profiles, partitioned by ``month_start``."""

    spark: SparkSession
    path: str
    rules: Rules = DEFAULT_RULES

    def backfill(
        self, log: DataFrame, rebuild: Iterable[date] = (), months_per_step: int = 3
    ) -> list[date]:
        """Build missing or stale months, plus those in ``rebuild``, and return the months built.

        Each month's completion marker holds a fingerprint of its days and row count; a change triggers a rebuild.
        Each batch reads only its own months and marks them after writing, so an interruption loses at most one batch.
        """
        markers = sorted(
            marker.split("_")
            for marker in files.list_completion_markers(self.spark, self.path)
        )
        stored_fingerprints = {
            parts[1]: parts[2] for parts in markers if len(parts) == 3
        }
        fingerprint_expr = F.concat_ws(
            "-", F.hex(day_mask(F.col("Date"))), F.count("*")
        )
        fingerprints = dict(log.groupBy(month_start()).agg(fingerprint_expr).collect())
        stale_months = {
            month
            for month in fingerprints
            if stored_fingerprints.get(str(month)) != fingerprints[month]
        }
        months = sorted(stale_months | {day.replace(day=1) for day in rebuild})
        for offset in range(0, len(months), months_per_step):
            batch = months[offset : offset + months_per_step]
            self._build(log, batch)
            for month in fingerprints.keys() & batch:
                files.mark(
                    self.spark,
                    self.path,
                    f"{len(markers):08d}_{month}_{fingerprints[month]}",
                )
        return months

    def rows(self) -> DataFrame:
        return select_keyed(
            read_or_empty(self.spark, self.path, _SCHEMA), "month_start"
        )

    def _build(self, log: DataFrame, months: list[date]) -> None:
        in_months = reduce(
            or_,
            [
                F.col("Date").between(month, F.last_day(F.lit(month)))
                for month in months
            ],
        )
        profiles = select_keyed(
            monthly_profiles(log.filter(in_months), self.rules), "month_start"
        )
        replace_partitions(
            profiles, self.path, ["month_start"], [(month,) for month in months]
        )
