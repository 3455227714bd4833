"""Monthly profiles, their segment mart and tier alerts, published together under one set of rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators.profiles import KEYLESS_COLUMNS, monthly_profiles
from viewmart.operators.skew import broadcast_if_few
from viewmart.rules import Rules
from viewmart.sources import files
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.scratch import generate_scratch_path
from viewmart.streaming.alerts import raise_tier_alerts

_PROFILE_KEYS = ["month_start", "Contract"]
_SEGMENT_KEYS = ["month_start", "Type_Contract", "Most_Watch"]


@dataclass(frozen=True)
class AudienceTables:
    """The ``profiles``, ``segments`` and ``alerts`` Parquet tables under ``path``."""

    spark: SparkSession
    path: str

    def publish(self, log: DataFrame, log_stream: DataFrame, rules: Rules) -> None:
        """Overwrite all three tables. ``log_stream`` must stream the same log as complete days in date order.

        The stream starts with empty state on each run, since totals accumulated under other rules would be wrong.
        """
        run_id = len(files.list_completion_markers(self.spark, self.path))
        alerts = raise_tier_alerts(
            log_stream, generate_scratch_path(self.spark, "alerts"), rules=rules
        ).wait()
        files.mark(self.spark, self.path, f"{run_id:08d}-begun")
        profiles = monthly_profiles(log, rules).select(
            *_PROFILE_KEYS, "total_duration", *KEYLESS_COLUMNS
        )
        stored = replace_table(profiles, f"{self.path}/profiles")
        replace_table(
            stored.groupBy(_SEGMENT_KEYS).agg(F.count("*").alias("segment_size")),
            f"{self.path}/segments",
        )
        replace_table(alerts, f"{self.path}/alerts")
        files.mark(self.spark, self.path, f"{run_id:08d}-ended")

    def rows(self) -> DataFrame:
        """Return each stored profile with its ``segment_size`` and ``alert_date``.

        Raises ``FileNotFoundError`` unless the last publish finished, since the tables could be from different runs.
        """
        if not max(
            files.list_completion_markers(self.spark, self.path), default=""
        ).endswith("ended"):
            raise FileNotFoundError(
                f"the last run into {self.path} did not finish; publish again"
            )
        read = self.spark.read.parquet
        profiles, segments, alerts = (
            read(f"{self.path}/{name}") for name in ("profiles", "segments", "alerts")
        )
        joined = profiles.join(broadcast_if_few(segments), _SEGMENT_KEYS).join(
            alerts, _PROFILE_KEYS, "left"
        )
        return joined.select(*profiles.columns, "segment_size", "alert_date")
