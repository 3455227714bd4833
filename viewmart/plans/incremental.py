"""Tables maintained incrementally by merging changes instead of rebuilding.

Each step is a single idempotent commit to its table, so it leaves no partial state and is safe to retry.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_columns
from viewmart.functions.dates import week_start
from viewmart.operators.corrections import deduplicate_records, flatten_corrections
from viewmart.operators.exports import get_latest_per_contract
from viewmart.operators.parsing import LOG_COLUMNS, PAYLOAD_FIELDS
from viewmart.operators.profiles import window_usage
from viewmart.operators.skew import first_row_per_group
from viewmart.operators.usage import summarize
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.keyed_table import KeyedTable
from viewmart.sources.scratch import materialize
from viewmart.sources.state_table import StateTable
from viewmart.window import ReportingWindow

_RECORD_COLUMNS = ["record_id", "revision", "Date", *PAYLOAD_FIELDS]
_RECORD_SCHEMA = "record_id bigint, revision int, Date date, Contract string, AppName string, TotalDuration bigint"


class SlidingSummary:
    """Per-contract measures and ``active_days`` over a sliding window of ``length`` days."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._table = StateTable(
            spark, path, f"Contract string, {rules.measure_schema}, active_days bigint"
        )
        self._rules = rules

    def start(self, log: DataFrame, last_day: date, length: int = 30) -> None:
        """Initialize the summary from the ``length`` days ending on ``last_day``."""
        usage = window_usage(
            log, ReportingWindow.ending_on(last_day, length), self._rules
        )
        self._table.commit(usage, last_day=last_day.isoformat(), length=length)

    def window(self) -> ReportingWindow:
        """Return the reporting window covered by the stored summary."""
        progress = self._table.progress()
        if not progress:
            raise FileNotFoundError(
                f"no summary has been started in {self._table.path}"
            )
        return ReportingWindow.ending_on(
            date.fromisoformat(progress["last_day"]), progress["length"]
        )

    def advance(self, log: DataFrame, day: date) -> bool:
        """Add ``day`` and evict the oldest day, reading only those two. Returns ``False`` if already applied."""
        window = self.window()
        if day <= window.end:
            return False
        if day != window.end + timedelta(days=1):
            raise ValueError(
                f"the summary ends on {window.end} and cannot skip to {day}"
            )
        sign = F.when(F.col("Date") == day, 1).otherwise(-1)
        measures = self._rules.measures
        deltas = summarize(
            log.filter(F.col("Date").isin(day, window.start)),
            ["Contract", "Date"],
            self._rules,
        ).select(
            "Contract",
            *[(F.col(measure) * sign).alias(measure) for measure in measures],
            sign.alias("active_days"),
        )
        merged = (
            self.rows()
            .unionByName(deltas)
            .groupBy("Contract")
            .agg(*sum_columns(*measures, "active_days"))
        )
        self._table.commit(
            merged.filter(F.col("active_days") > 0),
            last_day=day.isoformat(),
            length=window.length,
        )
        return True

    def catch_up(self, log: DataFrame, day: date) -> None:
        """Advance one day at a time to ``day``, or initialize the summary at ``day`` if none exists."""
        if not self._table.exists():
            self.start(log, day)
        while (last_day := self.window().end) < day:
            self.advance(log, last_day + timedelta(days=1))

    def rows(self) -> DataFrame:
        return self._table.read()


class CurrentUsage:
    """The latest usage row for each contract, chosen by latest period and then latest export."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        schema = f"Contract string, period_end date, export_id bigint, {rules.measure_schema}"
        self._table = KeyedTable.at(spark, path, schema)
        self._rules = rules

    def upsert(self, exports: DataFrame) -> None:
        """Upsert export rows. Nothing is deleted, and a late rerun of an old period never overwrites a newer row."""
        updates = materialize(get_latest_per_contract(exports, self._rules), "arrived")
        self._table.upsert(
            get_latest_per_contract(
                updates.unionByName(self._table.rows_for(updates)), self._rules
            )
        )

    def rows(self) -> DataFrame:
        return self._table.read()


class CorrectedLog:
    """The deduplicated viewing log, partitioned by week, with merge-on-read corrections.

    A batch of corrections touches a few rows in many partitions, so rewriting them for every batch would copy most of
    the log each time. Instead, ``apply`` only updates a ledger of each record's latest revision, which is immediately
    visible to readers, and ``compact`` merges any number of batches into the partitions in one rewrite. The ledger
    also keeps tombstones for withdrawn records, so an older correction cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = StateTable(
            spark, f"{path}/records", f"{_RECORD_SCHEMA}, week_start date", "week_start"
        )
        self._ledger = StateTable(
            spark,
            f"{path}/ledger",
            f"{_RECORD_SCHEMA}, withdrawn boolean, compacted boolean",
        )

    def exists(self) -> bool:
        return self._records.exists()

    def start(self, log: DataFrame) -> None:
        """Load the original version of each record as revision 0, which any correction supersedes."""
        if self.exists():
            raise FileExistsError(f"{self._records.path} already holds a log")
        records = deduplicate_records(log.select("record_id", *LOG_COLUMNS)).withColumn(
            "revision", F.lit(0)
        )
        self._records.commit(records.select(*_RECORD_COLUMNS, week_start()))

    def apply(self, corrections: DataFrame) -> None:
        """Merge a batch of corrections into the ledger, ignoring any that are not newer than the ledger's revision."""
        revisions = (
            flatten_corrections(corrections)
            .withColumn("compacted", F.lit(False))
            .unionByName(self._ledger.read())
        )
        self._ledger.commit(
            first_row_per_group(
                revisions, ["record_id"], [F.desc("revision"), F.desc("compacted")]
            )
        )

    def compact(self) -> list[date]:
        """Rewrite only the weekly partitions affected by pending corrections, and return their start dates."""
        if not self._has_pending():
            return []
        pending = self._pending()
        source_weeks = (
            self._records.read()
            .join(pending, "record_id", "left_semi")
            .select("week_start")
        )
        target_weeks = pending.filter(~F.col("withdrawn")).select(week_start())
        weeks = sorted(
            row.week_start
            for row in source_weeks.union(target_weeks).distinct().collect()
        )
        if weeks:
            self._records.commit(
                self._corrected(self._records.read(weeks)).select("*", week_start()),
                weeks,
            )
        self._ledger.commit(
            self._ledger.read().withColumn("compacted", F.lit(True)), compacted=True
        )
        return weeks

    def rows(self) -> DataFrame:
        """Return the current records with all corrections applied, including those not yet compacted."""
        records = self._records.read().select(_RECORD_COLUMNS)
        return self._corrected(records) if self._has_pending() else records

    def _has_pending(self) -> bool:
        return self._ledger.exists() and not self._ledger.progress().get("compacted")

    def _pending(self) -> DataFrame:
        return self._ledger.read().filter(~F.col("compacted"))

    def _corrected(self, records: DataFrame) -> DataFrame:
        pending = self._pending()
        unchanged = records.join(pending, "record_id", "left_anti").select(
            _RECORD_COLUMNS
        )
        return unchanged.union(
            pending.filter(~F.col("withdrawn")).select(_RECORD_COLUMNS)
        )
