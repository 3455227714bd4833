"""Erase former subscribers from the stored source tables, with an audit report of erased and retained rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_columns, normalize_code
from viewmart.operators.skew import broadcast_if_few
from viewmart.sources import files
from viewmart.sources.scratch import materialize

# Table name -> (contract column, SQL expression for the row's date in the audit report).
TABLES = {
    "subscribers": ("contract", "CAST(NULL AS date)"),
    "viewing_log": ("contract", "log_date"),
    "late_records": ("_source.Contract", "log_date"),
    "summary_exports": ("contract", "period_start"),
}
_RECORD_TABLES = ("viewing_log", "late_records")
_PARTITION_KEYS = ["table_name", "part_date"]

Tables = dict[str, DataFrame]


def _is_due_for_erasure(column: str) -> Column:
    return normalize_code(F.col(column)) == F.col("due")


def _union_tables(tables: Tables, *extra_columns: str) -> DataFrame:
    """Union the tables as ``table_name, part_date, contract, previous_contract`` plus ``extra_columns``."""
    link_columns = {"subscribers": "previous_contract"}
    projections = [
        df.selectExpr(
            f"'{name}'",
            *TABLES[name][::-1],
            link_columns.get(name, "NULL"),
            *extra_columns,
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, projections).toDF(
        *_PARTITION_KEYS, "contract", "previous_contract", *extra_columns
    )


def _clear_previous_contract(
    subscribers: DataFrame, to_erase: DataFrame, column: str
) -> DataFrame:
    """Set ``previous_contract`` to null for subscribers whose ``column`` matches a contract due for erasure."""
    flagged = subscribers.join(to_erase, _is_due_for_erasure(column), "left")
    return flagged.withColumn(
        "previous_contract", F.when(F.isnull("due"), F.col("previous_contract"))
    )


def _build_inventory(tables: Tables, to_erase: DataFrame) -> DataFrame:
    """Count rows and ``previous_contract`` links by table and day. Record versions whose contract is due for erasure
    are grouped separately, with their id in ``due_record``, so the same scan identifies the records to erase.
    """
    flagged = {
        name: df.withColumn("due_record", F.lit(None)) for name, df in tables.items()
    }
    for name in _RECORD_TABLES:
        df = tables[name].join(to_erase, _is_due_for_erasure(TABLES[name][0]), "left")
        flagged[name] = df.withColumn(
            "due_record", F.when(F.isnotnull("due"), F.col("record_id"))
        )
    # Links on deleted rows do not count as cleared.
    flagged["subscribers"] = _clear_previous_contract(
        flagged["subscribers"], to_erase, "contract"
    )
    counts = [
        F.count("*").alias("rows_erased"),
        F.count("previous_contract").alias("links_cleared"),
    ]
    return (
        _union_tables(flagged, "due_record")
        .groupBy(*_PARTITION_KEYS, "due_record")
        .agg(*counts)
    )


def _drop_erased_rows(
    tables: Tables, to_erase: DataFrame, inventory: DataFrame
) -> Tables:
    """Return each table's retained rows. If any version of a record references a contract due for erasure, the record
    is dropped from both the log and the corrections, so no revision can restore it."""
    flagged_ids = inventory.select(F.col("due_record").alias("record_id")).dropna()
    erased_ids = broadcast_if_few(materialize(flagged_ids.distinct(), "erased-records"))
    retained = {
        name: tables[name].join(erased_ids, "record_id", "anti")
        for name in _RECORD_TABLES
    }
    retained |= {
        name: tables[name].join(to_erase, _is_due_for_erasure("contract"), "anti")
        for name in TABLES
        if name not in retained
    }
    retained["subscribers"] = _clear_previous_contract(
        retained["subscribers"], to_erase, "previous_contract"
    )
    return {name: df.select(tables[name].columns) for name, df in retained.items()}


@dataclass(frozen=True)
class Erasure:
    """Resumable erasure from the tables in ``data``. Requires exclusive write access until the erasure completes.

    Each run stores its progress and audit report in a numbered folder under ``path``. Retained rows are fully staged
    in ``<path>/kept`` before the tables are overwritten. The staged copy is left behind only by an interrupted and
    resumed run, and the next run overwrites it, so it never contains an erased subscriber.
    """

    spark: SparkSession
    data: str
    path: str

    def run(self, cutoff: date) -> DataFrame:
        """Erase contracts cancelled on or before ``cutoff``, ignoring padding and case in contract codes.

        Returns ``rows_erased, rows_kept, contracts_kept, links_cleared`` per table and day. An interrupted run is
        completed first. If the last run used this cutoff and no contracts remain to erase, its report is returned.
        """
        runs = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("erasure-")
        ]
        last_folder = f"{self.path}/{runs[-1]}" if runs else None
        if last_folder and "prepared" in files.list_completion_markers(
            self.spark, last_folder
        ):
            report = self._finish(last_folder)
            if last_folder.endswith(str(cutoff)) and self._due(cutoff).isEmpty():
                return report
        folder = f"{self.path}/erasure-{len(runs):06d}-{cutoff}"
        report = self._finish(folder, self._prepare(folder, cutoff))
        for name in TABLES:
            files.remove_own_folder(self.spark, f"{self.path}/kept/{name}.parquet")
        return report

    def _tables(self, folder: str, written: Tables | None = None) -> Tables:
        """Read the tables in ``folder``, reusing the schemas of ``written``, if given, to skip schema inference."""
        readers = {
            name: self.spark.read.schema(df.schema)
            for name, df in (written or {}).items()
        }
        return {
            name: readers.get(name, self.spark.read).parquet(f"{folder}/{name}.parquet")
            for name in TABLES
        }

    def _due(self, cutoff: date) -> DataFrame:
        cancelled = self.spark.read.parquet(f"{self.data}/subscribers.parquet").filter(
            F.col("cancelled_on") <= cutoff
        )
        return cancelled.select(
            normalize_code(F.col("contract")).alias("due")
        ).distinct()

    def _prepare(self, folder: str, cutoff: date) -> Tables:
        """Stage the retained rows and validate them while the contracts to erase are still known."""
        tables = self._tables(self.data)
        to_erase = broadcast_if_few(materialize(self._due(cutoff), "due"))
        inventory = materialize(_build_inventory(tables, to_erase), "stock")
        inventory.groupBy(_PARTITION_KEYS).agg(
            *sum_columns("rows_erased", "links_cleared")
        ).write.parquet(f"{folder}/before")
        retained = _drop_erased_rows(tables, to_erase, inventory)
        for name, df in retained.items():
            df.write.parquet(f"{self.path}/kept/{name}.parquet", "overwrite")
        staged = self._tables(f"{self.path}/kept", retained)
        codes = (
            _union_tables(staged)
            .unpivot(_PARTITION_KEYS, None, "column", "code")
            .select("table_name", "code")
            .distinct()
        )
        if violation := codes.join(
            to_erase, _is_due_for_erasure("code"), "semi"
        ).first():
            raise RuntimeError(
                f"{violation.table_name} would still name a due contract; nothing was erased"
            )
        files.mark(self.spark, folder, "prepared")
        return staged

    def _finish(self, folder: str, staged: Tables | None = None) -> DataFrame:
        markers = files.list_completion_markers(self.spark, folder)
        if "accounted" not in markers:
            staged = staged or self._tables(f"{self.path}/kept")
            for name in sorted(staged.keys() - markers):
                staged[name].write.parquet(f"{self.data}/{name}.parquet", "overwrite")
                files.mark(self.spark, folder, name)
            counts_before = self.spark.read.parquet(f"{folder}/before")
            self._account(counts_before, staged).write.parquet(
                f"{folder}/account", "overwrite"
            )
            files.mark(self.spark, folder, "accounted")
        return self.spark.read.parquet(f"{folder}/account")

    def _account(self, counts_before: DataFrame, written: Tables) -> DataFrame:
        """Build the audit report by subtracting the current counts from the pre-erasure counts."""
        grouped = _union_tables(self._tables(self.data, written)).groupBy(
            _PARTITION_KEYS
        )
        counts_after = grouped.agg(
            (-F.count("*")).alias("rows_erased"),
            F.count("*").alias("rows_kept"),
            F.count_distinct("contract").alias("contracts_kept"),
            (-F.count("previous_contract")).alias("links_cleared"),
        )
        combined = counts_after.unionByName(
            counts_before, allowMissingColumns=True
        ).fillna(0)
        return combined.groupBy(_PARTITION_KEYS).agg(
            *sum_columns(*counts_after.columns[2:])
        )
