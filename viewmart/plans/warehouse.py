"""Warehouse table with one row per reporting period and contract, imported from CSV exports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators.exports import EXPORT_KEYS, PERIOD_KEYS
from viewmart.operators.usage import fill_null_measures
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources import files
from viewmart.sources.csv_exports import read_csv
from viewmart.sources.parquet_tables import (
    partition_folder,
    read_or_empty,
    replace_partitions,
)

_EXPORT_SCHEMA = "period_start date, period_end date, export_id bigint"
WIDE_PROFILE_ATTRIBUTES = (
    "ActiveNess double, Most_Watch string, Customer_Taste string, Type_Contract string"
)


@dataclass(frozen=True, order=True)
class Export:
    """A single export of a reporting period. Within a period, a higher ``export_id`` is more recent."""

    period_start: date
    period_end: date
    export_id: int

    @classmethod
    def from_parts(cls, period_start: str, period_end: str, export_id: str) -> Export:
        return cls(
            date.fromisoformat(period_start),
            date.fromisoformat(period_end),
            int(export_id),
        )

    @property
    def period(self) -> tuple[date, date]:
        return self.period_start, self.period_end

    @property
    def name(self) -> str:
        return f"{self.period_start}_{self.period_end}_{self.export_id}"

    def as_struct(self) -> Column:
        return F.struct(
            *[F.lit(value).alias(name) for name, value in asdict(self).items()]
        )

    def folder(self, root: str) -> str:
        """Return the export's CSV directory: ``<root>/period_start=.../period_end=.../export_id=...``."""
        return f"{root}/{partition_folder(EXPORT_KEYS, (*self.period, self.export_id))}"


def list_completed_exports(spark: SparkSession, root: str) -> list[Export]:
    """List the exports under ``root`` that have a ``_SUCCESS`` marker."""
    markers = files.find(
        spark, f"{root}/{partition_folder(EXPORT_KEYS, '***')}/_SUCCESS"
    )
    return [
        Export.from_parts(
            *[segment.partition("=")[2] for segment in path.split("/")[-4:-1]]
        )
        for path in markers
    ]


@dataclass(frozen=True)
class Warehouse:
    """A Parquet table at ``<path>/zone=usage``, partitioned by period. Null contracts go to ``zone=quarantine``.

    Each period contains only its latest export. An export is marked as loaded only after its rows are written, so
    loads are idempotent, safe to rerun after an interruption and independent of order.
    """

    spark: SparkSession
    path: str
    rules: Rules = DEFAULT_RULES

    def loaded(self) -> list[Export]:
        """Return the currently loaded export for each period."""
        return _newest(
            Export.from_parts(*name.split("_"))
            for name in files.list_completion_markers(self.spark, self.path)
        )

    def import_csv(self, root: str, extra_schema: str = "") -> list[Export]:
        """Incrementally load the latest export for each period under ``root`` and return the exports loaded.

        Only exports newer than the one already loaded for their period are read. Files contain the contract and
        measures, followed by any columns in the DDL string ``extra_schema``, which are dropped.
        """
        pending = self._pending(list_completed_exports(self.spark, root))
        if pending:
            schema = ", ".join(
                filter(None, [self._summary_schema(), extra_schema, _EXPORT_SCHEMA])
            )
            paths = [export.folder(root) for export in pending]
            self._replace(read_csv(self.spark, paths, schema, basePath=root), pending)
        return pending

    def import_rows(self, exports_df: DataFrame) -> list[Export]:
        """Incrementally load the latest export for each period from a DataFrame and return the exports loaded."""
        latest_exports = (
            exports_df.groupBy(PERIOD_KEYS).agg(F.max("export_id")).collect()
        )
        pending = self._pending(Export(*row) for row in latest_exports)
        if pending:
            # The export_id filter is redundant with the struct filter, but can be pushed down to skip files.
            df = exports_df.filter(
                F.col("export_id").isin([export.export_id for export in pending])
            )
            self._replace(
                df.filter(
                    F.struct(EXPORT_KEYS).isin(
                        [export.as_struct() for export in pending]
                    )
                ),
                pending,
            )
        return pending

    def rows(self) -> DataFrame:
        """Return the period, contract, measures and ``export_id`` of every row in the usage zone."""
        return self._zone("usage")

    def quarantine(self) -> DataFrame:
        """Return the rows from loaded exports that have a null contract."""
        return self._zone("quarantine")

    def _pending(self, candidates: Iterable[Export]) -> list[Export]:
        loaded = self.loaded()
        return sorted(set(_newest([*loaded, *candidates])) - set(loaded))

    def _replace(self, df: DataFrame, exports: list[Export]) -> None:
        zone = F.when(F.col("Contract").isNull(), "quarantine").otherwise("usage")
        cleaned = (
            fill_null_measures(self._in_table_order(df), self.rules)
            .distinct()
            .withColumn("zone", zone)
        )
        partitions = [
            (zone, *export.period)
            for zone in ("usage", "quarantine")
            for export in exports
        ]
        replace_partitions(cleaned, self.path, ["zone", *PERIOD_KEYS], partitions)
        for export in exports:
            files.mark(self.spark, self.path, export.name)

    def _zone(self, name: str) -> DataFrame:
        df = read_or_empty(
            self.spark,
            self.path,
            f"{self._summary_schema()}, {_EXPORT_SCHEMA}, zone string",
        )
        return self._in_table_order(df.filter(F.col("zone") == name))

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.select(*PERIOD_KEYS, "Contract", *self.rules.measures, "export_id")

    def _summary_schema(self) -> str:
        return f"Contract string, {self.rules.measure_schema}"


def _newest(exports: Iterable[Export]) -> list[Export]:
    return list({export.period: export for export in sorted(exports)}.values())
