"""Ingest daily log files into typed Parquet tables and run data quality checks on each day."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmart.operators.audit import DEFAULT_LIMITS, QualityLimits, daily_quality
from viewmart.operators.inference import (
    NESTED,
    describe_fields,
    validate_and_collect_members,
    payload_schema,
    sanitize_field_names,
    get_collected_members,
)
from viewmart.operators.parsing import (
    LOG_COLUMNS,
    OK,
    parse_csv_lines,
    parse_json_lines,
)
from viewmart.sources.daily_files import DailyFiles
from viewmart.sources.files import find
from viewmart.sources.parquet_tables import (
    read_or_empty,
    replace_all_days,
    replace_partitions,
    replace_table,
)
from viewmart.sources.scratch import generate_scratch_path

ACCEPTED = "accepted"
RELEASED = "released"
QUARANTINE = "quarantine"

_PARSERS = {"json": parse_json_lines, "csv": parse_csv_lines}
_LINE_SCHEMA = "Contract string, AppName string, TotalDuration bigint, status string, rejected_line string"


@dataclass(frozen=True)
class IngestedLog:
    """A flat log table, ``<path>/zone=accepted``, and its quarantine, ``<path>/zone=quarantine``.

    Both are partitioned by ``Date``. They share a parent folder so a single scan can write both without a shuffle.
    """

    spark: SparkSession
    path: str

    def load(self, files: DailyFiles) -> None:
        """Load JSON or CSV files, overwriting their date partitions in both the accepted and quarantine zones."""
        parsed = _PARSERS[files.extension](files.lines())
        with_zone = parsed.withColumn(
            "zone", F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINE)
        )
        replace_partitions(
            with_zone,
            self.path,
            ["zone", "Date"],
            product((ACCEPTED, QUARANTINE), files.days),
        )

    def records(self) -> DataFrame:
        """Return the accepted lines as log records."""
        return self._stored().filter(F.col("zone") == ACCEPTED).select(LOG_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the date, rejection reason and raw text of each rejected line."""
        return (
            self._stored()
            .filter(F.col("zone") == QUARANTINE)
            .select("Date", "status", "rejected_line")
        )

    def lines(self) -> DataFrame:
        """Return all accepted and rejected lines with their ``status``."""
        return self._stored().select(*LOG_COLUMNS, "status", "rejected_line")

    def _stored(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path, f"{_LINE_SCHEMA}, zone string, Date date"
        )


def load_inferred(files: DailyFiles, path: str) -> DataFrame:
    """Load JSON files with an inferred schema and return ``describe_fields`` of the stored table.

    Overwrites ``<path>/records`` with one typed column per payload field, and ``<path>/quarantine`` with the rejects.

    Any day can widen a type, so this is always a full reload. Lines are strictly validated and staged in the scratch
    space first, because only Spark's file reader preserves the raw text of values in mixed-type fields. That pass also
    discovers the fields; only lines with nested objects are rescanned for schema inference.
    """
    spark = files.spark
    staging_path = generate_scratch_path(files.spark, "lines")
    observation = Observation()
    lines = validate_and_collect_members(files.lines(), observation)
    lines.write.partitionBy("Date", "status").text(staging_path)
    staging_schema = StructType.fromDDL("value string, Date date, status string")
    if find(spark, f"{staging_path}/Date=*"):
        lines = (
            spark.read.schema(staging_schema)
            .text(staging_path)
            .withColumnRenamed("value", "line")
        )
    inferred_schema = payload_schema(
        lines.filter(F.col("status") == NESTED), get_collected_members(observation)
    )

    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    is_valid = F.col("status").isin(OK, NESTED)
    envelopes = (
        case_sensitive_spark.read.schema(
            staging_schema[1:].add("_source", inferred_schema)
        )
        .json(staging_path)
        .filter(is_valid)
    )
    sanitized_schema = sanitize_field_names(inferred_schema, reserved=["Date"])
    records = envelopes.withColumn(
        "_source", F.col("_source").cast(sanitized_schema)
    ).select("_source.*", "Date")
    replace_all_days(records, f"{path}/records")
    replace_all_days(lines.filter(~is_valid), f"{path}/quarantine")
    return describe_fields(
        read_or_empty(spark, f"{path}/records", sanitized_schema.add("Date", "date"))
    )


def apply_quality_gate(
    log: DataFrame, path: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Run quality checks on each day of a log and route its rows to ``<path>/released`` or ``<path>/quarantine``.

    A rechecked day moves to the table matching its new result. Returns the report, also stored in ``<path>/report``.
    """
    report = replace_table(daily_quality(log, limits), f"{path}/report")
    passed_by_day = dict(report.select("Date", "passed").collect())
    for table, passed in ((QUARANTINE, False), (RELEASED, True)):
        df = log.filter(
            F.col("Date").isin(
                [day for day in passed_by_day if passed_by_day[day] == passed]
            )
        )
        replace_partitions(
            df, f"{path}/{table}", ["Date"], [(day,) for day in passed_by_day]
        )
    return report
