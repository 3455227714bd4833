"""Parse raw log lines (``Date, line``) and nested feeds into flat log rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.csv_lines import (
    CSV_HEADER,
    parse_integer,
    fields_to_record,
    split_fields,
)
from viewmart.functions.evaluation import with_pushdown_barrier
from viewmart.functions.json_lines import (
    PAYLOAD_TYPE,
    TEXT_PAYLOAD_TYPE,
    is_blank,
    is_json_object,
    parse_envelope,
    parse_number,
    extract_payload,
    extract_raw_text,
)
from viewmart.rules import DEFAULT_RULES, Rules

OK = "ok"
PAYLOAD_FIELDS = ["Contract", "AppName", "TotalDuration"]
LOG_COLUMNS = [*PAYLOAD_FIELDS, "Date"]


def with_payload(lines: DataFrame, payload_type: str = PAYLOAD_TYPE) -> DataFrame:
    """Add a ``payload`` column with each JSON line's ``_source`` parsed as ``payload_type``, or null if missing."""
    parsed = lines.withColumn("envelope", parse_envelope(F.col("line"), payload_type))
    return parsed.withColumn(
        "payload",
        with_pushdown_barrier(extract_payload(F.col("envelope"), F.col("line"))),
    ).drop("envelope")


def validate_json_lines(
    lines: DataFrame, payload_type: str = PAYLOAD_TYPE
) -> DataFrame:
    """Drop blank lines and add ``payload`` and ``status``: ``ok``, ``broken`` (not a single JSON object) or
    ``no_source``."""
    line = F.col("line")
    status = (
        F.when(F.col("payload").isNotNull(), OK)
        .when(is_json_object(line), "no_source")
        .otherwise("broken")
    )
    return with_payload(lines.filter(~is_blank(line)), payload_type).withColumn(
        "status", status
    )


def parse_json_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each non-blank JSON line into a log row with ``status`` and ``rejected_line``.

    Rejected rows have null payload fields and keep their raw text in ``rejected_line``.
    """
    line = F.col("line")
    has_payload = F.col("payload").isNotNull()
    duration = F.col("payload.TotalDuration")
    payload_type = TEXT_PAYLOAD_TYPE if rules.widen_durations else PAYLOAD_TYPE
    return validate_json_lines(lines, payload_type).select(
        *[
            extract_raw_text(F.col("payload"), line, field).alias(field)
            for field in ("Contract", "AppName")
        ],
        (parse_number(duration) if rules.widen_durations else duration).alias(
            "TotalDuration"
        ),
        "Date",
        "status",
        F.when(~has_payload, line).alias("rejected_line"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into log rows with ``status`` and ``rejected_line``, skipping blank lines and headers.

    ``status`` is ``ok``, ``bad_shape`` (not three well-formed fields) or ``bad_duration``. Rejected rows have null
    payload fields and keep their raw text in ``rejected_line``.
    """
    line, fields = F.col("line"), F.col("fields")
    parsed = (
        lines.filter(~is_blank(line) & (line != CSV_HEADER))
        .withColumn("fields", split_fields(line))
        .withColumn("fields", with_pushdown_barrier(fields_to_record(fields)))
        .withColumn("duration", parse_integer(fields["TotalDuration"]))
    )
    status = (
        F.when(fields.isNull(), "bad_shape")
        .when(
            fields["TotalDuration"].isNotNull() & F.col("duration").isNull(),
            "bad_duration",
        )
        .otherwise(OK)
    )
    return parsed.select(
        F.when(status == OK, fields["Contract"]).alias("Contract"),
        F.when(status == OK, fields["AppName"]).alias("AppName"),
        F.col("duration").alias("TotalDuration"),
        "Date",
        status.alias("status"),
        F.when(status != OK, line).alias("rejected_line"),
    )


def flatten_source(df: DataFrame) -> DataFrame:
    """Flatten the ``_source`` struct, if present, into top-level columns."""
    return (
        df.select("*", "_source.*").drop("_source") if "_source" in df.columns else df
    )


def union_logs(logs: Iterable[DataFrame]) -> DataFrame:
    """Union logs by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), logs
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union flat and nested feeds, recording each row's source in a ``feed`` column."""
    return union_logs(
        flatten_source(df).select(F.lit(name).alias("feed"), "*")
        for name, df in feeds.items()
    )
