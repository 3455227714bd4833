"""Conversions between zoneless timestamps (``TIMESTAMP_NTZ``) and integers.

Device timestamps have no time zone. Spark's usual conversions use the session time zone, which would shift or merge
the hours around a daylight-saving transition; subtracting a fixed epoch avoids this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the start of year 1. Fractions are truncated, and the result is never negative."""
    return (timestamp - F.expr(_YEAR_ONE)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    return F.expr(_YEAR_ONE) + F.expr("INTERVAL '1' SECOND") * seconds


def to_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, treating the timestamp as UTC."""
    return (
        (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros
