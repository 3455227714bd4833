"""Strict RFC 4180 parsing of CSV log lines.

Spark's CSV parser repairs stray quotes, accepts numbers such as ``+5`` and treats some control characters specially.
Malformed lines should be rejected and valid lines preserved unchanged, so lines are matched against the grammar
instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV log schema: two strings and a 64-bit integer, in this order.
CSV_FIELDS = ("Contract", "AppName", "TotalDuration")
CSV_HEADER = ",".join(CSV_FIELDS)

# The quantifiers are possessive so that a very long field cannot overflow the regex engine's stack.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_ROW_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(CSV_FIELDS))}\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Select the result once and pass it to ``fields_to_record``."""
    raw_fields = F.array(
        *[
            F.regexp_extract(line, _ROW_PATTERN, group + 1)
            for group in range(len(CSV_FIELDS))
        ]
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_ROW_PATTERN), F.transform(raw_fields, _unquote)
    )


def fields_to_record(fields: Column) -> Column:
    """Build a struct of ``CSV_FIELDS`` strings, with empty values as null. Return null if the field count is wrong."""
    columns = [
        F.nullif(F.get(fields, position), F.lit("")).alias(name)
        for position, name in enumerate(CSV_FIELDS)
    ]
    return F.when(F.array_size(fields) == len(CSV_FIELDS), F.struct(*columns))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer. Return null for anything else."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))
