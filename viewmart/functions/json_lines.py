"""Strict parsing of JSON log lines: one envelope per line, with the payload under ``_source``.

Spark's JSON parser is lenient in three ways that would let malformed lines pass as records: it stops after the first
value on a line, expands a top-level array into several rows, and continues after a syntax error in a nested object.
To detect these cases, a sentinel field is inserted before a line's last brace; the parser reaches it only if that brace
closes the first value. The few lines with a missing sentinel or a parse error are revalidated to distinguish type
mismatches from syntax errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_TYPE = "struct<Contract string, AppName string, TotalDuration bigint>"
TEXT_PAYLOAD_TYPE = "struct<Contract string, AppName string, TotalDuration string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end_of_line"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_json_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object. The result is never null."""
    values = F.from_json(
        F.concat(F.lit("["), line, F.lit(f',"{_END_MARKER}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return line.rlike(r"\A\s*\{") & F.slice(values, 2, 2).eqNullSafe(
        F.lit([_END_MARKER])
    )


def parse_envelope(line: Column, payload_type: str = PAYLOAD_TYPE) -> Column:
    """Parse a line with the given payload schema. Select the result once and pass it to ``extract_payload``."""
    without_brace = (
        line.cast("binary").substr(F.lit(1), F.octet_length(line) - 1).cast("string")
    )
    marked_line = F.when(
        line.endswith("}"), F.concat(without_brace, F.lit(f',"{_END_MARKER}":true}}'))
    ).otherwise(line)
    schema = f"_source {payload_type}, {_END_MARKER} boolean, stumbled_on string"
    return F.from_json(
        marked_line,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "stumbled_on"},
    )


def extract_payload(envelope: Column, line: Column) -> Column:
    """Return a parsed line's payload, or null if the line is malformed or has no ``_source`` object.

    A field with the wrong type becomes null; the other fields are preserved.
    """
    parsed_cleanly = envelope["stumbled_on"].isNull() & envelope[_END_MARKER]
    return F.when(parsed_cleanly | is_json_object(line), envelope["_source"])


def extract_raw_text(payload: Column, line: Column, field_name: str) -> Column:
    """Extract a payload field as a string, preserving the original formatting of numbers.

    The parser reformats fractional numbers by converting them to doubles. In the rare case that a value looks
    reformatted, the line is reparsed with all its numbers quoted.
    """
    text = payload[field_name]
    quoted_line = F.regexp_replace(
        line, r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.eE0-9]*+)', '$1"$2"'
    )
    raw_text = F.get_json_object(quoted_line, f"$._source.{field_name}")
    return F.when(
        (text < "A") & text.rlike(r'\A(-?[0-9]+\.|"-?Infinity|0\z)'), raw_text
    ).otherwise(text)


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign, fraction and exponent as a double. Return null for anything else."""
    return F.when(
        text.rlike(r"\A-?[0-9]++(\.[0-9]++)?([eE][-+]?[0-9]++)?\z"), text.cast("double")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant. Numbers are ``integer`` if written as 64-bit integers, else ``number``."""
    type_prefix = F.substring(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 3
    )
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "BIG": "integer",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.coalesce(F.try_element_at(lookup, type_prefix), F.lit("number"))
