"""Infer the schema of JSON payloads from all lines, and profile the resulting table.

Spark's built-in inference accepts malformed lines, reads very large integers as decimals and cannot distinguish names
that differ only in case. Here each field's exact name is kept in column metadata, and colliding columns are renamed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from viewmart.functions.json_lines import json_type, parse_envelope, extract_payload
from viewmart.operators.parsing import OK, validate_json_lines
from viewmart.sources.scratch import materialize

MOST_FIELDS = 5_000
JSON_NAME = "json_name"
NESTED = "nested"

# A field gets the first Spark type that accepts all of its JSON types. Array elements keep their raw text.
_TYPES = (
    (set(), StringType()),
    ({"integer"}, LongType()),
    ({"integer", "number"}, DoubleType()),
    ({"boolean"}, BooleanType()),
    ({"array"}, ArrayType(StringType())),
)

MemberTypes = dict[tuple[str, ...], dict[str, set[str]]]


def validate_and_collect_members(
    lines: DataFrame, observation: Observation
) -> DataFrame:
    """Return ``line, status, Date`` from ``validate_json_lines``, collecting payload members in the same parse.

    The members of ``ok`` lines are recorded in ``observation``. A record with enough braces to have a nested object in
    its payload is not collected and gets the status ``nested`` instead.
    """
    line, status = F.col("line"), F.col("status")
    accepted_status = F.when(F.substring_index(line, "{", 3) == line, OK).otherwise(
        NESTED
    )
    # A variant cannot hold an object with duplicate keys, but such a line is still a valid record.
    is_record = extract_payload(parse_envelope(line), line).isNotNull()
    members = (
        validate_json_lines(lines, "map<string, variant>")
        .withColumn(
            "status",
            F.when(status == OK, accepted_status)
            .when(is_record, accepted_status)
            .otherwise(status),
        )
        .select(
            "line",
            "status",
            "Date",
            F.posexplode_outer(F.when(status == OK, F.col("payload"))),
        )
        .withColumn("member", F.concat(json_type(F.col("value")), F.lit(" "), "key"))
        .select(
            F.when(F.coalesce("pos", F.lit(0)) == 0, line).alias("line"),
            "status",
            "Date",
            "member",
        )
    )
    # Unlike a set, the sketch has a fixed size. It is exact until full, and is sized for every field and type pair.
    sketch_capacity = F.lit(20 * MOST_FIELDS)
    counts = F.call_function(
        "approx_top_k", F.col("member"), sketch_capacity, sketch_capacity
    )
    observed = members.observe(
        observation, counts.alias("counts"), F.count("member").alias("total")
    )
    return observed.filter(line.isNotNull()).drop("member")


def _too_many_fields_error() -> ValueError:
    return ValueError(
        f"the payloads have more than {MOST_FIELDS} fields, too many for columns"
    )


def get_collected_members(observation: Observation) -> list[tuple[str, str]]:
    """Return the observed (JSON type, name) pairs. Blocks until ``validate_and_collect_members`` output is written."""
    metrics = observation.get
    counts = {member: count for member, count in metrics["counts"] if member}
    if sum(counts.values()) != metrics["total"]:
        raise _too_many_fields_error()
    return [tuple(member.split(" ", 1)) for member in counts]


def _infer_member_types(
    lines: DataFrame, tallied: Iterable[tuple[str, str]]
) -> MemberTypes:
    """Map each object path to its members' JSON types by name, processing one nesting level per iteration."""
    member_types: MemberTypes = defaultdict(lambda: defaultdict(set))
    for type_name, name in tallied:
        member_types[()][name] |= {type_name} - {"null"}
    payload = F.from_json("line", "_source map<string, variant>")["_source"]
    objects = lines.select(
        F.array().cast("array<string>").alias("path"), payload.alias("object")
    )
    while True:
        values = objects.select("path", F.explode("object")).withColumn(
            "kind", json_type(F.col("value"))
        )
        nested_json = F.when(F.col("kind") == "object", F.to_json("value")).alias(
            "inner"
        )
        distinct_members = materialize(
            values.select("path", "key", "kind", nested_json).distinct(), "members"
        )
        fields = (
            distinct_members.groupBy("path", "key")
            .agg(F.collect_set("kind"))
            .limit(MOST_FIELDS + 1)
            .collect()
        )
        for path, name, type_names in fields:
            member_types[tuple(path)][name] |= set(type_names) - {"null"}
        if sum(map(len, member_types.values())) > MOST_FIELDS:
            raise _too_many_fields_error()
        if not any("object" in type_names for _, _, type_names in fields):
            return member_types
        child_columns = [
            F.array_append("path", F.col("key")),
            F.from_json("inner", "map<string, variant>"),
        ]
        objects = (
            distinct_members.filter("kind = 'object'")
            .select(child_columns)
            .toDF("path", "object")
        )


def _build_struct_type(member_types: MemberTypes, path: tuple[str, ...]) -> StructType:
    schema = StructType()
    for name, type_names in sorted(member_types[path].items()):
        leaf_type = next(
            (data_type for accepted, data_type in _TYPES if type_names <= accepted),
            StringType(),
        )
        schema.add(
            name,
            (
                _build_struct_type(member_types, (*path, name))
                if type_names == {"object"}
                else leaf_type
            ),
            metadata={JSON_NAME: name},
        )
    # Parquet cannot store a struct without fields.
    return schema if schema.fields else schema.add("no_members", BooleanType())


def payload_schema(
    lines: DataFrame, tallied: Iterable[tuple[str, str]] = ()
) -> StructType:
    """Infer the schema of ``_source``, preserving exact field names. All ``lines`` must have a ``_source`` object;
    ``tallied`` is the result of ``get_collected_members`` for any other lines."""
    return _build_struct_type(_infer_member_types(lines, tallied), ())


def sanitize_field_names(
    schema: StructType, reserved: Iterable[str] = ()
) -> StructType:
    """Append underscores to field names that are empty, reserved or case-insensitive duplicates of an earlier name."""
    used_names = {"", *map(str.lower, reserved)}
    sanitized = StructType()
    for field in schema:
        name, data_type = field.name, field.dataType
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized.add(
            name,
            (
                sanitize_field_names(data_type)
                if isinstance(data_type, StructType)
                else data_type
            ),
            metadata=field.metadata,
        )
    return sanitized


def _fields(
    schema: StructType, parent: Column, prefix: str = ""
) -> Iterator[tuple[str, str, Column]]:
    for field in schema:
        if JSON_NAME in field.metadata:
            path = prefix + field.metadata[JSON_NAME]
            value = parent.getField(field.name)
            yield path, field.dataType.simpleString().partition("<")[0], value
            if isinstance(field.dataType, StructType):
                yield from _fields(field.dataType, value, f"{path}.")


def describe_fields(table: DataFrame) -> DataFrame:
    """Profile each payload field, including nested ones, per ``Date``: its type, row count (``records``), non-null
    count (``filled``) and exact distinct count (``distinct_values``, null for arrays and structs).
    """
    fields = list(_fields(table.schema, F.struct("*")))
    complex_types = ("array", "struct")

    def normalize_value(type_name: str, value: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            F.when(value.isNotNull(), "")
            if type_name in complex_types
            else value + 0.0 if type_name == "double" else value
        )

    values = F.array(
        *[
            normalize_value(type_name, value).cast("string")
            for _, type_name, value in fields
        ]
    ).cast("array<string>")
    by_value = table.select(
        "Date", F.posexplode(values).alias("field", "value")
    ).groupBy("Date", "field", "value")
    path, type_name = (
        F.lit([field[index] for field in fields]).cast("array<string>")[F.col("field")]
        for index in (0, 1)
    )
    return (
        by_value.count()
        .groupBy("Date", "field")
        .agg(
            path.alias("field_path"),
            type_name.alias("field_type"),
            F.sum("count").alias("records"),
            F.sum(
                F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
            ).alias("filled"),
            F.when(~type_name.isin(*complex_types), F.count("value")).alias(
                "distinct_values"
            ),
        )
        .drop("field")
    )
