"""Tests for loading JSON logs with schema inference. The edge-case and malformed lines are synthetic test data."""

import json
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.builders import april, write_lines
from tests.comparison import assert_rows_equal
from viewmart.operators import inference
from viewmart.plans.ingest import load_inferred
from viewmart.sources.daily_files import DailyFiles


class NonInt64Number(str):
    """The original text of a JSON number that is not a 64-bit integer."""


def _parse_payload(line):
    def parse_integer(text):
        return int(text) if -(2**63) <= int(text) < 2**63 else NonInt64Number(text)

    try:
        envelope = json.loads(
            line,
            parse_float=NonInt64Number,
            parse_int=parse_integer,
            parse_constant=int,
        )
    except ValueError:
        return None
    return envelope.get("_source") if isinstance(envelope, dict) else None


def _walk_fields(fields, path=()):
    for name, value in fields.items():
        yield (*path, name), value
        if isinstance(value, dict):
            yield from _walk_fields(value, (*path, name))


def reference_field_stats(dated_lines):
    valid_records = [
        (day, _parse_payload(line))
        for day, line in dated_lines
        if isinstance(_parse_payload(line), dict)
    ]
    values_by_path = defaultdict(lambda: defaultdict(list))
    for day, payload in valid_records:
        for path, value in _walk_fields(payload):
            values_by_path[path][day] += [value] * (value is not None)
    type_rules = [
        ({int}, "bigint"),
        ({int, NonInt64Number}, "double"),
        ({bool}, "boolean"),
        ({list}, "array"),
        ({dict}, "struct"),
    ]
    struct_paths = {()}
    for path, by_day in (
        (path, by_day)
        for path, by_day in values_by_path.items()
        if path[:-1] in struct_paths
    ):
        value_types = {
            type(value) for day_values in by_day.values() for value in day_values
        }
        inferred_type = next(
            (
                name
                for accepted, name in type_rules
                if value_types and value_types <= accepted
            ),
            "string",
        )
        struct_paths |= {path} if inferred_type == "struct" else set()
        for day, record_count in Counter(day for day, _ in valid_records).items():
            serialized = [
                value if isinstance(value, str) else json.dumps(value)
                for value in by_day[day]
            ]
            distinct_count = len(
                set(map(float, serialized) if inferred_type == "double" else serialized)
            )
            yield day, ".".join(path), inferred_type, record_count, len(serialized), (
                None if inferred_type in ("array", "struct") else distinct_count
            )


def _load(spark, tmp_path, lines_by_day):
    (tmp_path / "logs").mkdir(exist_ok=True)
    for day, lines in lines_by_day.items():
        write_lines(tmp_path / "logs" / f"{april(day):%Y%m%d}.json", lines)
    return load_inferred(
        DailyFiles.find(spark, str(tmp_path / "logs"), "json"), str(tmp_path / "table")
    )


def test_infers_types_across_all_days_with_case_sensitive_field_names(spark, tmp_path):
    lines_by_day = {
        1: [
            '{"_source":{"n":1,"N":true,"mixed":1.50,"Date":"x","a.b":null,"a":{"b":{"c":1,"C":[1]}},"none":{}}}',
            '{"_source":{"mixed":{ "k" : 1 },"n":-0.0,"big":9223372036854775807,"":1}}',
            '{"_source":{"n":0}}',
            '{"_source":{"lost":1}',
            " ",
        ],
        2: [
            '{"_source":{"mixed":"\\u00e9","big":9223372036854775808,"a":null}}',
            '{"_source":[1]}',
        ],
        3: ["no JSON"],
    }
    stats_df = _load(spark, tmp_path, lines_by_day)
    assert_rows_equal(
        stats_df,
        reference_field_stats(
            [(april(day), line) for day in lines_by_day for line in lines_by_day[day]]
        ),
    )
    assert_rows_equal(
        stats_df.filter("field_path = 'n' AND filled > 0"),
        [(april(1), "n", "double", 3, 3, 2)],
    )

    stored_df = spark.read.parquet(f"{tmp_path}/table/records")
    assert_rows_equal(
        stored_df.select("mixed"), [("1.50",), ('{ "k" : 1 }',), ("é",), (None,)]
    )
    assert stored_df.schema["Date_"].metadata == {"json_name": "Date"}
    rejected = [
        (lines_by_day[1][3], "broken", april(1)),
        (lines_by_day[2][1], "no_source", april(2)),
        ("no JSON", "broken", april(3)),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table/quarantine"), rejected)


def test_load_accepts_empty_input_and_overwrites_previous_output(spark, tmp_path):
    assert _load(spark, tmp_path, {}).isEmpty()
    _load(spark, tmp_path, {1: ['{"_source":{"old":1}}']})
    assert_rows_equal(
        _load(spark, tmp_path, {1: ['{"_source":{"new":[]}}']}),
        [(april(1), "new", "array", 1, 1, None)],
    )


def test_only_nested_records_are_reparsed_for_schema_inference(spark, tmp_path):
    lines = [
        '{"_source":{"flat":1}}',
        '{"_source":{"flat":1.5}}',
        '{"_source":{"a":{"b":1}}}',
    ]
    with patch(
        "viewmart.plans.ingest.payload_schema", wraps=inference.payload_schema
    ) as payload_schema_spy:
        stats_df = _load(spark, tmp_path, {1: lines})
    assert_rows_equal(
        payload_schema_spy.call_args.args[0].select("line"), [(lines[2],)]
    )
    assert_rows_equal(
        stats_df, reference_field_stats([(april(1), line) for line in lines])
    )


def test_field_stats_include_flat_nested_empty_and_duplicate_records(spark, tmp_path):
    lines = 2 * [
        '{"_source":{"wide":1,"mixed":"x","inner":null,"two words":true," ":null}}',
        '{"_source":{"wide":1.5,"mixed":{"k": 1},"inner":{"k":1}}}',
        '{"_source":{"brace":"{","list":[1]}} ',
        '{"_source":{}}',
        '{"_source":null}',
        '{"_source":{"lost":1}}{"_source":{"lost":2}}',
        '{"_source":{"lost":1}} }',
        '{"_source":{"lost":1,"word":NaN}}',
        "",
    ]
    assert_rows_equal(
        _load(spark, tmp_path, {1: lines}),
        reference_field_stats([(april(1), line) for line in lines]),
    )
    status_counts_df = (
        spark.read.parquet(f"{tmp_path}/table/quarantine").groupBy("status").count()
    )
    assert_rows_equal(status_counts_df, [("no_source", 2), ("broken", 6)])


def test_accepts_records_with_duplicate_json_keys(spark, tmp_path):
    _load(
        spark,
        tmp_path,
        {1: ['{"_source":{"n":1,"n":2}}', '{"_source":{"a":{"k":1,"k":2},"n":3}}']},
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/table/records").select("n"), [(2,), (3,)]
    )


@pytest.mark.parametrize("fields", [4, 97, 1_000])
def test_exceeding_field_limit_raises_instead_of_dropping_fields(
    spark, tmp_path, monkeypatch, fields
):
    monkeypatch.setattr(inference, "MOST_FIELDS", 3)
    lines = [json.dumps({"_source": {f"field{i}": 1}}) for i in range(fields)]
    with pytest.raises(ValueError, match="more than 3 fields"):
        _load(spark, tmp_path, {1: lines})
