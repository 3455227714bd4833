"""Raw line parsing must match Python's json and csv modules. All malformed input is synthetic."""

import csv
import io
import json
import random

import pytest

from tests.awkward_tables import MALFORMED_JSON, EDGE_CASE_JSON_DURATIONS
from tests.builders import (
    april,
    envelope,
    make_dataframe,
    get_physical_plan,
    table,
    write_json_logs,
)
from tests.comparison import assert_rows_equal
from viewmart import ReportingWindow
from viewmart.operators import line_audit
from viewmart.operators.parsing import parse_csv_lines, parse_json_lines, union_logs
from viewmart.operators.profiles import window_profiles
from viewmart.plans.etl import read_json_logs
from viewmart.sources.daily_files import DailyFiles


def _make_lines_df(spark, lines):
    return make_dataframe(
        spark, [(april(1), line) for line in lines], "Date date, line string"
    ).repartition(2)


def _make_line_with_duration(text: str) -> str:
    return f'{{"_source":{{"TotalDuration":{text},"Contract":"K","X":{{"a":[1]}},"AppName":"VOD"}},"_id":"1"}}'


def _replace_lone_surrogates(text: str | None) -> str | None:
    """Replace lone surrogates with question marks, since JSON can escape them but UTF-8 cannot encode them."""
    return text and text.encode(errors="replace").decode()


def _reference_parse(line: str) -> tuple:
    try:
        value = json.loads(line)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return None, None, None, april(1), "broken", line
    if not isinstance(payload := value.get("_source"), dict):
        return None, None, None, april(1), "no_source", line
    duration = payload.get("TotalDuration")
    is_int64 = type(duration) is int and -(2**63) <= duration < 2**63
    string_fields = [
        _replace_lone_surrogates(payload.get(name)) for name in ("Contract", "AppName")
    ]
    return *string_fields, duration if is_int64 else None, april(1), "ok", None


def _generate_json_samples() -> list[str]:
    durations = [
        *EDGE_CASE_JSON_DURATIONS,
        "null",
        "-0",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9" * 50,
    ]
    complete = [
        *map(_make_line_with_duration, durations),
        envelope("HĐ\t😀", 'a"\\', 5),
        f"  {envelope('', None, 5)}\t",
    ]
    truncated = [line[:length] for line in complete for length in range(1, len(line))]
    rng, mutated = random.Random(3), []
    for line in rng.choices(complete, k=3_000):
        pos = rng.randrange(len(line) + 1)
        mutated.append(
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ 1'])
            + line[pos + rng.randrange(2) :]
        )
    with_trailing_data = [
        line + suffix
        for line in complete
        for suffix in (line, ",", "]", "}", ",null]", ",{}]", ",1],[2")
    ]
    return [
        line
        for line in [
            *MALFORMED_JSON,
            *complete,
            *truncated,
            *mutated,
            *with_trailing_data,
        ]
        if line.strip(" ")
    ]


def test_json_parser_matches_reference_on_truncated_and_corrupt_lines(spark):
    lines = _generate_json_samples()
    assert_rows_equal(
        parse_json_lines(_make_lines_df(spark, [*lines, "", "  "])),
        map(_reference_parse, lines),
    )


def test_audit_matches_reference_parse_status(spark):
    lines = _generate_json_samples()
    archive_df = table(
        spark,
        "json_log_lines",
        [(line_id, str(line_id), line) for line_id, line in enumerate(lines)],
    )
    for row in line_audit.audit_lines(archive_df).collect():
        line, status = lines[row.first_line_id], (
            row.verdict if row.verdict in ("broken", "no_source") else "ok"
        )
        assert status == _reference_parse(line)[4], line


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    numbers = ["12", "-1.50", "1.5", "1e3", "12345678.5", "-0", "0", "1E+999", "9" * 30]
    lines = [
        f'{{"_id":"a\\" 1.0","_source":{{"Contract":{n},"AppName": {n} ,"TotalDuration":7}}}}'
        for n in numbers
    ]
    parsed_df = parse_json_lines(
        _make_lines_df(spark, [*lines, '{"_source":{"Contract":"2.50"}}'])
    )
    assert_rows_equal(
        parsed_df["Contract", "AppName", "TotalDuration"],
        [(n, n, 7) for n in numbers] + [("2.50", None, None)],
    )


@pytest.mark.parametrize(
    ("text", "json_type", "verdict", "totals"),
    [
        ("7", "integer", "ok", (7, 7.0, 0)),
        (str(2**63), "integer", "duration_type", (0, 2.0**63, 1)),
        ("7.0", "fraction", "duration_type", (0, 7.0, 1)),
        ("7e0", "fraction", "duration_type", (0, 7.0, 1)),
        ('"-07.5"', "string", "duration_type", (0, -7.5, 1)),
        ('"7e0"', "string", "duration_type", (0, 0.0, 0)),
        ("true", "boolean", "duration_type", (0, 0.0, 0)),
        ("null", "null", "ok", (0, 0.0, 0)),
    ],
)
def test_duration_type_is_inferred_from_json_literal(
    spark, text, json_type, verdict, totals
):
    archive_df = table(
        spark, "json_log_lines", [(1, "20220401.json", _make_line_with_duration(text))]
    )
    assert (
        line_audit.schema_drift(archive_df)
        .filter("field_name = 'TotalDuration'")
        .first()
        .json_type
        == json_type
    )
    assert line_audit.audit_lines(archive_df).first().verdict == verdict
    assert_rows_equal(
        line_audit.compare_coerced_usage(line_audit.daily_lines(archive_df, "json")),
        [("K", *totals)],
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(5)
    rows = []
    buffer = io.StringIO()
    for _ in range(2_000):
        fields = [
            "".join(rng.choices("a ,\"\\#\t'Đ\0\uffff\ufeff", k=rng.randrange(5)))
            or None
            for _ in range(2)
        ]
        rows.append((*fields, rng.choice([None, 0, -(2**63), 2**63 - 1])))
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(rows[-1])
    parsed_df = parse_csv_lines(_make_lines_df(spark, buffer.getvalue().split("\r\n")))
    assert_rows_equal(parsed_df, [(*row, april(1), "ok", None) for row in rows])


def test_rejects_malformed_csv_lines(spark):
    rejects = {
        "bad_shape": [
            "K,VOD",
            "K,VOD,1,",
            'K"1,VOD,1',
            '"K"1,VOD,1',
            '"K,VOD,1',
            ' "K",VOD,1',
            '"' * 50_001,
        ],
        "bad_duration": [
            "K,VOD,+1",
            "K,VOD, 1",
            "K,VOD,1.0",
            'K,VOD,"1,250"',
            "K,VOD,９",
            f"K,VOD,{2**63}",
        ],
    }
    expected = [
        (None, None, None, april(1), status, line)
        for status in rejects
        for line in rejects[status]
    ]
    lines = [*[row[-1] for row in expected], "Contract,AppName,TotalDuration", " "]
    assert_rows_equal(parse_csv_lines(_make_lines_df(spark, lines)), expected)


def test_union_logs_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_dataframe(spark, [("A", 1)], "name string, time int")
    second_df = make_dataframe(spark, [(2,)], "time int")
    assert_rows_equal(
        union_logs([first_df, second_df, first_df]), [("A", 1), (None, 2), ("A", 1)]
    )


def test_profile_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    files = DailyFiles.find(
        spark, write_json_logs(tmp_path, [("A", "VOD", 1, april(1))]), "json"
    )
    plan = get_physical_plan(
        window_profiles(read_json_logs(files), ReportingWindow(april(1), april(1)))
    )
    typed_parses = plan.count("from_json(StructField")
    syntax_checks = plan.count("from_json(ArrayType")
    assert (
        typed_parses
        == syntax_checks
        == plan.count("FileScan")
        == plan.count("Exchange")
        == 1
    )
