"""Generate a small edge-case dataset with frequent nulls, ties, duplicates, gaps and boundary values.

All rows are synthetic, and the malformed lines are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import write_table

EDGE_CASE_CONTRACTS = [
    None,
    "",
    " ",
    "k01",
    "K01 ",
    "HĐ-1",
    "ｚ",
    "😀",
    'a,"b"',
    "\\N",
    "L" * 600,
]
APPS = ["KPLUS", "RELAX", "FIMS", "CHILD", "SPORT", "CHANNEL", "VOD"]
EDGE_CASE_APPS = [None, "", "vod", " Sport ", "ＶＯＤ", "ſport", "\tVOD", "NEWS, LOCAL"]
DURATIONS = [
    None,
    -5_000,
    -1,
    0,
    1,
    600,
    600,
    1_799,
    1_800,
    3_600,
    5_000,
    10_000,
    50_000,
    86_400,
    86_401,
    2**32,
]

MALFORMED_JSON = [
    "",
    "   ",
    "\t",
    "{",
    "WARN stall",
    "null",
    "[]",
    "7",
    "{}",
    '{"_source":null}',
    '{"_source":5}',
    '{"_source":[]}',
    '{"_source":{}}',
    '{"_SOURCE":{"Contract":"K01"}}',
    "{'_source':{'Contract':'K01'}}",
    '[{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":1}}]',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":2}',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":4}} trailing',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":8}}{"_source":{}}',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":16}}]',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":32}},{}',
    '{"_source":{"Contract":"K01","AppName":"VOD","TotalDuration":064}}',
]
QUOTED_DURATIONS = ['"7"', '"-7.25"', '"7."', '"1e3"', '"7\\n"', '"n/a"', '""']
EDGE_CASE_JSON_DURATIONS = [*QUOTED_DURATIONS, "1.5", "2.0", "1e2", "true", "[1]", "{}"]

MALFORMED_CSV = [
    "",
    "  ",
    "Contract,AppName,TotalDuration",
    '"Contract","AppName","TotalDuration"',
    ",,",
    '"","",""',
    "K01,VOD",
    "K01,VOD,1,hd",
    'K"01,VOD,2',
    '"K01"x,VOD,4',
    '"K01,VOD,8',
    ' "K01",VOD,8',
    "#K01,VOD,16",
    "K01,VOD,+32",
    "K01,VOD, 64",
    "K01,VOD,1.0",
    'K01,VOD,"1,250"',
    'K01,VOD,"-0128"',
    "K01,VOD,９",
    "K01,VOD,9223372036854775808",
    "K\\,VOD,256",
    '"K\\",VOD,512',
    '"""",VOD,1024',
]

EDGE_CASE_DAYS = [
    None,
    "",
    "20220229",
    "20200229",
    "00000101",
    "2022-03-01",
    " 20220301",
    "20220301\n",
    "２０２２０３０１",
    "202203",
]

_LOG_DAYS = [
    date(2022, 2, 20) + timedelta(days=n)
    for n in [*range(0, 40), *range(72, 110)]
    if n != 11
]


def _random_contract(rng: random.Random) -> str | None:
    draw = rng.random()
    return (
        "BUSY"
        if draw < 0.33
        else (
            rng.choice(EDGE_CASE_CONTRACTS)
            if draw < 0.45
            else f"K{int(rng.expovariate(0.04)):02d}"
        )
    )


def _random_app(rng: random.Random) -> str | None:
    return rng.choice(APPS if rng.random() < 0.8 else EDGE_CASE_APPS)


def _random_timestamp(
    rng: random.Random, day: date, day_offsets: list[int]
) -> datetime:
    offset = timedelta(
        days=rng.choice(day_offsets),
        minutes=30 * rng.choice([0, 1, 3, 4, 5, 6, 46, 47]),
    )
    return (
        datetime.combine(day, datetime.min.time())
        + offset
        + timedelta(seconds=rng.choice([0, 0, 0, 0.4, 1]))
    )


def _generate_viewing_log(rng: random.Random) -> list[tuple]:
    rows = {}
    for _ in range(3_000):
        record_id, day, contract = (
            rng.randrange(-5, 4_000),
            rng.choice(_LOG_DAYS),
            _random_contract(rng),
        )
        primary_device = (
            int(contract[1:]) if contract and contract[1:].isdigit() else 500
        )
        device = (
            rng.randrange(12)
            if contract == "BUSY"
            else rng.choice([None, primary_device, primary_device, primary_device + 1])
        )
        started_at = rng.choice(
            [
                None,
                *[_random_timestamp(rng, day, [0, 0, 0, 0, -1, -7, -8, 1, -20_000])]
                * 9,
            ]
        )
        rows[record_id, day] = (
            record_id,
            contract,
            _random_app(rng),
            rng.choice(DURATIONS),
            day,
            device,
            started_at,
        )
    for row in rng.sample(sorted(rows.values(), key=repr), 200):
        day = rng.choice(_LOG_DAYS)
        rows.setdefault((row[0], day), (*row[:4], day, *row[5:]))
    clean_day_rows = [
        (9_000 + n, "K01", "VOD", 60, date(2022, 3, 3), 1, None) for n in range(38)
    ]
    boundary_dates = [date(2022, 1, 30), date(2022, 7, 2)]
    null_contract_rows = [
        (n, None, "VOD", 5, day, None, None) for n, day in enumerate(boundary_dates)
    ]
    unique_rows = [*rows.values(), *clean_day_rows, *null_contract_rows]
    return unique_rows + rng.sample(unique_rows, 100) + unique_rows[:1] * 300


def _generate_json_lines(rng: random.Random) -> list[str]:
    lines = list(MALFORMED_JSON)
    for _ in range(25):
        fields = {
            "Contract": rng.choice([_random_contract(rng)] * 9 + [12]),
            "AppName": _random_app(rng),
            "TotalDuration": "@",
        }
        fields |= rng.choice(
            [
                {},
                {},
                {"contract": "x"},
                {"Player": {"AppName": "SPORT"}},
                {"a.b": [1], "": False},
            ]
        )
        sampled_fields = dict(
            rng.sample(list(fields.items()), len(fields) - (rng.random() < 0.1))
        )
        duration = (
            rng.choice(EDGE_CASE_JSON_DURATIONS)
            if rng.random() < 0.3
            else json.dumps(rng.choice(DURATIONS))
        )
        envelope = json.dumps(
            {"_id": "}", "_source": sampled_fields}, ensure_ascii=rng.random() < 0.5
        )
        lines.append(envelope.replace('"@"', duration))
    return rng.sample(lines, 30)


def _generate_csv_lines(rng: random.Random) -> list[str]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.2
            else text
        )

    valid_lines = [
        ",".join(
            map(
                format_field,
                (_random_contract(rng), _random_app(rng), rng.choice(DURATIONS)),
            )
        )
        for _ in range(15)
    ]
    return [
        "Contract,AppName,TotalDuration",
        *valid_lines,
        *rng.sample(MALFORMED_CSV, 8),
    ]


def _generate_file_rows(rng: random.Random, extension: str, make_lines) -> list[tuple]:
    days = [f"{date(2022, 3, 31) + timedelta(days=n):%Y%m%d}" for n in [*range(32), 35]]
    file_names = [
        f"{day}.{extension}"
        for day in [*days, "20220431", "copy_20220408", "120220408"]
    ]
    lines = [
        (name, line)
        for name in [*file_names, f"20220415.{extension}.tmp"]
        for line in make_lines(rng)
    ]
    return [
        (line_id, *line)
        for line_id, line in enumerate([*lines, (f"20220503.{extension}", "")])
    ]


def _generate_late_records(rng: random.Random, log: list[tuple]) -> list[tuple]:
    rows = {}
    for log_row in rng.choices(log[:250], k=500):
        record_id = rng.choice([log_row[0]] * 3 + [log_row[0] + 10_000])
        revision = rng.randrange(-1, 4)
        payload = {
            "AppName": _random_app(rng),
            "TotalDuration": rng.choice(DURATIONS),
            "Contract": _random_contract(rng),
        }
        day = rng.choice([log_row[4], rng.choice(_LOG_DAYS)])
        sent_at = _random_timestamp(rng, log_row[4], [-1, 0, 3, 7, 8, 30])
        rows[record_id, revision] = (
            record_id,
            revision,
            day,
            sent_at,
            rng.choice([None, {}, *[payload] * 3]),
        )
    return [*rows.values(), *list(rows.values())[:60]]


def _generate_summary_exports(rng: random.Random) -> list[tuple]:
    periods = [
        (1, 31),
        (32, 59),
        (60, 90),
        (1, 31),
        (100, 120),
        (32, 59),
        (1, 31),
        (60, 99),
        (121, 130),
        (121, 130),
    ]
    measures = [None, 0, 0, 0, 0, 0, -5, 5_000, 10_000, 50_000]
    baselines = {
        name: rng.choices(measures, k=5)
        for name in [*EDGE_CASE_CONTRACTS, *[f"K{n:02d}" for n in range(150)]]
    }
    rows = []
    for export_id, days in enumerate(periods):
        period = [date(2020, 12, 31) + timedelta(days=n) for n in days]
        for contract in [None] if export_id == 9 else rng.sample(list(baselines), 140):
            values = rng.choice(
                [
                    baselines[contract],
                    baselines[contract],
                    baselines[contract][::-1],
                    rng.choices(measures, k=5),
                ]
            )
            rows += [(export_id, *period, contract, *values)] * rng.choice([1, 1, 3])
    return rows


def _generate_report_requests(rng: random.Random) -> list[tuple]:
    def random_day() -> str | None:
        return (
            rng.choice(EDGE_CASE_DAYS)
            if rng.random() < 0.15
            else f"{rng.choice(_LOG_DAYS):%Y%m%d}"
        )

    windows = [
        ("00010101", "00010103"),
        ("15821001", "15821020"),
        ("20130101", "20221231"),
        ("99991230", "99991231"),
    ]
    return [
        (n, _random_contract(rng), *window)
        for n, window in enumerate(
            windows + [(random_day(), random_day()) for _ in range(200)]
        )
    ]


def _generate_subscribers(rng: random.Random) -> list[tuple]:
    contracts = [
        "BUSY",
        *EDGE_CASE_CONTRACTS[1:6],
        *[f"K{n:02d}" for n in range(3, 160)],
    ]
    cyclic_links = {"K10": "K10", "K20": "K22", "K21": "K20", "K22": "K21"}
    rows = []
    for index, contract in enumerate(contracts):
        previous = (
            contracts[index - 1]
            if index > 90
            else rng.choice([None, "GONE", "BUSY", *[contracts[index - 1]] * 3])
        )
        signed_on = rng.choice(
            [None, *[date(2020, 1, 1)] * 4, date(2022, 7, 2), rng.choice(_LOG_DAYS)]
        )
        cancelled_on = rng.choice(
            [None, None, date(2022, 7, 2), date(2022, 7, 3), rng.choice(_LOG_DAYS)]
        )
        area = rng.choice([None, "", "Bắc", "Nam"])
        plan = rng.choice([None, "basic", "BASIC"])
        rows.append(
            (
                contract,
                area,
                plan,
                signed_on,
                cancelled_on,
                cyclic_links.get(contract, previous if index else None),
            )
        )
    return rows


def _generate_app_taxonomy(rng: random.Random) -> list[tuple]:
    apps = [*APPS[:4], "vod", ""]
    categories = [None, "Live", "Cinema", "Khác"]
    return [
        (n, rng.choice(apps), rng.choice(categories), rng.choice(_LOG_DAYS[5::20]))
        for n in range(30)
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    log = _generate_viewing_log(rng)
    tables = {
        "viewing_log": log,
        "json_log_lines": _generate_file_rows(rng, "json", _generate_json_lines),
        "csv_log_lines": _generate_file_rows(rng, "csv", _generate_csv_lines),
        "late_records": _generate_late_records(rng, log),
        "summary_exports": _generate_summary_exports(rng),
        "report_requests": _generate_report_requests(rng),
        "subscribers": _generate_subscribers(rng),
        "app_taxonomy": _generate_app_taxonomy(rng),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))
