"""A month of synthetic viewing logs covering every threshold, tie and null rule, with hand-computed results."""

from tests.builders import april
from viewmart import ReportingWindow

APRIL = ReportingWindow(april(1), april(30))

_RECORDS = [
    ("K01", ["KPLUS"], 9_999, [1]),
    ("K02", ["RELAX"], 5_000, [1, 2]),
    ("K03", ["CHANNEL"], 10_000, [1, 2, 3]),
    ("K03", ["VOD"], 20_000, [1]),
    ("K04", ["FIMS"], 6_250, range(1, 9)),
    ("K04", ["CHILD"], 1, [8]),
    ("K05", ["CHILD", "SPORT"], 100, range(1, 10)),
    ("K06", ["UNLISTED"], 90_000, range(1, 18)),
    ("K07", ["SPORT"], None, range(1, 19)),
    ("K08", ["KPLUS", "FIMS", "CHILD", "SPORT", "VOD"], 1, range(1, 31)),
    ("K09", ["vod", None], 500, [1]),
    ("K10", ["KPLUS"], -5, [1]),
    ("K11", ["FIMS", "FIMS"], 7, [1]),
    ("K12", ["SPORT"], 0, [1]),
    ("K13", ["VOD"], 60, [31]),
    (None, ["VOD"], 40, [1]),
]
LOG = [
    (contract, app, duration, april(day))
    for contract, apps, duration, days in _RECORDS
    for app in apps
    for day in days
]

SUMMARY = [
    ("K01", 9_999, 0, 0, 0, 0),
    ("K02", 10_000, 0, 0, 0, 0),
    ("K03", 0, 0, 0, 0, 50_000),
    ("K04", 0, 50_000, 1, 0, 0),
    ("K05", 0, 0, 900, 900, 0),
    ("K06", 0, 0, 0, 0, 0),
    ("K07", 0, 0, 0, 0, 0),
    ("K08", 30, 30, 30, 30, 30),
    ("K09", 0, 0, 0, 0, 0),
    ("K10", -5, 0, 0, 0, 0),
    ("K11", 0, 14, 0, 0, 0),
    ("K12", 0, 0, 0, 0, 0),
    (None, 0, 0, 0, 0, 40),
]

LOW = "Low_Engagement"
NORMAL = "Normal_Engagement"
HIGH = "High_Engagement"
LIGHT = "Group1:Nhóm người dùng ít sử dụng"
AVERAGE = "Group2:Nhóm người dùng trung bình"
HEAVY = "Group3:Nhóm người dùng nhiều sử dụng"
VERY_HEAVY = "Group4:Nhóm người dùng rất nhiều sử dụng"

PROFILES = [
    ("K01", 1 / 30 * 100, "TVDuration", LOW, "TVDuration", LIGHT),
    ("K02", 2 / 30 * 100, "TVDuration", NORMAL, "TVDuration", LIGHT),
    ("K03", 3 / 30 * 100, "RelaxDuration", NORMAL, "RelaxDuration", AVERAGE),
    (
        "K04",
        8 / 30 * 100,
        "MovieDuration",
        HIGH,
        "MovieDuration-ChildDuration",
        AVERAGE,
    ),
    ("K05", 9 / 30 * 100, "ChildDuration", LOW, "ChildDuration-SportDuration", HEAVY),
    ("K06", 17 / 30 * 100, "TVDuration", LOW, "", HEAVY),
    ("K07", 18 / 30 * 100, "TVDuration", LOW, "", VERY_HEAVY),
    (
        "K08",
        100.0,
        "TVDuration",
        LOW,
        "TVDuration-MovieDuration-ChildDuration-SportDuration-RelaxDuration",
        VERY_HEAVY,
    ),
    ("K09", 1 / 30 * 100, "TVDuration", LOW, "", LIGHT),
    ("K10", 1 / 30 * 100, "MovieDuration", LOW, "TVDuration", LIGHT),
    ("K11", 1 / 30 * 100, "MovieDuration", LOW, "MovieDuration", LIGHT),
    ("K12", 1 / 30 * 100, "TVDuration", LOW, "", LIGHT),
]
PROFILE_ATTRIBUTES = [
    (active_pct, favourite, taste, tier, group)
    for _, active_pct, favourite, tier, taste, group in PROFILES
]
WIDE_PROFILES = [
    (*measures, *attributes[:4])
    for measures, attributes in zip(SUMMARY, PROFILE_ATTRIBUTES)
]
