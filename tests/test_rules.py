"""Business rules and reporting windows are validated on construction."""

from datetime import date

import pytest

from viewmart import DEFAULT_RULES, Category, ReportingWindow, Rules


@pytest.mark.parametrize(
    "fields",
    [
        {"categories": (Category("Film", "Film", ("A",)),)},
        {
            "categories": (
                Category("Film", "Film", ("A",)),
                Category("News", "News", ("A",)),
            )
        },
        {
            "categories": (
                Category("Film", "Time", ("A",)),
                Category("News", "Time", ("B",)),
            )
        },
        {"other_label": "Trẻ em"},
        {"low_below": 2, "high_above": 1},
        {"group_cuts": (10, 10, 60)},
        {"group_cuts": (10, 30)},
    ],
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Rules(**fields)


def test_rules_from_json_uses_defaults_for_missing_fields():
    rules = Rules.from_json(
        """{"high_above": 70000, "categories": [{"label": "Film", "measure": "FilmTime", "apps": ["FIMS", "VOD"]},
                                                {"label": "Live", "measure": "LiveTime", "apps": ["CHANNEL"]}]}"""
    )
    assert (rules.low_below, rules.high_above) == (10_000, 70_000)
    assert (rules.measures, rules.apps) == (
        ["FilmTime", "LiveTime"],
        ["FIMS", "VOD", "CHANNEL"],
    )
    assert Rules.from_json("{}") == DEFAULT_RULES


def test_window_includes_both_bounds_and_leap_days():
    window = ReportingWindow.parse("20240228", "20240301")
    assert window.days == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert (
        window
        == ReportingWindow.ending_on(date(2024, 3, 1), 3)
        == ReportingWindow.after(date(2024, 2, 27), 3)
    )


@pytest.mark.parametrize(
    "start",
    ["20220231", "2022-04-01", "2022W011", " 20220401", "20220401\n", "", "20220501"],
)
def test_rejects_invalid_and_reversed_windows(start):
    with pytest.raises(ValueError):
        ReportingWindow.parse(start, "20220430")
