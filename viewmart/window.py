"""Date ranges for reporting jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta


def day_from_text(text: str) -> date:
    """Parse a ``yyyyMMdd`` string, requiring exactly eight ASCII digits and a valid calendar date."""
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"{text!r} is not a day of the form yyyyMMdd")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"{text!r} is not a real day") from None


def day_to_text(day: date) -> str:
    return day.isoformat().replace("-", "")


@dataclass(frozen=True, order=True)
class ReportingWindow:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start_day: str, end_day: str) -> ReportingWindow:
        """Parse a window from two ``yyyyMMdd`` dates. Raise ``ValueError`` if either is invalid or start > end."""
        return cls(day_from_text(start_day), day_from_text(end_day))

    @classmethod
    def ending_on(cls, end: date, length: int) -> ReportingWindow:
        return cls(end - timedelta(days=length - 1), end)

    @classmethod
    def after(cls, day: date, length: int) -> ReportingWindow:
        """Return a window of ``length`` days starting the day after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(days=length))

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.length)]
