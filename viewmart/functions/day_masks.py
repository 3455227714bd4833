"""Sets of days represented as 64-bit bitmasks.

``count_distinct`` shuffles one row per contract and day and then shuffles again. A 64-day bitmask supports partial
aggregation with ``bit_or``, so distinct days are computed in the same map-side aggregation as the viewing time.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmart.window import ReportingWindow

DAYS_PER_WORD = 64
_MAX_WORDS = 16


def bit_at(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (modulo 64) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def day_block(day: Column) -> Column:
    """Return the index of the 64-day block containing a date."""
    return F.shiftright(F.unix_date(day), 6)


def day_mask(day: Column) -> Column:
    """Aggregate dates into a bitmask. They must be fewer than 64 days apart, e.g. within one block or month."""
    return F.coalesce(F.bit_or(bit_at(F.unix_date(day))), F.lit(0))


def count_days_in_mask(day: Column) -> Column:
    """Return the exact distinct day count per group. The dates must be fewer than 64 days apart."""
    return F.bit_count(day_mask(day)).cast("bigint")


def count_distinct_days(day: Column, window: ReportingWindow) -> Column:
    """Return the exact distinct day count per group. All dates must be within ``window``."""
    if window.length <= DAYS_PER_WORD:
        return count_days_in_mask(day)
    if window.length > DAYS_PER_WORD * _MAX_WORDS:
        return F.count_distinct(day)
    word_index = F.shiftright(F.datediff(day, F.lit(window.start)), 6)
    word_indices = range(-(-window.length // DAYS_PER_WORD))
    return reduce(
        add, [count_days_in_mask(F.when(word_index == i, day)) for i in word_indices]
    )
