"""Column expressions that derive profile attributes from a row's measure columns."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmart.rules import DEFAULT_RULES, HIGH_TIER, LOW_TIER, NORMAL_TIER, Rules


def peak_duration(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the row-wise maximum of the measure columns."""
    return F.greatest(*rules.measures)


def total_duration(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the row-wise sum of the measure columns."""
    return reduce(add, map(F.col, rules.measures))


def most_watched(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the largest measure's name, breaking ties by taxonomy order, or the fallback label if all are null."""
    position = F.array_position(F.array(*rules.measures), peak_duration(rules))
    return F.coalesce(
        F.element_at(F.lit(rules.measures), position.cast("int")),
        F.lit(rules.other_label),
    )


def customer_taste(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the non-zero measures' names joined by ``-`` in taxonomy order, or an empty string if there are none."""
    return F.concat_ws(
        "-", *[F.when(F.col(measure) != 0, measure) for measure in rules.measures]
    )


def engagement_tier(total: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map total viewing time to an engagement tier. The normal tier includes both thresholds."""
    return (
        F.when(total < rules.low_below, LOW_TIER)
        .when(total > rules.high_above, HIGH_TIER)
        .otherwise(NORMAL_TIER)
    )


def activeness(active_days: Column, window_days: Column | int) -> Column:
    """Return active days as a percentage of the window.

    Divide before multiplying: the order determines the floating-point rounding of the published value.
    """
    return active_days / window_days * 100


def activity_group(percentage: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket an activeness percentage into a group using inclusive lower bounds. Null maps to the fallback label."""
    bucket_index = reduce(
        add,
        [(percentage >= threshold).cast("int") for threshold in rules.group_cuts],
        F.lit(0),
    )
    return F.coalesce(
        F.get(F.lit(list(rules.group_labels)), bucket_index), F.lit(rules.other_label)
    )
