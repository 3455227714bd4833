"""Column expressions that map app names to categories and aggregate viewing time per category."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmart.rules import DEFAULT_RULES, Rules


def app_category(app: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map an app name to its category label by exact match. Unknown and null names get the fallback label."""
    matches = [
        F.when(app.isin(*category.apps), category.label)
        for category in rules.categories
    ]
    return F.coalesce(*matches, F.lit(rules.other_label))


def normalize_code(code: Column) -> Column:
    """Normalize an app name or contract ID to its canonical form by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def sum_or_zero(column: Column | str) -> Column:
    """Return an aggregate expression that sums the non-null values, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def mapped_duration(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the duration if the app maps to a category, else null. Totals and tiers use only mapped durations."""
    return F.when(F.col("AppName").isin(rules.apps), F.col("TotalDuration"))


def measure_sums(
    rules: Rules = DEFAULT_RULES, app: Column | None = None
) -> list[Column]:
    """Return one non-null sum of log durations per category, aliased to the category's measure name.

    Conditional aggregation pivots in a single shuffle and produces every column even if a category has no rows.
    """
    app = F.col("AppName") if app is None else app
    duration = F.col("TotalDuration").cast(rules.measure_type)
    return [
        sum_or_zero(F.when(app.isin(*category.apps), duration)).alias(category.measure)
        for category in rules.categories
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated columns, preserving their names."""
    return [F.sum(column).alias(column) for column in columns]
