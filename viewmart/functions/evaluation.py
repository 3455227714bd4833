"""An optimizer barrier that prevents expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a single-element generator to block predicate pushdown.

    The optimizer pushes down a filter on a computed column by inlining the column's whole expression, which would
    reparse every line for each condition. It does not push such filters below a generator.
    """
    return F.explode(F.array(value))
