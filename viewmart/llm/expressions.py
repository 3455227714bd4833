"""Column expressions shared by the pure Spark SQL operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in small chunks.
    """

    def chunk_cumsum(array: Column, offset: Column) -> Column:
        initial = F.array(array_sum(F.slice(array, 1, offset)))
        chunk = F.slice(array, offset + 1, _CHUNK_SIZE)
        sums = F.aggregate(
            chunk,
            initial,
            lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
        )
        return F.slice(sums, 2, _CHUNK_SIZE)

    def array_cumsum(array: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(array) - 1, F.lit(_CHUNK_SIZE))
        return F.flatten(
            F.transform(offsets, lambda offset: chunk_cumsum(array, offset))
        )

    return let(values, array_cumsum)
