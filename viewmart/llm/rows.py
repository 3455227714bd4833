"""Helpers for adding result columns to a DataFrame and resampling its rows, regardless of its other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 500_000


def row_key(*columns: str) -> Column:
    """Hash the columns into a 64-bit key that distinguishes rows even when their ids are null or duplicated."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting any with the same names. Later filters do not re-evaluate it."""
    fields = F.inline(F.array(struct))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``. Larger tables use a shuffle join."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def resample_rows(rows: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Drop or duplicate rows so that each ``row_key`` in ``counts`` goes from ``n_rows`` rows to ``copies`` rows.

    Only keys whose row count changes are joined. ``counts`` is read more than once, so it should be materialised.
    """
    changes = counts.filter(F.col("copies") != F.col("n_rows"))
    remainder = F.col("copies") % F.col("n_rows")
    n_changed, n_with_remainder = changes.agg(
        F.count("*"), F.count_if(remainder > 0)
    ).first()
    key_col = unique_column_name(rows, "row_key")
    copies_col = unique_column_name(rows, "times")
    keyed = rows.withColumn(key_col, key)

    copies_per_row = changes.select("row_key", F.expr("copies div n_rows")).toDF(
        key_col, copies_col
    )
    with_copies = keyed.join(
        broadcast_if_small(copies_per_row, n_changed), key_col, "left"
    )
    if n_with_remainder:
        extra_copies = (
            changes.filter(remainder > 0)
            .select("row_key", remainder)
            .toDF(key_col, copies_col)
        )
        with_copies = with_copies.union(
            keyed.join(
                broadcast_if_small(extra_copies, n_with_remainder), key_col
            ).dropDuplicates([key_col])
        )
    repeats = F.array_repeat(F.lit(True), F.coalesce(copies_col, F.lit(1)).cast("int"))
    return with_copies.withColumn(copies_col, F.explode(repeats)).drop(
        key_col, copies_col
    )
