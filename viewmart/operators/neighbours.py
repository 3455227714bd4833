"""Look-alike contracts: exact k-nearest-neighbour search on category shares, using multi-resolution grids."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.operators.skew import top_n_per_group, salted_join
from viewmart.operators.usage import summarize, drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize

# Minimum expected bucket size, as a multiple of k. Large enough that uneven hashing will not leave a bucket too small.
_BUCKET_SIZE = 50


def viewing_mix(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each measure as a share of its contract's total. Clamps negatives to 0 and drops zero-total contracts."""
    durations = [F.greatest(measure, F.lit(0)) for measure in rules.measures]
    total = reduce(add, durations)
    summary = summarize(drop_null_contracts(log), rules=rules).filter(total > 0)
    return summary.select(
        "Contract",
        *[
            (duration / total).alias(name)
            for duration, name in zip(durations, rules.measures)
        ],
    )


def _helmert_coordinates(measures: list[str]) -> Column:
    """Project shares onto the Helmert basis. Shares sum to one, so they lie in a hyperplane and the projection drops a
    dimension while preserving distances. The coordinates are shifted into the range [0, 2].
    """
    shares = [F.col(measure) for measure in measures]
    coordinates = [
        (reduce(add, shares[:n]) - shares[n] * n) / math.sqrt(n * (n + 1)) + 1
        for n in range(1, len(shares))
    ]
    return F.array(*coordinates)


def _distance(a: Column, b: Column, num_dims: int) -> Column:
    return F.sqrt(
        reduce(
            add, [(a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in range(num_dims)]
        )
    )


def _with_search_radius(points: DataFrame, num_dims: int, k: int) -> DataFrame:
    """Add a ``radius`` guaranteed to contain each point's ``k`` nearest neighbours, and a cell ``side`` that covers it.

    Any ``k`` other points give an upper bound on the radius, and adjacent points on a Z-order curve keep it small.
    """
    x = F.col("x")

    def interleave_bits(code: Column, depth: Column) -> Column:
        bits = [F.floor(x[axis] * F.pow(2, depth)) % 2 for axis in range(num_dims)]
        return reduce(lambda acc, bit: 2 * acc + bit, bits, code)

    z_order = F.aggregate(
        F.sequence(F.lit(0), F.lit(62 // num_dims - 1)),
        F.lit(0).cast("bigint"),
        interleave_bits,
    )
    partitioned = (
        points.withColumn("z", z_order)
        .repartitionByRange("z", "x")
        .withColumn("stretch", F.spark_partition_id())
    )
    z_neighbours = F.collect_list(x).over(
        Window.partitionBy("stretch").orderBy("z", "x").rowsBetween(-4 * k, 4 * k)
    )
    distances = F.sort_array(
        F.transform("beside", lambda other: _distance(x, other, num_dims))
    )
    radius = F.coalesce(F.get(distances, k), F.lit(2)) + 1e-12
    with_radius = partitioned.withColumn("beside", z_neighbours).withColumn(
        "radius", radius
    )
    return with_radius.select(
        *points.columns, "radius", F.pow(2, F.ceil(F.log2("radius"))).alias("side")
    )


def _nearest_points(points: DataFrame, num_dims: int, k: int) -> DataFrame:
    """Return ``point, other, other_piles, distance`` for the k nearest points to each point with at most k contracts."""
    x = F.col("x")
    cell_size = F.col("side")
    radius = F.col("radius")
    queries = points.filter(F.col("contracts") <= k).withColumn("gap", F.lit(0.0))
    cell_sizes = F.lit(queries.agg(F.collect_set(cell_size)).first()[0]).cast(
        "array<double>"
    )
    for axis in range(num_dims):
        index = F.col(f"index{axis}")
        cell_range = F.sequence(
            F.floor((x[axis] - radius) / cell_size),
            F.floor((x[axis] + radius) / cell_size),
        )
        cell_distance = F.hypot(
            "gap",
            F.greatest(
                index * cell_size - x[axis], x[axis] - (index + 1) * cell_size, F.lit(0)
            ),
        )
        queries = queries.withColumn(f"index{axis}", F.explode(cell_range)).withColumn(
            "gap", cell_distance
        )
    query_cell = F.xxhash64(
        cell_size, *[f"index{axis}" for axis in range(num_dims)]
    ).alias("cell")
    candidate_cell = F.xxhash64(
        cell_size, *[F.floor(x[axis] / cell_size) for axis in range(num_dims)]
    )
    candidates = points.withColumn("side", F.explode(cell_sizes)).select(
        candidate_cell, "point", "x", "piles"
    )
    pairs = (
        queries.filter(F.col("gap") <= radius)
        .select("point", "x", "radius", query_cell)
        .join(
            candidates.toDF("cell", "other", "other_x", "other_piles").hint(
                "shuffle_hash"
            ),
            "cell",
        )
        .withColumn("distance", _distance(x, F.col("other_x"), num_dims))
        .filter("point <> other AND distance <= radius")
        .select("point", "other", "other_piles", "distance")
    )
    return top_n_per_group(pairs, ["point"], ["distance", "other"], k).drop("place")


def _next_bucket_members(position: Column, count: Column) -> Column:
    """Return the ``count`` bucket members after ``position``, wrapping around at the end."""
    placeholders = F.array_repeat(F.lit(0), count)
    return F.transform(
        placeholders,
        lambda _, offset: F.col("members")[(position + 1 + offset) % F.size("members")],
    )


def find_nearest_neighbours(
    mix: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``Contract, place, neighbour, distance`` for the exact ``k`` nearest neighbours of each contract in ``mix``.

    Contracts with the same mix are grouped into one point. Each point searches a grid whose cell size is close to its
    search radius, so dense regions use finer cells. Ties are broken round-robin: a point's contracts are hashed into
    small buckets and matched to the next members of their bucket, so no single contract is chosen for all the others.
    """
    num_dims = len(rules.measures) - 1
    contract_points = mix.select(
        "Contract", _helmert_coordinates(rules.measures).alias("x")
    ).withColumn("point", F.xxhash64("x"))
    contract_points = materialize(contract_points, "contracts")
    points = contract_points.groupBy("point", "x").agg(F.count("*").alias("contracts"))
    points = points.withColumn(
        "piles", F.greatest(F.floor(F.col("contracts") / (_BUCKET_SIZE * k)), F.lit(1))
    )
    points = materialize(_with_search_radius(points, num_dims, k), "points")
    buckets = (
        salted_join(
            contract_points, points.select("point", "piles"), "point", "Contract"
        )
        .groupBy("point", F.pmod(F.xxhash64("Contract"), "piles").alias("pile"))
        .agg(F.sort_array(F.collect_list("Contract")).alias("members"))
    )
    buckets = materialize(buckets, "piles")
    bucket_size = F.size("members")

    same_point_pairs = buckets.select(
        "members", F.posexplode("members").alias("position", "Contract")
    ).select(
        "Contract",
        F.explode(
            _next_bucket_members(F.col("position"), F.least(bucket_size - 1, F.lit(k)))
        ),
        F.lit(0.0),
    )
    selected_members = _next_bucket_members(
        F.pmod(F.hash("point"), bucket_size), F.least(bucket_size, F.lit(k))
    )
    cross_point_pairs = (
        _nearest_points(points, num_dims, k)
        .withColumn("pile", F.pmod("point", "other_piles"))
        .join(buckets.withColumnRenamed("point", "other"), ["other", "pile"])
        .select("point", F.explode(selected_members).alias("neighbour"), "distance")
        .join(buckets.filter(bucket_size <= k), "point")
        .select(F.explode("members").alias("Contract"), "neighbour", "distance")
    )
    nearest = top_n_per_group(
        cross_point_pairs.union(same_point_pairs),
        ["Contract"],
        ["distance", "neighbour"],
        k,
    )
    return nearest.select("Contract", "place", "neighbour", "distance")
