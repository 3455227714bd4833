"""K-means clustering on category mix, initialised from each contract's most-watched category for stable cluster names.

MLlib's k-means cannot be initialised from a given assignment. Here each iteration is a single aggregation with a
map-side combine, and only the centroids, at most one per category, are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.attributes import most_watched
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import replace_table

Centroids = dict[str, list[float]]


def _cluster_means(clustered: DataFrame, rules: Rules) -> DataFrame:
    return clustered.groupBy("cluster_name").agg(
        *[F.avg(measure).alias(measure) for measure in rules.measures]
    )


def _to_centroids(means: DataFrame, rules: Rules) -> Centroids:
    centroids = {name: centroid for name, *centroid in means.collect()}
    return {name: centroids[name] for name in rules.measures if name in centroids}


def _with_nearest_centroid(
    category_mix: DataFrame, centroids: Centroids, rules: Rules
) -> DataFrame:
    """Add the ``cluster_name`` and ``distance`` of the nearest centroid, breaking ties by measure order."""
    diffs = [
        [f"(`{name}` - {x!r}D)" for name, x in zip(rules.measures, centroid)]
        for centroid in centroids.values()
    ]
    squared_distances = [
        " + ".join(f"{diff} * {diff}" for diff in centroid_diffs)
        for centroid_diffs in diffs
    ]
    nearest_position = F.array_position("squares", F.array_min("squares")).cast("int")
    return category_mix.withColumn(
        "squares", F.array(*map(F.expr, squared_distances)).cast("array<double>")
    ).withColumns(
        {
            "cluster_name": F.element_at(
                F.lit(list(centroids)).cast("array<string>"), nearest_position
            ),
            "distance": F.sqrt(F.array_min("squares")),
        }
    )


def train(
    category_mix: DataFrame,
    centroids_path: str,
    max_iterations: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run k-means and save the final centroids. Empty clusters are dropped. Input should be materialised."""
    means = _cluster_means(
        category_mix.withColumn("cluster_name", most_watched(rules)), rules
    )
    prev_centroids = None
    for _ in range(max_iterations - 1):
        centroids = _to_centroids(means, rules)
        if centroids == prev_centroids:
            break
        means = _cluster_means(
            _with_nearest_centroid(category_mix, centroids, rules), rules
        )
        prev_centroids = centroids
    replace_table(means, centroids_path)


def assign(
    category_mix: DataFrame, centroids_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each contract to its nearest saved centroid and return ``Contract, cluster_name, distance``."""
    centroids = _to_centroids(
        category_mix.sparkSession.read.parquet(centroids_path), rules
    )
    return _with_nearest_centroid(category_mix, centroids, rules).select(
        "Contract", "cluster_name", "distance"
    )
