"""Connected components of a graph that tasks have already reduced to overlapping star subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.sources.scratch import materialize


def connected_components(star_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` from materialized ``node, leader`` edges. A component's id is its smallest node.

    Each star's leader must be its smallest node and have a self-edge. Each iteration assigns every node to its smallest
    leader, and a node shared by several stars links their leaders into a new star. Disjoint stars converge in one
    iteration; when node ids are hashes, a chain of n stars takes about log(n) iterations.
    """
    label_history = []
    while True:
        leader_bounds = star_edges.groupBy("node").agg(
            F.min("leader").alias("component"), F.max("leader").alias("largest")
        )
        label_history.append(leader_bounds.select("node", "component"))
        overlap_edges = star_edges.join(
            leader_bounds.filter(F.col("component") != F.col("largest")), "node"
        )
        star_edges = materialize(
            overlap_edges.select("leader", "component")
            .toDF("node", "leader")
            .distinct(),
            "stars",
        )
        if star_edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        merged = labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
