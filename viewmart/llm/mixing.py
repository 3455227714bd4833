"""Resample sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

For a source sampled at 1.4 epochs, each document gets one copy plus a second with probability 0.4. Pairs of fractional
probabilities randomly exchange mass until one reaches 0 or 1. Each step preserves both expectations and the total word
count, so a source's total is not subject to sampling noise. Rounding runs within the nodes of a tree, each of which
passes at most one fractional probability to its parent. Nodes are limited to roughly ``fan_in`` rows, regardless of
source size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_columns
from viewmart.llm.arrays import splitmix64_mix, split_words
from viewmart.llm.rows import broadcast_if_small, resample_rows, row_key
from viewmart.llm.tasks import apply_text_udf
from viewmart.operators.skew import broadcast_if_few
from viewmart.sources.scratch import materialize


def _mix_row_key() -> Column:
    return row_key("doc_id", "source", "text")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    # The unpartitioned window processes only one row per source.
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Solve for the words per unit of weight at which the budget is used up or every source reaches its cap."""
    words_per_weight = 0.0
    prev_n_capped = None
    cap = F.col("source_size") * max_epochs
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round probabilities to 0 or 1, leaving at most one fractional. Preserves each expectation and the
    size-weighted sum."""
    probs = probs.copy()
    fractional_idx = np.flatnonzero((probs > 0) & (probs < 1))
    while len(fractional_idx) > 1:
        a, b = fractional_idx[:-1:2], fractional_idx[1::2]
        mass_a = probs[a] * sizes[a]
        total_mass = mass_a + probs[b] * sizes[b]
        max_mass_a = np.minimum(total_mass, sizes[a])
        min_mass_a = np.maximum(total_mass - sizes[b], 0)
        a_increases = (
            rng.random(len(a)) * (max_mass_a - min_mass_a) < mass_a - min_mass_a
        )
        up_idx = np.where(a_increases, a, b)
        down_idx = np.where(a_increases, b, a)
        probs[up_idx] = np.minimum(total_mass / sizes[up_idx], 1)
        probs[down_idx] = np.clip((total_mass - sizes[up_idx]) / sizes[down_idx], 0, 1)
        fractional_idx = fractional_idx[
            (probs[fractional_idx] > 0) & (probs[fractional_idx] < 1)
        ]
    return probs


def _round_level(df: DataFrame, seed: int, depth: int) -> DataFrame:
    """Apply pivotal rounding within each node. The RNG is seeded from its rows, so task retries are deterministic."""

    def round_node(node: pa.Table) -> pa.Table:
        # Pair documents of similar size first to preserve the source's length distribution.
        node = node.sort_by(
            [("size", "descending"), ("row_key", "ascending"), ("chance", "ascending")]
        )
        rng = np.random.default_rng(
            [seed, depth, int(splitmix64_mix(node["row_key"].to_numpy()).sum())]
        )
        probs = pivotal_round(node["chance"].to_numpy(), node["size"].to_numpy(), rng)
        return node.set_column(
            node.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    return materialize(
        df.groupBy("source", "node").applyInArrow(round_node, df.schema.toNullable()),
        "rounded",
    )


def _round_tree(
    df: DataFrame, epochs: Column, max_source_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each row's ``epochs`` up or down to ``copies``. ``n_rows`` is the row count of its source and is at most
    ``max_source_rows``."""
    epochs = F.when(F.col("size") > 0, epochs).otherwise(0.0)
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    leaves = df.select(
        *["doc_id", "source", "row_key", "size", "source_size", "target"],
        F.floor(epochs).alias("certain"),
        (epochs - F.floor(epochs)).alias("chance"),
        F.pmod(
            F.xxhash64("row_key", "origin", F.lit(seed)),
            F.ceil(F.col("n_rows") / fan_in),
        ).alias("node"),
    )
    resolved_levels = []
    rounded = _round_level(leaves, seed, 0)
    while fan_in ** (len(resolved_levels) + 1) < max_source_rows:
        resolved_levels.append(rounded.filter(~is_fractional))
        parents = rounded.filter(is_fractional).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        rounded = _round_level(parents, seed, len(resolved_levels))

    copies = F.col("certain") + (F.col("chance") >= 0.5).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    plan = reduce(DataFrame.union, resolved_levels, rounded)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
        "row_key",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count and return ``name, source_size, n_rows, target``."""
    doc_rows = doc_sizes.select(
        "source", "size", F.lit(1).alias("n_rows"), F.lit(0.0).alias("weight")
    )
    weight_rows = weights.select(
        "source",
        F.lit(0),
        F.lit(0),
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
    )
    totals = (
        doc_rows.union(weight_rows).groupBy("source").sum("size", "n_rows", "weight")
    )
    sources = materialize(
        totals.toDF("name", "source_size", "n_rows", "weight"), "sources"
    )
    words_per_weight = _solve_words_per_weight(
        sources, share * (sources.agg(F.sum("source_size")).first()[0] or 0), max_epochs
    )
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * max_epochs
    )
    return sources.withColumn("target", target).drop("weight")


def _join_sources(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    return doc_sizes.join(
        broadcast_if_few(sources), F.col("source").eqNullSafe(F.col("name"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    fan_in: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Build a per-row sampling plan: ``doc_id, size, source_size, target, taken, source, copies, row_key``.

    ``size`` is the row's word count. A budget of ``share`` times the total word count is split across sources by
    ``weights`` (``source, weight``). Each ``target`` is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources by weight. The plan is deterministic for the same rows and seed.

    Documents are never split, and any fractional probability left at a tree's root is rounded to the nearest integer.
    Documents larger than 1% of their source are rounded first, so the rest can compensate for the rounding error.

    A null source is treated as a regular source. Sources without a positive weight are excluded, and multiple weights
    for a source are summed. Null or empty texts have size 0 and are never sampled. Duplicate rows and rows with null or
    duplicate ids are planned individually. Other columns are ignored, and empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = apply_text_udf(
        lambda texts: {"size": split_words(texts)[1]}, "size long", "text"
    )["size"].alias("size")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _mix_row_key().alias("row_key"),
        F.spark_partition_id().alias("origin"),
        word_count,
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    salted_docs = _salt_hot_keys(doc_sizes, fan_in)

    epochs = F.col("target") / F.col("source_size")
    is_long = 100 * F.col("size") > F.col("source_size")
    long_docs = (
        _join_sources(salted_docs, sources)
        .filter(is_long)
        .withColumn("n_rows", F.lit(1))
    )
    long_doc_plan = _round_tree(long_docs, epochs, 1, fan_in, seed)

    long_doc_stats = long_doc_plan.selectExpr(
        "source AS name", "size AS long_size", "taken AS long_taken"
    )
    combined = sources.unionByName(long_doc_stats, allowMissingColumns=True).fillna(0)
    sources = materialize(
        combined.groupBy("name").agg(*sum_columns(*combined.columns[1:])), "sources"
    )
    required_epochs = (F.col("target") - F.col("long_taken")) / (
        F.col("source_size") - F.col("long_size")
    )
    clamped_epochs = F.least(
        F.greatest(required_epochs, F.floor(epochs)), F.ceil(epochs)
    )
    max_source_rows = sources.agg(F.max("n_rows")).first()[0] or 0
    return long_doc_plan.union(
        _round_tree(
            _join_sources(salted_docs, sources).filter(~is_long),
            clamped_epochs,
            max_source_rows,
            fan_in,
            seed,
        )
    )


def _salt_hot_keys(doc_sizes: DataFrame, fan_in: int) -> DataFrame:
    """Keep ``origin``, the input partition id, as a salt only for keys with enough duplicates to overflow a leaf.
    All other rows are assigned to leaves by content alone."""
    hot_keys = doc_sizes.groupBy("row_key").count().filter(F.col("count") > fan_in)
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return doc_sizes.withColumn("origin", F.lit(None).cast("int"))
    joined = doc_sizes.join(broadcast_if_small(hot_keys, n_hot_keys), "row_key", "left")
    return joined.withColumn(
        "origin", F.when(F.col("count").isNotNull(), F.col("origin"))
    ).drop("count")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample the ``docs`` passed to ``plan_mix``, emitting each row unchanged as many times as ``plan`` specifies."""
    counts = plan.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return resample_rows(docs, _mix_row_key(), materialize(counts, "copies"))
