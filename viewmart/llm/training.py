"""Shared training utilities for small models: bounded deterministic sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def bounded_sample(
    df: DataFrame, max_rows: int, population_size: Column | int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independent of row order and partitioning.

    The sampling probability is ``max_rows / population_size``, so when ``population_size`` is the row count, only
    about ``max_rows`` rows pass the filter. Pass a column to use a different probability for each stratum.
    """
    expected_rank = (
        F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    ) * population_size
    return (
        df.filter(expected_rank <= max_rows)
        .distinct()
        .orderBy(expected_rank)
        .limit(max_rows)
    )


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero over the second half of training."""
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps - step + 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient * gradient - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using ``tanh`` to avoid overflow."""
    result = values * 0.5
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result
