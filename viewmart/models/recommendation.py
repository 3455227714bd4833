"""Recommend the category a contract is most likely to try next, given the set it has already tried.

The model counts which categories were later adopted by contracts with the same tried set, and smooths towards overall
popularity for rare sets. Each set is encoded as a bitmask with one bit per category. Training, scoring and evaluation
all use the materialised result of ``first_uses``, so the log is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmart.operators.skew import first_row_per_group
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import replace_table

PRIOR_WEIGHT = 20
_MAX_CATEGORIES = 16


def first_uses(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``Contract, first_days``, an array with each category's first-use date, or null if it was never used."""
    first_days = [
        F.min(F.when(F.col("AppName").isin(*category.apps), F.col("Date")))
        for category in rules.categories
    ]
    return (
        drop_null_contracts(log)
        .groupBy("Contract")
        .agg(F.array(*first_days).alias("first_days"))
    )


def _category_bits(rules: Rules) -> list[int]:
    if len(rules.categories) > _MAX_CATEGORIES:
        raise ValueError(
            f"a model of every set of categories allows {_MAX_CATEGORIES} of them at most"
        )
    return [1 << position for position in range(len(rules.categories))]


def _first_use_mask(predicate: Callable[[Column], Column], rules: Rules) -> Column:
    """Return a bitmask of the categories whose first-use date satisfies ``predicate``."""
    first_days = F.col("first_days")
    return reduce(
        add,
        [
            F.when(predicate(first_days[i]), bit).otherwise(0)
            for i, bit in enumerate(_category_bits(rules))
        ],
    )


def _has_category(mask_col: str, bit: Column | int) -> Column:
    return F.col(mask_col).bitwiseAND(bit) != 0


def train(
    usage: DataFrame, cutoff: date, model_path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Save a table with the ``chance`` and ``popularity`` of each untried category for every possible tried set."""
    bits = _category_bits(rules)
    position = F.col("position")
    # Rebuild the tried set before each first use. Every contract starts with the empty set, which gives popularity.
    observed_days = F.filter("first_days", lambda day: day <= cutoff)
    previous_masks = F.transform(
        observed_days,
        lambda day: _first_use_mask(lambda other_day: other_day < day, rules),
    )
    adoption_counts = (
        usage.withColumn(
            "in_the_end", _first_use_mask(lambda day: day <= cutoff, rules)
        )
        .withColumn("tried", F.explode(F.array_distinct(previous_masks)))
        .groupBy("tried")
        .agg(
            F.count("*").alias("contracts"),
            F.array(
                *[F.count_if(_has_category("in_the_end", bit)) for bit in bits]
            ).alias("went_on_to"),
        )
    )
    n_adopters = F.col("went_on_to")[position]
    n_contracts = F.col("contracts")
    popularity = F.max(F.when(F.col("tried") == 0, n_adopters / n_contracts)).over(
        Window.partitionBy(position)
    )
    probability = F.coalesce(
        (n_adopters + popularity * PRIOR_WEIGHT) / (n_contracts + PRIOR_WEIGHT),
        popularity,
    )
    model = (
        usage.sparkSession.range(sum(bits) + 1, numPartitions=1)
        .toDF("tried")
        .join(adoption_counts, "tried", "left")
        .select("*", F.posexplode(F.lit(rules.labels)).alias("position", "category"))
        .withColumns(
            {
                "bit": F.lit(bits)[position],
                "chance": probability,
                "popularity": popularity,
            }
        )
        .filter((F.col("tried") > 0) & ~_has_category("tried", F.col("bit")))
    )
    replace_table(
        model.select("tried", "category", "bit", "chance", "popularity"), model_path
    )


def _top_category_by(model: DataFrame, metric: str) -> DataFrame:
    """Return the top untried category per tried set. One row per category subset is small enough to broadcast."""
    return F.broadcast(first_row_per_group(model, ["tried"], [F.desc(metric), "bit"]))


def recommend(
    usage: DataFrame, cutoff: date, model_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``Contract, recommended`` for each contract that has tried some but not all categories by the cutoff."""
    top_categories = _top_category_by(
        usage.sparkSession.read.parquet(model_path), "chance"
    )
    contracts = usage.withColumn(
        "tried", _first_use_mask(lambda day: day <= cutoff, rules)
    )
    return contracts.join(top_categories, "tried").select(
        "Contract", F.col("category").alias("recommended")
    )


def evaluate(
    usage: DataFrame, cutoff: date, model_path: str, rules: Rules = DEFAULT_RULES
) -> dict[str, float | None]:
    """Return the model and popularity-baseline hit rates for contracts that tried a new category after the cutoff."""
    model = usage.sparkSession.read.parquet(model_path)
    adopters = usage.select(
        _first_use_mask(lambda day: day <= cutoff, rules).alias("tried"),
        _first_use_mask(lambda day: day > cutoff, rules).alias("tried_later"),
    ).filter(F.col("tried_later") > 0)
    for metric in ("chance", "popularity"):
        adopters = adopters.join(
            _top_category_by(model, metric).select("tried", F.col("bit").alias(metric)),
            "tried",
        )
    hit_rates = adopters.agg(
        F.count("*").alias("contracts"),
        F.avg(_has_category("tried_later", F.col("chance")).cast("int")).alias(
            "hit_rate"
        ),
        F.avg(_has_category("tried_later", F.col("popularity")).cast("int")).alias(
            "popularity_hit_rate"
        ),
    )
    return hit_rates.first().asDict()
