"""Run SQL procedures against the warehouse and publish the results to separately stored data marts."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.profiles import with_taste
from viewmart.plans.warehouse import Warehouse
from viewmart.sources import files
from viewmart.sources.parquet_tables import replace_table

SEGMENTS_PROCEDURE = """
SELECT period_start, period_end, Type_Contract, Most_Watch,
       count(*) AS contracts, sum(total_duration) AS total_duration
FROM {warehouse}
GROUP BY period_start, period_end, Type_Contract, Most_Watch
"""

KEYLESS_PROCEDURE = """
SELECT period_start, period_end, Most_Watch, Customer_Taste, Type_Contract FROM {warehouse}
"""

TIER_SHARE_PROCEDURE = """
SELECT period_start, period_end, count_if(Type_Contract = :tier) / count(*) AS contract_share,
       try_divide(sum(if(Type_Contract = :tier, total_duration, 0)), sum(total_duration)) AS duration_share
FROM {warehouse}
GROUP BY period_start, period_end
"""

STEADY_CONTRACTS_PROCEDURE = """
SELECT Contract, count(*) AS periods, sum(w.total_duration) AS total_duration,
       min(struct(-w.total_duration, period_start)).period_start AS best_period_start
FROM {warehouse} AS w
WHERE w.total_duration >= :min_total
GROUP BY Contract
HAVING count(*) >= :min_periods
"""


def run_procedure(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query, resolving ``{name}`` placeholders from ``tables`` and ``:name`` markers from ``parameters``.

    Parameters are bound as literals after parsing, which prevents SQL injection. Other braces, such as those in a
    regular expression, are preserved.
    """

    def escape_braces(match: re.Match) -> str:
        return (
            match[0]
            if match[1] in tables
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    return spark.sql(
        re.sub(r"\{(\w+)\}|[{}]", escape_braces, sql) if tables else sql,
        dict(parameters or {}),
        **tables,
    )


def publish(
    warehouse: Warehouse,
    sql: str,
    mart_path: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a procedure, overwrite the mart with its result and return the mart's rows.

    ``{warehouse}`` refers to the stored table enriched with the totals, taste and tier derived from its measures. To
    also serve the mart from a database, pass the returned DataFrame to ``Database.replace``.
    """
    spark = warehouse.spark
    if files.contains(spark, mart_path, warehouse.path) or files.contains(
        spark, warehouse.path, mart_path
    ):
        raise ValueError("a mart must be stored apart from the warehouse")
    tables = {"warehouse": with_taste(warehouse.rows(), warehouse.rules)}
    return replace_table(run_procedure(spark, sql, tables, parameters), mart_path)


def publish_segments(warehouse: Warehouse, mart_path: str) -> DataFrame:
    """Publish audience totals by period, tier and most-watched category. The mart contains no contract IDs."""
    return publish(warehouse, SEGMENTS_PROCEDURE, mart_path)
