"""Daily viewing star schema: a fact table at day, contract and app grain, with contract and app dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_or_zero
from viewmart.operators.skew import broadcast_if_few, get_shuffle_partitions
from viewmart.operators.usage import categorize
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.parquet_tables import read_or_empty, replace_partitions
from viewmart.sources.scratch import materialize
from viewmart.sources.state_table import StateTable

_CONTRACT_SCHEMA = "Contract string, contract_key bigint, registered boolean, area string, plan_name string"
_APP_SCHEMA = "AppName string, app_key bigint, Category string"
_FACT_SCHEMA = "contract_key bigint, app_key bigint, records bigint, total_duration bigint, Date date"


def _assign_surrogate_keys(dim_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per natural key in either input, including null, with attributes from ``incoming_df``.

    Existing members keep their surrogate keys. New members get keys above the current maximum, with each of the
    n hash buckets using every n-th value so that keys can be assigned in parallel without collisions.
    """
    (natural_key, surrogate_key), num_buckets = dim_df.columns[
        :2
    ], get_shuffle_partitions(dim_df)
    max_key = dim_df.agg(F.max(surrogate_key)).first()[0] or 0
    combined = dim_df.select(natural_key, surrogate_key).unionByName(
        incoming_df, allowMissingColumns=True
    )
    members = combined.groupBy(natural_key).agg(
        *[F.max(column).alias(column) for column in combined.columns[1:]]
    )
    bucket = F.pmod(F.xxhash64(natural_key), num_buckets)
    row_index = (
        F.row_number()
        .over(
            Window.partitionBy(bucket).orderBy(
                F.asc_nulls_first(surrogate_key), natural_key
            )
        )
        .cast("bigint")
        - 1
    )
    return members.withColumn(
        surrogate_key,
        F.coalesce(surrogate_key, row_index * num_buckets + bucket + max_key + 1),
    )


class StarSchema:
    """The ``facts``, ``contracts`` and ``apps`` tables under ``path``. Surrogate keys never change once assigned."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._facts_path = f"{path}/facts"
        self._rules = rules
        self.contracts = StateTable(spark, f"{path}/contracts", _CONTRACT_SCHEMA)
        self.apps = StateTable(spark, f"{path}/apps", _APP_SCHEMA)

    def load(self, log: DataFrame, subscribers: DataFrame) -> None:
        """Refresh the dimensions and overwrite the fact partitions for the dates in ``log``.

        ``log`` must contain complete days and ``subscribers`` must be a full snapshot. Dimensions are committed
        before the facts that reference them, so an interrupted load is safe to rerun.
        """
        aggregations = [
            F.count("*").alias("records"),
            sum_or_zero("TotalDuration").alias("total_duration"),
        ]
        daily = materialize(
            log.groupBy("Date", "Contract", "AppName").agg(*aggregations), "daily"
        )
        registered = subscribers.select(
            "Contract", F.lit(True).alias("registered"), "area", "plan_name"
        )
        incoming = registered.unionByName(
            daily.select("Contract").distinct(), allowMissingColumns=True
        )
        self.contracts.commit(
            _assign_surrogate_keys(self.contracts.read(), incoming).fillna(
                {"registered": False}
            )
        )
        self.apps.commit(
            categorize(
                _assign_surrogate_keys(self.apps.read(), daily.select("AppName")),
                self._rules,
            )
        )

        facts = daily
        days = [row.Date for row in daily.select("Date").distinct().collect()]
        for join_key, dim_df in (
            ("Contract", self.contracts.read()),
            ("AppName", broadcast_if_few(self.apps.read())),
        ):
            facts = facts.join(dim_df, daily[join_key].eqNullSafe(dim_df[join_key]))
        output = facts.select(
            "contract_key", "app_key", "records", "total_duration", "Date"
        ).hint("rebalance", "Date")
        replace_partitions(output, self._facts_path, ["Date"], [(day,) for day in days])
        self.check(self.facts().filter(F.col("Date").isin(days)))

    def check(self, facts: DataFrame) -> None:
        """Check referential integrity: raise ``ValueError`` unless each fact matches exactly one row per dimension."""
        keys_df = facts.unpivot(
            [], ["contract_key", "app_key"], "dimension", "key"
        ).withColumn("members", F.lit(0))
        for key, dimension in (
            ("contract_key", self.contracts),
            ("app_key", self.apps),
        ):
            keys_df = keys_df.union(dimension.read().select(F.lit(key), key, F.lit(1)))
        member_counts = keys_df.groupBy("dimension", "key").agg(
            F.sum("members").alias("members")
        )
        if violation := member_counts.filter("members <> 1").first():
            raise ValueError(
                f"{violation.dimension} {violation.key} has {violation.members} members"
            )

    def facts(self) -> DataFrame:
        return read_or_empty(self._spark, self._facts_path, _FACT_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the fact table joined to both dimensions."""
        joined = self.facts().join(self.contracts.read(), "contract_key")
        attributes = ["registered", "area", "plan_name", "Category"]
        return joined.join(broadcast_if_few(self.apps.read()), "app_key").select(
            "Date",
            "Contract",
            "AppName",
            "contract_key",
            "app_key",
            *attributes,
            "records",
            "total_duration",
        )
