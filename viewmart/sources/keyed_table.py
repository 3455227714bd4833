"""A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators.skew import first_row_per_group
from viewmart.sources.state_table import StateTable

MOST_LAYERS = 16


class KeyedTable:
    """Each upsert adds a layer whose rows supersede earlier rows with the same key. Null is a valid key.

    Delta layers are compacted together when there are too many, and into the base layer only when they have at least
    as many rows as it. A full rewrite therefore requires upserting at least as many rows as the base layer holds.
    """

    def __init__(self, table: StateTable) -> None:
        self._table = table
        self._key = table.schema.names[0]
        self.path = table.path

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: str) -> KeyedTable:
        """Open or initialize the table at ``path``, keyed by the first column of ``schema``."""
        return cls(
            StateTable(spark, path, f"{schema}, layer int", partition_by="layer")
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path``."""
        return cls(StateTable.open(spark, path))

    def progress(self) -> dict:
        return self._table.progress()

    def read(self) -> DataFrame:
        """Return the latest row for each key. The base layer is not shuffled as long as the delta layers are small."""
        base_df = self._table.read([0])
        delta_layers = range(1, self._layers())
        if delta_layers:
            updates_df = self._newest(self._table.read(delta_layers))
            base_df = self._matched(base_df, updates_df, "left_anti").unionByName(
                updates_df
            )
        return base_df.drop("layer")

    def rows_for(self, wanted: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``wanted``, which should be cached so that Spark knows its size."""
        return self._newest(
            self._matched(self._table.read(), wanted, "left_semi")
        ).drop("layer")

    def upsert(self, rows: DataFrame, **progress: int) -> None:
        """Upsert ``rows``, which must be unique by key, and record ``progress`` in the same commit."""
        layer = self._layers()
        self._table.commit(
            rows.withColumn("layer", F.lit(layer)),
            [layer],
            layers=layer + 1,
            **progress,
        )
        deltas_df = self._table.read(range(1, layer + 1))
        if layer > 1 and deltas_df.count() >= self._table.read([0]).count():
            self._table.commit(
                self.read().withColumn("layer", F.lit(0)), layers=1, **progress
            )
        elif layer >= MOST_LAYERS:
            compacted_df = self._newest(deltas_df).withColumn("layer", F.lit(1))
            self._table.commit(compacted_df, range(1, layer + 1), layers=2, **progress)

    def _layers(self) -> int:
        return self.progress().get("layers", 0)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_row_per_group(rows, [self._key], [F.desc("layer")])

    def _matched(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(F.col(self._key).alias("other_key"))
        return rows.join(keys_df, F.col(self._key).eqNullSafe(F.col("other_key")), how)
