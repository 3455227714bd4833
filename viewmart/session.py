"""SparkSession setup for the CLI. All other entry points use the session passed by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Aggregating sketches by day and category produces a few hundred groups. Spark's default threshold of 128
    # would trigger sort-based aggregation over the whole log.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Use RocksDB because record-level streams keep one state entry per record, too many to store on the heap.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "viewmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key in _DEFAULT_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_CONFIG[key])
    return spark
