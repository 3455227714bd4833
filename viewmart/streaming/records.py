"""Record-level streaming jobs that deduplicate redeliveries and join corrections to their original records.

Both are exact regardless of arrival order, so they must retain every record. State is kept in Parquet tables rather
than Spark's state store. Each batch reads only its id range, and duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmart.sources import files
from viewmart.streaming.runtime import StreamJob, for_each_batch

MAX_REVISION_DELAY_DAYS = 7

_LOGGED_SCHEMA = "record_id bigint, logged_date date, old_duration bigint"
_REVISION_SCHEMA = "record_id bigint, revision int, sent_on date, new_duration bigint, withdrawn boolean"
_PAIR_SCHEMA = "record_id bigint, revision int, logged_date date, old_duration bigint, new_duration bigint, withdrawn boolean"


class _BatchPartitionedTable:
    """A table partitioned by batch id. Writes are idempotent: a retried batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self, before_batch_id: float = float("inf")) -> DataFrame:
        """Read all batches, or only those earlier than ``before_batch_id``."""
        folders = [
            f"{self._path}/batch={batch_id}"
            for batch_id in self._batches()
            if batch_id < before_batch_id
        ]
        return (
            self._spark.read.schema(self._schema)
            .parquet(*folders)
            .filter(F.lit(bool(folders)))
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows. Sorting by ``record_id`` enables data skipping in later batches."""
        if max(self._batches(), default=0) > batch_id:
            raise RuntimeError(
                f"the checkpoint of {self._path} is older than its rows; start over in a new folder"
            )
        folder = f"{self._path}/batch={batch_id}"
        rows.select(self.read(0).columns).sortWithinPartitions("record_id").write.mode(
            "overwrite"
        ).parquet(folder)
        return self._spark.read.schema(self._schema).parquet(folder)

    def add_unseen(self, rows: DataFrame, in_range: Column, batch_id: int) -> DataFrame:
        """Deduplicate ``rows`` within the batch and against earlier batches, then write and return the new rows."""
        existing_df = self.read(batch_id).filter(in_range)
        combined_df = rows.select(
            *existing_df.columns, F.lit(True).alias("is_new")
        ).union(existing_df.withColumn("is_new", F.lit(False)))
        return self.write(
            combined_df.groupBy(existing_df.columns)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new"),
            batch_id,
        )

    def _batches(self) -> list[int]:
        names = files.list_names(self._spark, self._path)
        return [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]


def _in_id_range(batch_df: DataFrame) -> Column:
    return F.col("record_id").between(
        *batch_df.agg(F.min("record_id"), F.max("record_id")).first()
    )


def pass_records_once(
    log: DataFrame, path: str, *, interval: str | None = None
) -> StreamJob:
    """Append deduplicated records to a table. Rows that differ only in ``Date`` count as duplicates."""
    records_df = log.drop("Date")
    table = _BatchPartitionedTable(log.sparkSession, path, records_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_unseen(batch_df, _in_id_range(batch_df), batch_id)

    return StreamJob(
        [for_each_batch(records_df, path, process_batch, interval)], table.read
    )


def match_corrections(
    log: DataFrame,
    corrections: DataFrame,
    path: str,
    *,
    within_days: int = MAX_REVISION_DELAY_DAYS,
    interval: str | None = None,
) -> StreamJob:
    """Join each delivery of a record to the revisions sent at most ``within_days`` days after it, and append the
    matches to ``<path>/pairs``. Either stream may lag the other by any amount."""
    schemas = {
        "logged": _LOGGED_SCHEMA,
        "revisions": _REVISION_SCHEMA,
        "pairs": _PAIR_SCHEMA,
    }
    records_table, revisions_table, pairs_table = (
        _BatchPartitionedTable(log.sparkSession, f"{path}/{name}", schemas[name])
        for name in schemas
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_range = _in_id_range(batch_df)
        is_revision = F.col("withdrawn").isNotNull()
        new_records_df = records_table.add_unseen(
            batch_df.filter(~is_revision), in_range, batch_id
        )
        new_revisions_df = revisions_table.add_unseen(
            batch_df.filter(is_revision), in_range, batch_id
        )
        new_record_pairs_df = new_records_df.join(
            revisions_table.read(batch_id + 1).filter(in_range), "record_id"
        )
        old_record_pairs_df = (
            records_table.read(batch_id)
            .filter(in_range)
            .join(new_revisions_df, "record_id")
        )
        within_max_delay = F.datediff("sent_on", "logged_date").between(0, within_days)
        pairs_table.write(
            new_record_pairs_df.union(old_record_pairs_df).filter(within_max_delay),
            batch_id,
        )

    records_df = log.selectExpr(
        "record_id", "Date AS logged_date", "TotalDuration AS old_duration"
    )
    revisions_df = corrections.select(
        "record_id",
        "revision",
        F.col("sent_at").cast("date").alias("sent_on"),
        F.col("_source.TotalDuration").alias("new_duration"),
        F.col("_source").isNull().alias("withdrawn"),
    )
    combined_df = records_df.unionByName(revisions_df, allowMissingColumns=True)
    return StreamJob(
        [for_each_batch(combined_df, path, process_batch, interval)], pairs_table.read
    )
