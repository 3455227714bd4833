"""Helpers for starting streaming queries and writing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmart.functions.categories import sum_columns
from viewmart.sources.keyed_table import KeyedTable
from viewmart.sources.state_table import StateTable


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a callable that reads their output so far."""

    queries: Sequence[StreamingQuery]
    rows: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return their output. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            for query in self.queries:
                query.stop()
        return self.rows()


def _build_stream_writer(
    stream_df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` (e.g. ``"5 minutes"``) or, if unset, stops once caught up."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(stream_df: DataFrame, path: str, interval: str | None) -> StreamJob:
    """Append a stream to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
    query = (
        _build_stream_writer(stream_df, path, interval).format("parquet").start(path)
    )
    return StreamJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def for_each_batch(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` at least once with each micro-batch and its id, checkpointing under ``path``."""
    return (
        _build_stream_writer(stream_df, path, interval)
        .foreachBatch(process_batch)
        .start()
    )


def merge_into_table(
    stream_df: DataFrame,
    table: StateTable | KeyedTable,
    merge_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch exactly once into ``table``, which is the stream's only state.

    ``merge_batch`` must end with a commit that passes the batch id as ``batch``. Spark replays a batch if the query
    stopped before its checkpoint was written, and the stored id is used to detect and skip the replay.
    """

    def merge_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress().get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {table.path} is older than its rows; start over in a new folder"
            )
        if batch_id > last_batch_id:
            merge_batch(batch_df, batch_id)

    return for_each_batch(stream_df, table.path, merge_batch_once, interval)


def upsert_running_totals(
    table: StateTable, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's sums to the stored totals by key, rewriting only the affected partitions."""
    sum_exprs = sum_columns(
        *[column for column in increments_df.columns if column not in keys]
    )
    with cached(increments_df):
        partitions = table.partition_by and [
            row[0]
            for row in increments_df.select(table.partition_by).distinct().collect()
        ]
        table.commit(
            table.read(partitions)
            .unionByName(increments_df)
            .groupBy(*keys)
            .agg(*sum_exprs),
            partitions,
            batch=batch_id,
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
