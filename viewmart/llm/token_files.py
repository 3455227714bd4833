"""Read and write a corpus as token ids in Simple-8b shards, sorted by ascending ``doc_id``.

Texts are range-partitioned in a single shuffle. Each task tokenises its partition and streams it into shards with
names unique to the task attempt. Only shards listed in the manifest are part of the output, and Spark commits the
manifest, so failed or retried tasks cannot drop or duplicate documents.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmart.llm.arrays import run_starts
from viewmart.llm.encoders import TextEncoder, CachedWordEncoder
from viewmart.llm.shards import ShardReader, ShardWriter
from viewmart.llm.tasks import WorkerLocal, sanitize_texts, iter_slices
from viewmart.operators.skew import get_shuffle_partitions
from viewmart.sources import files

_MANIFEST_SCHEMA = (
    "task int, file string, start_in_task long, n_documents long, n_tokens long"
)
_IDS_PER_READ = 1 << 19


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` globally sorted by ascending ``doc_id``.

    Spark's range partitioning would read every text twice to sample the partition bounds, so they are computed from
    the ids alone. The sort key includes the input partition id, so rows with the same id can span partitions.
    """
    n_parts = get_shuffle_partitions(docs)
    sort_key = F.array(
        F.isnull("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(0)),
        F.spark_partition_id(),
    )
    keyed = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "key", sort_key
    )
    max_keys = (
        keyed.select("key")
        .repartitionByRange(n_parts, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.max("key"))
    )
    bounds = F.from_json(
        F.lit(json.dumps(sorted(key for _, key in max_keys.collect())[:-1])),
        "array<array<long>>",
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < F.col("key"), index + step
        ).otherwise(index)

    part_id = F.aggregate(
        F.lit([2**power for power in reversed(range(n_parts.bit_length()))]),
        F.lit(0),
        bisect,
    )
    return (
        keyed.repartitionById(n_parts, part_id)
        .sortWithinPartitions("key", "text")
        .select("doc_id", "text")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_ids: int = 1 << 27,
) -> None:
    """Tokenise each ``text``, append ``end_id`` and write the ids to a new folder accessible to all executors.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. ``by_word`` is several times faster for tokenizers
    that ``CachedWordEncoder`` supports. A shard is closed once it holds at least ``shard_ids`` tokens.

    Every row becomes a document, including duplicates; a null or empty text is encoded as just ``end_id``. Null ids
    sort last, and rows with the same id are adjacent. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerLocal(
        spark, partial(CachedWordEncoder if by_word else TextEncoder, tokenizer_json)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        for shard_index, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{partition_id:07}-{shard_index:04}-{uuid.uuid4().hex[:12]}.s8b"
            )
            shard = ShardWriter(f"{folder}/{file_name}")
            for chunk in itertools.chain([first_chunk], chunks):
                ids, lengths = encoder.get().encode(sanitize_texts(chunk["text"]))
                shard.add(
                    chunk["doc_id"],
                    np.insert(ids, np.cumsum(lengths), end_id),
                    lengths + 1,
                )
                if shard.n_tokens >= shard_ids:
                    break
            shard.close()
            stats = {
                "start_in_task": [token_offset],
                "n_documents": [shard.n_documents],
                "n_tokens": [shard.n_tokens],
            }
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    **stats,
                }
            )
            token_offset += shard.n_tokens

    _sort_by_doc_id(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file, start, n_documents, n_tokens`` for each shard, where ``start`` is its global token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    totals = manifest.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    # The unpartitioned window is safe: there is only one row per task that wrote shards.
    offsets = totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("before"),
    )
    start = (F.col("before") + F.col("start_in_task")).alias("start")
    return manifest.join(offsets, "task").select(
        "file", start, "n_documents", "n_tokens"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the end id, as
    little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_shard(file_name: str, shard_offset: int) -> Iterator[pa.RecordBatch]:
        with ShardReader(f"{folder}/{file_name}") as shard:
            batch_starts = run_starts(
                shard.document_offsets[:-1] // _IDS_PER_READ
            ).tolist()
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(shard.doc_ids)]
            ):
                offsets = shard.document_offsets[start : end + 1]
                data = shard.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                buffers = [
                    None,
                    pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                    pa.py_buffer(data),
                ]
                ids = pa.Array.from_buffers(pa.binary(), end - start, buffers)
                token_spans = {
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": shard.doc_ids[start:end], **token_spans, "ids": ids}
                )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard["file"], shard["start"])

    # An explicit partition count stops AQE from coalescing the small shard list into a single partition.
    manifest = list_shards(spark, folder)
    shards = manifest.repartition(get_shuffle_partitions(manifest))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
