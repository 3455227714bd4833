"""Shuffle integer columns in bulk, since one Spark row per entry would cost several times the entry itself.

Each task partitions its columns by the first column modulo the bucket count and emits one compressed row, a *parcel*,
per bucket. With very many buckets the parcels would be tiny, so they first go through an intermediate relay task that
merges them for a few thousand buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from viewmart.llm.arrays import run_starts, splitmix64_mix, run_offsets

PARCEL_SCHEMA = "bucket int, width int, payload binary"
MOST_PARCELS = 4096


def unpack(parcels: pa.Table, width: int) -> np.ndarray:
    """Decompress and concatenate all parcels that have ``width`` columns."""
    payloads = [
        payload.as_buffer()
        for payload in parcels["payload"].filter(pc.equal(parcels["width"], width))
    ]
    counts = np.array(
        [zstandard.frame_content_size(payload) // (8 * width) for payload in payloads],
        np.int64,
    )
    columns = np.empty((width, counts.sum()), np.int64)
    decompressor = zstandard.ZstdDecompressor()
    for payload, start, count in zip(payloads, run_offsets(counts), counts):
        columns[:, start : start + count] = np.frombuffer(
            decompressor.decompress(payload), np.int64
        ).reshape(width, -1)
    return columns


@dataclass(frozen=True)
class Exchange:
    """A shuffle into ``buckets`` tasks. If ``span`` > 1, each range of ``span`` buckets shares ``span`` relay tasks."""

    buckets: int
    span: int = 1

    @classmethod
    def of_at_least(cls, min_buckets: int) -> Exchange:
        span = -(-min_buckets // MOST_PARCELS)
        return cls(-(-min_buckets // span) * span, span)

    def pack(self, columns: Sequence[np.ndarray]) -> pa.Table:
        """Partition ``columns`` into compressed parcels, preserving row order within each parcel."""
        relay_offset = int(splitmix64_mix(columns[0][:64]).sum()) % self.span
        bucket_ids = (columns[0] % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        ) // self.span * self.span + relay_offset
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = run_starts(bucket_ids[order])
        compressor = zstandard.ZstdCompressor(level=1)
        parts = np.split(
            np.stack([column[order] for column in columns]), bucket_starts, axis=1
        )[1:]
        return pa.table(
            {
                "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
                "width": np.full(len(bucket_starts), len(columns), np.int32),
                "payload": pa.array(
                    [compressor.compress(part.tobytes()) for part in parts], pa.binary()
                ),
            }
        )

    def deliver(
        self,
        parcels: DataFrame,
        process_bucket: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels by bucket and apply ``process_bucket`` to each bucket in its own task."""
        direct_exchange = Exchange(self.buckets)

        def repack(table: pa.Table) -> pa.Table:
            return pa.concat_tables(
                direct_exchange.pack(unpack(table, width))
                for width in table["width"].unique().to_pylist()
            )

        if self.span > 1:
            parcels = direct_exchange.deliver(parcels, repack, PARCEL_SCHEMA)
        return (
            parcels.repartitionById(self.buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )
