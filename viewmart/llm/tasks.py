"""Helpers for running vectorised code in Spark tasks with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewmart.llm.arrays import as_bytes, run_starts, run_offsets

T = TypeVar("T")

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
_ROW_BYTES = 256


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.fill_null("") if texts.null_count else texts
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in as_bytes(texts)], texts.type
        )
    return texts


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most ``slice_bytes`` each, not counting the slice's last text."""
    # Release unused memory from earlier batches. Then allocate and free a large block, which makes glibc reuse
    # memory between slices of this batch instead of page-faulting it in again.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    np.empty(31 << 20, np.uint8)
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = run_starts(run_offsets(row_sizes) // slice_bytes).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    text_col: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice of a text column in an Arrow UDF and return its named outputs as a struct column."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_slice(texts: pa.Array) -> pa.Array:
        values = func(sanitize_texts(texts))
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in fields],
            fields=fields,
        )

    @F.arrow_udf(struct_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_slice(texts[row_slice])
                for row_slice in iter_slices(texts, slice_bytes)
            ]
        )

    return process_batch(text_col)


class WorkerLocal(Generic[T]):
    """A value lazily initialised once per Python worker from a broadcast factory and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["recipe"])()
        return cache["value"]
