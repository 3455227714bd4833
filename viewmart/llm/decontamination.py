"""Detect and remove documents that contain exact or fuzzy matches of benchmark items.

The benchmark is the query set. It is indexed in blocks of bounded size, and each block is matched against every
document in a scan, which avoids shuffling the documents and rules out key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.llm.qgrams import BenchmarkIndex, MatchRule
from viewmart.llm.rows import unique_column_name
from viewmart.llm.tasks import WorkerLocal, apply_text_udf
from viewmart.sources.scratch import materialize

BLOCK_CHARS = 2_000_000
_LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long, edits: int>>"

Items = list[tuple[int | None, str]]


def _iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Items]:
    """Yield distinct items in blocks of at most ``block_chars`` plus one item, fetching about one block at a time."""
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    distinct_items = (
        items.filter(F.col("text") != "")
        .repartition(total_chars // block_chars + 1, "item_id", "text")
        .distinct()
    )
    block, size = [], 0
    for item_id, text in distinct_items.coalesce(
        total_chars // block_chars + 1
    ).toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _merge_overlapping_matches(matches: np.ndarray) -> list[list[int]]:
    """Merge overlapping spans for the same text and item, keeping the minimum edit distance."""
    spans: list[list[int]] = []
    for text_index, item_index, start, end, edits in sorted(matches.tolist()):
        if (
            spans
            and spans[-1][:2] == [text_index, item_index]
            and start <= spans[-1][3]
        ):
            spans[-1][3:] = max(end, spans[-1][3]), min(edits, spans[-1][4])
        else:
            spans.append([text_index, item_index, start, end, edits])
    return spans


def _build_index(
    items: Items, rule: MatchRule
) -> tuple[tuple[int | None, ...], BenchmarkIndex]:
    item_ids, texts = zip(*items)
    return item_ids, BenchmarkIndex(texts, rule)


def _find_block_leaks(spark: SparkSession, items: Items, rule: MatchRule) -> Column:
    worker_local = WorkerLocal(spark, partial(_build_index, items, rule))

    def search_batch(texts: pa.Array) -> dict[str, list]:
        item_ids, benchmark_index = worker_local.get()
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_index, item_index, *span in _merge_overlapping_matches(
            benchmark_index.search(texts.to_pylist())
        ):
            leaks[text_index].append((item_ids[item_index], *span))
        return {"leaks": leaks}

    return apply_text_udf(search_batch, f"leaks {_LEAKS_TYPE}", "text")["leaks"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col`` with the sorted spans of ``text`` that match an item in ``benchmark`` (``item_id, text``).

    Each span has ``item_id``, ``start`` and ``end`` in code points, and ``edits``, the edit distance of its best match.
    Case, punctuation and whitespace are ignored. A benchmark larger than ``block_chars`` characters takes one pass per
    block, and rows are materialized between passes so that no process holds more than one block.

    Null and empty texts on either side never match, and an empty benchmark produces empty arrays. Benchmark items are
    deduplicated, and a null ``item_id`` is reported as null. All document rows are preserved, and an existing
    ``output_col`` is overwritten.
    """
    annotated = docs.withColumn(output_col, F.array().cast(_LEAKS_TYPE))
    for block_number, items in enumerate(
        _iter_benchmark_blocks(benchmark, block_chars)
    ):
        previous = materialize(annotated, "leaks") if block_number else annotated
        annotated = previous.withColumn(
            output_col,
            F.concat(output_col, _find_block_leaks(docs.sparkSession, items, rule)),
        )
    return annotated.withColumn(output_col, F.sort_array(output_col))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a match, leaving the other rows unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, rule, block_chars, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
