"""Rule-based quality filtering using compression ratio bands.

The Zstandard compression ratio of prose depends mostly on its length. Text that compresses much better is repetitive,
and text that barely compresses is encoded data or noise. Chunks are checked as well as the full text, because a
document that is half repetition and half noise has the average ratio of prose. Applying the rules needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.llm.arrays import (
    as_bytes,
    run_ids,
    concat_ranges,
    splitmix64_mix,
    split_words,
    run_offsets,
    window_hashes,
    word_hashes,
)
from viewmart.llm.rows import with_struct_fields
from viewmart.llm.tasks import apply_text_udf

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, band string"
)


@dataclass(frozen=True)
class CompressionBands:
    """Bounds on the compression ratio (compressed / original size) of prose at each of ``lengths``, in UTF-8 bytes.

    Bounds are interpolated on log length and held constant outside the range. The defaults suit Latin scripts; use
    ``fit_compression_bands`` for others. A text also fails if more than ``most_odd_share`` of its chunks are outliers.
    """

    lengths: tuple[float, ...] = (32, 128, 256, 512, 1024, 4096, 65_536, 1_048_576)
    lowest: tuple[float, ...] = (0.45, 0.40, 0.37, 0.34, 0.31, 0.26, 0.18, 0.14)
    highest: tuple[float, ...] = (1.00, 1.00, 0.88, 0.79, 0.74, 0.68, 0.62, 0.60)
    chunk_bytes: int = 1024
    most_odd_share: float = 0.3
    level: int = 3

    def sides(
        self, lengths: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ratios below the lower bound and above the upper bound for their length."""
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(self.lengths)
        return ratios < np.interp(log_lengths, knots, self.lowest), ratios > np.interp(
            log_lengths, knots, self.highest
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Flag the words in any window that occurs more than once in its text. Windows are compared by 64-bit hash."""
    n_windows = np.maximum(counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(run_offsets(counts), n_windows)
    hashes = window_hashes(word_hashes(words), starts, REPEAT_WINDOW) + splitmix64_mix(
        run_ids(n_windows)
    )
    _, inverse, hash_counts = np.unique(hashes, return_inverse=True, return_counts=True)
    mask = np.zeros(len(words), bool)
    mask[starts[hash_counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _compute_text_counts(
    texts: pa.Array, encoded: list[bytes]
) -> dict[str, np.ndarray | list[int]]:
    words, counts = split_words(texts)
    doc_idx = run_ids(counts)
    return {
        "n_words": counts,
        "word_chars": np.bincount(
            doc_idx, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, encoded)),
        "n_repeat_words": np.bincount(
            doc_idx[_repeated_window_mask(words, counts)], minlength=len(texts)
        ),
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into ``size``-byte chunks; the last two may overlap. Text shorter than ``size`` yields no chunks."""
    last_start = len(text) - size
    return [
        text[start : start + size]
        for start in (*range(0, last_start, size), last_start)
        if last_start >= 0
    ]


def _compute_quality_metrics(
    texts: pa.Array, bands: CompressionBands
) -> dict[str, np.ndarray | list[int]]:
    compressor = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
    frame_bytes = len(compressor.compress(b""))

    def measure_compression(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, buffers), np.int64)
        compressed_sizes = (
            np.fromiter(map(len, map(compressor.compress, buffers)), np.int64)
            - frame_bytes
        )
        return lengths, np.divide(
            compressed_sizes,
            lengths,
            out=np.ones(len(buffers)),
            where=compressed_sizes < lengths,
        )

    encoded = as_bytes(texts)
    lengths, ratios = measure_compression(encoded)
    chunks = [_split_into_chunks(text, bands.chunk_bytes) for text in encoded]
    n_chunks = np.fromiter(map(len, chunks), np.int64)
    outlier_masks = bands.sides(
        *measure_compression([chunk for doc_chunks in chunks for chunk in doc_chunks])
    )
    n_below, n_above = (
        np.bincount(run_ids(n_chunks)[mask], minlength=len(texts))
        for mask in outlier_masks
    )
    too_many_outliers = n_below + n_above > bands.most_odd_share * n_chunks
    failure_masks = [
        *bands.sides(lengths, ratios),
        too_many_outliers & (n_below >= n_above),
        too_many_outliers,
    ]
    failure_labels = [
        "repetitive",
        "incompressible",
        "repetitive_chunks",
        "incompressible_chunks",
    ]
    return _compute_text_counts(texts, encoded) | {
        "ratio": ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
        "band": np.select(failure_masks, failure_labels, "prose"),
    }


def apply_quality_rules(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add counts, compression metrics and pass/fail flags computed over each document's full ``text``.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and the characters in ``SYMBOLS``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in ``REPEAT_WINDOW``-word windows that occur more than once.
    - ``base_failed`` is true if the text has too few words, or too many words in repeated windows.
    - ``ratio``, ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks`` determine ``band``: either
      ``prose`` or the reason the text or its chunks failed the compression check.
    - ``kept`` is true if the text passed both the base rules and the compression check.

    Null text is treated as empty: its counts are 0, its ratio is 1, and it is not kept. Band bounds are inclusive. All
    rows are returned, including duplicates, and existing columns with these names are overwritten.
    """
    metrics_df = with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_quality_metrics, bands=bands), _METRICS_SCHEMA, "text"
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (F.col("band") == "prose")}
    )


def fit_compression_bands(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    lower_factor: float = 0.6,
    upper_factor: float = 1.35,
    min_texts: int = 30,
) -> CompressionBands:
    """Fit bands from ``lower_factor`` to ``upper_factor`` times the median ratio of each power-of-two length bucket.

    Each distinct text that passes the base rules counts once. Buckets with fewer than ``min_texts`` texts are skipped
    and covered by interpolation. If no bucket has enough texts, ``bands`` is returned unchanged.
    """
    valid_docs = apply_quality_rules(docs.select("text"), bands).filter(
        ~F.col("base_failed")
    )
    length_bucket = F.pow(2, F.round(F.log2(F.octet_length("text")))).alias("length")
    by_length = (
        valid_docs.select(F.xxhash64("text"), length_bucket, "ratio")
        .distinct()
        .groupBy("length")
    )
    medians = by_length.agg(
        F.median(F.round("ratio", 3)).alias("median"), F.count("*").alias("texts")
    )
    rows = sorted(medians.filter(F.col("texts") >= min_texts).collect())
    if not rows:
        return bands
    lengths, lower_bounds, upper_bounds = zip(
        *[
            (row.length, lower_factor * row.median, upper_factor * row.median)
            for row in rows
        ]
    )
    return replace(bands, lengths=lengths, lowest=lower_bounds, highest=upper_bounds)
