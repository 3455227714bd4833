"""Vectorized operations on batches of texts: byte windows, word splitting and n-gram hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Padding byte for short windows. It never occurs in valid UTF-8.
PADDING = 0xFF


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    positions = np.repeat(starts - run_offsets(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the lengths of consecutive runs."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def byte_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``width`` bytes. Return the rows and the row count per text (at least 1)."""
    encoded = as_bytes(texts)
    counts = [max(1, -(-len(text) // width)) for text in encoded]
    padded = b"".join(
        text.ljust(count * width, bytes([PADDING]))
        for text, count in zip(encoded, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width), np.array(counts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace only. Return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        return words.filter(pa.array(~is_empty)), counts - is_empty[run_offsets(counts)]
    return words, counts


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty word by summing its eight-byte chunks, each mixed with its position."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][
        : len(words) + 1
    ]
    data = words.buffers()[2].to_pybytes() + bytes(7)
    lengths = np.diff(offsets)
    counts = (lengths + 7) >> 3
    last_indices = np.cumsum(counts) - 1
    positions = concat_ranges(np.zeros_like(counts), counts)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        np.repeat(offsets[:-1], counts) + 8 * positions
    ]
    chunks[last_indices] <<= (8 * (-lengths & 7)).astype(np.uint64)
    chunks += splitmix64_mix(np.arange(counts.max()) + (seed << 32 | 1))[positions]
    sums = np.diff(
        np.cumsum(splitmix64_mix(chunks))[last_indices], prepend=np.uint64(0)
    )
    return splitmix64_mix(sums + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of ``width`` values from each start. The values must already be well mixed."""
    n_windows = max(0, len(values) - width + 1)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes[starts]
