"""Executor-side steps of the grouped prefix join: computing prefixes and joining two blocks of groups.

Given a global shingle ordering, sets with a Jaccard similarity of at least t share a shingle within the first
n - ceil(t n) + 1 of each, and the smaller set has one within its first n - ceil(2t n / (1 + t)) + 1. These are a
set's *prefix* and its *short prefix*. Shingles unique to one document sort first and never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from viewmart.llm.arrays import run_ids, concat_ranges, run_offsets
from viewmart.llm.shingles import sort_tokens_by_frequency

SIGNATURE_SCHEMA = "record long, group long, anchor long, shared long, prefix int, short_prefix int, tokens array<long>"
_COLUMNS_PER_BATCH = 2048


def signature(
    token_chunks: list[bytes], set_size: int, threshold_pct: int
) -> tuple | None:
    """Return a document's ``SIGNATURE_SCHEMA`` fields, or ``None`` if no other document shares any of its prefix.

    ``tokens`` interleaves tokens and their weights, and both prefix lengths are measured in tokens. Documents with the
    same ``group`` have the same size and prefixes; those with the same ``record`` have the same size and tokens.
    ``anchor`` is a prefix token that near-duplicates tend to share; it affects partitioning, never the result.
    """
    frequency, token, weight = sort_tokens_by_frequency(token_chunks).T
    shared_weight = int(weight.sum())
    remaining_weight = shared_weight - run_offsets(weight)
    prefix_len = np.count_nonzero(100 * remaining_weight >= threshold_pct * set_size)
    if not prefix_len:
        return None
    short_prefix_len = np.count_nonzero(
        (100 + threshold_pct) * remaining_weight >= 2 * threshold_pct * set_size
    )
    tokens = np.column_stack([token, weight]).ravel()
    record_id = xxhash.xxh3_64_intdigest(tokens.tobytes(), set_size) - 2**63
    group_id = (
        xxhash.xxh3_64_intdigest(
            token[:prefix_len].tobytes(), set_size << 32 | int(short_prefix_len)
        )
        - 2**63
    )
    anchor = int(token[np.argmax(2 * frequency >= frequency[prefix_len - 1])])
    return (
        record_id,
        group_id,
        anchor,
        shared_weight,
        prefix_len,
        short_prefix_len,
        tokens,
    )


class Block(NamedTuple):
    """Columnar records. Each has ``length`` consecutive ``entries``, which index into ``token`` and ``weight``."""

    record: np.ndarray
    group: np.ndarray
    size: np.ndarray
    n_docs: np.ndarray
    prefix: np.ndarray
    short_prefix: np.ndarray
    length: np.ndarray
    entries: np.ndarray
    token: np.ndarray
    weight: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize and compress the block. Near-duplicates have almost identical entries, so each compresses to a few
        dozen bytes regardless of length."""
        return zstandard.compress(
            np.concatenate(
                [np.cumsum([len(column) for column in self]), *self]
            ).tobytes()
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> Block:
        end_offsets, values = np.split(
            np.frombuffer(zstandard.decompress(payload), np.int64), [len(cls._fields)]
        )
        return cls(*np.split(values, end_offsets[:-1]))


RECORD_FIELDS = Block._fields[:6]


def pack_blocks(blocks: pa.ListArray) -> list[bytes]:
    """Serialize each list of records as a ``Block``. Records must have ``RECORD_FIELDS`` and ``tokens``."""
    records = blocks.flatten()
    counts = blocks.value_lengths().to_numpy()
    payloads = []
    lengths = records.field("tokens").value_lengths().to_numpy() // 2
    columns = np.stack(
        [*[records.field(name).to_numpy() for name in RECORD_FIELDS], lengths]
    )
    for start, count in zip(run_offsets(counts), counts):
        token, weight = (
            records.field("tokens")[start : start + count]
            .flatten()
            .to_numpy()
            .reshape(-1, 2)
            .T
        )
        unique_tokens, first_indices, entries = np.unique(
            token, return_index=True, return_inverse=True
        )
        payloads.append(
            Block(
                *columns[:, start : start + count],
                entries,
                unique_tokens,
                weight[first_indices],
            ).to_bytes()
        )
    return payloads


class _JoinSide(NamedTuple):
    """One side of a tile join. ``column`` maps tokens present in both blocks to matrix columns, and the rest to -1."""

    block: Block
    column: np.ndarray

    def matrices(
        self, records: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield indicator matrices for the first ``lengths`` tokens of ``records``, in bounded batches of columns."""
        column = self.column[
            self.block.entries[
                concat_ranges(run_offsets(self.block.length)[records], lengths[records])
            ]
        ]
        row = run_ids(lengths[records])
        width = self.column.max() + 1
        for start in range(0, width, _COLUMNS_PER_BATCH):
            matrix = np.zeros(
                (len(records), min(_COLUMNS_PER_BATCH, width - start)), np.float32
            )
            in_batch = (column >= start) & (column < start + _COLUMNS_PER_BATCH)
            matrix[row[in_batch], column[in_batch] - start] = 1
            yield matrix


def _find_candidate_pairs(
    left: _JoinSide, right: _JoinSide, threshold_pct: int
) -> np.ndarray:
    """Apply the size and prefix filters to group pairs, and expand those that pass into record pairs."""

    def passes_filters(
        small: _JoinSide, rows: np.ndarray, large: _JoinSide, columns: np.ndarray
    ) -> np.ndarray:
        prefixes = zip(
            small.matrices(rows, small.block.short_prefix),
            large.matrices(columns, large.block.prefix),
        )
        small_size = small.block.size[rows, None]
        large_size = large.block.size[columns]
        return (
            (small_size <= large_size)
            & (100 * small_size >= threshold_pct * large_size)
            & (sum(a @ b.T for a, b in prefixes) > 0)
        )

    _, left_groups, left_inverse = np.unique(
        left.block.group, return_index=True, return_inverse=True
    )
    _, right_groups, right_inverse = np.unique(
        right.block.group, return_index=True, return_inverse=True
    )
    is_candidate = passes_filters(left, left_groups, right, right_groups)
    is_candidate |= passes_filters(right, right_groups, left, left_groups).T
    return is_candidate.take(right_inverse, axis=1).take(left_inverse, axis=0)


def _find_verified_pairs(left: Block, right: Block, threshold_pct: int) -> np.ndarray:
    """Return the left-by-right adjacency matrix of candidate pairs whose full sets meet the Jaccard threshold."""
    _, *shared_indices = np.intersect1d(
        left.token, right.token, assume_unique=True, return_indices=True
    )
    sides = [_JoinSide(block, np.full(len(block.token), -1)) for block in (left, right)]
    for side, indices in zip(sides, shared_indices):
        side.column[indices] = np.arange(len(indices))
    adjacency = _find_candidate_pairs(*sides, threshold_pct) & (
        left.record[:, None] != right.record
    )

    # Single precision is twice as fast, and exact while all sums stay below 2^24.
    dtype = (
        np.float32
        if 200 * max(left.size.max(), right.size.max()) < 2**24
        else np.float64
    )
    rows = np.flatnonzero(adjacency.any(axis=1))
    weight = ((100 + threshold_pct) * left.weight[shared_indices[0]]).astype(dtype)
    overlap_deficit = (threshold_pct * left.size[rows, None]).astype(dtype) + (
        threshold_pct * right.size
    ).astype(dtype)
    batches = zip(
        sides[0].matrices(rows, left.length),
        sides[1].matrices(np.arange(len(right.record)), right.length),
    )
    for start, (a, b) in zip(range(0, len(weight), _COLUMNS_PER_BATCH), batches):
        overlap_deficit -= (a * weight[start : start + _COLUMNS_PER_BATCH]) @ b.T
    adjacency[rows] &= overlap_deficit <= 0
    return adjacency


def _iter_star_edges(
    adjacency: np.ndarray, left: Block, right: Block
) -> Iterator[np.ndarray]:
    """For each connected component of a tile, yield rows of (record, smallest record in the component, link count)."""
    left_degrees = np.einsum("ij,j", adjacency, right.n_docs)
    right_degrees = np.einsum("ij,i", adjacency, left.n_docs)
    unvisited = left_degrees > 0
    while unvisited.any():
        rows = np.zeros_like(unvisited)
        columns = np.zeros(len(right.record), bool)
        frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            rows[frontier], unvisited[frontier] = True, False
            neighbours = adjacency[frontier].any(axis=0) & ~columns
            columns |= neighbours
            frontier = np.flatnonzero(
                unvisited
                & (
                    neighbours
                    if left is right
                    else adjacency[:, neighbours].any(axis=1)
                )
            )
        # In a self-join the columns duplicate the rows, so drop them.
        columns &= left is not right
        records = np.concatenate([left.record[rows], right.record[columns]])
        degrees = np.concatenate([left_degrees[rows], right_degrees[columns]])
        yield np.column_stack([records, np.full(len(records), records.min()), degrees])


def join_tiles(tiles: list[list[bytes]], threshold_pct: int) -> pa.RecordBatch:
    """Join each tile and return ``record, leader, n_links``. A tile is two serialized blocks, or one for a self-join."""
    edges = [np.empty((0, 3), np.int64)]
    for tile in tiles:
        blocks = [Block.from_bytes(payload) for payload in tile]
        edges += _iter_star_edges(
            _find_verified_pairs(blocks[0], blocks[-1], threshold_pct),
            blocks[0],
            blocks[-1],
        )
    return pa.record_batch(
        list(np.concatenate(edges).T.copy()), names=["record", "leader", "n_links"]
    )
