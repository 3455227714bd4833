"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, with escapes and independently decodable blocks.

The top 4 bits of a 64-bit word select how the other 60 are divided into equal slots. An all-ones slot is an escape
marker: its id is the next entry in a separate list. Ids too large for 15 bits are escaped, so one rare token does not
widen the neighbouring slots. Words never cross block boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024
MIN_ESCAPED_ID = 2**15 - 1

# Slot count and slot width, indexed by selector. Zero-width slots encode the id 0.
SLOTS_PER_WORD = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS_PER_SLOT = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = np.uint64(60)
_SENTINEL_WIDTH = 255


class PackedBlocks(NamedTuple):
    """Encoded words and escaped ids, with the number of each per block."""

    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray


def _required_bit_widths(ids: np.ndarray) -> np.ndarray:
    """Return the minimum slot width at which each id is distinct from the escape marker. Escaped ids need one bit."""
    widths = np.frexp(np.arange(MIN_ESCAPED_ID + 1) + 1)[1].astype(np.uint8)
    widths[0], widths[MIN_ESCAPED_ID] = 0, 1
    return widths.take(ids, mode="clip")


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return, for each position in each block, the selector that packs the most ids starting at that position.

    A layout fits only if all sparser layouts also fit, so the selector is found by counting the layouts that fit.
    """
    selectors = np.full(widths.shape, len(SLOTS_PER_WORD) - 1, np.uint8)
    max_widths, window_size = widths, 1
    for slots, bits in zip(SLOTS_PER_WORD[-2::-1], BITS_PER_SLOT[-2::-1]):
        max_widths = np.maximum(
            max_widths[:, : window_size - slots], max_widths[:, slots - window_size :]
        )
        window_size, fits = slots, max_widths <= bits
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, n_ids: int) -> np.ndarray:
    """Return the index of the first id in each word, using a greedy scan vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    slots = np.array(SLOTS_PER_WORD)
    positions = np.arange(0, n_ids, IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions += slots[selectors[positions]]
        positions = positions[(positions % IDS_PER_BLOCK > 0) & (positions < n_ids)]
    return np.flatnonzero(is_start)


def encode(ids: np.ndarray) -> PackedBlocks:
    """Encode unsigned 32-bit ids in blocks of ``IDS_PER_BLOCK``. Only the last block may be shorter."""
    n_blocks = -(-len(ids) // IDS_PER_BLOCK)
    widths = np.full(n_blocks * IDS_PER_BLOCK, _SENTINEL_WIDTH, np.uint8)
    widths[: len(ids)] = _required_bit_widths(ids)
    selectors = _densest_selectors(widths.reshape(n_blocks, IDS_PER_BLOCK))
    starts = _word_starts(selectors, len(ids))
    selectors = selectors[starts]

    escape_idx = np.flatnonzero(ids >= MIN_ESCAPED_ID)
    values = ids.astype(np.uint64)
    values[escape_idx] = np.iinfo(np.uint64).max
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        bits = BITS_PER_SLOT[selector]
        offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(SLOTS_PER_WORD[selector] if bits else 0):
            packed |= (values[slot:][offsets] & np.uint64(2**bits - 1)) << np.uint64(
                slot * bits
            )
        words[word_idx] = packed
    bounds = np.arange(n_blocks + 1) * IDS_PER_BLOCK
    return PackedBlocks(
        words,
        ids[escape_idx],
        np.diff(starts.searchsorted(bounds)),
        np.diff(escape_idx.searchsorted(bounds)),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of a contiguous range of whole blocks from their words and escapes."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    counts = np.array(SLOTS_PER_WORD)[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        bits = BITS_PER_SLOT[selector]
        offsets = starts[word_idx]
        packed = words[word_idx]
        slot_mask = np.uint64(2**bits - 1)
        for slot in range(SLOTS_PER_WORD[selector] if bits else 0):
            values = (packed >> np.uint64(slot * bits)) & slot_mask
            values[values == slot_mask] = MIN_ESCAPED_ID
            ids[slot:][offsets] = values.astype(np.uint32)
    ids[ids == MIN_ESCAPED_ID] = escapes
    return ids
