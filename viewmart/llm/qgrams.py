"""Approximate search for passages of benchmark items: a q-gram filter, then banded alignment.

By the q-gram lemma, a passage of m characters and a text within k edits of it share at least m + 1 - q(k + 1)
q-grams, and these lie on at most k + 1 neighbouring diagonals. Counting hits in overlapping bands of diagonals thus
prunes almost all of a text with no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from viewmart.llm.arrays import run_ids, concat_ranges, run_starts, run_offsets

_SPACE = ord(" ")
# Sentinel between texts. It is not a valid code point, so it never matches a character.
_TEXT_SEPARATOR = sys.maxunicode + 1
_HITS_AT_ONCE = 1 << 18
_CHARS_PER_BATCH = 1 << 17
_REGIONS_PER_BATCH = 2048


@dataclass(frozen=True)
class MatchRule:
    """An item has leaked if one of its passages occurs with at most ``edits`` insertions, deletions and substitutions.

    Passages are sliding windows of ``passage_chars`` characters with step ``stride``; the last is aligned to the end of
    the item. A shorter item is a single passage whose edit budget drops by one per ``q`` missing characters. An item
    too short even for an exact match (under 24 characters by default) is not evidence of a leak and never matches. The
    defaults detect a quote of about twelve words.
    """

    passage_chars: int = 64
    edits: int = 5
    stride: int = 8
    q: int = 8

    def __post_init__(self) -> None:
        if (
            self.edits < 0
            or self.q < 1
            or not 0 < self.stride <= self.passage_chars
            or self.least_hits < 1
        ):
            raise ValueError(
                "a passage must be longer than its stride and hold edits + 1 separate q-grams"
            )

    @property
    def least_hits(self) -> int:
        return self.passage_chars + 1 - self.q * (self.edits + 1)

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray | int:
        return (length + 1 - self.least_hits) // self.q - 1


def _normalize_texts(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts into one array of lowercase code points, collapsing each non-alphanumeric run to a space
    and padding each text with ``gap`` separators. Return the array, each code point's offset before normalization, and
    each text's start offset before normalization."""
    padding = " " * gap
    codes = np.frombuffer(padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(codes).astype(np.uint32)
    distinct_chars = map(chr, np.flatnonzero(lookup).tolist())
    lookup[lookup > 0] = [
        ord(character.lower()[0]) if character.isalnum() else _SPACE
        for character in distinct_chars
    ]
    normalized = lookup[codes]
    text_starts = run_offsets(np.array([len(text) + gap for text in texts] + [0])) + gap
    normalized[(text_starts[:, None] - np.arange(1, gap + 1)).ravel()] = _TEXT_SEPARATOR
    is_space = normalized == _SPACE
    raw_offsets = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    return normalized[raw_offsets], raw_offsets, text_starts


class BenchmarkIndex:
    """Inverted q-gram index over a bounded list of items. Hash collisions only add hits, so no match is missed."""

    def __init__(self, items: Sequence[str], rule: MatchRule) -> None:
        self._rule = rule
        self._codes, raw_offsets, text_starts = _normalize_texts(items, 1)
        bounds = raw_offsets.searchsorted(text_starts)
        start, end = bounds[:-1], bounds[1:] - 1
        start = start + (self._codes[start] == _SPACE)
        end = end - (self._codes[end - 1] == _SPACE)
        lengths = np.minimum(end - start, rule.passage_chars)
        is_matchable = rule.edit_budget(lengths) >= 0

        passage_counts = np.where(
            is_matchable, -(-(end - start - lengths) // rule.stride) + 1, 0
        )
        self._item = run_ids(passage_counts)
        self._length = lengths[self._item]
        strided_starts = start[self._item] + rule.stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        self._start = np.minimum(strided_starts, end[self._item] - self._length)

        # Each hit is packed into one integer: the diagonal in the high bits and the position in the items in the low
        # bits. Each item has its own range of diagonals. Entries only need the text position added at search time.
        self._place_bits = len(self._codes).bit_length()
        self._bin_bits = rule.edits.bit_length()
        self._slot_bits = min(self._place_bits + 4, 24)
        self._shift = (
            end
            + np.arange(len(items)) * (_CHARS_PER_BATCH + 8 * rule.passage_chars)
            + (2 << self._bin_bits)
        )
        qgram_counts = np.where(is_matchable, end - start - rule.q + 1, 0)
        positions = concat_ranges(start, qgram_counts)
        slots = self._slots(self._codes)[positions]
        entries = (
            np.repeat(self._shift, qgram_counts) - positions
        ) << self._place_bits | positions
        self._entries = entries[np.argsort(slots)]
        self._slot_size = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._slot_start = np.cumsum(self._slot_size, dtype=np.int32) - self._slot_size

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return one or more rows of (text, item, start, end, edits) per matched passage. Offsets are code point
        positions in the original text; the start assumes an alignment without insertions or deletions.
        """
        codes, raw_offsets, text_starts = _normalize_texts(texts, self._rule.edits + 1)
        regions = np.hstack(
            [self._filter(hits, offset) for hits, offset in self._hits(codes)]
        )
        batches = np.array_split(
            regions, regions.shape[1] // _REGIONS_PER_BATCH + 1, axis=1
        )
        passage, end, edits = np.hstack(
            [self._align(codes, *batch) for batch in batches]
        )
        length = self._length[passage]
        text_index = (
            text_starts.searchsorted(
                raw_offsets.take(end - (length + 1) // 2, mode="clip"), "right"
            )
            - 1
        )
        start = np.maximum(
            raw_offsets.take(end - length, mode="clip"), text_starts[text_index]
        )
        end = np.minimum(
            raw_offsets.take(end - 1, mode="clip") + 1,
            text_starts[text_index + 1] - self._rule.edits - 1,
        )
        return np.column_stack(
            [
                text_index,
                self._item[passage],
                start - text_starts[text_index],
                end - text_starts[text_index],
                edits,
            ]
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self._rule.q + 1), np.uint32)
        for offset in range(self._rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> np.uint32(32 - self._slot_bits)).astype(np.intp)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the hits and offset of each chunk of the text. Chunks overlap by the maximum match length, and shrink
        when repetitive text and repetitive items produce too many hits."""
        overlap = self._rule.passage_chars + self._rule.edits
        offset = 0
        while True:
            slots = self._slots(codes[offset : offset + _CHARS_PER_BATCH + 2 * overlap])
            sizes = self._slot_size[slots]
            while len(sizes) > 4 * overlap and sizes.sum() > _HITS_AT_ONCE:
                sizes = sizes[: len(sizes) // 2]
            positions = np.flatnonzero(sizes > 0)
            counts = sizes[positions]
            hits = self._entries[
                concat_ranges(self._slot_start[slots[positions]], counts)
            ]
            hits += np.repeat(positions << self._place_bits, counts)
            yield hits, offset
            if offset + len(sizes) + self._rule.q > len(codes):
                return
            offset += len(sizes) - overlap

    def _filter(self, hits: np.ndarray, offset: int) -> np.ndarray:
        """Return the passage and lowest diagonal of each band where a passage has enough hits. A band is two adjacent
        bins of diagonals. Hits are counted per item first, which leaves few to count per passage.
        """
        min_hits = self._rule.least_hits
        low_bits = self._place_bits + self._bin_bits
        hits.sort()
        bins = hits >> low_bits
        lead_bins = bins[min_hits - 1 :]
        bands = bins[: len(lead_bins)][lead_bins - bins[: len(lead_bins)] <= 1]
        bands = bands[run_starts(bands)]
        band_starts = bins.searchsorted(bands)
        band_sizes = bins.searchsorted(bands + 2) - band_starts

        positions = hits[concat_ranges(band_starts, band_sizes)] & (
            (1 << self._place_bits) - 1
        )
        first_passage = (self._start + self._length).searchsorted(
            positions + self._rule.q
        )
        passage_counts = self._start.searchsorted(positions, "right") - first_passage
        pairs = np.repeat(run_ids(band_sizes), passage_counts) << 32 | concat_ranges(
            first_passage, passage_counts
        )
        pairs, hit_counts = np.unique(pairs, return_counts=True)
        band, passage = np.divmod(pairs[hit_counts >= min_hits], 1 << 32)
        return np.stack(
            [
                passage,
                (bands[band] << self._bin_bits)
                - self._shift[self._item[passage]]
                + offset,
            ]
        )

    def _align(
        self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return the passage, its end offset in the text and its edit distance for each region within its edit budget.

        ``cost`` is one row of the dynamic programming table, indexed by diagonal and region. A match may start on any
        diagonal of the band, which is padded by ``edits`` on both sides. Finished and over-budget regions exit early.
        """
        width = (2 << self._bin_bits) + 2 * self._rule.edits
        window_start = diagonal - self._rule.edits + self._start[passage]
        window_offsets = np.arange(self._rule.passage_chars + width)[:, None]
        windows = codes.take(window_start + window_offsets, mode="clip")
        cost = np.zeros((width, len(passage)), np.int32)
        matches = [np.empty((3, 0), np.int64)]
        row = 0
        while len(passage):
            deletion_cost = cost[1:] + 1
            cost += (
                windows[row : row + width] != self._codes[self._start[passage] + row]
            )
            np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
            for power in range(self._bin_bits):
                insertions = 1 << power
                np.minimum(
                    cost[insertions:],
                    cost[:-insertions] + insertions,
                    out=cost[insertions:],
                )
            row += 1
            length = self._length[passage]
            min_cost = cost.min(axis=0)
            within_budget = min_cost <= self._rule.edit_budget(length)
            done = length == row
            if done.any() or 2 * within_budget.sum() < len(within_budget):
                matches.append(
                    np.stack(
                        [passage, window_start + row + cost.argmin(axis=0), min_cost]
                    )[:, within_budget & done]
                )
                active = np.flatnonzero(within_budget & ~done)
                passage = passage[active]
                window_start = window_start[active]
                windows = windows.take(active, 1)
                cost = cost.take(active, 1)
        return np.hstack(matches)
