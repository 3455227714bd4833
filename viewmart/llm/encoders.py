"""Encode batches of texts as token ids with the tokenizers library."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewmart.llm.arrays import concat_ranges, split_words, run_offsets, word_hashes

_TRAILING_PUNCTUATION = ".,;:!?"
_WORD_SEPARATOR = " ~ "
_WORDS_PER_BATCH = 512
_CACHE_ENTRY_DTYPE = np.dtype(
    [("check", np.uint64), ("start", np.int32), ("length", np.int32)]
)


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


class TextEncoder:
    """Tokenizes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        return _flatten([self._tokenise(text) for text in texts.to_pylist()])

    def _tokenise(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class CachedWordEncoder(TextEncoder):
    """Word-caching equivalent of ``TextEncoder`` for uncased tokenizers that split on whitespace and punctuation.

    One 64-bit hash of a word selects one of ``slots`` cache slots, and a second verifies the hit. The cache is cleared
    once it holds four token ids per slot. Tokenizers that cannot be applied word by word raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 21) -> None:
        super().__init__(tokenizer_json)
        self._memory = np.zeros(slots, _CACHE_ENTRY_DTYPE)
        self._ids = np.empty(4 * slots, np.uint32)
        self._used = 0
        self._divider = self._tokenise(_WORD_SEPARATOR)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                " It's  one\tÉté,\n of 12",
                *[f"Word{punct}" for punct in _TRAILING_PUNCTUATION],
                "END?!",
                *added_tokens,
            ]
        )
        if self.encode(pa.array([probe]))[0].tolist() != self._tokenise(probe):
            raise ValueError("this tokenizer cannot be applied word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        (ids, lengths), word_indices = (
            self._encode_distinct(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        starts = run_offsets(lengths).take(word_indices)
        lengths = lengths.take(word_indices)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(word_counts)]
        return ids.take(concat_ranges(starts, lengths)), np.diff(ends, prepend=0)

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, ASCII-lowercasing alphabetic ones and splitting off a trailing punctuation mark."""
        if self._used >= 4 * len(self._memory):
            self._memory[:], self._used = 0, 0
        normalized = pc.ascii_rtrim(pc.ascii_lower(words), _TRAILING_PUNCTUATION)
        n_punct = np.asarray(
            pc.subtract(pc.binary_length(words), pc.binary_length(normalized))
        )
        # Normalization decomposes some non-lowercase letters into a letter and an accent that would attach to the punctuation.
        ends_lowercase = pc.utf8_is_lower(pc.utf8_slice_codeunits(normalized, -1))
        is_simple = np.asarray(
            pc.and_(pc.utf8_is_alpha(normalized), ends_lowercase)
        ) & (n_punct <= 1)
        punct_indices = np.flatnonzero(is_simple & (n_punct == 1))
        punctuation = pc.utf8_slice_codeunits(
            words.take(punct_indices), -1
        ).dictionary_encode()
        spans = np.zeros((2, len(words), 2), np.int64)
        spans[:, :, 0] = self._look_up(pc.if_else(is_simple, normalized, words))
        spans[:, punct_indices, 1] = self._look_up(punctuation.dictionary)[
            :, punctuation.indices.to_numpy()
        ]
        starts, lengths = spans
        return (
            self._ids.take(concat_ranges(starts.ravel(), lengths.ravel())),
            lengths[:, 0] + lengths[:, 1],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the offset and length of each word's cached token ids, tokenizing any cache misses first."""
        slots = (word_hashes(words) % len(self._memory)).astype(np.intp)
        fingerprints = word_hashes(words, seed=1)
        entries = self._memory.take(slots)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        is_alpha = np.asarray(pc.ascii_is_alpha(words.take(misses)))
        for indices, tokenize in (
            (misses[is_alpha], self._tokenise_bare),
            (misses[~is_alpha], self._tokenise_words),
        ):
            for batch in np.array_split(indices, len(indices) // _WORDS_PER_BATCH + 1):
                ids, lengths = tokenize(
                    words.take(batch).to_numpy(zero_copy_only=False).tolist()
                )
                new_entries = np.rec.fromarrays(
                    [
                        fingerprints[batch],
                        self._store(ids) + run_offsets(lengths),
                        lengths,
                    ],
                    _CACHE_ENTRY_DTYPE,
                )
                entries[batch] = self._memory[slots[batch]] = new_entries
        return np.stack([entries["start"], entries["length"]])

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(self._ids) // 4)
        self._ids[start : self._used] = ids
        return start

    def _tokenise_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words as one delimited string for speed, or individually if the separator token is ambiguous."""
        ids = np.array(self._tokenise(_WORD_SEPARATOR.join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._divider[0])
        if len(self._divider) != 1 or len(ends) != len(words):
            return _flatten([self._tokenise(word) for word in words])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _tokenise_bare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize with the model directly; lowercase ASCII letters need no normalization or pre-tokenization."""
        return _flatten(
            [
                [token.id for token in tokens]
                for tokens in map(self._tokenizer.model.tokenize, words)
            ]
        )
