"""Reader and writer for the token shard file format.

A shard contains Simple-8b words, the index sections in ``_INDEX_DTYPES`` order, each section's entry count as an
unsigned 64-bit integer, and finally ``MAGIC``. All numbers are little-endian. The index is stored in the footer so that
words can be streamed to the file, and its block offsets allow random access to any range of token ids.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from viewmart.llm import simple8b
from viewmart.llm.simple8b import IDS_PER_BLOCK

MAGIC = b"S8BTOK01"

# Each of the three offset arrays starts with 0 and ends with the total.
_INDEX_DTYPES = {
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "document_offsets": "<i8",
    "doc_ids": "<i8",
    "escapes": "<u4",
    "id_is_null": "?",
}
_TRAILER_BYTES = 8 * len(_INDEX_DTYPES) + len(MAGIC)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}" if colon else uri
    )


class ShardWriter:
    """Appends documents to a new shard, buffering only the index and less than one block of token ids."""

    def __init__(self, uri: str) -> None:
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_output_stream(path)
        self._pending = np.empty(0, np.uint32)
        self._index: dict[str, list[np.ndarray]] = {name: [] for name in _INDEX_DTYPES}
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._index["doc_ids"].append(doc_ids.fill_null(0).to_numpy().copy())
        self._index["id_is_null"].append(
            doc_ids.is_null().to_numpy(zero_copy_only=False)
        )
        self._index["document_offsets"].append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        aligned_length = len(ids) - len(ids) % IDS_PER_BLOCK
        self._write_blocks(ids[:aligned_length])
        self._pending = ids[aligned_length:]

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = simple8b.encode(ids)
        self._file.write(packed.words.astype("<u8").tobytes())
        self._index["escapes"].append(packed.escapes)
        self._index["word_offsets"].append(packed.block_words)
        self._index["escape_offsets"].append(packed.block_escapes)

    def close(self) -> None:
        self._write_blocks(self._pending)
        entry_counts = []
        for name, dtype in _INDEX_DTYPES.items():
            section = np.concatenate(self._index[name])
            if name.endswith("_offsets"):
                section = np.concatenate([[0], np.cumsum(section)])
            self._file.write(section.astype(dtype).tobytes())
            entry_counts.append(len(section))
        self._file.write(np.array(entry_counts, "<u8").tobytes() + MAGIC)
        self._file.close()


class ShardReader:
    """Random-access shard reader. Document ``i`` spans the ids from ``document_offsets[i]`` to the next offset."""

    def __init__(self, uri: str) -> None:
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        trailer_offset = max(0, self._file.size() - _TRAILER_BYTES)
        trailer = self._file.read_at(_TRAILER_BYTES, trailer_offset)
        if not trailer.endswith(MAGIC):
            raise ValueError(f"{uri} is not a complete token shard")
        entry_counts = np.frombuffer(trailer, "<u8", len(_INDEX_DTYPES)).tolist()
        sizes = [
            count * np.dtype(dtype).itemsize
            for count, dtype in zip(entry_counts, _INDEX_DTYPES.values())
        ]
        self._file.seek(trailer_offset - sum(sizes))
        self._index = {
            name: np.frombuffer(self._file.read(size), _INDEX_DTYPES[name])
            for name, size in zip(_INDEX_DTYPES, sizes)
        }
        self.doc_ids = pa.array(self._index["doc_ids"], mask=self._index["id_is_null"])
        self.document_offsets = self._index["document_offsets"]

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading and decoding only the blocks containing them."""
        block_bounds = [start // IDS_PER_BLOCK, -(-stop // IDS_PER_BLOCK)]
        start_word, end_word = self._index["word_offsets"][block_bounds].tolist()
        words = np.frombuffer(
            self._file.read_at(8 * (end_word - start_word), 8 * start_word), "<u8"
        )
        escapes = self._index["escapes"][
            slice(*self._index["escape_offsets"][block_bounds])
        ]
        return simple8b.decode(words, escapes)[start % IDS_PER_BLOCK :][: stop - start]
