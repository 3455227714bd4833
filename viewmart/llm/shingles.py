"""Compact per-document word shingle sets for similarity joins.

A shingle unique to one document only contributes to its set size. Shingles that occur in exactly the same documents
are interchangeable, so they are merged into one *token* weighted by their count. Most documents reduce to a few tokens.

Every shingle in the corpus is counted. To avoid hot keys, each input slice emits one posting per shingle, which refers
to a *group*: the set of documents in that slice that contain the shingle. A shingle's token id is the sum of the hashes
of its groups. Each posting takes about nine bytes in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.llm.arrays import (
    run_ids,
    concat_ranges,
    run_starts,
    splitmix64_mix,
    split_words,
    run_offsets,
    window_hashes,
    word_hashes,
)
from viewmart.llm.parcels import PARCEL_SCHEMA, Exchange, unpack
from viewmart.llm.rows import row_key
from viewmart.llm.tasks import sanitize_texts, iter_slices
from viewmart.operators.skew import get_shuffle_partitions

_SLICE_BYTES = 2 << 20
_BUCKET_BYTES = 8 << 20
_DOC_TOKENS_SCHEMA = (
    "doc_id long, row_key long, size long, n_rows long, shared long, tokens binary"
)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle, including duplicates. A non-blank text with fewer than
    ``width`` words is a single shingle."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashed_words = word_hashes(words)
    offsets = run_offsets(counts)
    n_windows = np.maximum(counts - width + 1, 0)
    hashes = [window_hashes(hashed_words, concat_ranges(offsets, n_windows), width)]
    doc_idx = [run_ids(n_windows)]
    for length in range(1, width):
        short_idx = np.flatnonzero(counts == length)
        hashes.append(
            window_hashes(
                hashed_words[concat_ranges(offsets[short_idx], counts[short_idx])],
                run_offsets(counts[short_idx]),
                length,
            )
        )
        doc_idx.append(short_idx)
    return np.concatenate(hashes).view(np.int64), np.concatenate(doc_idx)


def _build_postings(batch: pa.RecordBatch, width: int, exchange: Exchange) -> pa.Table:
    """Build a slice's postings (shingle, group id, document count) and group membership records."""
    keys, unique_idx, row_counts = np.unique(
        batch["row_key"].to_numpy(), return_index=True, return_counts=True
    )
    batch = batch.take(unique_idx)
    hashes, doc_idx = shingle_hashes(sanitize_texts(batch["text"]), width)
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs = np.sort(shingle_idx << 32 | doc_idx)
    pairs = pairs[run_starts(pairs)]
    shingle_starts = run_starts(pairs >> 32)
    doc_idx = pairs & 0xFFFFFFFF
    n_docs = np.diff(shingle_starts, append=len(doc_idx))

    # A group is identified by the sum of its document keys. Each document also forms a singleton group, which carries
    # its row count even if it has no shingles. Groups are assigned sequential ids so that the ids compress well.
    key_sums = np.concatenate([keys, np.add.reduceat(keys[doc_idx], shingle_starts)])
    order = np.argsort(key_sums)
    group_starts = run_starts(key_sums[order])
    group_ids = np.empty_like(key_sums)
    group_ids[order] = run_ids(np.diff(group_starts, append=len(key_sums))) + keys.sum()
    singleton_groups = group_ids[: len(keys)]
    shingle_groups = group_ids[len(keys) :]
    order = order - len(keys)
    posting_order = order[order >= 0]
    representatives = order[group_starts][order[group_starts] >= 0]
    postings = exchange.pack(
        [shingles[posting_order], shingle_groups[posting_order], n_docs[posting_order]]
    )

    representatives = representatives[n_docs[representatives] > 1]
    shared_doc_idx = doc_idx[
        concat_ranges(shingle_starts[representatives], n_docs[representatives])
    ]
    member_idx = np.concatenate([np.arange(len(keys)), shared_doc_idx])
    memberships = [
        np.concatenate(
            [
                singleton_groups,
                np.repeat(shingle_groups[representatives], n_docs[representatives]),
            ]
        ),
        keys[member_idx],
        batch["doc_id"].fill_null(0).to_numpy()[member_idx],
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False)[member_idx],
        np.bincount(doc_idx, minlength=len(keys))[member_idx],
        np.concatenate([row_counts, np.zeros_like(shared_doc_idx)]),
    ]
    return pa.concat_tables([postings, exchange.pack(memberships)])


def _count_shared_shingles(parcels: pa.Table, exchange: Exchange) -> pa.Table:
    """Aggregate a bucket's shared shingles into (group id, token, frequency, weight). Memberships pass through."""
    postings = unpack(parcels, 3)
    order = np.argsort(postings[0])
    is_shared = (postings[2] > 1)[order]
    same_as_next = np.diff(postings[0][order]) == 0
    is_shared[1:] |= same_as_next
    is_shared[:-1] |= same_as_next
    shingles, group_ids, n_docs = postings[:, order[is_shared]]

    starts = run_starts(shingles)
    token_ids = np.add.reduceat(splitmix64_mix(group_ids).view(np.int64), starts)
    tokens, representatives, weight = np.unique(
        token_ids, return_index=True, return_counts=True
    )
    frequency = np.add.reduceat(n_docs, starts)[representatives]
    n_groups = np.diff(starts, append=len(shingles))[representatives]
    group_ids = group_ids[concat_ranges(starts[representatives], n_groups)]
    token_idx = run_ids(n_groups)
    # Deduplicate (group, token) pairs: two slices containing identical rows produce the same group.
    order = np.lexsort((token_idx, group_ids))
    order = order[run_starts(group_ids[order], token_idx[order])]
    group_ids = group_ids[order]
    token_idx = token_idx[order]
    group_tokens = exchange.pack(
        [group_ids, tokens[token_idx], frequency[token_idx], weight[token_idx]]
    )
    return pa.concat_tables([group_tokens, exchange.pack(unpack(parcels, 6))])


def _assign_tokens_to_docs(parcels: pa.Table) -> pa.Table:
    """Join the tokens of each group in a bucket to the group's member documents."""
    group_tokens = unpack(parcels, 4)
    group_ids, token_ids, frequency, weight = group_tokens[
        :, np.lexsort(group_tokens[1::-1])
    ]
    starts = run_starts(group_ids, token_ids)
    group_ids = group_ids[starts]
    tokens = np.column_stack(
        [frequency[starts], token_ids[starts], np.add.reduceat(weight, starts)]
    )

    member_group_ids, key, doc_id, id_is_null, size, n_rows = unpack(parcels, 6)
    start = group_ids.searchsorted(member_group_ids)
    end = group_ids.searchsorted(member_group_ids, "right")
    cumulative_weight = np.concatenate([[0], np.cumsum(tokens[:, 2])])
    doc_tokens = {
        "doc_id": pa.array(doc_id, mask=id_is_null > 0),
        "row_key": key,
        "size": size,
        "n_rows": n_rows,
        "shared": cumulative_weight[end] - cumulative_weight[start],
        "tokens": pa.array(
            [tokens[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())],
            pa.binary(),
        ),
    }
    return pa.table(doc_tokens).filter((end > start) | (n_rows > 0))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, row_key, size, n_rows, at_most_shared, pieces`` for each distinct (``doc_id``, ``text``) pair.

    ``size`` is the distinct shingle count, and ``at_most_shared`` is an upper bound on how many of those shingles occur
    in other documents. Use ``sort_tokens_by_frequency`` to decode the tokens in ``pieces``.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = Exchange.of_at_least(
        max(get_shuffle_partitions(docs), text_bytes // _BUCKET_BYTES)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                yield from _build_postings(
                    batch[row_slice], width, exchange
                ).to_batches()

    def count_shared(parcels: pa.Table) -> pa.Table:
        return _count_shared_shingles(parcels, exchange)

    keyed = docs.select(
        F.col("doc_id").cast("long"), row_key("doc_id", "text").alias("row_key"), "text"
    )
    # Sort so that a retried task produces the same slices, and therefore the same group ids.
    sorted_docs = keyed.sortWithinPartitions("row_key")
    shingle_counts = exchange.deliver(
        sorted_docs.mapInArrow(emit_postings, PARCEL_SCHEMA),
        count_shared,
        PARCEL_SCHEMA,
    )
    doc_tokens = exchange.deliver(
        shingle_counts, _assign_tokens_to_docs, _DOC_TOKENS_SCHEMA
    )
    return doc_tokens.groupBy("doc_id", "row_key", "size").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("shared").alias("at_most_shared"),
        F.collect_set("tokens").alias("pieces"),
    )


def sort_tokens_by_frequency(token_buffers: list[bytes]) -> np.ndarray:
    """Return a document's distinct tokens as (frequency, token, weight) rows, sorted by ascending frequency and then
    token id so that the order is consistent across documents."""
    tokens = np.frombuffer(b"".join(token_buffers), np.int64).reshape(-1, 3)
    tokens = tokens[np.lexsort((tokens[:, 1], tokens[:, 0]))]
    return tokens[run_starts(tokens[:, 1])]
