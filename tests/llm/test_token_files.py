import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
)
from viewmart.llm import queries, simple8b
from viewmart.llm.encoders import TextEncoder, CachedWordEncoder
from viewmart.llm.shards import ShardReader, ShardWriter
from viewmart.llm.token_files import list_shards, read_token_files, write_token_files

BOUNDARY_VALUES = sorted(
    {max(0, 2**bits + offset) for bits in range(32) for offset in (-2, -1, 0)}
    | {2**32 - 1}
)


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, tokenizer_file=queries.TOKENIZER_FILE):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_file)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(BOUNDARY_VALUES),
            st.sampled_from([1, 1, 2, 7, 61, 250, 1100]),
        ),
        max_size=20,
    )
)
def test_simple8b_round_trip(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.encode(ids)
    assert simple8b.decode(packed.words, packed.escapes).tolist() == ids.tolist()
    assert (packed.block_words.sum(), packed.block_escapes.sum()) == (
        len(packed.words),
        len(packed.escapes),
    )


def test_simple8b_encoding_matches_hand_computed_words():
    packed = simple8b.encode(
        np.array([0] * 240 + [2] * 30 + [5, 70_000, 9, 30_000] + [3], np.uint32)
    )
    four_value_word = 12 << 60 | 30_000 << 45 | 9 << 30 | 0x7FFF << 15 | 5
    assert packed.words.tolist() == [
        0,
        3 << 60 | int("10" * 30, 2),
        four_value_word,
        15 << 60 | 3,
    ]
    assert packed.escapes.tolist() == [70_000]


def test_shard_reader_supports_range_reads_and_rejects_truncated_file(tmp_path):
    ids = np.random.default_rng(0).integers(0, 50_000, 5000).astype(np.uint32)
    path = tmp_path / "a shard"
    writer = ShardWriter(f"file:{path}")
    writer.add(pa.array([7, None]), ids[:1500], np.array([1000, 500]))
    writer.add(pa.array([9]), ids[1500:], np.array([3500]))
    writer.close()
    with ShardReader(str(path)) as shard:
        assert shard.doc_ids.to_pylist() == [
            7,
            None,
            9,
        ] and shard.document_offsets.tolist() == [0, 1000, 1500, 5000]
        for start, stop in [
            (0, 5000),
            (1023, 1025),
            (1024, 2048),
            (4999, 5000),
            (2048, 2048),
        ]:
            assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="complete"):
        ShardReader(str(path))


@pytest.mark.parametrize("slots", [8, 1 << 12])
def test_cached_word_encoder_matches_text_encoder(slots):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    rng = random.Random(slots)
    fragments = [
        *"aAsStΣİßé中😀~'.,!?12 \n\u00a0\u0301\x1c\x00",
        " ",
        " ",
        "Word",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    word_encoder = CachedWordEncoder(tokenizer_json, slots)
    text_encoder = TextEncoder(tokenizer_json)
    for batch_size in range(1, 80, 2):
        texts = pa.array(
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 12)))
                for _ in range(batch_size)
            ]
        )
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        CachedWordEncoder(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8"), 8
        )


def test_stores_edge_case_rows_in_order_and_ignores_unlisted_shards(spark, tmp_path):
    write_token_files(
        make_edge_case_documents(spark),
        str(tmp_path),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
    )
    (tmp_path / "tokens-0000000-0000-lostattempt.s8b").write_bytes(b"half a shard")
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [
        -(2**63),
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows]
    )[:-1].tolist()
    expected = zip(
        [row[0] for row in EDGE_CASE_ROWS],
        reference_token_ids([row[1] for row in EDGE_CASE_ROWS], "byte_bpe_50k.json"),
    )
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_edge_case_documents(spark),
            str(tmp_path),
            get_tokenizer_path(),
            end_id=1,
        )


def test_task_rolls_over_to_new_shard_at_size_limit(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    write_token_files(
        make_numbered_documents(spark, [prose(0, 2000)] * 200),
        str(tmp_path),
        get_tokenizer_path(),
        1,
        True,
        shard_ids=1000,
    )
    (token_bytes,) = reference_token_ids([prose(0, 2000)])
    assert list_shards(spark, str(tmp_path)).count() == 3
    expected = [
        (doc_id, doc_id * len(token_bytes) // 4, len(token_bytes) // 4, token_bytes)
        for doc_id in range(200)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)


def test_empty_input_produces_no_shards(spark):
    assert queries.export_tokens(make_numbered_documents(spark, [])).isEmpty()


def test_stored_corpus_tokens_match_reference_tokenizer(spark, medium_data):
    doc_ids, texts = zip(
        *sorted(read_table_rows(medium_data, "documents", "doc_id", "text"))
    )
    encoded_docs = reference_token_ids(texts)
    token_counts = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    expected = zip(
        doc_ids,
        np.cumsum([0, *token_counts]).tolist(),
        token_counts,
        map(zlib.crc32, encoded_docs),
    )
    assert_rows_equal(queries.stored_tokens(spark, medium_data), expected)
