import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.texts import table, split_on_whitespace
from viewmart.llm import rows
from viewmart.llm.arrays import split_words, word_hashes
from viewmart.llm.tasks import apply_text_udf, iter_slices
from viewmart.llm.training import bounded_sample


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \t\n\x0b\x1c\u00a0", max_size=40)))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    words, counts = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.to_pylist() == expected and counts.tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    hashes = word_hashes(words).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_cover_batch_with_bounded_size():
    texts = pa.array(["x" * 5000, None, *["y" * 700] * 30])
    slices = list(iter_slices(texts, 4000))
    assert np.concatenate(
        [np.arange(32)[batch_slice] for batch_slice in slices]
    ).tolist() == list(range(32))
    assert max(batch_slice.stop - batch_slice.start for batch_slice in slices) <= 5


def test_invalid_utf8_bytes_are_replaced(spark):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    result_col = apply_text_udf(
        lambda texts: {"copy": texts.to_pylist()}, "copy string", "text"
    )
    assert invalid_df.select(result_col["copy"]).first()[0] == "a\ufffdb"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(5000, numPartitions=n), 100, 5000, seed=1).collect()
        for n in (1, 7)
    )
    assert single_partition == multi_partition and 70 <= len(single_partition) <= 100


def test_resamples_rows_when_plan_exceeds_broadcast_threshold(
    spark, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    input_df = table(spark, "k long", [(1,), (1,), (2,), (3,), (4,)])
    counts_df = table(
        spark,
        "row_key long, n_rows long, copies long",
        [(1, 2, 3), (2, 1, 0), (3, 1, 2)],
    )
    assert_rows_equal(
        rows.resample_rows(input_df, F.col("k"), counts_df),
        [(1,)] * 3 + [(3,)] * 2 + [(4,)],
    )
