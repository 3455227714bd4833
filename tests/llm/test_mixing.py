from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_table_rows,
    table,
    split_on_whitespace,
)
from viewmart.llm import queries
from viewmart.llm.mixing import apply_mix, cyclic_weights, pivotal_round, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan_rows):
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
            for row in source_rows
            if row.size
        )


def test_pivotal_round_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.1, 0.5, 0.9, 0.0, 1.0, 0.3, 0.7])
    sizes = np.array([5, 40, 3, 9, 9, 1, 22])
    draws = np.array([pivotal_round(probabilities, sizes, rng) for _ in range(6000)])
    assert np.allclose(draws @ sizes, probabilities @ sizes)
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() <= 1
    assert np.allclose(draws.mean(axis=0), probabilities, atol=0.02)


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 790, "unweighted": 100}
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 2.0), ("b", 1.0), ("c", 0.5), ("c", 0.5), ("absent", 1.0), ("b", None)],
    )
    plan = plan_mix(docs, weights).select("source", "target", "taken")
    assert_rows_equal(
        plan,
        [("a", 30.0, 30), ("b", 300.0, 300), ("c", 670.0, 790), ("unweighted", 0.0, 0)],
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 17), None, "hot" if doc_id % 5 else "rare")
        for doc_id in range(600)
    ]
    weights = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("rare", 1.0)])
    single_partition_rows, multi_partition_rows = (
        plan_mix(documents(spark, rows, partitions), weights, fan_in=8).collect()
        for partitions in (1, 5)
    )
    assert (
        sorted(single_partition_rows) == sorted(multi_partition_rows)
        and len(single_partition_rows) == 600
    )
    assert_near_targets(single_partition_rows)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1000 if doc_id == 0 else 10), None, "web")
            for doc_id in range(300)
        ],
    )
    plan = plan_mix(docs, cyclic_weights(docs, [1]), share=0.4)
    assert sum(row.taken for row in plan.collect()) == 1600


def test_apply_mix_matches_plan_for_edge_case_and_duplicate_rows(spark):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, [(9, "a b", None, "web")] * 41), allowMissingColumns=True
    )
    weights = cyclic_weights(docs, (1, 2, 3))
    assert_rows_equal(weights, [("books", 1.0), ("web", 2.0), (None, 3.0)])
    plan = plan_mix(docs, weights, share=0.02, fan_in=8)
    plan_rows = plan.collect()
    mixed_docs = apply_mix(docs, plan)
    assert (
        len(plan_rows) == len(EDGE_CASE_ROWS) + 41
        and mixed_docs.columns == docs.columns
    )
    assert_near_targets(plan_rows)
    copy_counts = Counter(
        (row.doc_id, len(split_on_whitespace(row.text))) for row in mixed_docs.collect()
    )
    assert copy_counts[9, 2] % 41 and copy_counts == Counter(
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), table(spark, WEIGHTS_SCHEMA, [])).isEmpty()


def test_source_mix_targets_sum_to_corpus_size(spark, medium_data):
    plan_rows = queries.source_mix(spark, medium_data).collect()
    sizes = {
        doc_id: len(split_on_whitespace(text))
        for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in plan_rows} == sizes
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert_near_targets(plan_rows)
