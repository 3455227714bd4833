import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_gradients,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    table,
)
from viewmart.llm import quality_model, queries
from viewmart.llm.quality_model import PASSAGE_BYTES, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def generate_prose_with_junk(seed, n_passages, junk_index):
    """Generate synthetic prose, replacing the passage at ``junk_index`` with junk unless the index is None."""
    text = prose(seed, 120 * n_passages)[: n_passages * PASSAGE_BYTES]
    junk = prose(seed + 1, 200).replace(" ", "$$ ")[:PASSAGE_BYTES]
    return (
        text
        if junk_index is None
        else text[: junk_index * PASSAGE_BYTES]
        + junk
        + text[(junk_index + 1) * PASSAGE_BYTES :]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality_model.initial_weights(4, 0.5, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    features = rng.normal(0, 0.1, (8, quality_model.N_FEATURES))
    passage_counts = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(perturbed_weights):
        return -np.log(
            np.abs(
                1
                - labels
                - quality_model.apply_attention(
                    perturbed_weights, features, passage_counts
                ).score
            )
        ).mean()

    assert_gradients(
        weights,
        compute_loss,
        quality_model.compute_gradients(weights, features, passage_counts, labels),
    )


def test_attention_learns_to_locate_junk_passage_from_document_labels(spark):
    texts = [
        generate_prose_with_junk(seed, 8, None if seed % 2 else seed // 2 % 8)
        for seed in range(400)
    ]
    labels = table(spark, LABELS_SCHEMA, [(seed, seed % 2) for seed in range(400)])
    model = fit_quality_model(make_numbered_documents(spark, texts), labels)
    junk_row, clean_row = score_quality(
        make_numbered_documents(
            spark,
            [
                generate_prose_with_junk(900, 40, 39),
                generate_prose_with_junk(900, 40, None),
            ],
        ),
        model,
    ).collect()
    assert junk_row.score < 0.3 < 0.9 < clean_row.score
    assert (junk_row.n_passages, junk_row.key_passage) == (40, 39)


def test_handles_edge_case_rows_and_labels(spark):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (1, 0), (2, 0), (3, None), (None, 1), (5, 1), (99, 0), (6, 7)],
    )
    docs = make_edge_case_documents(spark)
    rows = score_quality(docs, fit_quality_model(docs, labels, steps=20)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in rows
    )
    empty_text_scores = [row.score for row in rows if not row.text]
    assert empty_text_scores == pytest.approx([empty_text_scores[0]] * 3)


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_numbered_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert score_quality(make_numbered_documents(spark, []), model).isEmpty()
    assert (
        score_quality(make_numbered_documents(spark, ["any text"]), model).first().score
        == 0.5
    )


def test_held_out_accuracy(spark, medium_data):
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.quality_scores(spark, medium_data).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
