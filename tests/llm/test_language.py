import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_gradients,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    add_conflicting_columns,
)
from viewmart.llm import language, queries
from viewmart.llm.arrays import PADDING, byte_windows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 40, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    return language.fit_language_model(
        add_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = language.initial_weights(5, 3, rng) | {"bias": rng.normal(size=(3, 1))}
    windows = byte_windows(pa.array(["abcabcab", "héé", "b"]), 8)[0]
    labels = np.array([0, 2, 1])

    def loss(perturbed_weights):
        true_label_probs = language.position_probabilities(perturbed_weights, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(true_label_probs[windows.T != PADDING]).mean()

    assert_gradients(
        weights, loss, language.compute_gradients(weights, windows, labels)
    )


def test_predictions_use_bidirectional_context_and_ignore_padding(model):
    def predict_proba(text, width):
        return language.position_probabilities(
            model.weights, byte_windows(pa.array([text]), width)[0]
        )[:5, :, 0]

    assert np.allclose(predict_proba("ta ko", 5), predict_proba("ta ko", 64))
    assert not any(
        np.allclose(predict_proba("ta ko", 5)[2], predict_proba(other, 5)[2])
        for other in ("pf ko", "ta pf")
    )


def test_scores_are_pooled_over_full_text(spark, model):
    texts = [prose(1, 2000, "aa") + " " + prose(2, 6000, "bb"), prose(3, 8, "cc")]
    mixed, short = language.identify_language(
        make_numbered_documents(spark, texts), model
    ).collect()
    assert mixed.lang_pred == "bb" and 0.7 < mixed.score < 0.85
    assert short.lang_pred == "cc" and short.score > 0.9
    assert [
        row.doc_id
        for row in language.filter_by_language_score(
            make_numbered_documents(spark, texts), model, 0.9
        ).collect()
    ] == [1]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = language.identify_language(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["a.b"] for row in rows} == {"mine"}
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    assert language.identify_language(documents(spark, []), empty_model).isEmpty()
    assert language.identify_language(
        make_numbered_documents(spark, ["text"]), empty_model
    ).first()[-2:] == ("und", 0)


def test_held_out_accuracy(spark, medium_data):
    true_labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_data).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and 0.25 < len(is_correct) / len(rows) < 0.4
        and np.mean(is_correct) > 0.97
    )
