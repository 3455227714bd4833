"""Language identification with a byte-level bidirectional gated recurrent unit (GRU) network.

The network predicts language probabilities for each byte, which are mean-pooled per document. Texts are split into
windows and processed in batches, so each time step is one matrix multiplication for hundreds of windows and the cost
per byte is independent of document length. Prediction is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.llm.arrays import PADDING, byte_windows, run_offsets
from viewmart.llm.rows import with_struct_fields
from viewmart.llm.tasks import apply_text_udf
from viewmart.llm.training import Weights, bounded_sample, minimise_with_adam, sigmoid

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 512
_LETTER_PATTERN = r"\p{L}"
# Large enough to amortize interpreter overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 512
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _GRUStep(NamedTuple):
    """The hidden state after one byte, plus the intermediate activations needed for backpropagation."""

    state: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def initial_weights(
    hidden_size: int, n_languages: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. The leading axes are direction and gate (update, reset, candidate). Padding has zero
    input weights and receives no gradient, so the backward direction's initial state stays zero over padding.
    """
    input_weights = rng.normal(0, 0.3, (2, 3, 256, hidden_size))
    input_weights[:, 0] -= np.linspace(-1, 3, hidden_size)
    input_weights[:, :, PADDING] = 0
    return {
        "inputs": input_weights,
        "recurrent": rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 1 / hidden_size**0.5, (2, n_languages, hidden_size)),
        "bias": np.zeros((n_languages, 1)),
    }


def _run_gru(
    weights: Weights, direction: int, byte_ids: np.ndarray
) -> Iterator[_GRUStep]:
    """Yield the GRU steps for one direction over ``byte_ids``, which is indexed by position and window."""
    input_weights = weights["inputs"][direction]
    recurrent_weights = weights["recurrent"][direction]
    state = np.zeros((byte_ids.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_bytes in byte_ids[_DIRECTIONS[direction]]:
        gate_inputs = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        prev_state = state
        gate_inputs[:2] += hidden_proj[:2]
        update, reset = sigmoid(gate_inputs[:2])
        gate_inputs[2] += reset * hidden_proj[2]
        candidate = np.tanh(gate_inputs[2], out=gate_inputs[2])
        state = candidate - prev_state
        state *= update
        state += prev_state
        yield _GRUStep(state, prev_state, update, reset, hidden_proj[2], candidate)


def _classify_positions(
    weights: Weights, byte_ids: np.ndarray, steps_by_direction: list[Iterable[_GRUStep]]
) -> np.ndarray:
    """Return softmax probabilities indexed by position, language and window, with padding masked to zero."""
    logits = np.tile(weights["bias"], (len(byte_ids), 1, byte_ids.shape[1]))
    for order, output_weights, steps in zip(
        _DIRECTIONS, weights["output"], steps_by_direction
    ):
        for step_logits, step in zip(logits[order], steps):
            step_logits += output_weights @ step.state.T
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= ((byte_ids != PADDING) / probs.sum(axis=1))[:, None]
    return probs


def position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Run the network on byte windows and return probabilities indexed by position, language and window."""
    byte_ids = np.ascontiguousarray(windows.T)
    return _classify_positions(
        weights,
        byte_ids,
        [_run_gru(weights, direction, byte_ids) for direction in (0, 1)],
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy between each position's prediction and its window's label, using
    backpropagation through time."""
    byte_ids = np.ascontiguousarray(windows.T)
    valid_mask = byte_ids != PADDING
    steps_by_direction = [
        list(_run_gru(weights, direction, byte_ids)) for direction in (0, 1)
    ]
    d_logits = _classify_positions(weights, byte_ids, steps_by_direction)
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= int(valid_mask.sum())

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"][:, 0] = d_logits.sum(axis=(0, 2))
    unique_bytes = np.unique(byte_ids[valid_mask])
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, steps_by_direction)):
        recurrent_transposed = weights["recurrent"][direction].transpose(0, 2, 1).copy()
        d_state = np.zeros_like(steps[0].state)
        d_gate_inputs = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
        for t in reversed(range(len(steps))):
            step, d_step_logits = steps[t], d_logits[order][t]
            grads["output"][direction] += d_step_logits @ step.state
            d_state += d_step_logits.T @ weights["output"][direction]
            d_candidate = d_state * step.update
            d_gate_inputs[0, t] = (
                d_candidate * (step.candidate - step.before) * (1 - step.update)
            )
            d_gate_inputs[2, t] = d_candidate * (1 - step.candidate**2)
            d_candidate_proj = d_gate_inputs[2, t] * step.reset
            d_gate_inputs[1, t] = d_candidate_proj * step.recalled * (1 - step.reset)
            d_hidden_proj = np.stack(
                [d_gate_inputs[0, t], d_gate_inputs[1, t], d_candidate_proj]
            )
            grads["recurrent"][direction] += step.before.T @ d_hidden_proj
            d_state += (d_hidden_proj @ recurrent_transposed).sum(axis=0) - d_candidate
        one_hot = (unique_bytes[:, None] == byte_ids[order].ravel()).astype(
            d_gate_inputs.dtype
        )
        grads["inputs"][direction][:, unique_bytes] = one_hot @ d_gate_inputs.reshape(
            3, byte_ids.size, -1
        )
    return grads


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        windows, window_counts = byte_windows(texts, WINDOW_BYTES)
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        window_scores = np.hstack(
            [
                position_probabilities(self.weights, batch).sum(axis=0)
                for batch in batches
            ]
        )
        pooled = np.add.reduceat(
            window_scores.astype(np.float64), run_offsets(window_counts), axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[pooled.argmax(axis=0)]
        scores = pooled.max(axis=0) / np.maximum(pooled.sum(axis=0), 1e-9)
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, scores, 0.0),
        }


def _allocate_quotas(doc_counts: dict[str, int], total: float) -> dict[str, float]:
    """Split ``total`` evenly across languages, redistributing any quota that rare languages cannot fill."""
    quotas = {}
    for language in sorted(doc_counts, key=lambda name: (doc_counts[name], name)):
        quotas[language] = total / (len(doc_counts) - len(quotas))
        total -= min(doc_counts[language], quotas[language])
    return quotas


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    excerpt_chars: int = 1024,
    hidden_size: int = 16,
    steps: int = 300,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. ``doc_id`` is used only for sampling.

    Training uses at most ``sample_size`` documents, balanced across languages, and takes an excerpt of at most
    ``excerpt_chars`` characters from a random offset in each. Rows with a null language or no letters are ignored, and
    duplicate rows count once. If no rows remain, the model has no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    valid_docs = docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageModel((), {})

    offset = F.pmod(
        F.xxhash64("doc_id"), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    ).cast("int")
    excerpt = (
        F.substring("text", offset + 1, excerpt_chars).cast("binary").alias("excerpt")
    )
    scaled_counts = {
        language: doc_counts[language] * sample_size / quota
        for language, quota in _allocate_quotas(doc_counts, sample_size).items()
    }
    population = F.create_map(
        *[F.lit(value) for pair in scaled_counts.items() for value in pair]
    )[F.col("lang")]
    sample = bounded_sample(
        valid_docs.select("doc_id", "lang", excerpt), sample_size, population, seed
    ).collect()

    languages = tuple(sorted({row.lang for row in sample}))
    labels = np.array([languages.index(row.lang) for row in sample])
    lengths = np.array([len(row.excerpt) for row in sample], np.int64)
    padding = bytes([PADDING]) * WINDOW_BYTES
    data = np.frombuffer(b"".join(row.excerpt + padding for row in sample), np.uint8)
    excerpt_starts = run_offsets(lengths + WINDOW_BYTES)
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        indices = rng.integers(len(sample), size=batch_size)
        window_starts = excerpt_starts[indices] + rng.integers(
            np.maximum(lengths[indices] - WINDOW_BYTES // 4, 1)
        )
        return compute_gradients(
            weights,
            data[window_starts[:, None] + np.arange(WINDOW_BYTES)],
            labels[indices],
        )

    init_weights = initial_weights(hidden_size, len(languages), rng)
    return LanguageModel(
        languages,
        minimise_with_adam(
            init_weights, compute_batch_gradients, steps if sample else 0, rate=0.03
        ),
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(model.predict, "lang_pred string, score double", "text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its pooled probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first. All rows are kept, including duplicates, and existing columns with these two
    names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, without modifying them."""
    prediction = _predict_language(model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
