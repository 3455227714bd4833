"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. A learned layer encodes each passage, gated
attention weights the encodings, and a logistic output scores their weighted sum. Attention learns which passages
determine the label, so a low-quality passage is not averaged out by the surrounding prose. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.llm.arrays import (
    PADDING,
    byte_windows,
    run_ids,
    concat_ranges,
    run_offsets,
)
from viewmart.llm.rows import broadcast_if_small, with_struct_fields
from viewmart.llm.tasks import apply_text_udf
from viewmart.llm.training import Weights, bounded_sample, minimise_with_adam, sigmoid

PASSAGE_BYTES = 512
N_FEATURES = 2 * 256 + 3
_PASSAGES_PER_BATCH = 512
_WEIGHT_DECAY = 1e-3


def passage_features(passages: np.ndarray) -> np.ndarray:
    """Compute a feature vector for each row of bytes: square roots of the relative frequencies of each byte and of
    256 trigram hash buckets, the ratios of distinct 3-grams and 8-grams, and the non-padding fraction of the row.
    """
    valid_mask = passages != PADDING
    lengths = np.maximum(valid_mask.sum(axis=1, keepdims=True), 1).astype(np.float32)
    row_offsets = 256 * np.arange(len(passages))[:, None]

    def hash_ngrams(width: int) -> np.ndarray:
        hashes = np.zeros(passages.shape, np.uint32)
        for offset in range(width):
            hashes[:, : PASSAGE_BYTES - offset] += passages[:, offset:]
            hashes *= np.uint32(0x9E3779B1)
        return hashes * valid_mask

    def sqrt_freqs(buckets: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            (row_offsets + buckets)[valid_mask], minlength=256 * len(passages)
        )
        return np.sqrt(counts.reshape(-1, 256).astype(np.float32) / lengths)

    def distinct_ratio(hashes: np.ndarray) -> np.ndarray:
        return (
            np.count_nonzero(np.diff(np.sort(hashes)), axis=1, keepdims=True) / lengths
        )

    trigrams = hash_ngrams(3)
    parts = [
        sqrt_freqs(passages),
        sqrt_freqs(trigrams >> 24),
        distinct_ratio(trigrams),
        distinct_ratio(hash_ngrams(8)),
        lengths / PASSAGE_BYTES,
    ]
    return np.hstack(parts, dtype=np.float32)


def _extract_bag_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of all passages and the passage count of each text."""
    passages, counts = byte_windows(texts, PASSAGE_BYTES)
    batches = np.array_split(passages, len(passages) // _PASSAGES_PER_BATCH + 1)
    return np.vstack([passage_features(batch) for batch in batches]), counts


class AttentionOutput(NamedTuple):
    """Forward pass outputs. ``score`` and ``pooled`` have one row per bag; the rest have one row per passage."""

    score: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray


def initial_weights(
    hidden_size: int, prior: float, rng: np.random.Generator
) -> Weights:
    """Initialise the weights so that the network predicts ``prior`` for every bag."""
    return {
        "encoder": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, hidden_size)),
        "encoder_bias": np.zeros(hidden_size),
        "content": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "attention": rng.normal(0, hidden_size**-0.5, hidden_size),
        "output": np.zeros(hidden_size),
        "output_bias": np.log([prior / (1 - prior)]),
    }


def apply_attention(
    weights: Weights, features: np.ndarray, counts: np.ndarray
) -> AttentionOutput:
    bag_offsets = run_offsets(counts)
    bag_ids = run_ids(counts)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_offsets)[bag_ids])
    attention /= np.add.reduceat(attention, bag_offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return AttentionOutput(score, pooled, attention, encoded, content, gate)


def compute_gradients(
    weights: Weights, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    forward = apply_attention(weights, features, counts)
    bag_ids = run_ids(counts)
    d_output = (forward.score - labels) / len(labels)
    d_encoded = (forward.attention * d_output[bag_ids])[:, None] * weights["output"]
    d_logits = (d_encoded * (forward.encoded - forward.pooled[bag_ids])).sum(axis=1)
    d_gated = d_logits[:, None] * weights["attention"] * forward.gate
    d_content = d_gated * (1 - forward.content**2)
    d_gate = d_gated * forward.content * (1 - forward.gate)
    d_encoder = (
        d_encoded + d_content @ weights["content"].T + d_gate @ weights["gate"].T
    ) * (1 - forward.encoded**2)
    return {
        "encoder": features.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": forward.encoded.T @ d_content,
        "gate": forward.encoded.T @ d_gate,
        "attention": d_logits @ (forward.content * forward.gate),
        "output": d_output @ forward.pooled,
        "output_bias": d_output.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features, counts = _extract_bag_features(texts)
        forward = apply_attention(
            self.weights, (features - self.centre) / self.spread, counts
        )
        top_passage_idx = np.lexsort((-forward.attention, run_ids(counts)))[
            run_offsets(counts)
        ]
        return {
            "score": forward.score,
            "n_passages": counts,
            "key_passage": top_passage_idx - run_offsets(counts),
        }


def _build_training_bags(texts: pa.Array, most_passages: int) -> dict[str, list[bytes]]:
    features, counts = _extract_bag_features(texts)
    bags = np.split(features.astype(np.float16), run_offsets(counts)[1:])
    return {"bag": [bag[:: -(-len(bag) // most_passages)].tobytes() for bag in bags]}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    most_passages: int = 32,
    hidden_size: int = 32,
    steps: int = 800,
    batch_size: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id, label``; 1 is good, 0 is bad) from the ``text`` of ``docs``.

    Training uses at most ``sample_size`` labelled documents and at most ``most_passages`` evenly spaced passages per
    document. Other label values, null ids and labels with no matching document are ignored. Duplicate rows count once,
    and a document with both labels is an example of both classes. With no examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, sample_size, valid_labels.count(), seed),
        sample_size,
    )
    bag_col = apply_text_udf(
        partial(_build_training_bags, most_passages=most_passages), "bag binary", "text"
    )
    examples = with_struct_fields(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), bag_col
    ).drop("text")
    sample = sorted(
        bounded_sample(examples, sample_size, 1, seed).select("bag", "label").collect()
    )

    rng = np.random.default_rng(seed)
    targets = np.array([label for _, label in sample], np.float32)
    init_weights = initial_weights(
        hidden_size, (targets.sum() + 1) / (len(targets) + 2), rng
    )
    if not sample:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), init_weights)
    features = np.frombuffer(b"".join(bag for bag, _ in sample), np.float16).reshape(
        -1, N_FEATURES
    )
    counts = np.array([len(bag) // features[0].nbytes for bag, _ in sample])
    bag_offsets = run_offsets(counts)
    mean = features.mean(axis=0, dtype=np.float32)
    # The 0.05 floor stops bytes that were rare in training from dominating the standardised features at inference.
    scale = (
        np.sqrt(np.abs(np.square(features).mean(axis=0, dtype=np.float32) - mean**2))
        + 0.05
    )

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_idx = rng.integers(len(counts), size=batch_size)
        batch_features = (
            features[concat_ranges(bag_offsets[batch_idx], counts[batch_idx])] - mean
        ) / scale
        gradients = compute_gradients(
            weights, batch_features, counts[batch_idx], targets[batch_idx]
        )
        return gradients | {
            "encoder": gradients["encoder"] + _WEIGHT_DECAY * weights["encoder"]
        }

    return QualityModel(
        mean,
        scale,
        minimise_with_adam(init_weights, compute_batch_gradients, steps, rate=0.005),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is good), ``n_passages`` and ``key_passage`` (the
    zero-based index of the passage with the highest attention weight, taking the first on ties).

    Null or empty text is treated as one empty passage. All rows are returned, including duplicates, and existing
    columns with these names are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            model.predict, "score double, n_passages long, key_passage long", "text"
        ),
    )
