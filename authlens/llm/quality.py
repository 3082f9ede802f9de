"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates, and its L1
term keeps most weights at exactly zero. Shards of the training sample are trained in parallel from
a shared state, and their updates are averaged after every epoch. Scoring is one sparse dot product
per document and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import columns_to_numpy, splitmix64
from authlens.llm.steps import CachedBroadcast
from authlens.llm.texts import (
    LETTERS_OR_SYMBOLS,
    TextBuffer,
    hash_ngrams,
    count_term_frequencies,
    split_batches_by_size,
    to_utf8_bytes,
)
from authlens.llm.training import sample_labelled_documents, sigmoid

_MAX_SHAPE_LENGTH = 16


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``longest`` words, hashed to ``2 ** bits`` features, plus a bias feature.

    Case is preserved and a run of symbols counts as a word, since both are strong quality signals.
    Each word also contributes a shape feature (its length, and whether it repeats either of the two
    preceding words), which helps the model generalise to words unseen in training.
    """

    longest: int = 2
    bits: int = 18

    @property
    def bias(self) -> int:
        return 1 << self.bits

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, feature, value) entries, sorted and L2-normalised by text."""
        texts = TextBuffer(to_utf8_bytes(column))
        starts, ends = texts.words(LETTERS_OR_SYMBOLS)
        text_ids, word_hashes = texts.owners(starts), texts.hashes(starts, ends)
        shapes = np.minimum(ends - starts, _MAX_SHAPE_LENGTH).view(np.uint64)
        for lag in (1, 2):
            shapes[lag:][
                (word_hashes[lag:] == word_hashes[:-lag])
                & (text_ids[lag:] == text_ids[:-lag])
            ] = 0
        ngrams = (
            hash_ngrams(text_ids, word_hashes, n) for n in range(2, self.longest + 1)
        )
        terms = zip((text_ids, word_hashes), (text_ids, splitmix64(shapes)), *ngrams)
        text_ids, features, counts = count_term_frequencies(
            *map(np.concatenate, terms), self.bits
        )
        return (
            text_ids,
            features,
            np.sqrt(counts / np.bincount(text_ids, counts)[text_ids]),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimiser.

    The state has two rows: adjusted gradient sums (``z``) and sums of squared gradients (``n``).
    """

    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[0, features], state[1, features] = (
            z + gradient - sigma * weights,
            updated_n,
        )


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        text_ids, features, values = self.features.of(column)
        margins = np.bincount(text_ids, self.weights[features] * values, len(column))
        return sigmoid(margins + self.weights[self.features.bias])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    epochs: int = 3,
    shard_examples: int = 2500,
    features: NgramFeatures = NgramFeatures(),
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on at most ``max_examples`` of the ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Null and conflicting labels are dropped; with no examples, every text scores 0.5. Shard
    assignment and example order are derived from the texts, so training is deterministic.
    """
    examples = sample_labelled_documents(docs, labels, max_examples)
    n_shards = examples.count() // shard_examples + 1
    examples_by_shard = examples.groupBy(F.pmod("min_hash", F.lit(n_shards)))
    state = np.zeros((2, features.bias + 1))
    for _ in range(epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        updates = examples_by_shard.applyInArrow(
            lambda rows: _compute_shard_updates(broadcast_state, features, ftrl, rows),
            "feature long, z double, n double",
        )
        # Safe to collect: there is at most one row per feature.
        summed_updates = updates.groupBy("feature").agg(
            F.sum("z").alias("z"), F.sum("n").alias("n")
        )
        updated_features, *delta_sums = columns_to_numpy(
            summed_updates.toArrow(), "feature", "z", "n"
        )
        state[:, updated_features] += np.array(delta_sums) / n_shards
        broadcast_state.destroy()
    return QualityModel(features, ftrl.weights(state))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Set ``output_col`` to the predicted probability that the full ``text`` is high quality.

    Only ``text`` is used, and all rows and other columns are preserved. A null or empty text is
    scored on the bias alone, identical texts get the same score, and empty input produces empty
    output.
    """
    return docs.withColumn(output_col, _make_scoring_udf(docs, model)("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(_make_scoring_udf(docs, model)("text") >= threshold)


def _make_scoring_udf(docs: DataFrame, model: QualityModel):
    broadcast_model = CachedBroadcast(docs.sparkSession, lambda: model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        scores = [
            broadcast_model.value.probabilities(batch["text"]) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality


def _compute_shard_updates(
    initial_state: Broadcast,
    features: NgramFeatures,
    ftrl: FtrlOptimizer,
    examples: pa.Table,
) -> pa.Table:
    state = initial_state.value.copy()
    # MinHash values tend to be smaller for longer texts, so sort by the low bits to avoid length bias.
    hashes, labels = columns_to_numpy(examples, "min_hash", "label")
    shuffled = examples.take(np.lexsort((labels, hashes, hashes & 0xFFFFFFFF)))
    for batch in split_batches_by_size(shuffled.to_batches()):
        text_ids, indices, values = features.of(batch["text"])
        offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        for label, (start, end) in zip(batch["label"].to_pylist(), pairwise(offsets)):
            active_features = np.append(indices[start:end], features.bias)
            ftrl.learn(state, active_features, np.append(values[start:end], 1.0), label)
    delta = state - initial_state.value
    updated_features = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {
            "feature": updated_features,
            "z": delta[0, updated_features],
            "n": delta[1, updated_features],
        }
    )
