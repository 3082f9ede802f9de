"""Toxicity scoring using maximal-scoring segments, calibrated with extreme-value statistics.

A word's score is its log-odds of appearing in a toxic rather than a clean text, under a Dirichlet
prior (Monroe et al., 2008), minus a small penalty. The prior is centred on the estimate for the
word's stem, so a rare or unseen inflection of an insult still counts. Repeated words incur an extra
penalty, so repeating a weakly toxic word cannot make a text toxic.

All maximal segments of a text are found in one scan, so a short passage counts as much in a book as
in a comment. In clean text the number of segments that score at least S is about
``K * words * exp(-lambda * S)`` (Karlin and Altschul, 1990), which gives each passage a p-value. A
document's evidence is the summed surprisal of its passages, which a logistic curve maps to a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import (
    Batches,
    to_list_array,
    columns_to_numpy,
    lengths_to_offsets,
)
from authlens.llm.segments import find_maximal_segments
from authlens.llm.steps import CachedBroadcast
from authlens.llm.texts import (
    LETTERS,
    TextBuffer,
    hash_to_term_ids,
    split_batches_by_size,
    to_utf8_bytes,
)
from authlens.llm.training import sample_labelled_documents, sigmoid

# Scores are summed as fixed-point integers, so results do not depend on other texts in the batch.
_UNITS_PER_NAT = 1024
# Non-ASCII punctuation and whitespace, treated as word separators like their ASCII equivalents.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Stem (prefix) lengths in bytes. The estimate at each length is the prior for the next.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# A text adds one count to a stem per distinct word, capped so that long texts cannot dominate.
_MAX_VOTES = 8

_SCORES_SCHEMA = (
    "score double, evidence double,"
    " passages array<struct<first_word: long, n_words: long, log_odds: double, p_value: double>>"
)


class _StemLevel(NamedTuple):
    """Entry indices and term ids for one stem length. The last level holds whole words."""

    entries: np.ndarray
    terms: np.ndarray


class _WordEntries:
    """The words of a batch of texts, with one entry per distinct (text, word) pair."""

    def __init__(self, column: pa.Array, stem_bytes: tuple[int, ...], bits: int):
        normalised = pc.replace_substring_regex(column, _WIDE_PUNCTUATION, " ")
        texts = TextBuffer(to_utf8_bytes(pc.utf8_lower(normalised)))
        starts, ends = texts.words(LETTERS)
        self.owners, self._bits, hashes = (
            texts.owners(starts),
            bits,
            texts.hashes(starts, ends),
        )
        _, self.first_uses, self.entries = np.unique(
            hashes + self.owners.view(np.uint64), return_index=True, return_inverse=True
        )
        starts, ends, hashes = (
            values[self.first_uses] for values in (starts, ends, hashes)
        )
        # Stems use the upper half of the hash buckets, so they cannot collide with whole words.
        self.levels, term_bits = [], bits - 1
        for length in stem_bytes:
            entries = np.flatnonzero(ends - starts >= length)
            stem_hashes = texts.hashes(starts[entries], starts[entries] + length)
            self.levels.append(
                _StemLevel(
                    entries, 1 << term_bits | hash_to_term_ids(stem_hashes, term_bits)
                )
            )
        self.levels.append(
            _StemLevel(np.arange(len(starts)), hash_to_term_ids(hashes, term_bits))
        )

    def votes(
        self, level: _StemLevel, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cell index and capped count per (text, term) pair, and each entry's pair index."""
        text_indices = self.owners[self.first_uses[level.entries]]
        _, first_indices, pair_indices, pair_counts = np.unique_all(
            text_indices << self._bits | level.terms
        )
        cells = (
            labels[text_indices[first_indices]].astype(np.int64) << self._bits
            | level.terms[first_indices]
        )
        return cells, np.minimum(pair_counts, _MAX_VOTES).astype(np.int32), pair_indices


class _ScanResult(NamedTuple):
    """Word counts per text, and each maximal segment's text index, first word, length and score."""

    words: np.ndarray
    owner: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Clean and toxic counts for each hashed word and stem, plus calibration parameters."""

    counts: np.ndarray
    totals: np.ndarray
    prior: float
    caution: float
    word_cost: float
    repeat_cost: float
    stem_bytes: tuple[int, ...] = ()
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0
    log_loss: float = 0.0

    def log_odds(self, counts: np.ndarray, prior_log_odds: np.ndarray) -> np.ndarray:
        """Return posterior log-odds ratios, shrunk to the prior by up to ``caution`` standard errors."""
        totals = self.totals[:, None] + 1.0
        toxic_share = sigmoid(prior_log_odds + np.log(totals[1] / totals[0]))
        smoothed_counts = counts + self.prior * np.stack([1 - toxic_share, toxic_share])
        log_clean, log_toxic = np.log(smoothed_counts / totals)
        margin = self.caution * np.sqrt((1 / smoothed_counts).sum(axis=0))
        return np.clip(
            prior_log_odds,
            log_toxic - log_clean - margin,
            log_toxic - log_clean + margin,
        )

    def scan(
        self, column: pa.Array, training_labels: np.ndarray | None = None
    ) -> _ScanResult:
        """Find each text's maximal segments, using leave-one-out counts if labels are given."""
        bits = self.counts.shape[1].bit_length() - 1
        word_entries = _WordEntries(column, self.stem_bytes, bits)
        text_indices = word_entries.owners
        log_odds = np.zeros(len(word_entries.first_uses))
        for level in word_entries.levels:
            counts = self.counts.take(level.terms, axis=1)
            if training_labels is not None:
                cells, pair_counts, pair_indices = word_entries.votes(
                    level, training_labels
                )
                counts[
                    cells[pair_indices] >> bits, np.arange(len(pair_indices))
                ] -= pair_counts[pair_indices]
            log_odds[level.entries] = self.log_odds(counts, log_odds[level.entries])
        word_scores = (log_odds - np.clip(log_odds, 0, self.repeat_cost))[
            word_entries.entries
        ]
        word_scores[word_entries.first_uses] = log_odds
        quantized_scores = np.rint((word_scores - self.word_cost) * _UNITS_PER_NAT)
        first, last, score = find_maximal_segments(
            quantized_scores.astype(np.int64), text_indices
        )
        word_counts = np.bincount(text_indices, minlength=len(column))
        segment_text_indices = text_indices[first]
        first_word = first - lengths_to_offsets(word_counts)[segment_text_indices]
        return _ScanResult(
            word_counts,
            segment_text_indices,
            first_word,
            last - first + 1,
            score / _UNITS_PER_NAT,
        )

    def surprise(self, scan: _ScanResult) -> np.ndarray:
        """Return each segment's surprisal: its negative log p-value in clean text of equal length."""
        log_expected = (
            np.log(self.rate * scan.words[scan.owner]) - self.decay * scan.log_odds
        )
        # Clip to avoid underflow; in the far tail the p-value equals the expected count.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))

    def evidence(self, scan: _ScanResult) -> np.ndarray:
        """Return the total surprisal of each text's segments."""
        return np.bincount(scan.owner, self.surprise(scan), len(scan.words)).astype(
            np.float64
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    bits: int = 22,
    prior: float = 2.0,
    shrinkage: float = 2.0,
    word_penalty: float = 0.02,
    repeat_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Words and stems are hashed into ``2 ** bits`` buckets, which fixes the model size. ``prior`` is
    the pseudo-count, in texts, that smooths a word towards its stem and the shortest stem towards
    neutral. Stems are used only if they give a lower leave-one-out log loss than words alone.
    Penalties are in nats. Null and conflicting labels are dropped; without toxic examples no text
    is scored as toxic.
    """
    examples = sample_labelled_documents(docs, labels, max_examples)

    def count_terms(batches: Batches) -> Batches:
        counts = np.zeros((2, 1 << bits), np.int32)
        for batch in split_batches_by_size(batches):
            word_entries = _WordEntries(batch["text"], _STEM_LENGTHS, bits)
            for level in word_entries.levels:
                cells, pair_counts, _ = word_entries.votes(
                    level, *columns_to_numpy(batch, "label")
                )
                np.add.at(counts.ravel(), cells, pair_counts)
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "votes": counts.ravel()[cells]}
        )

    by_cell = examples.mapInArrow(count_terms, "cell int, votes int").groupBy("cell")
    cells, cell_counts = columns_to_numpy(
        by_cell.agg(F.sum("votes").cast("int").alias("n")).toArrow(), "cell", "n"
    )
    counts = np.zeros((2, 1 << bits), np.int32)
    counts.ravel()[cells] = cell_counts
    model = ToxicityModel(
        counts, counts.sum(axis=1), prior, shrinkage, word_penalty, repeat_penalty
    )
    candidates = (model, replace(model, stem_bytes=_STEM_LENGTHS))
    return min(
        (_calibrate_model(candidate, examples) for candidate in candidates),
        key=attrgetter("log_loss"),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``evidence`` and ``passages`` for each input row.

    ``passages`` lists every segment whose p-value is at most ``significance``, located by word
    offset (words are runs of letters and digits). Scores depend only on the full ``text``, so
    identical texts score the same and other columns are ignored. A null or empty text gets zero
    evidence and the lowest score. Ids may be null or duplicated. Empty input gives empty output.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, lambda: model)

    def score_batches(batches: Batches) -> Batches:
        model = broadcast_model.value
        for batch in split_batches_by_size(batches):
            scan = model.scan(batch["text"])
            evidence, p_values = model.evidence(scan), np.exp(-model.surprise(scan))
            is_significant = p_values <= significance
            fields = [column[is_significant] for column in (*scan[2:], p_values)]
            passages = pa.StructArray.from_arrays(
                fields, [*scan._fields[2:], "p_value"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(
                        model.intercept + model.slope * np.log1p(evidence)
                    ),
                    "evidence": evidence,
                    "passages": to_list_array(
                        passages,
                        np.bincount(scan.owner[is_significant], None, len(batch)),
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score_batches, f"doc_id long, {_SCORES_SCHEMA}")


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the segment score tail on clean examples, then the logistic curve on all examples."""
    broadcast_model = CachedBroadcast(examples.sparkSession, lambda: model)

    def compute_tail_stats(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            scan = broadcast_model.value.scan(
                batch["text"], *columns_to_numpy(batch, "label")
            )
            sums = {
                "words": scan.words.sum(),
                "found": len(scan.owner),
                "mass": scan.log_odds.sum(),
            }
            yield pa.record_batch(
                {name: [float(value)] for name, value in sums.items()}
            )

    clean_stats = examples.filter("label = 0").mapInArrow(
        compute_tail_stats, "words double, found double, mass double"
    )
    # Add one pseudo-segment scoring one nat to keep the estimates finite on any sample.
    n_words, n_segments, total_score = (
        1 + (total or 0) for total in clean_stats.groupBy().sum().first()
    )
    tail_params = {"decay": n_segments / total_score, "rate": n_segments / n_words}

    def compute_evidence(batches: Batches) -> Batches:
        fitted = replace(broadcast_model.value, **tail_params)
        for batch in split_batches_by_size(batches):
            evidence = fitted.evidence(
                fitted.scan(batch["text"], *columns_to_numpy(batch, "label"))
            )
            yield pa.record_batch({"label": batch["label"], "evidence": evidence})

    # Safe to collect to the driver: the sample is bounded and each row holds only two numbers.
    evidence_table = examples.mapInArrow(
        compute_evidence, "label int, evidence double"
    ).toArrow()
    evidence_table = evidence_table.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    evidence, labels = columns_to_numpy(evidence_table, "evidence", "label")
    intercept, slope = _fit_logistic_curve(np.log1p(evidence), labels)
    log_loss = np.logaddexp(
        0, (1 - 2 * labels) * (intercept + slope * np.log1p(evidence))
    ).sum()
    return replace(
        model, **tail_params, intercept=intercept, slope=slope, log_loss=log_loss
    )


def _fit_logistic_curve(
    values: np.ndarray, labels: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    """Fit intercept and slope by Newton's method, adding a clean, zero-evidence pseudo-example."""
    design = np.column_stack([np.ones(len(values) + 1), np.append(values, 0)])
    labels = np.append(labels, 0)
    weights = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * weights)
        weights -= step / max(1, np.abs(step).max())
    return weights
