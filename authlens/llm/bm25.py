"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from authlens.llm.arrays import (
    Batches,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from authlens.llm.texts import (
    count_term_frequencies,
    split_batches_by_size,
    to_utf8_bytes,
)
from authlens.llm.tokenization import WordBatch

# A posting is a uint32: term id in the high bits, saturated term frequency in the low bits.
TERM_BITS, IMPACT_BITS = 20, 12
_MAX_IMPACT = (1 << IMPACT_BITS) - 1
# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75
_TERMS_PER_ROW = 1 << 13


def _count_terms_per_text(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices = np.repeat(np.arange(len(words.per_text)), words.per_text)
    return count_term_frequencies(doc_indices, words.hashes, TERM_BITS)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus totals, plus document frequency and IDF for each term in a fixed-size hash space."""

    n_texts: int
    n_words: int
    n_bytes: int
    frequencies: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        schema = "part int, counts array<long>"
        partials = (
            docs.select("text")
            .mapInArrow(_compute_partial_counts, schema)
            .groupBy("part")
        )
        merged = partials.applyInArrow(_merge_partial_counts, schema).toArrow()
        counts = np.zeros((1 << TERM_BITS) + _TERMS_PER_ROW, np.int64)
        for part, values in zip(*columns_to_numpy(merged, "part", "counts")):
            counts.reshape(-1, _TERMS_PER_ROW)[part] = values
        doc_freqs, (n_texts, n_words, n_bytes) = (
            counts[: 1 << TERM_BITS],
            counts[-3:].tolist(),
        )
        idf = np.log((n_texts - doc_freqs + 0.5) / (doc_freqs + 0.5))
        # Ignore terms in only one document (no other match) or in most (not discriminative).
        idf = np.where(doc_freqs > 1, np.maximum(idf, 0), 0).astype(np.float32)
        return cls(n_texts, n_words, n_bytes, doc_freqs, idf)

    def postings(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all postings, and each document's posting count and top-weighted term (or -1)."""
        doc_indices, terms, counts = _count_terms_per_text(words)
        idf = self.idf.take(terms)
        nonzero = np.flatnonzero(idf)
        doc_indices = doc_indices[nonzero]
        terms = terms[nonzero]
        counts = counts[nonzero]
        length_norm = _K1 * (
            1 - _B + _B * words.per_text * self.n_texts / max(self.n_words, 1)
        )
        impacts = np.ceil(_MAX_IMPACT * counts / (counts + length_norm[doc_indices]))
        top_terms = np.full(len(words.per_text), -1)
        np.maximum.at(
            top_terms,
            doc_indices,
            (impacts * idf[nonzero]).astype(np.int64) << TERM_BITS | terms,
        )
        top_terms[top_terms >= 0] &= (1 << TERM_BITS) - 1
        postings = (terms << IMPACT_BITS).astype(np.uint32) | impacts.astype(np.uint32)
        return postings, np.bincount(doc_indices, minlength=len(top_terms)), top_terms


def _compute_partial_counts(batches: Batches) -> Batches:
    """Yield a partition's document frequencies and three totals, one sparse row per term range."""
    counts = np.zeros((1 << TERM_BITS) + _TERMS_PER_ROW, np.int64)
    for batch in split_batches_by_size(batches):
        words = WordBatch(to_utf8_bytes(batch["text"]))
        np.add.at(counts, _count_terms_per_text(words)[1], 1)
        counts[-3:] += len(batch), len(words.hashes), words.texts.sizes.sum()
    for part, values in enumerate(counts.reshape(-1, _TERMS_PER_ROW)):
        if len(nonzero := np.flatnonzero(values)):
            sparse = values[nonzero] * _TERMS_PER_ROW + nonzero
            yield pa.record_batch(
                {"part": pa.array([part], pa.int32()), "counts": [sparse]}
            )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_TERMS_PER_ROW, np.int64)
    for batch in batches:
        counts, terms = np.divmod(batch["counts"].flatten().to_numpy(), _TERMS_PER_ROW)
        np.add.at(total, terms, counts)
    yield pa.record_batch({"part": batch["part"][:1], "counts": [total]})


class InvertedIndex:
    """Posting lists for one shard, where queries are built from the shard's own documents."""

    def __init__(
        self, postings: np.ndarray, postings_per_doc: np.ndarray, idf: np.ndarray
    ):
        self._postings = postings
        self._offsets = lengths_to_offsets(postings_per_doc)
        self._idf = idf
        doc_indices = np.repeat(
            np.arange(len(postings_per_doc), dtype=np.uint64), postings_per_doc
        )
        by_term = np.sort(postings.astype(np.uint64) << 32 | doc_indices).astype(
            "<u8", copy=False
        )
        self._owners, self._sorted = by_term.view("<u4").reshape(-1, 2).T
        terms = self._sorted >> IMPACT_BITS
        starts, lengths = runs(terms)
        self._lists = np.zeros((1 << TERM_BITS, 2), np.int32)
        self._lists[terms[starts]] = np.column_stack([starts, lengths])

    def query_of(self, doc_index: int) -> np.ndarray:
        """Return the terms a document shares with others in the shard, highest weight first."""
        postings = self._postings[
            self._offsets[doc_index] : self._offsets[doc_index + 1]
        ]
        postings = postings[self._lists[postings >> IMPACT_BITS, 1] > 1]
        terms = postings >> IMPACT_BITS
        return terms[
            np.argsort(-self._idf[terms] * (postings & _MAX_IMPACT), kind="stable")
        ]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every document in the shard for the query terms."""
        starts, lengths = self._lists[terms].T
        hits = concat_ranges(starts, lengths)
        weights = np.repeat(self._idf[terms], lengths) * (
            self._sorted[hits] & _MAX_IMPACT
        )
        totals = np.bincount(self._owners[hits], weights, len(self._offsets) - 1)
        return totals * ((_K1 + 1) / _MAX_IMPACT)
