"""Size-bounded sampling for fitting classifiers and indexes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import Batches
from authlens.llm.steps import step_table
from authlens.llm.texts import (
    TextBuffer,
    hash_ngrams,
    split_batches_by_size,
    to_utf8_bytes,
)
from authlens.operators.ordering import top_n_per_key

_SHINGLE_WORDS = 5


def sample_by_hash(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Return the ``limit`` of ``row_count`` rows whose unique ``key`` has the smallest hash."""
    # Pre-filter rows that are very unlikely to qualify, or every task would emit its own top N.
    fraction = (2 * limit + 100) / max(row_count, 1)
    candidates = df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(F.xxhash64(key), key).limit(limit)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of up to ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and ids with conflicting
    labels, are dropped. Texts are deduplicated by label and MinHash, so that a large group of exact
    or near duplicates cannot make its ordinary words look predictive.
    """
    valid_labels = step_table(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        valid_labels, "doc_id", valid_labels.count(), max_examples
    )
    hashed_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .mapInArrow(_with_min_hash, "text string, label int, min_hash long")
    )
    deduplicated = top_n_per_key(
        hashed_docs, ["min_hash", "label"], [F.xxhash64("text")], 1
    )
    return step_table(deduplicated)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _with_min_hash(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        texts = TextBuffer(to_utf8_bytes(batch["text"]))
        starts, ends = texts.words()
        min_hashes = texts.xxh64(texts.starts, texts.starts + texts.sizes)
        shingles = hash_ngrams(
            texts.owners(starts), texts.hashes(starts, ends), _SHINGLE_WORDS
        )
        np.minimum.at(min_hashes, *shingles)
        yield batch.append_column("min_hash", pa.array(min_hashes.view(np.int64)))
