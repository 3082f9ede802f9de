"""Pack documents into training sequences so that related texts share a context window.

Documents are partitioned into bounded-size shards by their highest-weighted term, with common terms
salted across as many shards as needed. Each shard builds a BM25 inverted index. A window starts
with a seed document and is filled with its highest-scoring unused neighbours. The document that
overflows is split, and its remainder seeds the next window, so only the last window of a shard can
be partially filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authlens.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_key,
    columns_to_numpy,
    lengths_to_offsets,
)
from authlens.llm.bm25 import CorpusStatistics, InvertedIndex
from authlens.llm.steps import CachedBroadcast
from authlens.llm.texts import split_batches_by_size, to_utf8_bytes
from authlens.llm.tokenization import TokenEncoder, WordBatch

_ENCODED_SCHEMA = "doc_id long, digest long, topic long, topic_texts long, ids binary, postings binary"
_PIECES_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, relevance double, ids binary"
)
# Estimated bytes per document in addition to its text, used to size shards.
_ROW_OVERHEAD_BYTES = 512
_INITIAL_QUERY_TERMS = 64
_FALLBACK_SCORE = -1e9


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the tokens into pieces of sequences.

    Returns one row per piece: ``doc_id``, ``row_id`` (distinguishes rows with the same id), ``start``
    (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (position
    in the sequence, contiguous from 0 up to ``window``), ``relevance`` (BM25 score against the
    window's seed) and ``ids`` (little-endian uint32). Every token belongs to exactly one piece.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are all
    packed, and duplicate texts share a window only if no other documents remain. Ties go to the
    earlier document in the shard. Other columns are ignored, and empty input produces empty output.
    ``tokenizer_file`` is read on the driver.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    id_type = np.min_scalar_type(max(end_id, *tokenizer.get_vocab().values()))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    corpus_stats = CorpusStatistics.of(texts)
    n_shards = (
        corpus_stats.n_bytes + corpus_stats.n_texts * _ROW_OVERHEAD_BYTES
    ) // shard_bytes + 1
    statistics = CachedBroadcast(docs.sparkSession, lambda: corpus_stats)
    encoder = CachedBroadcast(
        docs.sparkSession, partial(TokenEncoder, tokenizer.to_str())
    )

    n_salts = F.ceil(
        F.col("topic_texts") / max(1, math.ceil(corpus_stats.n_texts / n_shards / 4))
    )
    salt = F.pmod(F.xxhash64("doc_id", "digest"), n_salts)
    return (
        texts.mapInArrow(
            partial(_encode_batches, statistics, encoder, end_id, id_type),
            _ENCODED_SCHEMA,
        )
        .withColumn("shard", F.pmod(F.xxhash64("topic", salt), F.lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", "topic", "doc_id", "digest")
        .mapInArrow(
            partial(_pack_shards, statistics, id_type, window, 4 * shard_bytes),
            _PIECES_SCHEMA,
        )
    )


def _encode_batches(
    statistics: CachedBroadcast,
    encoder: CachedBroadcast,
    end_id: int,
    id_type: np.dtype,
    batches: Batches,
) -> Batches:
    corpus_stats = statistics.value
    for batch in split_batches_by_size(batches):
        words = WordBatch(to_utf8_bytes(batch["text"]))
        texts, (ids, lengths) = words.texts, encoder.value.encode(words)
        postings, posting_counts, topics = corpus_stats.postings(words)
        terminated_ids = np.insert(ids.astype(id_type), np.cumsum(lengths), end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": texts.xxh64(texts.starts, texts.starts + texts.sizes).view(
                    np.int64
                ),
                "topic": topics,
                "topic_texts": np.where(
                    topics < 0, corpus_stats.n_texts, corpus_stats.frequencies[topics]
                ),
                "ids": to_binary_array(terminated_ids, lengths + 1),
                "postings": to_binary_array(postings, posting_counts),
            }
        )


def _pack_shards(
    statistics: CachedBroadcast,
    id_type: np.dtype,
    window: int,
    max_bytes: int,
    batches: Batches,
) -> Batches:
    for shard, slices in groupby(split_batches_by_key(batches, "shard"), itemgetter(0)):
        base_row_id = base_sequence_id = shard << 32
        for rows in _rebatch_by_size((rows for _, rows in slices), max_bytes):
            ids, lengths = _decode_binary_column(rows["ids"], id_type)
            index = InvertedIndex(
                *_decode_binary_column(rows["postings"], np.uint32),
                statistics.value.idf,
            )
            pieces = np.array(
                list(
                    fill_windows(
                        index, lengths, *columns_to_numpy(rows, "digest"), window
                    )
                )
            )
            doc, start, length, sequence, offset = pieces[:, :5].astype(np.int64).T
            piece_starts = lengths_to_offsets(lengths)[doc] + start
            piece_tokens = [
                ids[first:end]
                for first, end in zip(piece_starts, piece_starts + length)
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc),
                    "row_id": base_row_id + doc,
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "relevance": pieces[:, 5],
                    "ids": to_binary_array(
                        np.concatenate(piece_tokens, dtype="<u4"), length
                    ),
                }
            )
            base_row_id = base_row_id + len(rows)
            base_sequence_id = base_sequence_id + sequence[-1] + 1


def fill_windows(
    index: InvertedIndex, lengths: np.ndarray, digests: np.ndarray, window: int
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Yield the (document, start, length, sequence, offset, relevance) of every piece."""
    used_penalty = np.zeros(len(lengths))
    neighbours, position = None, 0
    for _ in range(len(lengths)):
        doc, relevance = (
            next(neighbours) if position % window else (used_penalty.argmax(), 0.0)
        )
        used_penalty[doc], start, doc_length = -np.inf, 0, int(lengths[doc])
        while start < doc_length:
            sequence, offset = divmod(position, window)
            if not offset:
                neighbours = _iter_unused_neighbours(index, doc, used_penalty, digests)
                relevance = 0.0
            length = min(doc_length - start, window - offset)
            yield doc, start, length, sequence, offset, relevance
            start = start + length
            position = position + length


def _iter_unused_neighbours(
    index: InvertedIndex, seed: int, used_penalty: np.ndarray, digests: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Yield unused documents best first, adding more seed terms to the query when no matches remain."""
    terms = index.query_of(seed)
    n_query_terms = _INITIAL_QUERY_TERMS
    scores = used_penalty + index.scores(terms[:n_query_terms])
    doc = seed
    while True:
        scores[digests == digests[doc]] += _FALLBACK_SCORE
        scores[doc] = -np.inf
        while scores[doc := scores.argmax()] <= 0 and n_query_terms < len(terms):
            scores += index.scores(terms[n_query_terms : 2 * n_query_terms])
            n_query_terms *= 2
        yield doc, max(scores[doc], 0.0)


def _rebatch_by_size(slices: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Yield a shard as one batch, or as several if it reaches ``max_bytes``.

    Identical rows can skew a shard, because hash partitioning cannot spread them out.
    """
    buffered: list[pa.RecordBatch] = []
    for rows in slices:
        buffered.append(rows)
        if sum(batch.nbytes for batch in buffered) >= max_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _decode_binary_column(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    buffers = column.to_pylist()
    values = np.frombuffer(b"".join(buffers), dtype)
    return (
        values,
        np.fromiter(map(len, buffers), np.int64, len(buffers)) // values.itemsize,
    )
