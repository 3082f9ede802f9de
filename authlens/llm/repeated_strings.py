"""Exact substring deduplication: remove fixed-length substrings found in an earlier document.

A full suffix array is many times larger than the corpus, so it is built per bucket, and only for
buckets that can contain a duplicate:

1. Each sliding window is bucketed by its minimizer (its lowest-ranked q-gram), so equal windows
   share a bucket. Consecutive windows with the same minimizer form one *context*, which is shuffled
   as a single small row.
2. A context that is the only one in its bucket contains no duplicate. Identical contexts, matched
   on the minimizer hash and the XXH64 of their bytes, are represented by the earliest occurrence.
3. The remaining contexts are joined back to their bytes, and their buckets are refined by
   :mod:`authlens.llm.suffix_buckets` until each contains only equal windows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    merge_spans,
    columns_to_numpy,
    is_run_start,
    concat_ranges,
    runs,
    splitmix64,
    stable_argsort,
    rebatch_by_group,
)
from authlens.llm.documents import document_key_columns
from authlens.llm.steps import step_table
from authlens.llm.suffix_buckets import find_equal_prefix_buckets
from authlens.llm.texts import TextBuffer, split_batches_by_size, to_utf8_bytes
from authlens.operators.joins import flag_matches, join_summary, union_by_name

_DOCUMENT_KEY = ["place", "variant"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "length"]
_CONTEXT_COLUMNS = ["bucket", "digest", *_SPAN_COLUMNS, "state"]
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>"

# Context states: the only one seen in its bucket so far (_ALONE), sharing its bucket (_IN_COMPANY),
# or a duplicate of an earlier context (_COPY). _WITNESS is a marker row, not a context: it tells
# the task processing a bucket that the bucket has other contexts elsewhere.
_ALONE, _WITNESS, _IN_COMPANY, _COPY = range(4)
_BUCKET_BITS = 46
_STRIP_BITS = 15
_PERIODS_PER_CONTEXT = 64


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, max_bucket_bytes: int = 3 << 19
) -> DataFrame:
    """Remove every ``length``-byte UTF-8 substring that occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes, which may
    end mid-character) and ``removed`` (``start`` and ``length`` of each maximal span). Substrings
    never cross document boundaries and are matched against the original input. Null text is treated
    as empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Other columns are ignored, and empty input gives empty output.

    Refining a bucket needs about 70 times its size in memory, so buckets over ``max_bucket_bytes``
    are grouped by whole window instead. This threshold does not affect the result.
    """
    if not 1 <= length <= 1 << (_STRIP_BITS - 1):
        raise ValueError(f"length lies between 1 and {1 << (_STRIP_BITS - 1)} bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), *document_key_columns(docs), "text"
    )
    # A context known to share its bucket only needs to be co-located with its duplicates, and a
    # known duplicate can go to any partition.
    partition_key = F.expr(
        f"decode(state, {_IN_COMPANY}, digest, {_COPY}, place, bucket)"
    )
    contexts = step_table(
        texts.mapInArrow(
            partial(_extract_contexts, length=length),
            _long_columns_ddl(_CONTEXT_COLUMNS),
        )
        .repartition(partition_key)
        .sortWithinPartitions("bucket")
        .mapInArrow(_resolve_context_buckets, _long_columns_ddl(_CONTEXT_COLUMNS))
        .drop("digest")
    )
    candidate_spans = _collect_spans_per_document(
        contexts.filter(F.col("state") == _IN_COMPANY), "start", "length", "bucket"
    )
    snippets = step_table(
        texts.join(candidate_spans, _DOCUMENT_KEY).mapInArrow(
            _extract_snippets,
            f"{_long_columns_ddl([*_SPAN_COLUMNS, 'bucket'])}, bytes binary",
        )
    )
    bucket_sizes = snippets.groupBy("bucket").agg(F.sum("length").alias("size"))
    oversized_buckets = step_table(
        bucket_sizes.filter(F.col("size") > max_bucket_bytes)
    )
    snippets = flag_matches(snippets, oversized_buckets, ["bucket"], "crowded")
    refined_spans = (
        snippets.filter("NOT crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_by_refinement, length=length),
            _long_columns_ddl(_SPAN_COLUMNS),
        )
    )
    duplicate_spans = contexts.filter(F.col("state") == _COPY).select(*_SPAN_COLUMNS)
    spans = union_by_name(
        duplicate_spans,
        refined_spans,
        _find_repeats_by_window(snippets.filter("crowded"), length),
    )
    texts_with_spans = texts.join(
        _collect_spans_per_document(spans, "start", "length"), _DOCUMENT_KEY, "left"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _collect_spans_per_document(spans: DataFrame, *fields: str) -> DataFrame:
    # Repartition first: the spans are unordered, so map-side aggregation would save nothing.
    span_list = F.collect_list(F.struct(*fields)).alias("spans")
    return spans.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY).agg(span_list)


def _find_minimizers(
    texts: TextBuffer, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the minimizer changes, and of those minimizers."""
    grams = texts.eight_grams()
    grams_per_window = length - gram_size + 1
    position_mask = (1 << _STRIP_BITS) - 1
    positions = np.arange(position_mask + 1, dtype=np.uint32)
    results = [np.empty((2, 0), np.int64)]
    for start in range(
        0, len(grams) - grams_per_window + 1, len(positions) - grams_per_window + 1
    ):
        strip = grams[start : start + len(positions)] << 8 * max(0, 8 - gram_size)
        ranks = (strip * 0x9E3779B97F4A7C15 >> (32 + _STRIP_BITS)).astype(np.uint32)
        minima = ranks << _STRIP_BITS | positions[: len(ranks)]
        width = 1
        while step := min(width, grams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = np.flatnonzero(is_run_start(minima))
        results.append(start + np.array([windows, minima[windows] & position_mask]))
    windows, minimizers = np.hstack(results)
    is_change = is_run_start(minimizers)
    return windows[is_change], minimizers[is_change]


def _extract_contexts(batches: Batches, length: int) -> Batches:
    gram_size = min(32, max(1, 2 * length // 5))
    for batch in split_batches_by_size(batches):
        texts = TextBuffer(to_utf8_bytes(batch["text"]))
        windows, minimizers = _find_minimizers(texts, length, gram_size)
        doc_idx = np.maximum(np.searchsorted(texts.starts, minimizers, "right") - 1, 0)
        starts = np.maximum(windows, texts.starts[doc_idx])
        ends = np.append(windows, len(texts.data))[1:] + (length - 1)
        ends = np.minimum(ends, (texts.starts + texts.sizes)[doc_idx])
        is_valid = ends - starts >= length
        doc_idx, minimizers, starts, ends = (
            doc_idx[is_valid],
            minimizers[is_valid],
            starts[is_valid],
            ends[is_valid],
        )
        midpoints = minimizers + gram_size // 2
        gram_hashes = texts.hashes(minimizers, midpoints) * 3 + texts.hashes(
            midpoints, minimizers + gram_size
        )
        buckets = (splitmix64(gram_hashes) >> (64 - _BUCKET_BITS)).view(np.int64)
        # Periodic text repeats the same minimizer, so merge its contexts in bounded groups.
        run_starts, run_lengths = runs(doc_idx, buckets)
        is_group_start = (
            concat_ranges(np.zeros_like(run_starts), run_lengths) % _PERIODS_PER_CONTEXT
            == 0
        )
        doc_idx, starts, ends = (
            doc_idx[is_group_start],
            starts[is_group_start],
            ends[np.roll(is_group_start, -1)],
        )
        columns = [
            buckets[is_group_start],
            texts.xxh64(starts, ends).view(np.int64),
            *(column[doc_idx] for column in columns_to_numpy(batch, *_DOCUMENT_KEY)),
            starts - texts.starts[doc_idx],
            ends - starts,
            np.full(len(starts), _ALONE),
        ]
        contexts = _mark_duplicate_contexts(pa.record_batch(columns, _CONTEXT_COLUMNS))
        yield contexts
        buckets, states = columns_to_numpy(contexts, "bucket", "state")
        shared_buckets = np.unique(buckets[states == _IN_COMPANY])
        zero_columns = [np.zeros_like(shared_buckets)] * (len(columns) - 2)
        yield pa.record_batch(
            [shared_buckets, *zero_columns, np.full_like(shared_buckets, _WITNESS)],
            _CONTEXT_COLUMNS,
        )


def _mark_duplicate_contexts(contexts: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicates and contexts that share a bucket, among rows not yet flagged as duplicates.

    This also runs before the shuffle to limit skew: however common a bucket or context is, a task
    receives at most one document's rows for it from each input batch.
    """
    buckets, digests, doc_order, states = columns_to_numpy(
        contexts, "bucket", "digest", "place", "state"
    )
    bucket_order = stable_argsort(buckets)
    _, sizes = runs(buckets[bucket_order])
    candidates = bucket_order[np.repeat(sizes > 1, sizes)]
    candidates = candidates[
        np.lexsort((doc_order[candidates], digests[candidates], buckets[candidates]))
    ]
    starts, sizes = runs(buckets[candidates], digests[candidates])
    is_duplicate = doc_order[candidates] > np.repeat(
        doc_order[candidates[starts]], sizes
    )
    distinct = candidates[~is_duplicate]
    _, sizes = runs(buckets[distinct])
    colliding = distinct[np.repeat(sizes > 1, sizes) & (states[distinct] != _WITNESS)]
    states = states.copy()
    states[candidates[is_duplicate]], states[colliding] = _COPY, _IN_COMPANY
    return contexts.set_column(
        _CONTEXT_COLUMNS.index("state"), "state", pa.array(states)
    )


def _resolve_context_buckets(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "bucket"):
        is_duplicate = batch["state"].to_numpy() == _COPY
        yield batch.filter(is_duplicate)
        flagged = _mark_duplicate_contexts(batch.filter(~is_duplicate))
        yield flagged.filter(flagged["state"].to_numpy() > _WITNESS)


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode the ``spans`` column, returning each span's source row index and the spans."""
    counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
    return np.repeat(np.arange(len(batch)), counts), spans


def _extract_snippets(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        texts, (doc_idx, spans) = TextBuffer(
            to_utf8_bytes(batch["text"])
        ), _flatten_spans(batch)
        starts, lengths = columns_to_numpy(spans, "start", "length")
        snippets = to_binary_array(
            texts.bytes[concat_ranges(texts.starts[doc_idx] + starts, lengths)], lengths
        )
        columns = [
            *batch.select(_DOCUMENT_KEY).take(doc_idx).columns,
            *spans.columns,
            snippets,
        ]
        yield pa.record_batch(columns, [*_SPAN_COLUMNS, "bucket", "bytes"])


def _find_repeats_by_refinement(batches: Batches, length: int) -> Batches:
    slices = (
        rows.slice(offset, 1000)
        for rows in batches
        for offset in range(0, len(rows), 1000)
    )
    for batch in rebatch_by_group(slices, "bucket", min_rows=1000):
        snippets = TextBuffer(to_utf8_bytes(batch["bytes"]))
        doc_order, variants, offsets = columns_to_numpy(batch, *_DOCUMENT_KEY, "start")
        suffixes, buckets = find_equal_prefix_buckets(snippets, length)
        suffix_doc_order = np.repeat(doc_order, snippets.sizes + 1)[suffixes]
        bucket_starts, sizes = runs(buckets)
        duplicates = suffixes[
            suffix_doc_order
            > np.repeat(np.minimum.reduceat(suffix_doc_order, bucket_starts), sizes)
        ]
        starts, ends = merge_spans(duplicates, duplicates + length)
        snippet_idx = snippets.owners(starts)
        doc_offsets = offsets[snippet_idx] + starts - snippets.starts[snippet_idx]
        yield pa.record_batch(
            [doc_order[snippet_idx], variants[snippet_idx], doc_offsets, ends - starts],
            _SPAN_COLUMNS,
        )


def _find_repeats_by_window(snippets: DataFrame, length: int) -> DataFrame:
    """Find duplicates by aggregating on the whole window, which needs no bucket refinement."""
    shift = F.explode(F.sequence(F.lit(0), F.col("length").cast("int") - length))
    windows = snippets.withColumn("shift", shift).select(
        *_DOCUMENT_KEY,
        (F.col("start") + F.col("shift")).alias("start"),
        F.lit(length).cast("long").alias("length"),
        F.substring("bytes", F.col("shift") + 1, length).alias("window"),
    )
    first_occurrences = windows.groupBy("window").agg(F.min("place").alias("first"))
    return (
        join_summary(windows, first_occurrences, ["window"])
        .filter("place > first")
        .select(*_SPAN_COLUMNS)
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        texts, (doc_idx, spans) = TextBuffer(
            to_utf8_bytes(batch["text"])
        ), _flatten_spans(batch)
        starts, lengths = columns_to_numpy(spans, "start", "length")
        starts = starts + texts.starts[doc_idx]
        starts, ends = merge_spans(starts, starts + lengths)
        doc_idx = texts.owners(starts)
        lengths = ends - starts
        kept_starts = np.sort(np.concatenate([texts.starts, ends]))
        kept_ends = np.sort(np.concatenate([texts.starts + texts.sizes, starts]))
        kept_bytes = np.frombuffer(
            b"".join(texts.spans(kept_starts, kept_ends)), np.uint8
        )
        removed_sizes = np.bincount(doc_idx, lengths, len(texts)).astype(np.int64)
        removed_spans = pa.StructArray.from_arrays(
            [starts - texts.starts[doc_idx], lengths], spans.schema.names
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "kept": to_binary_array(kept_bytes, texts.sizes - removed_sizes),
                "removed": to_list_array(removed_spans, texts.counts(starts)),
            }
        )
