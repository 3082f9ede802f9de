"""Deduplicate repeated runs of lines using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends where that hash is a local
minimum. A boundary therefore depends only on nearby lines, so a block of lines is split the same
way wherever it appears. Chunks are counted by digest; only those with a repeated digest have their
text shuffled, and duplicates are confirmed by exact comparison.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.documents import WORD_PATTERN, document_key_columns
from authlens.llm.steps import step_table
from authlens.operators.joins import join_summary

_DOCUMENT_KEY = ["place", "variant"]


def deduplicate_lines(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Remove every multi-line chunk that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. The rolling
    hash covers ``window`` lines, and a boundary requires it to be the minimum within ``radius``
    lines on either side, so chunks average ``2 * radius + 1`` lines and never have fewer than two.

    Returns one row per input row: ``document`` (the input row as a struct, regardless of its column
    names), ``text`` (the remaining text), ``n_lines``, ``n_chunks``, ``n_removed_lines`` and
    ``n_removed_chunks``. Lines are split on line feeds. A null text stays null and has no lines.
    Single-line texts and whitespace-only chunks are never removed. Rows with the same id and text
    get the same result, and empty input produces empty output.
    """
    if min(window, radius) < 1:
        raise ValueError("window and radius are at least one line")
    keyed_docs = docs.select(
        *document_key_columns(docs), F.struct("*").alias("document")
    )
    texts = keyed_docs.select(*_DOCUMENT_KEY, "document.text")

    digests = step_table(
        _explode_chunks(_with_chunk_bounds(texts, window, radius)).select(
            *_DOCUMENT_KEY, "index", F.xxhash64("chunk").alias("digest")
        )
    )
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    candidates = _collect_chunk_indices(
        join_summary(digests, duplicate_digests, ["digest"]), "suspects"
    )
    candidate_chunks = step_table(
        _explode_chunks(
            _with_chunk_bounds(texts.join(candidates, _DOCUMENT_KEY), window, radius),
            F.col("suspects"),
        )
    )
    position = F.struct(*_DOCUMENT_KEY, "index")
    first_occurrences = candidate_chunks.groupBy("chunk").agg(
        F.min(position).alias("original")
    )
    duplicates = join_summary(candidate_chunks, first_occurrences, ["chunk"]).filter(
        position > F.col("original")
    )
    removed_indices = step_table(_collect_chunk_indices(duplicates, "removed"))

    flagged_docs = keyed_docs.join(removed_indices, _DOCUMENT_KEY, "left").select(
        "document", "document.text", F.coalesce("removed", F.array()).alias("removed")
    )
    retained_lines = F.flatten(
        F.transform(F.array_except(_chunk_indices(), "removed"), _chunk_lines)
    )
    n_lines = F.zeroifnull(F.array_size("lines"))
    result_struct = F.struct(
        F.array_join("kept", "\n").alias("text"),
        n_lines.alias("n_lines"),
        F.zeroifnull(F.array_size("bounds") - 1).alias("n_chunks"),
        (n_lines - F.zeroifnull(F.array_size("kept"))).alias("n_removed_lines"),
        F.array_size("removed").alias("n_removed_chunks"),
    )
    # The generator blocks predicate pushdown. A pushed-down filter would have every array
    # expression above inlined into it, and would rehash the whole text once per line.
    deduplicated = _with_chunk_bounds(flagged_docs, window, radius).withColumn(
        "kept", retained_lines
    )
    return deduplicated.select("document", F.inline_outer(F.array(result_struct)))


def _with_chunk_bounds(texts: DataFrame, window: int, radius: int) -> DataFrame:
    """Add ``lines`` and ``bounds`` (each chunk's starting line index, followed by the line count)."""
    line_count = F.array_size("rolling")

    def rolling_hash(hash_value: Column, line_index: Column) -> Column:
        for lag in range(1, window):
            previous_hash = F.zeroifnull(F.get("hashes", line_index - lag))
            rotated = F.shiftleft(previous_hash, lag).bitwiseOR(
                F.shiftrightunsigned(previous_hash, 64 - lag)
            )
            hash_value = hash_value.bitwiseXOR(rotated)
        return hash_value

    def boundary_after(hash_value: Column, line_index: Column) -> Column:
        local_min_checks = (
            (hash_value < F.get("rolling", line_index - step))
            & (hash_value <= F.get("rolling", line_index + step))
            for step in range(1, radius + 1)
        )
        return F.when(
            reduce(and_, local_min_checks) & (line_index + 2 < line_count),
            line_index + 1,
        )

    inner_bounds = F.array_compact(F.transform("rolling", boundary_after))
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
        .withColumn("rolling", F.transform("hashes", rolling_hash))
        .withColumn(
            "bounds", F.concat(F.array(F.lit(0)), inner_bounds, F.array(line_count))
        )
    )


def _chunk_indices() -> Column:
    return F.sequence(F.lit(0), F.array_size("bounds") - 2)


def _chunk_lines(index: Column) -> Column:
    start = F.get("bounds", index)
    end = F.get("bounds", index + 1)
    return F.slice("lines", start + 1, end - start)


def _explode_chunks(
    chunked_texts: DataFrame, indices: Column | None = None
) -> DataFrame:
    """Return one row per chunk eligible for removal, with its ``index`` and its text as ``chunk``."""

    def build_chunk(index: Column) -> Column:
        text = F.when(
            F.array_size("lines") > 1, F.array_join(_chunk_lines(index), "\n")
        )
        return F.struct(index.alias("index"), text.alias("chunk"))

    chunks = F.transform(_chunk_indices() if indices is None else indices, build_chunk)
    return chunked_texts.select(*_DOCUMENT_KEY, F.inline_outer(chunks)).filter(
        F.col("chunk").rlike(WORD_PATTERN)
    )


def _collect_chunk_indices(chunks: DataFrame, output_col: str) -> DataFrame:
    return chunks.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("index").alias(output_col))
