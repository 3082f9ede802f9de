"""Shared helpers for document operators: word counts, fold assignment and join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SORT_KEY = 2**63 - 1


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for nulls."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def assign_fold(num_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def document_key_columns(docs: DataFrame) -> list[Column]:
    """Return two non-null key columns for joining results back to their documents.

    ``place`` sorts documents by id, nulls last. ``variant`` distinguishes different texts with the
    same id; if all ids are unique it is a constant, which adds no shuffle cost.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY)).alias(
        "place"
    )
    ids_unique = docs.groupBy(sort_key).count().filter("count > 1").isEmpty()
    return [
        sort_key,
        (F.lit(0).cast("long") if ids_unique else F.xxhash64("text")).alias("variant"),
    ]
