"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Identical fingerprints collapse into one graph node, so exact duplicates add no comparisons.
Distinct fingerprints are paired on the blocking keys from :mod:`authlens.llm.golay`, which cover
every pair within four bits, and then verified by Hamming distance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import (
    Batches,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    runs,
    rebatch_by_group,
)
from authlens.llm.documents import document_key_columns
from authlens.llm.golay import MAX_DISTANCE, GolayKeys
from authlens.llm.links import UnionFind, replicate_to_tiles, with_component_id
from authlens.llm.steps import step_table
from authlens.llm.texts import TextBuffer, split_batches_by_size, to_utf8_bytes
from authlens.operators.ordering import top_n_per_key

_TILE_KEY = ("key", "low", "high")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each row.

    Text is lower-cased (ASCII only) and split on whitespace. A fingerprint bit is set if it is set
    in more than half of the XXH64 shingle hashes, counting repeats, so a tie gives 0. A text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero
    and is matched like any other.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints
    at most ``max_distance`` bits apart. Duplicate ids remain separate rows. Rows with a null id are
    linked too, but ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives empty output. ``block_rows`` limits how much of a
    skewed key one task processes and does not affect the result.
    """
    texts = docs.select("doc_id", "text")
    return _group_by_fingerprint(
        texts, "doc_id", shingle_words, max_distance, seed, block_rows
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Rows with the same id and text
    are deduplicated to one.
    """
    key_cols = ["place", "variant"]
    keyed_docs = docs.select(*document_key_columns(docs), F.struct("*").alias("row"))
    texts = keyed_docs.select(F.struct(*key_cols).alias("id"), "row.text")
    groups = _group_by_fingerprint(
        texts, "id", shingle_words, max_distance, seed, block_rows
    )
    canonical_keys = groups.filter("id = component_id").select("id.*")
    return top_n_per_key(
        keyed_docs.join(canonical_keys, key_cols, "left_semi"), key_cols, key_cols, 1
    ).select("row.*")


def _group_by_fingerprint(
    texts: DataFrame,
    id_col: str,
    shingle_words: int,
    max_distance: int,
    seed: int,
    block_rows: int,
) -> DataFrame:
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the Golay keys cover distances from 0 to {MAX_DISTANCE}")
    schema = texts.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema
    fingerprint_fn = partial(_add_fingerprints, shingle_words=shingle_words, seed=seed)
    fingerprints = step_table(texts.mapInArrow(fingerprint_fn, schema))
    nodes = step_table(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(id_col).alias("first_id")
        )
    )
    blocking_keys = nodes.select("node").mapInArrow(
        partial(_generate_blocking_keys, GolayKeys()), "key long, node long"
    )
    edges = step_table(
        replicate_to_tiles(blocking_keys, "key", block_rows)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "node long, parent long",
        )
    )
    components = with_component_id(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    return fingerprints.join(components, "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def compute_fingerprints(
    raw_texts: list[bytes], shingle_words: int, seed: int
) -> np.ndarray:
    """Return the 64-bit SimHash of each text."""
    texts = TextBuffer(b" ".join(text.lower().split()) for text in raw_texts)
    starts, ends = texts.words()
    word_counts = texts.counts(starts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    last_word = first_word + np.repeat(
        np.minimum(word_counts, shingle_words) - 1, shingle_counts
    )
    hashes = texts.xxh64(starts[first_word], ends[last_word], seed)

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _add_fingerprints(batches: Batches, shingle_words: int, seed: int) -> Batches:
    for batch in split_batches_by_size(batches):
        fingerprints = compute_fingerprints(
            to_utf8_bytes(batch["text"]), shingle_words, seed
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _generate_blocking_keys(golay: GolayKeys, batches: Batches) -> Batches:
    for batch in batches:
        (nodes,) = columns_to_numpy(batch, "node")
        row_idx, keys = golay.of(nodes)
        yield pa.record_batch({"key": keys, "node": nodes[row_idx]})


def _verify_candidate_pairs(batches: Batches, max_distance: int) -> Batches:
    """Link pairs within ``max_distance`` in each tile, vectorized across tiles per row offset."""
    for batch in rebatch_by_group(batches, *_TILE_KEY):
        (nodes,) = columns_to_numpy(batch, "node")
        starts, sizes = runs(*columns_to_numpy(batch, *_TILE_KEY))
        tile_end = np.repeat(starts + sizes, sizes)
        union_find = UnionFind(nodes)
        row_idx = np.arange(len(nodes))
        for offset in range(1, sizes.max()):
            row_idx = row_idx[row_idx + offset < tile_end[row_idx]]
            distances = np.bitwise_count(
                (nodes[row_idx] ^ nodes[row_idx + offset]).view(np.uint64)
            )
            matches = row_idx[distances <= max_distance]
            union_find.link(matches, matches + offset)
        parents = union_find.parents()
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
