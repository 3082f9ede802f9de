"""Find near-duplicate embeddings using tiled int8 matrix products with strict error bounds.

A unit vector ``x`` is represented as ``scale * code + residual``, with an int8 code and a residual
of norm ``e``. By Cauchy-Schwarz, the cosine similarity is within ``e1 + e2 + e1 * e2`` of the dot
product of the scaled codes. Only pairs whose upper bound reaches the threshold are recomputed in
double precision, and this filter has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import columns_to_numpy
from authlens.llm.links import UnionFind, replicate_to_tiles, with_component_id
from authlens.llm.steps import step_table
from authlens.llm.vectors import VectorMatrix, is_valid_vector

_MAX_INT8_CODE = 127
_ROUNDING_TOLERANCE = 1e-9
_STRIP_ROWS = 128


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 2048
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``, and returns one row per input row: ``vec_id``,
    ``n_links`` (number of directly linked rows), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Rows with a null label or a null, empty, zero or non-finite vector are never linked. Shorter
    vectors are zero-padded. Exact duplicates are linked to each other and compared with other rows
    only once. Rows with a null id can be linked, but never supply the component id and are not
    kept. Other columns are ignored, and empty input gives empty output. ``block_rows`` limits the
    tile size and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    input_df = embeddings.select("vec_id", "label", "embedding")
    is_comparable = F.col("label").isNotNull() & is_valid_vector("embedding")
    nodes = step_table(
        input_df.filter(is_comparable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tile_links = step_table(
        replicate_to_tiles(nodes.drop("first_id"), "label", block_rows)
        .groupBy("label", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold),
            "node long, parent long, links long",
        )
    )
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    enriched_nodes = with_component_id(nodes, tile_links).join(degrees, "node", "left")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    return (
        input_df.filter(is_comparable)
        .join(enriched_nodes, ["label", "embedding"])
        .select("vec_id", n_links, "component_id")
        .union(input_df.filter(~is_comparable).select("vec_id", F.lit(0), "vec_id"))
        .withColumn(
            "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
        )
    )


class QuantisedVectors:
    """Unit vectors quantised to int8, with a per-vector scale and quantisation error norm."""

    def __init__(self, unit_vectors: np.ndarray):
        self.scales = np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        )

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each ``rows`` by ``columns`` pair."""
        # BLAS has no integer matmul, but float sums of integers are exact if they fit the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_INT8_CODE**2 < 1 << 24
            else np.float64
        )
        products = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        margin = np.outer(1 + self.errors[rows], 1 + self.errors[columns]) - (
            1 - _ROUNDING_TOLERANCE
        )
        return products * np.outer(self.scales[rows], self.scales[columns]) + margin


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's smallest reachable node and neighbour row count within a tile."""
    nodes, copies, block, low, high = columns_to_numpy(
        tile, "node", "copies", "block", "low", "high"
    )
    vectors = VectorMatrix(tile["embedding"])
    quantised = QuantisedVectors(vectors.units())
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    low_rows = np.flatnonzero(block == low)
    high_rows = np.flatnonzero(block == high)
    is_diagonal = low[0] == high[0]
    for start in range(0, len(low_rows), _STRIP_ROWS):
        strip = low_rows[start : start + _STRIP_ROWS]
        columns = high_rows[start if is_diagonal else 0 :]
        row, column = np.nonzero(quantised.upper_bounds(strip, columns) >= threshold)
        unique_pairs = row < column if is_diagonal else slice(None)
        left = strip[row[unique_pairs]]
        right = columns[column[unique_pairs]]
        is_match = vectors.cosines(left, vectors, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "parent": union_find.parents(), "links": link_counts}
    ).filter(link_counts > 0)
