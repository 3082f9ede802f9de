"""Approximate nearest neighbour search with stable projections, based on Sun et al., "SRS" (2014).

Unit vectors are projected to a few dimensions by a Gaussian matrix, so the ratio of a pair's squared
projected distance to its squared true distance follows a chi-square distribution. The search visits
kd-tree leaves in order of distance from the query, scores candidates exactly, and terminates once
any vector closer than the k-th best would have been found with the requested confidence.

The top levels of the tree are fitted on a sample and partition the rows into shards, and each task
builds the subtree for its shard. A query searches its own shard first, and is then routed only to
the shards that the early termination test does not prune.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import (
    Batches,
    split_batches_by_key,
    to_list_array,
    columns_to_numpy,
    lengths_to_offsets,
)
from authlens.llm.kdtree import KdTree
from authlens.llm.steps import step_table
from authlens.llm.training import sample_by_hash
from authlens.llm.vectors import VectorMatrix, is_valid_vector
from authlens.operators.joins import union_by_name
from authlens.operators.ordering import top_n_per_key

_LEAF_ROWS = 64
_SAMPLE_ROWS_PER_CELL = 16
_QUERY_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    projections: int = 12,
    confidence: float = 0.99,
    shard_rows: int = 8192,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` rows by cosine similarity for each row matching ``is_query``.

    Reads ``vec_id`` and ``embedding``, and returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, the exact cosine similarity. Ties go to the smaller id, and self-matches are excluded.
    Each true neighbour is found with probability at least ``confidence``. Every row is indexed; at
    most ``sample_rows`` of them are used to fit the partition tree.

    Rows with a null id, or a null, empty, zero or non-finite vector, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    points = step_table(
        embeddings.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"), F.bool_or(is_query).alias("asks"))
    )
    n_points, dimensions = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_points:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (dimensions, projections)
    )
    params = _SearchParams(
        projection_matrix, k, chi_square_quantile(confidence, projections)
    )
    partition_tree = _fit_partition_tree(
        points, n_points, params, shard_rows, sample_rows
    )
    index, shard_offsets = _assign_shards(points, params, partition_tree, shard_rows)

    queries = index.filter("asks").withColumn("floor", F.lit(-math.inf))
    local_results = step_table(_search_shards(index, queries, params))
    min_score = F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("floor")
    min_scores = local_results.select(F.col("query_id").alias("vec_id"), min_score)
    routed_queries = _route_queries(
        queries.drop("floor").join(min_scores, "vec_id"),
        params,
        partition_tree,
        shard_offsets,
    )

    neighbours = F.inline(
        F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))
    )
    candidates = local_results.union(
        _search_shards(index, routed_queries, params)
    ).select("query_id", neighbours)
    top_k = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the inverse CDF of the chi-square distribution at ``probability``, using bisection."""
    if not 0 < probability < 1:
        raise ValueError("a confidence lies strictly between 0 and 1")

    def cdf(value: float) -> float:
        shapes = (degrees / 2 + term for term in range(int(value) + 100))
        log_terms = (
            shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1)
            for shape in shapes
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SearchParams:
    matrix: np.ndarray
    k: int
    quantile: float

    def project(
        self, rows: pa.RecordBatch | pa.Table
    ) -> tuple[VectorMatrix, np.ndarray]:
        vectors = VectorMatrix(rows["embedding"], len(self.matrix))
        return vectors, vectors.units() @ self.matrix

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, given the k-th best cosine."""
        return self.quantile * (2 - 2 * cosines + _ROUNDING_TOLERANCE)


def _fit_partition_tree(
    points: DataFrame,
    n_points: int,
    params: _SearchParams,
    shard_rows: int,
    sample_rows: int,
) -> KdTree:
    def project_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"point": list(params.project(batch)[1])})

    sampled_ids = sample_by_hash(
        points.select("vec_id"), "vec_id", n_points, sample_rows
    )
    sample = points.join(F.broadcast(sampled_ids), "vec_id").mapInArrow(
        project_batches, "point array<double>"
    )
    coordinates = np.unique(np.stack(sample.toArrow()["point"].to_numpy()), axis=0)
    target_depth = math.ceil(math.log2(n_points / shard_rows))
    max_depth = math.floor(math.log2(len(coordinates) / _SAMPLE_ROWS_PER_CELL))
    return KdTree(coordinates, max(0, min(target_depth, max_depth)))


def _assign_shards(
    points: DataFrame, params: _SearchParams, partition_tree: KdTree, shard_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Add ``shard`` and return each cell's shard offset. Oversized cells get multiple shards."""

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(partition_tree.leaf_of(params.project(batch)[1]))
            )

    points_with_cells = points.mapInArrow(
        assign_cells, f"{points.schema.toDDL()}, cell long"
    )
    shard_counts = np.zeros(len(partition_tree.leaves), np.int64)
    # Safe to collect: there is one row per cell, and the sample size bounds the number of cells.
    for cell, size in points_with_cells.groupBy("cell").count().collect():
        shard_counts[cell] = math.ceil(size / shard_rows)
    shard_offsets = lengths_to_offsets(shard_counts)
    cell = F.col("cell").cast("int")
    shard = F.lit(shard_offsets)[cell] + F.pmod(
        F.xxhash64("vec_id"), F.lit(shard_counts)[cell]
    )
    return (
        step_table(points_with_cells.withColumn("shard", shard).drop("cell")),
        shard_offsets,
    )


def _route_queries(
    queries: DataFrame,
    params: _SearchParams,
    partition_tree: KdTree,
    shard_offsets: np.ndarray,
) -> DataFrame:
    """Replicate each query to every other shard whose cell is within its search radius."""

    def find_candidate_cells(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                squared_radii = params.reach(*columns_to_numpy(query_batch, "floor"))
                in_radius = (
                    partition_tree.squared_distances(params.project(query_batch)[1])
                    <= squared_radii[:, None]
                )
                cells = np.nonzero(in_radius)[1].astype(np.int32)
                yield query_batch.append_column(
                    "cells", to_list_array(cells, in_radius.sum(axis=1))
                )

    first_shard = F.lit(shard_offsets)[F.col("cell")]
    end_shard = F.lit(shard_offsets)[F.col("cell") + 1]
    return (
        queries.mapInArrow(
            find_candidate_cells, f"{queries.schema.toDDL()}, cells array<int>"
        )
        .withColumn("cell", F.explode("cells"))
        .withColumn(
            "visited",
            F.explode(
                F.when(first_shard < end_shard, F.sequence(first_shard, end_shard - 1))
            ),
        )
        .filter("visited != shard")
        .withColumn("shard", F.col("visited"))
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, params: _SearchParams
) -> DataFrame:
    """Search each query's ``shard`` for neighbours scoring at least its ``floor``.

    Indexed rows have a null ``floor`` and sort before the shard's queries, so the shard's index can
    be built first and the queries streamed against it.
    """

    def search_partition(batches: Batches) -> Batches:
        for _, slices in groupby(split_batches_by_key(batches, "shard"), itemgetter(0)):
            index_batches, shard_index = [], None
            for _, rows in slices:
                n_indexed = rows["floor"].null_count
                if n_indexed:
                    index_batches.append(rows.slice(0, n_indexed))
                for start in range(
                    n_indexed, len(rows) if index_batches else 0, _QUERY_BATCH_SIZE
                ):
                    shard_index = shard_index or _ShardIndex(
                        pa.concat_batches(index_batches).sort_by("vec_id"), params
                    )
                    yield shard_index.answer(rows.slice(start, _QUERY_BATCH_SIZE))

    columns = ["shard", "vec_id", "embedding"]
    return (
        union_by_name(index.select(*columns), queries.select(*columns, "floor"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("floor"))
        .mapInArrow(
            search_partition, "query_id long, ids array<long>, scores array<double>"
        )
    )


class _ShardIndex:
    """In-memory kd-tree index over the vectors of one shard."""

    def __init__(self, rows: pa.RecordBatch, params: _SearchParams):
        self._search = params
        (self._ids,) = columns_to_numpy(rows, "vec_id")
        self._vectors, points = params.project(rows)
        self._tree = KdTree(
            points, max(0, math.ceil(math.log2(len(rows) / _LEAF_ROWS)))
        )
        self._members = np.full(
            (len(self._tree.leaves), max(map(len, self._tree.leaves))), -1
        )
        for padded, members in zip(self._members, self._tree.leaves):
            padded[: len(members)] = members
        self._points = points[self._members]

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Search leaves nearest first, vectorised across queries, until each query terminates."""
        k, (query_ids, min_scores) = self._search.k, columns_to_numpy(
            queries, "vec_id", "floor"
        )
        vectors, points = self._search.project(queries)
        distances = self._tree.squared_distances(points)
        active = np.arange(len(queries))
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        for leaves in np.argsort(distances, axis=1, kind="stable").T:
            min_scores = np.maximum(min_scores, scores[:, -1])
            squared_radii = self._search.reach(min_scores)
            active = active[distances[active, leaves[active]] <= squared_radii[active]]
            if not len(active):
                break
            members = self._members[leaves[active]]
            deltas = self._points[leaves[active]] - points[active, None]
            is_candidate = (
                np.einsum("ijk,ijk->ij", deltas, deltas) <= squared_radii[active, None]
            )
            is_candidate &= (members >= 0) & (
                self._ids[members] != query_ids[active, None]
            )
            cosines = np.full(is_candidate.shape, -np.inf)
            cosines[is_candidate] = vectors.cosines(
                active[np.nonzero(is_candidate)[0]],
                self._vectors,
                members[is_candidate],
            )

            needs_update = (is_candidate & (cosines >= min_scores[active, None])).any(
                axis=1
            )
            rows = active[needs_update]
            all_ids = np.hstack([ids[rows], self._ids[members[needs_update]]])
            all_scores = np.hstack([scores[rows], cosines[needs_update]])
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
            scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
        is_match = np.isfinite(scores) & (scores >= min_scores[:, None])
        counts = is_match.sum(axis=1)
        results = {
            "ids": to_list_array(ids[is_match], counts),
            "scores": to_list_array(scores[is_match], counts),
        }
        return pa.record_batch({"query_id": query_ids, **results})
