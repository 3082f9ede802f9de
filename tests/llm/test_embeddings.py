"""Test the embedding operators against the full pairwise cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from authlens.llm.embedding_duplicates import find_embedding_duplicates
from authlens.llm.links import with_component_id
from authlens.llm.nearest_neighbours import find_nearest_neighbours
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    reference_connected_components,
    with_clashing_columns,
)


def cosines(vectors):
    unit_vectors = np.array(vectors, float) / np.linalg.norm(
        np.array(vectors, float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def clustered(count, dimensions, spread, seed):
    """Generate vectors around six centroids; every third vector duplicates the first."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((6, dimensions))
    vectors = centroids[rng.integers(6, size=count)] + spread * rng.standard_normal(
        (count, dimensions)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).tolist()


def test_finds_and_counts_all_duplicate_pairs_within_each_label(spark):
    vectors = clustered(240, 16, 0.33, seed=1)
    ids = [None, 7, *range(500, 262, -1)]
    labels = [index % 5 // 3 for index in range(240)]
    ids[4] = 7
    adjacency = (cosines(vectors) >= 0.93) & np.equal.outer(labels, labels)
    _, component_ids = reference_connected_components(ids, lambda i, j: adjacency[i, j])
    edge_case_rows = [
        (1000 + index, vector, 0) for index, vector in enumerate(EDGE_CASE_VECTORS * 2)
    ]
    edge_case_rows += [
        (2000, vectors[0], None),
        (2001, vectors[0], None),
        (2002, vectors[0], 9),
    ]
    padded_rows = [(3000, [1.0, 2.0], 8), (3001, [2.0, 4.0, 0.0], 8)]
    embeddings_df = spark.createDataFrame(
        [*zip(ids, vectors, labels), *edge_case_rows, *padded_rows], EMBEDDINGS_SCHEMA
    ).coalesce(3)

    actual = find_embedding_duplicates(
        with_clashing_columns(embeddings_df), block_rows=20
    ).collect()
    expected = [
        *zip(ids, adjacency.sum(axis=1) - 1, component_ids),
        *((row[0], 0, row[0]) for row in edge_case_rows),
    ]
    expected += [(3000, 1, 3000), (3001, 1, 3000)]
    assert Counter(map(tuple, actual)) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    nodes_df = spark.range(41).selectExpr("id AS node", "100 - id AS first_id")
    edges_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS parent")
    components_df = with_component_id(nodes_df, edges_df, task_edges=15).select(
        "node", "component_id"
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(40), 61) | {40: 60}


@pytest.mark.parametrize("spread", [0.2, 50.0], ids=["clustered", "uniform"])
def test_nearest_neighbours_have_high_recall_exact_scores_and_ordered_ties(
    spark, spread
):
    vectors = clustered(1500, 24, spread, seed=2)
    rows = [
        (index, vector, 0)
        for index, vector in enumerate([*vectors, *EDGE_CASE_VECTORS * 4])
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, rows[20], (None, vectors[0], 0)], EMBEDDINGS_SCHEMA
    ).coalesce(3)
    neighbours = find_nearest_neighbours(
        with_clashing_columns(embeddings_df), F.col("vec_id") % 20 == 0, shard_rows=200
    )
    neighbours = sorted(neighbours.collect())
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 1500, 20) for rank in range(1, 6)
    ]

    exact_scores = cosines(vectors)
    np.fill_diagonal(exact_scores, -2)
    exact_top_k = np.argsort(-exact_scores.round(12), axis=1, kind="stable")[:, :5]
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id] for row in neighbours]) >= 0.97
    )
    assert [row.vec_id for row in neighbours if row.query_id == 60] == [0, 3, 6, 9, 12]


def test_returns_all_candidates_when_fewer_than_k(spark):
    embeddings_df = spark.createDataFrame(
        [(0, [1.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 3.0], 0)], EMBEDDINGS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df.coalesce(1), F.col("vec_id") == 0, shard_rows=1
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
    ]
