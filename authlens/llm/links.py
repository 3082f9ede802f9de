"""Compare rows pairwise within a group in bounded tiles, and resolve connected components.

Each tile emits a spanning forest instead of all its edges, so even a fully connected group
produces only about as many rows as were sent to its tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import columns_to_numpy
from authlens.llm.steps import step_table
from authlens.operators.graph import find_component_roots
from authlens.operators.joins import join_summary

_SAMPLES_PER_BLOCK = 32


def replicate_to_tiles(nodes: DataFrame, group_col: str, block_rows: int) -> DataFrame:
    """Replicate rows to tiles (``group_col``, ``low``, ``high``) that cover every pair in a group.

    Each group is hash-partitioned by ``node`` into blocks of about ``block_rows`` rows. A tile holds
    two blocks, or one on the diagonal, and ``block`` is the row's own block. The few groups that
    need multiple blocks are detected by sampling, which affects only load balancing.
    """
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sampled_groups = nodes.filter(
        F.xxhash64("node", F.lit(stride)) % stride == 0
    ).groupBy(group_col)
    block_counts = sampled_groups.agg(
        F.ceil(F.count("*") * stride / block_rows).alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        nodes.join(step_table(block_counts.filter("blocks > 1")), group_col, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


class UnionFind:
    """Disjoint sets over a task's rows. Rows with the same node count as a single element."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._member = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._member[left_rows]
        right = self._member[right_rows]
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def parents(self) -> np.ndarray:
        """Return the smallest node in each row's set."""
        return self._nodes[self._roots[self._member]]


def with_component_id(
    nodes: DataFrame, edges: DataFrame, task_edges: int = 500_000
) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest ``first_id`` reachable through ``edges``.

    ``edges`` is a materialised table of (``node``, ``parent``). Buckets of about ``task_edges``
    edges are contracted locally first, which saves most iterations of the distributed search.
    """
    edges = edges.select("node", "parent").filter("node != parent")
    bucket = F.pmod(F.xxhash64("node"), F.lit(edges.count() // task_edges + 1))
    contracted_edges = edges.groupBy(bucket).applyInArrow(
        _contract_edges, "node long, parent long"
    )
    nodes_with_roots = step_table(
        nodes.join(find_component_roots(contracted_edges), "node", "left").withColumn(
            "parent", F.coalesce("parent", "node")
        )
    )
    component_ids = nodes_with_roots.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    return step_table(
        join_summary(nodes_with_roots, component_ids, ["parent"]).drop("parent")
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate(columns_to_numpy(edges, "node", "parent")), return_inverse=True
    )
    union_find = UnionFind(nodes)
    union_find.link(*np.split(endpoints, 2))
    parents = union_find.parents()
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)
