"""Graph algorithms over a bipartite edge table that links members to groups.

Every step is an aggregation or an equi-join over the links. Adjacency lists are never collected
and the members of a group are never paired, so the cost of a hub is linear in its degree.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.joins import join_summary, union_by_name
from authlens.session import IterationStateTable, materialize_as_table, new_scratch_path


def with_component(
    links: DataFrame, member_col: str, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the smallest member in each link's connected component."""
    min_members = links.groupBy(group_col).agg(F.min(member_col).alias("parent"))
    edges = (
        join_summary(links, min_members, [group_col])
        .select(F.col(member_col).alias("node"), "parent")
        .filter("node > parent")
        .distinct()
    )
    roots = find_component_roots(edges).toDF(member_col, output_col)
    return links.join(roots, member_col, "left").withColumn(
        output_col, F.coalesce(output_col, member_col)
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component. Requires ``node > parent``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically.
    """
    state = IterationStateTable(edges.select("node", "parent"))
    while not _is_forest_of_stars(state.rows):
        state.advance(_small_star(_large_star(state.rows)))
    return state.rows


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = join_summary(edges, grandparents, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = join_summary(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = union_by_name(
        edges.select("node", F.lit(True).alias("below")),
        edges.select(F.col("parent").alias("node"), F.lit(False).alias("below")),
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("below").alias("below"), F.count("*").alias("n")
    )
    return degrees.filter("below AND n > 1").isEmpty()


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return each reachable member's nearest ``source`` group and its distance in ``hops``.

    Members of a source group are one hop away, and each shared group adds one. Ties go to the
    smallest source. Runs a multi-source breadth-first search with one iteration per hop.
    """
    spark = links.sparkSession
    levels_path = new_scratch_path(spark, "levels")
    links = materialize_as_table(links.select(member_col, group_col).distinct())
    shared_groups = links.groupBy(group_col).count().filter("count > 1")
    shared_links = materialize_as_table(
        join_summary(links, shared_groups, [group_col], "left_semi")
    )

    def propagate_sources(
        reached_df: DataFrame, from_col: str, to_col: str
    ) -> DataFrame:
        candidates = join_summary(shared_links, reached_df, [from_col])
        return candidates.groupBy(to_col).agg(F.min("source").alias("source"))

    seeds = links.join(sources.select(group_col), group_col, "left_semi")
    discovered = seeds.groupBy(member_col).agg(F.min(group_col).alias("source"))
    recent_frontiers: list[DataFrame] = []
    for hops in count(1):
        frontier = materialize_as_table(
            discovered.withColumn("hops", F.lit(hops)), f"{levels_path}/{hops}"
        )
        if frontier.isEmpty():
            break
        # The graph is undirected, so visited neighbours are in the current or previous frontier.
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        neighbours = propagate_sources(
            propagate_sources(frontier, member_col, group_col), group_col, member_col
        )
        discovered = neighbours.join(
            union_by_name(*recent_frontiers).select(member_col), member_col, "left_anti"
        )
    return spark.read.schema(frontier.schema).parquet(
        levels_path, recursiveFileLookup=True
    )
