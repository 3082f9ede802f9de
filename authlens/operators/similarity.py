"""An exact set similarity self-join using Jaccard similarity.

Uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). With each set's items ordered rarest first, two similar sets must share an item
in their prefixes, so frequent items in the suffixes never generate candidate pairs. Sets are kept
as one row per item throughout, and identical sets are deduplicated before comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.operators.joins import join_summary
from authlens.operators.ordering import with_running_totals
from authlens.session import materialize


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int,
    min_similarity: Fraction,
) -> DataFrame:
    """Return owner pairs ``a < b`` with similar item sets, with ``shared`` and ``similarity``."""
    memberships = materialize(
        df.select(owner_col, item_col).toDF("owner", "item").distinct()
    )
    owners = materialize(_with_representative(memberships, min_shared))
    representatives = owners.filter("owner = model").select("owner", "size")
    items = _order_items_by_rarity(memberships.join(representatives, "owner"))

    def meets_thresholds(overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        is_similar = (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        return (overlap >= min_shared) & is_similar

    size = F.col("size")
    remaining = F.col("remaining")
    cols_a = ["item", "model_a", "size_a", "remaining_a"]
    cols_b = ["item", "model_b", "size_b", "remaining_b"]
    # The items remaining from the first shared item bound the overlap. Side a is the smaller set,
    # so its best possible match has the same size; side b's consists of just its remaining items.
    prefix_a = items.filter(meets_thresholds(remaining, size, size)).toDF(*cols_a)
    prefix_b = items.filter(meets_thresholds(remaining, remaining, size)).toDF(*cols_b)
    pair_cols = ["model_a", "size_a", "model_b", "size_b"]
    candidates = (
        prefix_a.join(prefix_b, "item")
        .filter("size_a < size_b OR (size_a = size_b AND model_a < model_b)")
        .filter(
            meets_thresholds(
                F.least("remaining_a", "remaining_b"), F.col("size_a"), F.col("size_b")
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    similar_pairs = (
        candidates.join(
            items.select("item", F.col("owner").alias("model_a")), "model_a"
        )
        .join(
            items.select("item", F.col("owner").alias("model_b")), ["model_b", "item"]
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(meets_thresholds(F.col("shared"), F.col("size_a"), F.col("size_b")))
    )
    self_pairs = representatives.select("owner", "size", "owner", "size", "size").toDF(
        *pair_cols, "shared"
    )
    return _expand_to_owner_pairs(similar_pairs.unionByName(self_pairs), owners)


def _with_representative(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return the owner, size and representative of each set with at least ``min_size`` items.

    The representative (``model``) is the smallest owner of an identical set. Sets are matched by
    their size and an order-independent 128-bit digest.
    """
    digests = (
        memberships.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(0), "item")).alias("low"),
            F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("high"),
        )
        .filter(F.col("size") >= min_size)
    )
    digest_cols = ["size", "low", "high"]
    representatives = digests.groupBy(*digest_cols).agg(F.min("owner").alias("model"))
    return join_summary(digests, representatives, digest_cols).select(
        "owner", "model", "size"
    )


def _order_items_by_rarity(memberships: DataFrame) -> DataFrame:
    """Return items found in multiple sets, with their rarest-first suffix length as ``remaining``."""
    item_counts = memberships.groupBy("item").agg(F.count("*").alias("popularity"))
    shared_items = join_summary(
        memberships, item_counts.filter("popularity > 1"), ["item"]
    )
    shared_items = materialize(shared_items.withColumn("rarity", -F.col("popularity")))
    ranked_df = with_running_totals(
        shared_items, ["owner"], ["rarity", "item"], {"remaining": F.lit(1)}
    )
    return materialize(ranked_df.select("item", "owner", "size", "remaining"))


def _expand_to_owner_pairs(
    representative_pairs: DataFrame, owners: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into all the owner pairs they represent."""
    owners = owners.select("model", "owner")
    return (
        representative_pairs.join(owners.toDF("model_a", "one"), "model_a")
        .join(owners.toDF("model_b", "other"), "model_b")
        .filter("model_a != model_b OR one < other")
        .select(
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
            "shared",
            F.expr("shared / (size_a + size_b - shared)").alias("similarity"),
        )
    )
