"""Range-partition the rows of hot keys into slices of normal size.

This is salting for order-dependent operations. A random salt would scatter a key's rows, so the
salt is instead the number of cut points that precede the row. Cut points come from a hash-based
sample, which is deterministic when Spark recomputes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators.salting import SAMPLES_PER_SPLIT, get_sampling_stride
from authlens.session import materialize

# Slices are hash-partitioned, and several small slices balance better than one large one.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 2**15


def is_sampled(
    spark: SparkSession, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Return a predicate matching the sample of rows from which cut points are chosen."""
    return F.xxhash64(*keys, *order) % get_sampling_stride(spark) == 0


class SkewedKeySlicing:
    """Computes cut points for the hot keys of ``df`` and assigns rows to slices.

    ``order`` names the ascending sort columns, which must uniquely identify a row within a key.
    Every slice except a key's last has at least ``min_rows`` rows. Counting and sampling scan
    those columns twice, so ``df`` should be a table or a materialized DataFrame. To skip both
    scans, pass the rows that match :func:`is_sampled` as ``sampled_df``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_rows: int = 1,
        sampled_df: DataFrame | None = None,
    ) -> None:
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_cuts = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES) - 1
        samples_per_slice = max(SAMPLES_PER_SPLIT, min_rows)
        max_samples = max_cuts * samples_per_slice

        sort_key_sql = f"struct({', '.join(order)})"
        hash_sql = f"xxhash64({', '.join([*keys, *order])})"
        downsample_sql = f"(count(*) div {max_samples} + 1)"
        min_stride = get_sampling_stride(spark)
        if sampled_df is None:
            stride = df.selectExpr(f"greatest({downsample_sql}, {min_stride})")
        else:
            df = sampled_df
            stride = sampled_df.selectExpr(f"{downsample_sql} * {min_stride}")
        sample = (
            df.selectExpr(*keys, f"{sort_key_sql} AS _at", f"{hash_sql} AS _draw")
            .filter(F.pmod("_draw", stride.scalar()) == 0)
            .orderBy("_draw", *keys, "_at")
            .limit(max_samples)
        )
        self._keys = list(keys)
        self._order = order
        self._most_cuts = max_cuts
        # The sample limit guarantees at most `max_cuts` cut points across all keys.
        self._cuts = (
            sample.groupBy(*keys)
            .agg(F.expr("sort_array(collect_set(_at)) AS _points"))
            .filter(f"size(_points) >= {samples_per_slice}")
            .selectExpr(
                *keys,
                f"filter(_points, (_at, _i) -> (_i + 1) % {samples_per_slice} = 0) AS _cuts",
            )
            .selectExpr(*keys, *(f"_cuts.{name} AS _cut_{name}" for name in order))
        )

    def is_needed(self) -> bool:
        """Eagerly materialize the cut points and return whether there are any."""
        self._cuts = materialize(self._cuts)
        cut_counts = self._cuts.selectExpr(f"size(_cut_{self._order[0]})").collect()
        self._most_cuts = max((count for (count,) in cut_counts), default=0)
        return self._most_cuts > 0

    def of_all(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the 0-based slice index within a key, which is 0 for non-skewed keys."""
        return self._located(df, "left")

    def of_busy(self, df: DataFrame) -> DataFrame:
        """Return only the rows of hot keys, with their ``_slice``."""
        return self._located(df, "inner")

    def _located(self, df: DataFrame, how: str) -> DataFrame:
        sliced_df = df.join(F.broadcast(self._cuts), self._keys, how).withColumn(
            "_slice", F.lit(0)
        )
        # Binary search over the cut points, unrolled to one step per bit so Spark can compile it.
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_after_cut = _after_cut_point_sql(f"_slice | {2**bit - 1}", self._order)
            sliced_df = sliced_df.withColumn(
                "_slice", F.expr(f"_slice | if({is_after_cut}, {2**bit}, 0)")
            )
        return sliced_df.selectExpr(*df.columns, "_slice")


def _after_cut_point_sql(index: str, order: Sequence[str]) -> str:
    """Build a SQL predicate for whether a row sorts after the cut point at ``index``."""
    column, *tie_breakers = order
    cut_point = f"get(_cut_{column}, {index})"
    if not tie_breakers:
        return f"{column} > {cut_point}"
    return f"if({column} = {cut_point}, {_after_cut_point_sql(index, tie_breakers)}, {column} > {cut_point})"
