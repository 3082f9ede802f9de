"""Order-dependent operators that avoid sorting a hot key in a single task.

A hot key is split into slices that are processed independently, with only a few values carried
from one slice to the next. ``order`` must uniquely identify each row within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from authlens.operators.joins import union_by_name
from authlens.operators.slicing import SkewedKeySlicing
from authlens.session import materialize

SortOrder = Sequence[Column | str]


def with_sequential_ids(
    df: DataFrame,
    id_col: str,
    order: SortOrder,
    after: int = 0,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``id_col`` with consecutive ids in the given order, starting at ``after + 1``.

    ``materialize_fn`` materializes the sorted rows. It processes each row once, so it may also
    observe metrics on them.
    """
    # Range boundaries are resampled for every plan, so materialize to keep partitions stable.
    observation = Observation()
    sorted_df = materialize_fn(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .observe(observation, F.max("_part").alias("last_part"))
    )
    if not observation.get["last_part"]:
        return sorted_df.withColumn(id_col, F.col("_row") + (after + 1)).drop(
            "_part", "_row"
        )

    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_row_id
        after += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return sorted_df.withColumn(id_col, F.col("_row") + offset).drop("_part", "_row")


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position`` column."""
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_n_per_key(
    df: DataFrame,
    keys: SortOrder,
    order: SortOrder,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col`` if given.

    Spark applies the limit to each input partition before the shuffle, so hot keys are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("_number", row_number).filter(f"_number <= {n}")
    return (
        top_df.withColumnRenamed("_number", rank_col)
        if rank_col
        else top_df.drop("_number")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key for each of ``totals``, including the current row.

    ``df`` is scanned several times and shuffled once; see :class:`SkewedKeySlicing`.
    """
    slicing = SkewedKeySlicing(df, keys, order)
    slice_keys = [*keys, "_slice"]
    values_df = df.withColumns(dict(totals))

    def build_running_sums(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(name).over(running_frame) for name in totals}

    if not slicing.is_needed():
        return values_df.withColumns(build_running_sums(keys))

    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *(F.sum(name).over(prior_slices).alias(name) for name in totals)
    )
    # Safe to broadcast: one row per hot-key slice, at most two per cut point, and those are capped.
    slice_offsets = F.broadcast(
        slicing.of_busy(values_df)
        .groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(*slice_keys, prior_totals.alias("_carried"))
    )
    return (
        slicing.of_all(values_df)
        .withColumns(build_running_sums(slice_keys))
        .join(slice_offsets, slice_keys, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in totals}
        )
        .select(*values_df.columns)
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    preceding: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    sampled_df: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``preceding`` rows within a key.

    ``build_columns`` receives a partitioned, ordered window and returns the new columns by name.
    Each slice of a hot key gets a copy of the last rows of the previous slice. ``df`` is scanned
    several times and shuffled once; see :class:`SkewedKeySlicing`.
    """
    slicing = SkewedKeySlicing(df, keys, order, preceding, sampled_df)
    slice_keys = [*keys, "_slice"]
    slice_tails = top_n_per_key(
        slicing.of_busy(df), slice_keys, [F.desc(name) for name in order], preceding
    )
    overlap_df = slice_tails.withColumns(
        {"_slice": F.col("_slice") + 1, "_own": F.lit(False)}
    )
    return (
        union_by_name(slicing.of_all(df).withColumn("_own", F.lit(True)), overlap_df)
        .withColumns(
            dict(build_columns(Window.partitionBy(*slice_keys).orderBy(*order)))
        )
        .filter("_own")
        .drop("_slice", "_own")
    )
