"""Join patterns that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.session import materialize_as_table


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be shuffled again, which would leave a hot key
    in one task. Adding a hash of the keys as an extra join key forces that shuffle.
    """
    # Exclude collated keys: the hash ignores collations, and Spark reshuffles them anyway.
    dtypes = dict(summary_df.dtypes)
    hash_col = {
        "_spread": F.hash(
            F.lit(0), *(key for key in keys if "collate" not in dtypes[key])
        )
    }
    joined_df = df.withColumns(hash_col).join(
        summary_df.withColumns(hash_col), [*keys, "_spread"], how
    )
    return joined_df.drop("_spread")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the row's key is in ``lookup_df``, which must have unique keys."""
    flags_df = lookup_df.select(*keys, F.lit(True).alias(flag_col))
    return join_summary(df, flags_df, keys, "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def join_labels(
    df: DataFrame, labels_df: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Join ``df`` to ``labels_df``, which must contain every integer id in ``df[key]``.

    ``defaults`` maps the other columns of ``labels_df`` to their most common values. Only ids with
    other values are looked up, and 64 consecutive ids are packed into one row as a bitmask. Spark
    can broadcast that and avoid shuffling ``df``, even when the labels are too large to broadcast.
    """
    block_id = F.shiftright(key, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmaps = labels_df.groupBy(block_id).agg(
        F.bit_or(bit_mask).alias("_ids"), F.count("*").alias("_labels")
    )
    if not bitmaps.filter("NOT bit_count(_ids) <=> _labels").isEmpty():
        # A bitmask cannot represent null or duplicate ids, so fall back to a regular join.
        return df.join(labels_df, key).select(*df.columns, *defaults)

    default_cols = {
        name: F.lit(v).cast(labels_df.schema[name].dataType)
        for name, v in defaults.items()
    }
    overrides_df = materialize_as_table(
        labels_df.filter(F.struct(*default_cols) != F.struct(*default_cols.values()))
        .groupBy(block_id.alias("_block"), *default_cols)
        .agg(F.bit_or(bit_mask).alias("_ids"))
    )
    join_condition = (block_id == F.col("_block")) & (
        bit_mask.bitwiseAND(F.col("_ids")) != 0
    )
    label_cols = {
        name: F.when(F.isnull("_ids"), v).otherwise(F.col(name))
        for name, v in default_cols.items()
    }
    return (
        df.join(overrides_df, join_condition, "left")
        .withColumns(label_cols)
        .select(*df.columns, *defaults)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    unioned_df = dfs[0]
    for df in dfs[1:]:
        unioned_df = unioned_df.unionByName(df, allowMissingColumns=True)
    return unioned_df


def union_with_tag(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, with a leading ``tag_col`` naming each row's source DataFrame."""
    return union_by_name(
        *(df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items())
    )
