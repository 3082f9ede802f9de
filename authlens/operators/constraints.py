"""DataFrame operators for the relational constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import timestamp_ntz_lit
from authlens.functions.text import first_matching_label
from authlens.operators.joins import flag_matches, join_summary, union_by_name
from authlens.schema import RUN_TIME, Table


def apply_defaults(
    df: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Add default values for columns missing from ``df``. Nulls in existing columns are kept."""
    default_cols = {}
    for name, default in table.defaults.items():
        if name in df.columns:
            continue
        if default == RUN_TIME and as_of is None:
            raise ValueError(f"as_of is needed to fill {table.name}.{name}")
        value = timestamp_ntz_lit(as_of) if default == RUN_TIME else F.lit(default)
        default_cols[name] = value.cast(table.columns[name])
    return df.withColumns(default_cols)


def validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add ``reject_reason``: the first check constraint the row violates, or null if it is valid."""
    checks = {reason: F.expr(condition) for reason, condition in table.checks.items()}
    return df.withColumn("reject_reason", first_matching_label(checks))


def find_unique_violations(
    incoming_df: DataFrame,
    column: str,
    stored_df: DataFrame | None = None,
    normalize: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return the duplicate values of ``column`` across the stored and incoming rows.

    ``key_value`` is the smallest original value of each duplicate group, in code-point order.
    Nulls are never treated as duplicates.
    """
    inputs = (
        [(incoming_df, False)]
        if stored_df is None
        else [(incoming_df, False), (stored_df, True)]
    )
    values_df = union_by_name(
        *(
            df.select(column, F.lit(is_stored).alias("_stored"))
            for df, is_stored in inputs
        )
    )
    return (
        values_df.dropna()
        .groupBy(normalize(column).alias("_key"))
        .agg(
            F.min(column).cast("string").alias("key_value"),
            F.count_if("_stored").alias("stored_rows"),
            F.count_if(~F.col("_stored")).alias("feed_rows"),
        )
        .filter("stored_rows + feed_rows > 1")
        .drop("_key")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null foreign key with no parent row as ``missing_id``, with its row count."""
    key_counts = (
        child_df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("child_rows"))
    )
    return key_counts.join(parent_df.select(key), key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def validate_key_changes(
    changes_df: DataFrame, parent_df: DataFrame, key: str, old_col: str, new_col: str
) -> DataFrame:
    """Return the distinct (old, new) key pairs with a ``reject_reason``, null for valid changes.

    A valid change keeps keys unique. Pairs are validated against the current state of the table,
    so changes never chain.
    """
    pairs = changes_df.select(old_col, new_col).distinct()
    flagged_df = pairs
    for column, label in ((old_col, "old"), (new_col, "new")):
        duplicate_keys = pairs.dropna().groupBy(column).count().filter("count > 1")
        flagged_df = flag_matches(
            flagged_df, duplicate_keys, [column], f"_{label}_repeated"
        )
        existing_keys = parent_df.select(F.col(key).alias(column))
        flagged_df = flag_matches(
            flagged_df, existing_keys, [column], f"_{label}_in_use"
        )
    reason = first_matching_label(
        {
            "incomplete": F.col(old_col).isNull() | F.col(new_col).isNull(),
            "unknown_old_id": ~F.col("_old_in_use"),
            "new_id_taken": F.col("_new_in_use"),
            "conflicting": F.col("_old_repeated") | F.col("_new_repeated"),
        }
    )
    return flagged_df.select(old_col, new_col, reason.alias("reject_reason"))


def remap_keys(
    df: DataFrame, key: str, mapping_df: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Replace ``key`` with its new value, if any. ``mapping_df`` must be unique on ``old_col``."""
    lookup_df = mapping_df.select(
        F.col(old_col).alias(key), F.col(new_col).alias("_new")
    )
    remapped_df = join_summary(df, lookup_df, [key], "left").withColumn(
        key, F.coalesce("_new", key)
    )
    return remapped_df.select(*df.columns)
