"""Detect skewed groups and salt them to distribute their rows across tasks.

Skew is detected from a hash-based sample, which is deterministic when Spark recomputes it. If no
group is skewed, adaptive query execution eliminates the salting joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Config key for the row count below which a group is not worth splitting.
MIN_ROWS_SETTING = "spark.authlens.skew.minRows"
SAMPLES_PER_SPLIT = 32

_DEFAULT_MIN_ROWS = 20_000
# Beyond this limit the smallest skewed groups are left unsalted, which does not affect results.
_MAX_SALTED_GROUPS = 2**17


def _get_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def get_sampling_stride(spark: SparkSession) -> int:
    """Return n such that sampling one row in n is enough to detect every group worth splitting."""
    return max(1, _get_min_rows(spark) // SAMPLES_PER_SPLIT)


def compute_salt_counts(
    df: DataFrame, keys: Sequence[str], id_col: str, leeway: float = 1
) -> DataFrame:
    """Return the salt count (``_salts``) for each skewed group, as a size-capped broadcast table.

    The group's summary is replicated to every salt, so the count scales with the square root of
    the group size to bound both the replication and the rows per salt. For large summaries,
    ``leeway`` multiplies the size a group can reach before it is salted.
    """
    stride = get_sampling_stride(df.sparkSession)
    min_rows = leeway * _get_min_rows(df.sparkSession)
    return F.broadcast(
        df.filter(f"pmod(xxhash64({id_col}), {stride}) = 0")
        .groupBy(*keys)
        .agg(F.expr(f"int(ceil(sqrt(count(*) * {stride} / {min_rows}))) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(_MAX_SALTED_GROUPS)
    )


def salt_column(id_col: str) -> Column:
    """Return the row's salt in the range [0, ``_salts``), or 0 if its group is not salted."""
    return F.expr(f"coalesce(pmod(hash({id_col}), _salts), 0)")
