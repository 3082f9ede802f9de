"""Pass intermediate results between operator steps as materialized tables or broadcast values."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from authlens.session import IterationStateTable, filled_settings, materialize_as_table

T = TypeVar("T")

_STEP_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its output is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Some steps have multi-megabyte rows, so the writer must check its buffer size every few rows.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def step_table(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` to shared storage, clean up its shuffle files, and read it back."""
    with filled_settings(frame.sparkSession, _STEP_WRITE_CONF):
        return materialize_as_table(frame, path)


def create_loop_table(frame: DataFrame) -> IterationStateTable:
    """Create an iteration state table that is materialized with :func:`step_table`."""
    return IterationStateTable(frame, step_table)


class CachedBroadcast(Generic[T]):
    """A broadcast value of bounded size, built lazily once per worker and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["value"]
