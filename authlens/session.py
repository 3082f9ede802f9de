"""Spark session configuration, and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Static settings, read only at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single monitor micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_SETTINGS = {
    # One account or IP address can account for a third of all rows, so split skewed join partitions
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows from a single attack compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

_SETTINGS_OVERRIDE_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("authlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> list[str]:
    """Apply any ``settings`` that are not already set, and return the keys applied."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def filled_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like :func:`apply_default_settings`, but scoped to a ``with`` block and holding a lock."""
    with _SETTINGS_OVERRIDE_LOCK:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_process(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="authlens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/authlens/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that executor loss cannot recompute it differently."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet and read it back.

    Used for iterative state. A checkpoint inherits its plan's size estimate, which compounds with
    every join in every iteration, whereas files give the optimizer real sizes for join planning.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class IterationStateTable:
    """Materialized state of an iterative algorithm. Only the latest version is kept on disk."""

    def __init__(
        self,
        frame: DataFrame,
        write_fn: Callable[[DataFrame, str], DataFrame] = materialize_as_table,
    ) -> None:
        self._write, self._path = write_fn, None
        self.advance(frame)

    def advance(self, frame: DataFrame) -> None:
        """Replace the state with ``frame``, which may be derived from the current ``rows``."""
        path = new_scratch_path(frame.sparkSession, "loop")
        self.rows = self._write(frame, path)
        self.discard()
        self._path = path

    def discard(self) -> None:
        """Delete the most recently written state directory."""
        if self._path:
            spark = self.rows.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            path.getFileSystem(hadoop_conf).delete(path, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Threads inherit the caller's job group, which a streaming query uses to cancel its jobs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in inputs
        ]
    return [future.result() for future in futures]
