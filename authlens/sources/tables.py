"""Batch and streaming file readers that apply a table's declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from authlens.schema import Table
from authlens.session import apply_default_settings


class SchemaMismatch(ValueError):
    """A declared column is missing or has the wrong type."""


def get_table_path(input_dir: str, table: Table) -> str:
    """Return the path of the Parquet file or directory for ``table`` under ``input_dir``."""
    return f"{input_dir.rstrip('/')}/{table.name}.parquet"


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns; raise :class:`SchemaMismatch` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.columns)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
    )
    return spark.range(1).select(*null_columns).limit(0)


def read_table(
    spark: SparkSession,
    table: Table,
    path: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files at ``path`` with the declared schema, without schema inference."""
    apply_default_settings(spark)
    return spark.read.load(path, file_format, table.ddl, **options)


def build_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files more than a week older than the latest one.
    """
    rate_limit = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def read_stream(
    spark: SparkSession, table: Table, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, up to ``max_bytes`` per micro-batch.

    Omit the limit when arrival order matters: files written together have no defined order.
    """
    apply_default_settings(spark)
    # File streams require a directory or a glob; this glob lets `path` also be a single file.
    parent, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{escape_glob(parent) or '.'}/{{{escape_glob(name)}}}"
    return build_file_stream_reader(spark, max_bytes).load(
        pattern, "parquet", table.ddl
    )
