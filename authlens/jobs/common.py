"""Shared job helpers for reading inputs, opening stores and logging row counts."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.schema import LOGIN_LINES, Table
from authlens.session import new_scratch_path
from authlens.sources.manifests import (
    get_current_version_path,
    has_published_version,
    new_edition,
)
from authlens.sources.store import Replace, Store
from authlens.sources.tables import read_table, get_table_path
from authlens.sources.text_logs import write_lines

log = logging.getLogger("authlens.jobs")

# Snapshot time of the stored tables, used as the default for jobs that need a current time.
SNAPSHOT_TIME = datetime(2025, 3, 29)


def read(
    spark: SparkSession, data_dir: str, table: Table, since: datetime | None = None
) -> DataFrame:
    """Read one input table. ``since`` is a pruning hint that allows a store to skip older rows."""
    return _read_store_table(Store(spark, data_dir), table, since)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read input tables, in the order given, from a directory of tables or from a store."""
    store = Store(spark, data_dir)
    return [_read_store_table(store, table) for table in tables]


def _read_store_table(
    store: Store, table: Table, since: datetime | None = None
) -> DataFrame:
    if store.has(table):
        return store.read(table, since=since)
    return read_table(store.spark, table, get_table_path(store.root, table))


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: Table
) -> Store:
    """Open the store at ``store_dir``, attaching any missing ``tables`` from ``data_dir``."""
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    if missing := {
        table: get_table_path(data_dir, table)
        for table in tables
        if not store.has(table)
    }:
        store.attach(missing)
    return store


def overwrite_table(df: DataFrame, name: str, store_dir: str | None) -> DataFrame:
    """Create or replace the store table ``name`` with ``df``, and read it back."""
    spark = df.sparkSession
    table = Table(name, dict(df.dtypes))
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    store.commit(Replace(table, df))
    return store.read(table)


def extract_log_files(store: Store, data_dir: str) -> str:
    """Extract the archived log lines to text files, once per store, and return their directory."""
    root = f"{store.root}/text_logs"
    if not has_published_version(store.spark, root):
        with new_edition(store.spark, root) as version_dir:
            write_lines(read(store.spark, data_dir, LOGIN_LINES), version_dir)
    return get_current_version_path(store.spark, root)


def log_label_counts(df: DataFrame, label_col: str) -> None:
    """Log the row count for each value of the low-cardinality column ``label_col``."""
    log.info(
        "rows per %s: %s", label_col, dict(df.groupBy(label_col).count().collect())
    )
