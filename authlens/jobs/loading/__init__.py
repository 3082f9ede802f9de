"""Jobs that initialize the store and import and export its data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.jobs.common import (
    SNAPSHOT_TIME,
    log,
    open_store,
    read,
    read_tables,
    extract_log_files,
)
from authlens.operators import constraints
from authlens.plans import log_lines
from authlens.schema import (
    ALERT_FEED,
    ALERTS,
    BLACKLIST_FEED,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGIN_LINES,
    LOGINS,
    STORE_TABLES,
    USER_ACCOUNTS,
    USER_FEED,
)
from authlens.session import new_scratch_path
from authlens.sources.csv_export import EXPORTED_LOGINS, export_logins, read_export
from authlens.sources.database import Database
from authlens.sources.tables import get_table_path
from authlens.workflows import catalog, loading


def create_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the four tables into a store, and register them and the four views for SQL queries.

    Overwrites the store's existing contents. Returns the row count of each table and view, as a
    check that no data was lost.
    """
    # Read with the files' own schemas so that initialization can compare them to the declared ones.
    source_dfs = {
        table: spark.read.parquet(get_table_path(data_dir, table))
        for table in STORE_TABLES
    }
    catalog.initialize_store(open_store(spark, data_dir, store_dir), source_dfs)
    return catalog.list_published_objects(spark)


def read_table(
    spark: SparkSession, data_dir: str, name: str = LOGINS.name
) -> DataFrame:
    """Read one of the four stored tables with its declared schema."""
    return read(spark, data_dir, {table.name: table for table in STORE_TABLES}[name])


def load_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    unless_holding: int | None = None,
) -> DataFrame:
    """Insert the requested accounts with new IDs, skipping usernames that already exist.

    Username matching is case- and accent-insensitive. Returns the outcome of each request.
    If ``unless_holding`` is set, the load is skipped when the store already has that many accounts.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    return loading.load_users(store, read(spark, data_dir, USER_FEED), unless_holding)


def ingest_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate raw attempts, assign IDs and integrity hashes, and append them as logins.

    Invalid attempts are quarantined and redeliveries are deduplicated, so the job is idempotent.
    Returns the appended logins.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    report = loading.ingest_logins(store, read(spark, data_dir, LOGIN_FEED))
    counts = (report.accepted, report.rejected, report.redelivered)
    log.info("attempts accepted: %d, rejected: %d, redelivered: %d", *counts)
    return report.appended


def parse_login_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived log line into a login or a rejection reason, without loading it."""
    return log_lines.parse_login_lines(
        *read_tables(spark, data_dir, LOGIN_LINES, USER_ACCOUNTS)
    )


def load_login_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Load the text files in ``log_dir``, or the archived lines, quarantining invalid lines.

    Each file is loaded only once. Returns every new line with its login or rejection reason.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    return loading.load_log_files(store, log_dir or extract_log_files(store, data_dir))


def apply_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fill in the missing columns of incoming alerts with their default values."""
    return constraints.apply_defaults(read(spark, data_dir, ALERT_FEED), ALERTS, as_of)


def assign_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign consecutive IDs to all incoming alerts, continuing from the maximum stored ID."""
    store = open_store(spark, data_dir, store_dir, ALERTS)
    return loading.assign_next_ids(
        store, ALERTS, read(spark, data_dir, ALERT_FEED), ["report_id"]
    )


def append_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Validate incoming alerts and append the new ones.

    Other tools and analysts may report the same finding more than once, so alerts are deduplicated
    by login and alert type. Returns the outcome of each report.
    """
    store = open_store(spark, data_dir, store_dir, LOGINS, ALERTS)
    return loading.append_alerts(store, read(spark, data_dir, ALERT_FEED), as_of)


def merge_blacklist(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert new IP addresses from the blacklist feed, leaving existing entries unchanged.

    If the feed has several rows for an address, the earliest is kept. Returns the merged blacklist.
    """
    store = open_store(spark, data_dir, store_dir, IP_BLACKLIST)
    return loading.merge_blacklist(store, read(spark, data_dir, BLACKLIST_FEED), as_of)


def project_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the login columns that are exported to reporting tools."""
    return read(spark, data_dir, LOGINS).select(*EXPORTED_LOGINS.columns)


def export_logins_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all logins as CSV files, then read the exported records back and return them.

    The previous export in ``<export_dir>/current`` is replaced only after the new one completes, so
    reporting tools never load a partial export.
    """
    export_dir = export_dir or new_scratch_path(spark, "export")
    export = export_logins(read(spark, data_dir, LOGINS), export_dir)
    log.info("wrote %d logins to %s", export.rows, export.folder)
    return read_export(spark, export_dir)


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all logins to the configured relational database, and read the table back.

    The connection is configured by the ``spark.authlens.jdbc`` settings. Logins whose ID already
    exists in the table are skipped, so the job is idempotent.
    """
    database = Database.from_settings(spark)
    database.append(LOGINS, read(spark, data_dir, LOGINS))
    return database.read(LOGINS)
