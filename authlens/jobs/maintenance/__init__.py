"""Maintenance jobs that delete, renumber and summarise stored rows and return the updated state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.jobs.common import log, open_store, read
from authlens.operators.joins import flag_matches, join_labels, union_with_tag
from authlens.schema import (
    ALERTS,
    LOGIN_BACKUP,
    LOGIN_FEED,
    LOGINS,
    PURGE_REQUESTS,
    USER_ACCOUNTS,
    USER_ID_CHANGES,
)
from authlens.workflows import daily, maintenance


def _collect_log_id_references(
    logins: DataFrame, login_key: str, alerts: DataFrame
) -> DataFrame:
    """Return the ``log_id`` of every login and alert, tagged with its source table."""
    tables = {
        LOGINS.name: logins.selectExpr(f"{login_key} AS row_id", "log_id"),
        ALERTS.name: alerts.selectExpr("alert_id AS row_id", "log_id"),
    }
    return union_with_tag("table_name", tables)


def purge_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested logins together with their alerts."""
    store = open_store(spark, data_dir, store_dir, LOGINS, ALERTS)
    report = maintenance.purge_logins(store, read(spark, data_dir, PURGE_REQUESTS))
    log.info(
        "deleted %d logins and %d alerts", report.deleted_logins, report.deleted_alerts
    )
    return _collect_log_id_references(store.read(LOGINS), "log_id", store.read(ALERTS))


def purge_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested accounts, rejecting requests for accounts that still have logins."""
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    return maintenance.purge_users(store, read(spark, data_dir, PURGE_REQUESTS))


def restore_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore tampered logins from a backup by reverting edits and reinserting deleted rows.

    Logins newer than the backup are retained. Returns all logins with the action taken on each.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    actions = maintenance.restore_logins(store, read(spark, data_dir, LOGIN_BACKUP))
    defaults = {"action": "kept", "changed_columns": None}
    return join_labels(
        store.read(LOGINS).drop("processed"), actions, "log_id", defaults
    )


def rekey_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign new ids to accounts and cascade the change to their logins.

    Changes that would create duplicate account ids are rejected. Returns all logins afterwards.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    old_accounts = store.read(USER_ACCOUNTS)
    maintenance.rekey_users(store, read(spark, data_dir, USER_ID_CHANGES))
    accounts = flag_matches(
        store.read(USER_ACCOUNTS), old_accounts, ["user_id"], "kept_id"
    )
    id_changed = F.expr("kept_id IS FALSE AS changed")
    logins = store.read(LOGINS).join(accounts, "user_id", "left")
    return logins.select("log_id", "user_id", "username", id_changed, "log_hash")


def renumber_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Renumber all logins in chronological order and cascade the new ids to their alerts.

    Intended for use after merging stores. The old-to-new id mapping is persisted as a table.
    """
    store = open_store(spark, data_dir, store_dir, LOGINS, ALERTS)
    maintenance.renumber_logins(store)
    logins = store.read(LOGINS).join(store.read(maintenance.LOG_ID_MAPPING), "log_id")
    return _collect_log_id_references(logins, "old_log_id", store.read(ALERTS))


def refresh_daily_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each daily batch, including late-arriving attempts, into the stored daily summary.

    Only the days affected by a batch are rewritten, and the logins are not rescanned.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    daily.refresh_daily_summary(store, read(spark, data_dir, LOGIN_FEED))
    return store.read(daily.DAILY_SUMMARY)
