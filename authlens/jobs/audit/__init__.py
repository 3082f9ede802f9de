"""Jobs that validate inputs against store constraints and audit stored logins for tampering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.functions.clock import day_column
from authlens.jobs.common import (
    log_label_counts,
    open_store,
    read,
    read_tables,
    overwrite_table,
)
from authlens.operators import constraints
from authlens.operators.joins import union_with_tag
from authlens.plans import admission, integrity
from authlens.plans.integrity import LOG_SEALS
from authlens.schema import (
    ALERT_FEED,
    ALERTS,
    BLACKLIST_FEED,
    IP_BLACKLIST,
    LOGIN_BACKUP,
    LOGIN_FEED,
    LOGINS,
    USER_ACCOUNTS,
    USER_FEED,
)
from authlens.session import materialize, materialize_as_table, new_scratch_path
from authlens.sources.store import Append, Store

SEAL_SECRET_SETTING = "spark.authlens.seal.secret"

_TARGET_TABLE_BY_FEED = {
    USER_FEED: USER_ACCOUNTS,
    LOGIN_FEED: LOGINS,
    ALERT_FEED: ALERTS,
    BLACKLIST_FEED: IP_BLACKLIST,
}


def validate_login_feed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate raw login attempts, report rejection reasons and quarantine the rejected rows.

    This is a dry run of the load: no logins are stored.
    """
    inputs = read_tables(spark, data_dir, LOGIN_FEED, USER_ACCOUNTS)
    validated_df = materialize(admission.validate_attempts(*inputs))
    rejected_df = overwrite_table(
        validated_df.filter("reject_reason IS NOT NULL"),
        "validation_quarantine",
        store_dir,
    )
    log_label_counts(rejected_df, "reject_reason")
    return validated_df.select("attempt_id", "deliveries", "reject_reason")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every row of the four feeds against its target table's column constraints."""
    results_by_feed = {
        feed.name: constraints.validate_rows(
            read(spark, data_dir, feed), target
        ).selectExpr(f"{feed.id_column} AS row_id", "reject_reason")
        for feed, target in _TARGET_TABLE_BY_FEED.items()
    }
    return union_with_tag("feed", results_by_feed)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that would violate a unique constraint.

    Checks attempt IDs, usernames and blacklist IP addresses across both stored and incoming rows.
    """
    tables = (LOGIN_FEED, USER_ACCOUNTS, USER_FEED, IP_BLACKLIST, BLACKLIST_FEED)
    return admission.find_unique_key_violations(*read_tables(spark, data_dir, *tables))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference nonexistent users or logins."""
    tables = (USER_ACCOUNTS, LOGINS, ALERTS, LOGIN_FEED, ALERT_FEED)
    return admission.find_foreign_key_violations(*read_tables(spark, data_dir, *tables))


def with_log_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logins with a recomputed integrity hash."""
    return integrity.with_log_hash(read(spark, data_dir, LOGINS))


def verify_log_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every stored login against its integrity hash.

    A mismatch means that the row or its hash was modified after it was stored.
    """
    verdicts_df = materialize_as_table(
        integrity.verify_log_hash(read(spark, data_dir, LOGINS))
    )
    log_label_counts(verdicts_df, "verdict")
    return verdicts_df


def repeated_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate logins, whose hashed fields are identical.

    These are replays, duplicate inserts, or bursts within one second.
    """
    return integrity.find_duplicate_logins(read(spark, data_dir, LOGINS))


def log_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ``log_id`` sequence left by deleted logins.

    Deleting a row also deletes its hash, so an ID gap is the only evidence of the deletion.
    """
    return integrity.find_log_id_gaps(read(spark, data_dir, LOGINS))


def daily_log_seals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    seals_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Seal each day's logins with a chained digest, stored separately in ``seals_dir``.

    Existing seals are immutable, so rerunning the job cannot hide tampering. If ``as_of`` is set,
    only days that had ended by then are sealed.
    """
    logins_df = open_store(spark, data_dir, store_dir, LOGINS).read(LOGINS)
    if as_of:
        logins_df = logins_df.filter(day_column("event_time") < as_of.date())
    return _update_seals(logins_df, seals_dir)


def verify_log_seals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    seals_dir: str | None = None,
) -> DataFrame:
    """Report which days of a store's logins have changed since they were sealed.

    If ``seals_dir`` is omitted, the seals are computed from the login backup in ``data_dir``.
    """
    if seals_dir:
        seals_df = Store(spark, seals_dir).read(LOG_SEALS)
    else:
        seals_df = _update_seals(read(spark, data_dir, LOGIN_BACKUP), None)
    logins_df = open_store(spark, data_dir, store_dir, LOGINS).read(LOGINS)
    return integrity.verify_seals(logins_df, seals_df, _get_seal_secret(spark))


def _update_seals(logins_df: DataFrame, seals_dir: str | None) -> DataFrame:
    """Append seals for new days to the store in ``seals_dir`` and return all of its seals."""
    spark = logins_df.sparkSession
    seal_store = Store(spark, seals_dir or new_scratch_path(spark, "seals"))
    new_seals_df = integrity.daily_log_seals(
        logins_df, _get_seal_secret(spark), seal_store.read(LOG_SEALS)
    )
    seal_store.commit(Append(LOG_SEALS, new_seals_df))
    return seal_store.read(LOG_SEALS)


def _get_seal_secret(spark: SparkSession) -> str:
    return spark.conf.get(SEAL_SECRET_SETTING, "")


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client clock skew per arrival day.

    Attempts that lag by more than the lookback window never count towards an alert.
    """
    return integrity.clock_skew_report(read(spark, data_dir, LOGIN_FEED))
