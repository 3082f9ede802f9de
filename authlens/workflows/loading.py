"""Idempotent loads of login attempts, log lines, sign-ups, alerts and blacklist entries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.constraints import apply_defaults, validate_rows
from authlens.operators.joins import union_by_name
from authlens.operators.ordering import SortOrder, with_sequential_ids
from authlens.plans.admission import (
    validate_reports,
    validate_signups,
    deduplicate_proposals,
)
from authlens.plans.integrity import with_log_hash
from authlens.plans.log_lines import parse_login_lines
from authlens.schema import (
    ALERT_FEED,
    ALERTS,
    BLACKLIST_FEED,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGINS,
    USER_ACCOUNTS,
    USER_FEED,
    Table,
)
from authlens.session import materialize
from authlens.sources.store import Append, Change, Store
from authlens.sources.text_logs import list_log_files, read_lines
from authlens.workflows.intake import (
    ValidatedBatch,
    Intake,
    validate_new_attempts,
    revalidate_quarantined_attempts,
    filter_unseen,
)

ATTEMPT_INTAKE = Intake("login_feed", LOGIN_FEED, into=LOGINS)
SIGNUP_INTAKE = Intake("user_feed", USER_FEED)
REPORT_INTAKE = Intake("alert_feed", ALERT_FEED)
PROPOSAL_INTAKE = Intake("blacklist_feed", BLACKLIST_FEED)

LOADED_LOG_FILES = Table("loaded_log_files", {"path": "string"})
REJECTED_LINES = Table("rejected_lines", {"line": "string", "reject_reason": "string"})


class IngestReport(NamedTuple):
    """The appended logins, their source attempt ids, and row counts by outcome."""

    appended: DataFrame
    origins: DataFrame
    accepted: int
    rejected: int
    redelivered: int


def assign_next_ids(
    store: Store, table: Table, df: DataFrame, order: SortOrder
) -> DataFrame:
    """Assign sequential ids in the given order, starting after the table's maximum id."""
    return with_sequential_ids(df, table.id_column, order, after=store.last_id(table))


def with_defaults_and_hash(logins: DataFrame) -> DataFrame:
    """Apply column defaults and add the integrity hash to new logins."""
    return with_log_hash(apply_defaults(logins, LOGINS))


def ingest_logins(store: Store, feed: DataFrame) -> IngestReport:
    """Append the valid attempts in ``feed`` in arrival order and quarantine the rest."""
    batch = validate_new_attempts(store, ATTEMPT_INTAKE, feed)
    return _ingest(store, batch, redelivered=feed.count() - batch.handled)


def retry_logins(store: Store) -> IngestReport:
    """Append the quarantined attempts that are now valid; the rest stay in quarantine."""
    return _ingest(
        store, revalidate_quarantined_attempts(store, ATTEMPT_INTAKE), redelivered=0
    )


def _ingest(store: Store, batch: ValidatedBatch, redelivered: int) -> IngestReport:
    logins, last_id = batch.accepted, batch.last_id
    store.commit(Append(LOGINS, with_defaults_and_hash(logins)), *batch.changes)
    appended_df = store.read(LOGINS, after_id=last_id)
    lineage_df = logins.select("log_id", "attempt_id")
    accepted_count = batch.handled - batch.rejected
    return IngestReport(
        appended_df, lineage_df, accepted_count, batch.rejected, redelivered
    )


def load_log_files(store: Store, log_dir: str, lot_files: int = 10_000) -> DataFrame:
    """Incrementally load the text logs in ``log_dir`` and return the new files' parsed lines.

    Files are committed in path order, in batches of ``lot_files``. An interrupted load keeps its
    committed batches, and the next run resumes with the remaining files.
    """
    loaded_files = store.read(LOADED_LOG_FILES)
    new_files = list_log_files(store.spark, log_dir).join(
        loaded_files, "path", "left_anti"
    )
    new_files = with_sequential_ids(new_files, "place", ["path"])
    batch_starts = range(1, max(new_files.count(), 1) + 1, lot_files)
    batch_filters = (
        F.col("place").between(start, start + lot_files - 1) for start in batch_starts
    )
    return union_by_name(
        *(
            _load_file_batch(store, new_files.filter(in_batch).select("path"))
            for in_batch in batch_filters
        )
    )


def _load_file_batch(store: Store, new_files: DataFrame) -> DataFrame:
    lines = read_lines(store.spark, [path for (path,) in new_files.collect()])
    # Add a unique tiebreaker so that heavily duplicated lines can be spread across tasks.
    lines = lines.withColumn("_copy", F.monotonically_increasing_id())
    parsed_df = materialize(parse_login_lines(lines, store.read(USER_ACCOUNTS)))

    valid_df = parsed_df.filter("reject_reason IS NULL").drop("line", "reject_reason")
    order = ["event_time", "user_id", "ip_address", "status", "_copy"]
    store.commit(
        Append(
            LOGINS,
            with_defaults_and_hash(assign_next_ids(store, LOGINS, valid_df, order)),
        ),
        Append(REJECTED_LINES, parsed_df.filter("reject_reason IS NOT NULL")),
        Append(LOADED_LOG_FILES, new_files),
    )
    return parsed_df.drop("_copy")


def load_users(
    store: Store, signups: DataFrame, unless_holding: int | None = None
) -> DataFrame:
    """Create accounts for sign-ups with an available username and return each sign-up's outcome.

    If ``unless_holding`` is set, nothing is loaded when at least that many accounts already exist.
    """
    users = store.read(USER_ACCOUNTS)
    if unless_holding is not None and users.count() >= unless_holding:
        signups = signups.limit(0)
    validated_df = validate_signups(
        filter_unseen(store, SIGNUP_INTAKE.receipts, signups), users
    )
    validated_df = materialize(
        validated_df.withColumn("reject_reason", F.nullif("outcome", F.lit("added")))
    )

    added_df = assign_next_ids(
        store, USER_ACCOUNTS, validated_df.filter("outcome = 'added'"), ["signup_id"]
    )
    store.commit(Append(USER_ACCOUNTS, added_df), *SIGNUP_INTAKE.settle(validated_df))
    outcomes = union_by_name(added_df, validated_df.filter("outcome != 'added'"))
    return outcomes.select("signup_id", "username", "outcome", "user_id")


def append_alerts(store: Store, reports: DataFrame, as_of: datetime) -> DataFrame:
    """Append new, valid reports to the alerts table and return each report's outcome."""
    return _append_alerts(
        store,
        filter_unseen(store, REPORT_INTAKE.receipts, reports),
        as_of,
        REPORT_INTAKE.settle,
    )


def retry_alerts(store: Store, as_of: datetime) -> DataFrame:
    """Retry quarantined reports, whose logins may have arrived since, and return the outcomes."""
    return _append_alerts(
        store, REPORT_INTAKE.quarantined(store), as_of, REPORT_INTAKE.resettle
    )


def _append_alerts(
    store: Store,
    reports: DataFrame,
    as_of: datetime,
    build_changes: Callable[[DataFrame], list[Change]],
) -> DataFrame:
    reports = apply_defaults(reports, ALERTS, as_of)
    validated_df = validate_reports(reports, store.read(ALERTS), store.read(LOGINS))
    reject_reason = F.when(F.col("outcome").isin("invalid", "orphan"), F.col("outcome"))
    validated_df = materialize(validated_df.withColumn("reject_reason", reject_reason))

    new_alerts = validated_df.filter("outcome = 'added'").withColumn(
        "severity", F.lower("severity")
    )
    added_df = assign_next_ids(store, ALERTS, new_alerts, ["report_id"])
    store.commit(Append(ALERTS, added_df), *build_changes(validated_df))
    return union_by_name(
        added_df.select("report_id", "outcome", "alert_id", "severity", "created_at"),
        validated_df.filter("outcome != 'added'").select("report_id", "outcome"),
    )


def merge_blacklist(store: Store, proposals: DataFrame, as_of: datetime) -> DataFrame:
    """Insert proposed IPs not yet blacklisted; return all entries, flagging new ones ``added``."""
    proposals = apply_defaults(
        filter_unseen(store, PROPOSAL_INTAKE.receipts, proposals), IP_BLACKLIST, as_of
    )
    validated_df = validate_rows(proposals, IP_BLACKLIST)
    deduplicated_df = deduplicate_proposals(
        validated_df.filter("reject_reason IS NULL"), store.read(IP_BLACKLIST)
    )

    last_id = store.last_id(IP_BLACKLIST)
    new_entries = with_sequential_ids(
        deduplicated_df, "ip_id", ["entry_id"], after=last_id
    )
    store.commit(
        Append(IP_BLACKLIST, new_entries), *PROPOSAL_INTAKE.settle(validated_df)
    )
    return store.read(IP_BLACKLIST).withColumn("added", F.col("ip_id") > last_id)
