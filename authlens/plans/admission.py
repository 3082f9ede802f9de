"""Validate incoming attempts, sign-ups, alerts and blacklist entries before they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import round_to_second
from authlens.functions.text import first_matching_label, name_key
from authlens.operators.constraints import (
    find_orphan_keys,
    find_unique_violations,
    validate_rows,
)
from authlens.operators.joins import flag_matches, join_summary, union_with_tag
from authlens.operators.ordering import top_n_per_key
from authlens.schema import ALERTS, LOGINS, USER_ACCOUNTS


def validate_attempts(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate attempts, adding a ``deliveries`` count and a ``reject_reason`` if invalid."""
    # Redeliveries are exact duplicates.
    attempts = feed.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))
    # Pre-filter the users with a semi join to avoid shuffling them when the feed is small.
    users = users.join(feed.select("user_id").distinct(), "user_id", "left_semi")
    validated = flag_matches(
        validate_rows(attempts, LOGINS), users, ["user_id"], "_known"
    )
    reason = F.coalesce("reject_reason", F.when(~F.col("_known"), "unknown_user"))
    return validated.withColumn("reject_reason", reason).drop("_known")


def normalize_accepted_attempts(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid attempts with text lowercased and ``event_time`` rounded to seconds."""
    return validated.filter("reject_reason IS NULL").select(
        "attempt_id",
        "ingest_time",
        "user_id",
        round_to_second("event_time").alias("event_time"),
        F.lower("ip_address").alias("ip_address"),
        F.lower("status").alias("status"),
        *extra_columns,
    )


def validate_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``outcome`` to sign-ups: invalid, exists, duplicate (of an earlier request) or added."""
    validated = validate_rows(signups, USER_ACCOUNTS).withColumn(
        "_name", name_key("username")
    )
    existing_names = users.select(name_key("username").alias("_name")).distinct()
    valid = validated.filter("reject_reason IS NULL")
    first_signups = valid.groupBy("_name").agg(F.min("signup_id").alias("signup_id"))
    flagged = flag_matches(validated, existing_names, ["_name"], "_taken")
    flagged = flag_matches(flagged, first_signups, ["signup_id"], "_first")
    reject_conditions = {
        "invalid": F.col("reject_reason").isNotNull(),
        "exists": F.col("_taken"),
        "duplicate": ~F.col("_first"),
    }
    return flagged.select(
        *signups.columns,
        first_matching_label(reject_conditions, "added").alias("outcome"),
    )


def validate_reports(
    reports: DataFrame, alerts: DataFrame, logins: DataFrame
) -> DataFrame:
    """Add ``outcome`` to submitted alerts: invalid, orphan, duplicate or added.

    A duplicate has the same ``log_id`` and ``alert_type`` as a stored alert or an earlier report.
    An alert with a null ``log_id`` is neither an orphan nor a duplicate.
    """
    dedup_keys = ["log_id", "alert_type"]
    validated = validate_rows(reports, ALERTS)
    valid = validated.filter("reject_reason IS NULL")
    first_reports = valid.groupBy(*dedup_keys).agg(
        F.min("report_id").alias("report_id")
    )
    # Pre-filter the stored tables with semi joins to avoid shuffling them when reports are few.
    reported_log_ids = reports.select("log_id").distinct()
    logins = logins.join(reported_log_ids, "log_id", "left_semi")
    alerts = join_summary(alerts, reported_log_ids, ["log_id"], "left_semi")
    flagged = flag_matches(validated, logins, ["log_id"], "_has_login")
    flagged = flag_matches(
        flagged, alerts.select(*dedup_keys).distinct(), dedup_keys, "_stored"
    )
    flagged = flag_matches(flagged, first_reports, ["report_id"], "_first")
    reject_conditions = {
        "invalid": F.expr("reject_reason IS NOT NULL"),
        "orphan": F.expr("log_id IS NOT NULL AND NOT _has_login"),
        "duplicate": F.expr("log_id IS NOT NULL AND (_stored OR NOT _first)"),
    }
    return flagged.select(
        *reports.columns,
        first_matching_label(reject_conditions, "added").alias("outcome"),
    )


def deduplicate_proposals(proposals: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the earliest of the valid proposals for each non-blacklisted IP, ignoring case."""
    lowercase_ip = {"ip_address": F.lower("ip_address")}
    order_by = [F.asc_nulls_last("date_added"), "entry_id"]
    earliest = top_n_per_key(
        proposals.withColumns(lowercase_ip), ["ip_address"], order_by, 1
    )
    blacklisted = blacklist.withColumns(lowercase_ip)
    return earliest.join(blacklisted, "ip_address", "left_anti")


def find_unique_key_violations(
    feed: DataFrame,
    users: DataFrame,
    signups: DataFrame,
    blacklist: DataFrame,
    proposals: DataFrame,
) -> DataFrame:
    """Find the attempt ids, usernames and IPs that would violate a unique key if loaded as is."""
    checks = {
        "attempt_id": find_unique_violations(feed, "attempt_id"),
        "username": find_unique_violations(signups, "username", users, name_key),
        "ip_address": find_unique_violations(
            proposals, "ip_address", blacklist, F.lower
        ),
    }
    return union_with_tag("check_name", checks)


def find_foreign_key_violations(
    users: DataFrame,
    logins: DataFrame,
    alerts: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Find the user and login ids that stored or incoming rows reference but that do not exist."""
    orphans_by_relation = {
        "logins.user_id": find_orphan_keys(logins, users, "user_id"),
        "login_feed.user_id": find_orphan_keys(feed, users, "user_id"),
        "alerts.log_id": find_orphan_keys(alerts, logins, "log_id"),
        "alert_feed.log_id": find_orphan_keys(reports, logins, "log_id"),
    }
    return union_with_tag("relation", orphans_by_relation)
