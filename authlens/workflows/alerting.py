"""Run the detection rules against a store and persist the resulting alerts and blacklist entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import to_seconds, time_bucket
from authlens.functions.logins import failed
from authlens.functions.text import first_matching_label
from authlens.operators.joins import flag_matches, join_summary
from authlens.operators.ordering import with_sequential_ids
from authlens.plans import detection
from authlens.rules import (
    BRUTE_FORCE_RULE,
    BRUTE_FORCE_ALERT,
    BLACKLIST_RULE,
    SCAN_ALERT,
    Rule,
)
from authlens.schema import ALERTS, IP_BLACKLIST, LOGINS
from authlens.session import materialize, materialize_as_table
from authlens.sources.store import Append, Change, Rewrite, Store
from authlens.sources.tables import empty_table
from authlens.workflows.intake import validate_new_attempts, get_earliest_time
from authlens.workflows.loading import (
    ATTEMPT_INTAKE,
    with_defaults_and_hash,
    assign_next_ids,
)


@dataclass(frozen=True)
class DetectionResult:
    """Detection output for a batch of attempts, with the uncommitted ``changes`` to persist it."""

    logins: DataFrame
    alerts: DataFrame
    listings: DataFrame
    changes: list[Change]

    def alert_outcomes(self) -> DataFrame:
        """Return each new alert's attempt, with ``lists_address`` set if it blacklisted the IP."""
        flagged_alerts = flag_matches(
            self.alerts, self.listings, ["alert_id"], "lists_address"
        )
        return flagged_alerts.select(
            "attempt_id", "user_id", "ip_address", "created_at", "lists_address"
        )

    def attempt_outcomes(self) -> DataFrame:
        """Return each accepted attempt with its ``alerted`` and ``lists_address`` flags."""
        alert_flags = self.alert_outcomes().selectExpr(
            "attempt_id", "true AS alerted", "lists_address"
        )
        attempts = self.logins.select("attempt_id", "user_id", "ip_address")
        return attempts.join(alert_flags, "attempt_id", "left").fillna(False)


def with_stored_login(store: Store, alerts: DataFrame) -> DataFrame:
    """Join recent alerts to their stored logins, skipping files that hold only older logins."""
    min_log_id = alerts.agg(F.min("log_id")).first()[0]
    if min_log_id is None:
        return detection.enrich_alerts_with_login(
            alerts, empty_table(store.spark, LOGINS)
        )
    return detection.enrich_alerts_with_login(
        alerts, store.read(LOGINS, after_id=min_log_id - 1)
    )


def evaluate_batch(
    store: Store,
    feed: DataFrame,
    brute_force: Rule = BRUTE_FORCE_RULE,
    listing: Rule = BLACKLIST_RULE,
) -> DetectionResult:
    """Compute logins, alerts and blacklist entries for a batch that arrived after all stored data.

    Both rules are evaluated at ingest time. They read only the history within their lookback
    window, measured from the batch's earliest ingest time.
    """
    validation = validate_new_attempts(store, ATTEMPT_INTAKE, feed)
    logins = validation.accepted
    start_time = validation.start

    prior_failures = store.read(LOGINS, since=brute_force.horizon(start_time)).filter(
        failed()
    )
    detected_alerts = detection.detect_arrival_time_alerts(
        logins, brute_force, prior_failures
    )
    alerts = assign_next_ids(store, ALERTS, detected_alerts, ["log_id"])

    recent_alerts = detection.filter_by_alert_kind(
        store.read(ALERTS, since=listing.horizon(start_time))
    )
    prior_alerts = with_stored_login(store, recent_alerts)
    blacklist = store.read(IP_BLACKLIST)
    new_entries = detection.find_new_blacklist_entries(
        alerts, prior_alerts, blacklist, listing
    )
    entries_with_ids = assign_next_ids(store, IP_BLACKLIST, new_entries, ["alert_id"])

    changes = [
        Append(LOGINS, with_defaults_and_hash(logins)),
        Append(ALERTS, alerts),
        Append(IP_BLACKLIST, entries_with_ids),
        *validation.changes,
    ]
    return DetectionResult(logins, alerts, entries_with_ids, changes)


def detect_intrusions(
    store: Store,
    feed: DataFrame,
    brute_force: Rule = BRUTE_FORCE_RULE,
    listing: Rule = BLACKLIST_RULE,
) -> DataFrame:
    """Ingest a batch, raise brute-force alerts and blacklist IP addresses in a single commit.

    Consecutive batches produce the same store state as one combined batch. Returns the new alerts.
    """
    result = evaluate_batch(store, feed, brute_force, listing)
    store.commit(*result.changes)
    return result.alert_outcomes()


def scan_failed_logins(
    store: Store,
    as_of: datetime,
    rule: Rule = BRUTE_FORCE_RULE,
    skip_alerted: bool = False,
) -> DataFrame:
    """Append and return a scan alert for each user whose recent failures reach the threshold.

    Rerunning the scan raises duplicate alerts unless ``skip_alerted`` is set, which excludes logins
    that already have a scan alert.
    """
    new_alerts = detection.scan_alerts(
        store.read(LOGINS, since=rule.horizon(as_of)), as_of, rule
    )
    if skip_alerted:
        new_alerts = new_alerts.join(
            detection.filter_by_alert_kind(store.read(ALERTS), SCAN_ALERT),
            "log_id",
            "left_anti",
        )
    last_id = store.last_id(ALERTS)
    store.commit(
        Append(
            ALERTS,
            with_sequential_ids(new_alerts, "alert_id", ["log_id"], after=last_id),
        )
    )
    return store.read(ALERTS, after_id=last_id)


def process_pending_logins(store: Store, rule: Rule = BRUTE_FORCE_RULE) -> DataFrame:
    """Backfill missing alerts for unprocessed logins and mark those logins as processed.

    Returns each login with its ``outcome``: ``quiet`` (rule not triggered), ``known`` (alert
    already existed) or ``alerted`` (new alert raised).
    """
    is_pending = F.expr("processed IS NULL OR processed = 0")
    pending_logins = materialize_as_table(
        store.read(LOGINS)
        .filter(is_pending)
        .select("log_id", "user_id", "event_time", "status")
    )
    start_time = get_earliest_time(pending_logins, "event_time")
    # Evaluating a failure only needs that user's failures in the same and previous time buckets.
    bucket = time_bucket(to_seconds("event_time"), rule.lookback + 1)
    lookback_buckets = F.explode(F.array(bucket - 1, bucket)).alias("cell")
    required_keys = (
        pending_logins.filter(failed()).select("user_id", lookback_buckets).distinct()
    )
    recent_logins = store.read(LOGINS, since=rule.horizon(start_time)).withColumn(
        "cell", bucket
    )
    relevant_failures = join_summary(
        recent_logins.filter(failed()), required_keys, ["user_id", "cell"], "left_semi"
    )
    detected_alerts = detection.bruteforce_alerts(
        materialize_as_table(relevant_failures.drop("log_hash")), rule
    )

    existing_alerts = detection.filter_by_alert_kind(store.read(ALERTS)).join(
        pending_logins, "log_id", "left_semi"
    )
    outcome_conditions = {"quiet": ~F.col("fired"), "known": F.col("known")}
    classified_logins = flag_matches(
        pending_logins, detected_alerts, ["log_id"], "fired"
    )
    classified_logins = flag_matches(
        classified_logins,
        existing_alerts.select("log_id").distinct(),
        ["log_id"],
        "known",
    )
    classified_logins = materialize(
        classified_logins.withColumn(
            "outcome", first_matching_label(outcome_conditions, "alerted")
        )
    )

    def mark_processed(logins: DataFrame) -> DataFrame:
        processed_flag = F.when(is_pending, 1).otherwise(F.col("processed"))
        return logins.withColumn("processed", processed_flag.cast("tinyint"))

    logins_to_alert = assign_next_ids(
        store, ALERTS, classified_logins.filter("outcome = 'alerted'"), ["log_id"]
    )
    alerts = logins_to_alert.select(
        "*", *detection.build_alert_columns(BRUTE_FORCE_ALERT, F.col("event_time"))
    )
    store.commit(
        Append(ALERTS, alerts),
        Rewrite(LOGINS, mark_processed, touching=classified_logins),
    )
    updated_logins = store.read(LOGINS, since=start_time).select("log_id", "processed")
    return classified_logins.select("log_id", "outcome").join(updated_logins, "log_id")
