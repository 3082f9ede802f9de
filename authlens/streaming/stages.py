"""Stages downstream of ingestion, each a separate query consuming the previous stage's output.

Combined with :func:`authlens.streaming.ingest.start_ingest` on a feed in arrival order, they
produce the same logins, alerts and blacklist entries as the monitor, regardless of consumer lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.logins import failed
from authlens.plans import detection, summaries
from authlens.rules import BRUTE_FORCE_RULE, BLACKLIST_RULE, Rule
from authlens.schema import ALERTS, IP_BLACKLIST, LOGINS, Table
from authlens.sources.publishing import publish_table
from authlens.sources.store import Append, Change, Store
from authlens.streaming.detection import LIVE_ALERTS, LIVE_BLACKLIST_ENTRIES
from authlens.streaming.ingest import LIVE_LOGINS
from authlens.streaming.runner import (
    start_journal_consumer,
    build_journal_append,
    run_periodically,
)
from authlens.workflows.alerting import with_stored_login
from authlens.workflows.loading import assign_next_ids

RAISED_ALERTS = Table(
    "raised_alerts",
    {**LIVE_ALERTS.columns, **ALERTS.pick("alert_id", "log_id"), "position": "bigint"},
    id_column="position",
)


def start_alerting(
    store: Store, rule: Rule = BRUTE_FORCE_RULE, every: str | None = "1 second"
) -> StreamingQuery:
    """Append alerts for newly ingested logins, evaluating the rule as of their ingest time."""

    def process_batch(
        store: Store, snapshot: Store, new_logins: DataFrame
    ) -> list[Change]:
        min_log_id, start_time = new_logins.agg(
            F.min("log_id"), F.min("ingest_time")
        ).first()
        # Logins purged while this stage was lagging must not trigger alerts.
        stored_logins = snapshot.read(LOGINS, after_id=min_log_id - 1)
        new_logins = new_logins.join(
            stored_logins, ["log_id", "user_id", "event_time"], "left_semi"
        )
        prior_logins = snapshot.read(LOGINS, since=rule.horizon(start_time)).filter(
            F.col("log_id") < min_log_id
        )
        detected_alerts = detection.detect_arrival_time_alerts(
            new_logins, rule, prior_logins.filter(failed())
        )
        alerts = assign_next_ids(store, ALERTS, detected_alerts, ["log_id"])
        return [
            Append(ALERTS, alerts),
            build_journal_append(store, RAISED_ALERTS, ALERTS, alerts),
        ]

    return start_journal_consumer(store, LIVE_LOGINS, "alerting", process_batch, every)


def start_listing(
    store: Store, rule: Rule = BLACKLIST_RULE, every: str | None = "1 second"
) -> StreamingQuery:
    """Blacklist IP addresses whose alert count reaches the threshold as new alerts are raised."""

    def process_batch(
        store: Store, snapshot: Store, new_alerts: DataFrame
    ) -> list[Change]:
        min_alert_id, start_time = new_alerts.agg(
            F.min("alert_id"), F.min("created_at")
        ).first()
        recent_alerts = snapshot.read(ALERTS, since=rule.horizon(start_time)).filter(
            F.col("alert_id") < min_alert_id
        )
        prior_alerts = with_stored_login(
            snapshot, detection.filter_by_alert_kind(recent_alerts)
        )
        new_entries = detection.find_new_blacklist_entries(
            new_alerts, prior_alerts, store.read(IP_BLACKLIST), rule
        )
        entries_with_ids = assign_next_ids(
            store, IP_BLACKLIST, new_entries, ["alert_id"]
        )
        return [
            Append(IP_BLACKLIST, entries_with_ids),
            Append(LIVE_BLACKLIST_ENTRIES, entries_with_ids),
        ]

    return start_journal_consumer(store, RAISED_ALERTS, "listing", process_batch, every)


def get_dashboard_root(store_root: str) -> str:
    """Return the directory within a store where the dashboard data is published."""
    return f"{store_root.rstrip('/')}/dashboard"


def start_dashboard_refresh(
    store: Store, every: str | None = "5 seconds"
) -> StreamingQuery:
    """Republish the dashboard data whenever the store version changes."""
    published_version = None

    def refresh(current_store: Store) -> None:
        nonlocal published_version
        if current_store.version != published_version:
            panels = summaries.dashboard_panels(
                *map(current_store.read, (LOGINS, ALERTS, IP_BLACKLIST))
            )
            publish_table(panels, get_dashboard_root(current_store.root))
            published_version = current_store.version

    return run_periodically(store, refresh, every)
