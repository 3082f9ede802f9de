"""Enrich streaming alerts with their logins, regardless of which stream is ahead.

A stream-stream join would keep every login in keyed state although few trigger an alert, and its
watermark would drop logins from clients whose clocks are days behind. Instead, logins are appended
to a narrow table, and only unmatched alerts are carried over to the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.clock import DAY, subtract_seconds, to_seconds
from authlens.operators.joins import union_by_name, union_with_tag
from authlens.schema import ALERTS, LOGINS, USER_ACCOUNTS, Table
from authlens.session import materialize
from authlens.sources.store import Append, Change, Replace, Store
from authlens.streaming.runner import start_batch_commit_stream

PENDING_ALERTS = Table(
    "waiting_alerts",
    ALERTS.pick("alert_id", "alert_type", "severity", "created_at", "log_id"),
)
SEEN_LOGINS = Table(
    "seen_logins",
    LOGINS.pick("log_id", "user_id", "ip_address", "event_time"),
    id_column="log_id",
    time_column="event_time",
)
ALERT_CONTEXT = Table(
    "alert_context",
    {
        **PENDING_ALERTS.columns,
        "username": "string",
        **LOGINS.pick("ip_address", "event_time"),
    },
)


def start_alert_context(
    store: Store,
    alerts: DataFrame,
    logins: DataFrame,
    reach: int = DAY,
    every: str | None = "10 seconds",
) -> StreamingQuery:
    """Append each alert with its login and username once both the alert and login have arrived.

    Their timestamps may differ by up to ``reach`` seconds. Pending alerts never expire; every
    stored alert has a login, so the pending table drains without a separate cleanup.
    """
    streams = {
        "alerts": alerts.dropna(subset=["log_id", "created_at"]).select(
            *PENDING_ALERTS.columns
        ),
        "logins": logins.select(*SEEN_LOGINS.columns),
    }
    within_tolerance = (
        F.abs(to_seconds("created_at") - to_seconds("event_time")) <= reach
    )

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        new_alerts = batch_df.filter("source = 'alerts'").select(
            *PENDING_ALERTS.columns
        )
        new_logins = candidate_logins = batch_df.filter("source = 'logins'").select(
            *SEEN_LOGINS.columns
        )
        min_log_id, min_alert_time = batch_df.selectExpr(
            "min(if(source = 'alerts', log_id, NULL))", "min(created_at)"
        ).first()
        if min_alert_time:
            since = subtract_seconds(min_alert_time, reach)
            candidate_logins = union_by_name(
                candidate_logins,
                store.read(SEEN_LOGINS, since=since, after_id=min_log_id - 1),
            )

        pending_alerts = union_by_name(store.read(PENDING_ALERTS), new_alerts)
        matched_alerts = materialize(pending_alerts.join(candidate_logins, "log_id"))
        pending_alerts = pending_alerts.join(
            matched_alerts.select("alert_id"), "alert_id", "left_anti"
        )
        enriched_alerts = matched_alerts.filter(within_tolerance).join(
            store.read(USER_ACCOUNTS), "user_id", "left"
        )
        return [
            Append(ALERT_CONTEXT, enriched_alerts),
            Append(SEEN_LOGINS, new_logins),
            Replace(PENDING_ALERTS, pending_alerts),
        ]

    return start_batch_commit_stream(
        union_with_tag("source", streams),
        store,
        ALERT_CONTEXT.name,
        process_batch,
        every,
    )
