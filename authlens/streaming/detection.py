"""Apply the detection rules to streams delivered in arrival order.

Keyed streaming state would send all rows for an attacked account to a single task. To avoid that
skew, each micro-batch uses the same skew-resistant operators as the batch jobs, and each rule keeps
its state in a small table that is committed atomically with its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.clock import MINUTE, timestamp_ntz_lit, to_seconds, slot_start
from authlens.functions.logins import failed
from authlens.operators.bursts import get_latest_events
from authlens.operators.joins import join_summary, union_by_name
from authlens.plans.detection import (
    detect_arrival_time_alerts,
    find_new_blacklist_entries,
    filter_by_alert_kind,
)
from authlens.rules import BRUTE_FORCE_RULE, BLACKLIST_RULE, Rule
from authlens.schema import (
    ALERTS,
    ATTEMPT_COLUMNS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGINS,
    Table,
)
from authlens.session import materialize
from authlens.sources.store import Append, Change, Replace, Rewrite, Store
from authlens.streaming.runner import start_batch_commit_stream
from authlens.workflows.alerting import with_stored_login
from authlens.workflows.intake import Intake, validate_new_attempts, get_earliest_time
from authlens.workflows.loading import assign_next_ids

ALERTING_INTAKE = Intake("live_alerts", LOGIN_FEED)
LIVE_ALERTS = Table(
    "live_alerts",
    LOGIN_FEED.pick("attempt_id", "user_id", "ip_address")
    | ALERTS.pick("alert_type", "severity", "description", "created_at"),
)
RECENT_FAILURES = Table("recent_failures", LOGINS.pick("user_id", "event_time"))

LIVE_BLACKLIST_ENTRIES = Table(
    "live_listings",
    {
        "ip_address": "string",
        "alert_id": "bigint",
        **IP_BLACKLIST.pick("reason", "date_added"),
    },
)
RECENT_ALERTS = Table(
    "recent_alerts", {"ip_address": "string", "created_at": "timestamp_ntz"}
)

_SLOT_COLUMNS = {"ip_address": "string", "slot_start": "timestamp_ntz"}
IP_BURST_INTAKE = Intake("ip_bursts", LOGIN_FEED)
IP_BURSTS = Table(
    "ip_bursts",
    {**_SLOT_COLUMNS, "failures": "bigint", "targeted_users": "bigint"},
    time_column="slot_start",
    by_day=True,
)
SLOT_TARGETS = Table(
    "slot_targets",
    {**_SLOT_COLUMNS, "user_id": "bigint", "failures": "bigint"},
    time_column="slot_start",
)
LATE_ATTEMPTS = Table("late_attempts", ATTEMPT_COLUMNS)


def _update_rule_state(
    store: Store,
    state_table: Table,
    new_events: DataFrame,
    clock_column: str,
    rule: Rule,
) -> Change:
    """Return the change that updates ``state_table`` to the (key, time) rows ``rule`` still needs.

    Retains the latest ``threshold`` timestamps per key and evicts expired ones.
    """
    key_column, time_column = state_table.columns
    events = union_by_name(
        store.read(state_table), new_events.select(key_column, time_column)
    )
    if now := new_events.agg(F.max(clock_column)).first()[0]:
        events = events.filter(
            F.col(time_column) >= timestamp_ntz_lit(rule.horizon(now))
        )
    return Replace(
        state_table, get_latest_events(events, key_column, rule, time_column)
    )


def start_bruteforce(
    store: Store,
    feed: DataFrame,
    rule: Rule = BRUTE_FORCE_RULE,
    every: str | None = "1 second",
) -> StreamingQuery:
    """Raise an alert for each incoming failed login that triggers the brute-force rule."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        validation = validate_new_attempts(store, ALERTING_INTAKE, batch_df)
        failures = validation.accepted.filter(failed())
        return [
            Append(
                LIVE_ALERTS,
                detect_arrival_time_alerts(failures, rule, store.read(RECENT_FAILURES)),
            ),
            _update_rule_state(store, RECENT_FAILURES, failures, "ingest_time", rule),
            *validation.changes,
        ]

    return start_batch_commit_stream(
        feed, store, LIVE_ALERTS.name, process_batch, every
    )


def start_blacklist(
    store: Store,
    alerts: DataFrame,
    rule: Rule = BLACKLIST_RULE,
    every: str | None = "1 second",
) -> StreamingQuery:
    """Blacklist an IP address, at most once, when its brute-force alerts reach the threshold.

    The entry is appended to the store's blacklist and, along with the triggering alert's ID, to
    ``LIVE_BLACKLIST_ENTRIES``.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        enriched_alerts = materialize(with_stored_login(store, batch_df))
        new_entries = find_new_blacklist_entries(
            enriched_alerts, store.read(RECENT_ALERTS), store.read(IP_BLACKLIST), rule
        )
        entries_with_ids = assign_next_ids(
            store, IP_BLACKLIST, new_entries, ["date_added", "alert_id"]
        )
        return [
            Append(IP_BLACKLIST, entries_with_ids),
            Append(LIVE_BLACKLIST_ENTRIES, entries_with_ids),
            _update_rule_state(
                store, RECENT_ALERTS, enriched_alerts, "created_at", rule
            ),
        ]

    brute_force_alerts = (
        filter_by_alert_kind(alerts).dropna(subset="created_at").drop("description")
    )
    return start_batch_commit_stream(
        brute_force_alerts, store, LIVE_BLACKLIST_ENTRIES.name, process_batch, every
    )


def start_ip_bursts(
    store: Store,
    feed: DataFrame,
    slot_width: int = 10 * MINUTE,
    lateness: int = 10 * MINUTE,
    min_failures: int = 5,
    every: str | None = "10 seconds",
) -> StreamingQuery:
    """Maintain counts of failures and targeted users per IP address and tumbling window.

    Attempts ingested more than ``lateness`` seconds after their event time go to ``LATE_ATTEMPTS``.
    A watermark would not work here: one client clock in the future would make all others late.
    """
    is_late = to_seconds("ingest_time") - to_seconds("event_time") > lateness
    keys = list(_SLOT_COLUMNS)

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        validation = validate_new_attempts(store, IP_BURST_INTAKE, batch_df)
        new_counts = materialize(
            validation.accepted.filter(failed() & ~is_late)
            .withColumn("slot_start", slot_start("event_time", slot_width))
            .groupBy(*keys, "user_id")
            .agg(F.count("*").alias("failures"))
        )
        stored_counts = store.read(
            SLOT_TARGETS, since=get_earliest_time(new_counts, "slot_start")
        )
        affected_keys = new_counts.select(*keys).distinct()
        bursts = materialize(
            union_by_name(
                new_counts,
                join_summary(stored_counts, affected_keys, keys, "left_semi"),
            )
            .groupBy(*keys)
            .agg(
                F.sum("failures").alias("failures"),
                F.count_distinct("user_id").alias("targeted_users"),
            )
            .filter(F.col("failures") >= min_failures)
        )

        def upsert_bursts(existing_df: DataFrame) -> DataFrame:
            return union_by_name(existing_df.join(bursts, keys, "left_anti"), bursts)

        return [
            Rewrite(IP_BURSTS, upsert_bursts, touching=bursts),
            Append(SLOT_TARGETS, new_counts),
            Append(LATE_ATTEMPTS, validation.accepted.filter(is_late)),
            *validation.changes,
        ]

    return start_batch_commit_stream(feed, store, IP_BURSTS.name, process_batch, every)
