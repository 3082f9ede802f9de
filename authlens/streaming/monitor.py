"""Run ingestion, alerting, blacklisting and summary updates as a single streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.joins import union_by_name
from authlens.plans.summaries import TALLY_KEYS, leading_tallies, summary_of, tallies
from authlens.rules import BRUTE_FORCE_RULE, BLACKLIST_RULE, Rule
from authlens.schema import ALERTS, LOGIN_FEED, LOGINS, Table
from authlens.session import materialize, materialize_as_table
from authlens.sources.store import Append, Change, Replace, Store
from authlens.sources.tables import empty_table
from authlens.streaming.panels import TOP_COUNTS
from authlens.streaming.runner import start_batch_commit_stream
from authlens.workflows.alerting import evaluate_batch

ATTEMPT_OUTCOMES = Table(
    "attempt_outcomes",
    LOGIN_FEED.pick("attempt_id", "user_id", "ip_address")
    | {"alerted": "boolean", "lists_address": "boolean"},
)
# Per-batch failure count deltas by user and IP address, and the top count of each kind.
FAILURE_COUNTS = Table("failure_tallies", TOP_COUNTS.columns)
MONITOR_TOP_COUNTS = Table("monitor_leaders", TOP_COUNTS.columns)

_PER_KEY_FILTER = "kind IN ('user', 'address')"


def start_monitor(
    store: Store,
    feed: DataFrame,
    brute_force: Rule = BRUTE_FORCE_RULE,
    listing: Rule = BLACKLIST_RULE,
    every: str | None = "5 seconds",
) -> StreamingQuery:
    """Apply a feed, delivered in arrival order, to the store's core tables.

    Each micro-batch commits its logins, alerts, blacklist entries and summary (see
    :func:`read_summary`) atomically. The summary is exact. Stored logins are counted on the first
    batch and recounted only if another job has modified them.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        result = evaluate_batch(store, batch_df, brute_force, listing)
        update_counts = (
            _increment_counts
            if store.is_up_to_date(MONITOR_TOP_COUNTS, LOGINS)
            else _recompute_counts
        )
        return [
            *result.changes,
            Append(ATTEMPT_OUTCOMES, result.attempt_outcomes()),
            *update_counts(store, result.logins, result.alerts),
        ]

    return start_batch_commit_stream(feed, store, "monitor", process_batch, every)


def read_summary(store: Store) -> DataFrame:
    """Return one row with the running totals and the user and IP address with the most failures."""
    return summary_of(store.refresh().read(MONITOR_TOP_COUNTS))


def _recompute_counts(
    store: Store, logins: DataFrame, alerts: DataFrame
) -> list[Change]:
    counts = materialize(
        tallies(
            union_by_name(store.read(LOGINS), logins),
            union_by_name(store.read(ALERTS), alerts),
        )
    )
    return [
        Replace(FAILURE_COUNTS, counts.filter(_PER_KEY_FILTER)),
        Replace(MONITOR_TOP_COUNTS, leading_tallies(counts)),
    ]


def _increment_counts(
    store: Store, logins: DataFrame, alerts: DataFrame
) -> list[Change]:
    deltas = materialize_as_table(tallies(logins, alerts))
    top_counts = store.read(MONITOR_TOP_COUNTS)
    if not store.is_up_to_date(MONITOR_TOP_COUNTS, ALERTS):
        # Scans and analysts add alerts frequently, and recounting only the alerts is cheap.
        alert_counts = tallies(empty_table(store.spark, LOGINS), store.read(ALERTS))
        top_counts = union_by_name(top_counts.filter("kind != 'alerts'"), alert_counts)

    join_key = {"key": F.struct(*TALLY_KEYS)}
    stored_counts = store.read(FAILURE_COUNTS).withColumns(join_key)
    stored_counts = stored_counts.join(deltas.withColumns(join_key), "key", "left_semi")
    updated_counts = (
        union_by_name(
            deltas, stored_counts, top_counts.filter(f"NOT {_PER_KEY_FILTER}")
        )
        .groupBy(*TALLY_KEYS)
        .agg(F.sum("total").alias("total"))
    )
    # Counts never decrease, so only an updated count can become the new maximum.
    return [
        Append(FAILURE_COUNTS, deltas.filter(_PER_KEY_FILTER)),
        Replace(
            MONITOR_TOP_COUNTS,
            leading_tallies(union_by_name(top_counts, updated_counts)),
        ),
    ]
