"""Incrementally update the dashboard and the running summary without rescanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.joins import union_by_name, union_with_tag
from authlens.plans import summaries
from authlens.schema import ALERTS, LOGINS, Table
from authlens.sources.store import Append, Change, Replace, Store
from authlens.sources.tables import empty_table
from authlens.streaming.runner import start_batch_commit_stream

HEADLINE_PANELS = Table("headline_panels", summaries.DASHBOARD.columns)
BLACKLIST_PANEL = Table("blacklist_panel", summaries.DASHBOARD.columns)
TOP_COUNTS = Table(
    "leading_tallies",
    {"kind": "string", **LOGINS.pick("user_id", "ip_address"), "total": "bigint"},
)


def start_dashboard(
    store: Store,
    logins: DataFrame,
    alerts: DataFrame,
    blacklist: DataFrame,
    every: str | None = "5 seconds",
) -> StreamingQuery:
    """Merge three streams, in any order, into the snapshot that :func:`read_dashboard` returns."""
    streams = {
        "logins": logins.select(),
        "alerts": alerts.drop("log_id", "description"),
        "blacklist": summaries.blacklist_listing(blacklist),
    }

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        by_source = {name: batch_df.filter(F.col("source") == name) for name in streams}
        headlines = union_by_name(
            store.read(HEADLINE_PANELS),
            summaries.headline_panels(by_source["logins"], by_source["alerts"]),
        )
        return [
            Replace(HEADLINE_PANELS, summaries.merge_headlines(headlines)),
            Append(
                BLACKLIST_PANEL, summaries.as_panel("blacklist", by_source["blacklist"])
            ),
        ]

    return start_batch_commit_stream(
        union_with_tag("source", streams), store, "dashboard", process_batch, every
    )


def read_dashboard(store: Store) -> DataFrame:
    """Return the latest committed snapshot, or zero totals if there is none yet."""
    if not store.refresh().has(HEADLINE_PANELS):
        empty_df = empty_table(store.spark, ALERTS)
        return summaries.headline_panels(empty_df, empty_df)
    return union_by_name(store.read(HEADLINE_PANELS), store.read(BLACKLIST_PANEL))


def start_summary(
    store: Store, logins: DataFrame, alerts: DataFrame, every: str | None = "10 seconds"
) -> StreamingQuery:
    """Aggregate two streams, in any order, into the summary that :func:`read_summary` returns."""

    def process_batch(store: Store, updated_counts: DataFrame) -> list[Change]:
        # Counts never decrease, so only an updated count can become the new maximum.
        candidates = union_by_name(store.read(TOP_COUNTS), updated_counts)
        return [Replace(TOP_COUNTS, summaries.leading_tallies(candidates))]

    counts = summaries.tallies(logins, alerts)
    return start_batch_commit_stream(
        counts, store, "summary", process_batch, every, "update", stateful=True
    )


def read_summary(store: Store) -> DataFrame:
    """Return one row with the running totals and the user and IP address with the most failures."""
    return summaries.summary_of(store.refresh().read(TOP_COUNTS))
