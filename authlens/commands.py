"""Commands for managing a store. Each takes a SparkSession and the store directory."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from authlens.plans.summaries import table_counts
from authlens.rules import BRUTE_FORCE_RULE, BLACKLIST_RULE, Rule
from authlens.schema import (
    ALERTS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGIN_LINES,
    LOGINS,
    USER_ACCOUNTS,
)
from authlens.sources.store import Store
from authlens.sources.tables import read_stream, get_table_path
from authlens.sources.text_logs import read_line_stream
from authlens.streaming import (
    anomalies,
    context,
    detection,
    ingest,
    monitor,
    panels,
    stages,
)
from authlens.workflows import catalog, loading

# Maps each stream name to its start function and the input tables it reads besides the store.
STREAMS = {
    "ingest": (ingest.start_ingest, LOGIN_FEED),
    "alerting": (stages.start_alerting,),
    "listing": (stages.start_listing,),
    "dashboard": (stages.start_dashboard_refresh,),
    "screening": (ingest.start_screening, LOGIN_FEED),
    "line_stats": (ingest.start_line_stats, LOGIN_LINES),
    "bruteforce": (detection.start_bruteforce, LOGIN_FEED),
    "blacklist": (detection.start_blacklist, ALERTS),
    "ip_bursts": (detection.start_ip_bursts, LOGIN_FEED),
    "anomalies": (anomalies.start_anomalies, LOGIN_FEED),
    "alert_context": (context.start_alert_context, ALERTS, LOGINS),
    "panels": (panels.start_dashboard, LOGINS, ALERTS, IP_BLACKLIST),
    "summary": (panels.start_summary, LOGINS, ALERTS),
}


def watch(
    spark: SparkSession,
    store_dir: str,
    feed_dir: str,
    brute_force: Rule = BRUTE_FORCE_RULE,
    listing: Rule = BLACKLIST_RULE,
    every: str = "5 seconds",
    once: bool = False,
) -> DataFrame:
    """Stream login attempts from a directory into a store until stopped, then return a summary."""
    store = Store(spark, store_dir)
    feed_df = read_stream(spark, LOGIN_FEED, feed_dir)
    _await_termination(
        monitor.start_monitor(
            store, feed_df, brute_force, listing, every=None if once else every
        )
    )
    return monitor.read_summary(store)


def keep(
    spark: SparkSession,
    store_dir: str,
    stream: str,
    input_dir: str | None = None,
    every: str = "5 seconds",
    once: bool = False,
) -> DataFrame:
    """Run one streaming query on a store until stopped, then return the store's row counts.

    ``ingest``, ``alerting``, ``listing`` and ``dashboard`` form a pipeline. A single-input stream
    reads the files in ``input_dir``; a multi-input stream reads ``<input_dir>/<table>.parquet``
    for each input.
    """
    if stream not in STREAMS:
        raise ValueError(f"the streams are {', '.join(STREAMS)}")
    store, (start_query, *tables) = Store(spark, store_dir), STREAMS[stream]
    if tables and not input_dir:
        raise ValueError(f"{stream} needs an input folder")
    if tables == [LOGIN_LINES]:
        inputs = [read_line_stream(spark, input_dir)]
    elif len(tables) == 1:
        inputs = [read_stream(spark, tables[0], input_dir)]
    else:
        inputs = [
            read_stream(spark, table, get_table_path(input_dir, table))
            for table in tables
        ]
    _await_termination(start_query(store, *inputs, every=None if once else every))
    return table_counts(*map(store.refresh().read, (LOGINS, ALERTS, USER_ACCOUNTS)))


def retry_logins(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ingest quarantined attempts whose accounts now exist, and return the appended logins."""
    return loading.retry_logins(Store(spark, store_dir)).appended


def retry_alerts(spark: SparkSession, store_dir: str, as_of: datetime) -> DataFrame:
    """Append quarantined alerts whose logins now exist, timestamped with ``as_of``."""
    return loading.retry_alerts(Store(spark, store_dir), as_of)


def publish_views(spark: SparkSession, store_dir: str, target_dir: str) -> DataFrame:
    """Publish the four views as Parquet in ``<target_dir>/current`` and return their row counts."""
    counts = catalog.export_views(Store(spark, store_dir), target_dir)
    return spark.createDataFrame(
        list(counts.items()), "view_name string, row_count bigint"
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        # Poll in Python instead of blocking in the JVM so that Ctrl-C is handled cleanly.
        while query.isActive:
            time.sleep(1)
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


COMMANDS = (watch, keep, retry_logins, retry_alerts, publish_views)
