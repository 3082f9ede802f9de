"""Jobs that run streaming queries over recorded tables until caught up, and return their output.

Order-independent queries read the table files in place. For the others, the input is replayed in
time order, split into ``deliveries`` batches with a query restart after each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from authlens.jobs.common import open_store, read, extract_log_files
from authlens.schema import (
    ALERTS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGINS,
    USER_ACCOUNTS,
    Table,
)
from authlens.sources.replay import replay_as_streams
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

StreamStarter = Callable[..., StreamingQuery]

DEFAULT_DELIVERIES = 2
# Order-independent queries process a backlog in bounded micro-batches, so progress survives a stop.
_MAX_BYTES_PER_BATCH = 2**40


def _run_until_caught_up(
    start: StreamStarter, store: Store, data_dir: str, *tables: Table
) -> None:
    streams = (
        read_stream(
            store.spark, table, get_table_path(data_dir, table), _MAX_BYTES_PER_BATCH
        )
        for table in tables
    )
    start(store, *streams, every=None).awaitTermination()
    store.refresh()


def _replay_feed(
    start: StreamStarter, store: Store, data_dir: str, deliveries: int, *tables: Table
) -> None:
    source_dfs = {table: read(store.spark, data_dir, table) for table in tables}
    replay_dir = f"{store.root}/_replays/{start.__name__}"
    replay_as_streams(
        source_dfs, replay_dir, partial(start, store, every=None), deliveries
    )
    store.refresh()


def monitor_logins_live(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Run the streaming pipeline end to end: ingest, alert, blacklist IPs and update the summary.

    Returns each accepted attempt, whether it raised an alert, and whether that alert caused its IP
    address to be blacklisted.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    _replay_feed(monitor.start_monitor, store, data_dir, deliveries, LOGIN_FEED)
    return store.read(monitor.ATTEMPT_OUTCOMES)


def stream_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Continuously validate, hash and append incoming login attempts.

    Attempts are written to the store's login table, and redeliveries are deduplicated no matter how
    late they arrive. Returns the attempts ingested so far.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    _run_until_caught_up(ingest.start_ingest, store, data_dir, LOGIN_FEED)
    return store.read(ingest.LIVE_LOGINS).drop("log_id", "position")


def stream_screen_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each incoming attempt against the blacklist and record whether it is blocked.

    New blacklist entries take effect from the next micro-batch, without a restart.
    """
    store = open_store(spark, data_dir, store_dir, IP_BLACKLIST)
    _run_until_caught_up(ingest.start_screening, store, data_dir, LOGIN_FEED)
    return store.read(ingest.SCREENING_DECISIONS).drop("ingest_time")


def stream_login_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Update daily statistics from the text files in ``log_dir``, or from the archived lines."""
    store = open_store(spark, data_dir, store_dir)
    lines_df = read_line_stream(
        spark, log_dir or extract_log_files(store, data_dir), _MAX_BYTES_PER_BATCH
    )
    ingest.start_line_stats(store, lines_df, every=None).awaitTermination()
    return store.refresh().read(ingest.LINE_STATS)


def stream_bruteforce(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Raise a brute-force alert as each qualifying failure arrives.

    If ``stream_ingest`` writes to the store, this consumes its logins and appends to the store's
    alert table.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    if store.has(ingest.LIVE_LOGINS):
        _run_until_caught_up(stages.start_alerting, store, data_dir)
        return store.read(stages.RAISED_ALERTS).select(*detection.LIVE_ALERTS.columns)
    _replay_feed(detection.start_bruteforce, store, data_dir, deliveries, LOGIN_FEED)
    return store.read(detection.LIVE_ALERTS)


def stream_blacklist(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Blacklist an IP address when its third brute-force alert in thirty minutes arrives.

    Each address is blacklisted only once. If ``stream_bruteforce`` appends alerts to the store,
    this consumes those alerts.
    """
    store = open_store(spark, data_dir, store_dir, LOGINS, IP_BLACKLIST)
    if store.has(stages.RAISED_ALERTS):
        _run_until_caught_up(stages.start_listing, store, data_dir)
    else:
        _replay_feed(detection.start_blacklist, store, data_dir, deliveries, ALERTS)
    return store.read(detection.LIVE_BLACKLIST_ENTRIES)


def stream_ip_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Count failures per IP address in ten-minute windows, and store late attempts separately."""
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    _replay_feed(detection.start_ip_bursts, store, data_dir, deliveries, LOGIN_FEED)
    return store.read(detection.IP_BURSTS)


def stream_alert_context(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Join streaming alerts to their logins and usernames, regardless of which arrives first."""
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS)
    _replay_feed(
        context.start_alert_context, store, data_dir, deliveries, ALERTS, LOGINS
    )
    return store.read(context.ALERT_CONTEXT)


def stream_adaptive_anomalies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Score incoming attempts against each account's adaptive baseline, and flag outliers.

    The score is the surprisal, in bits, of the attempt's outcome, time of day and IP address.
    """
    store = open_store(spark, data_dir, store_dir, USER_ACCOUNTS, LOGINS)
    _replay_feed(anomalies.start_anomalies, store, data_dir, deliveries, LOGIN_FEED)
    return store.read(anomalies.ATTEMPT_SCORES)


def stream_dashboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the dashboard data as logins, alerts and blacklist entries arrive."""
    store = open_store(spark, data_dir, store_dir)
    _run_until_caught_up(
        panels.start_dashboard, store, data_dir, LOGINS, ALERTS, IP_BLACKLIST
    )
    return panels.read_dashboard(store)


def stream_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain running totals and track the user and the IP address with the most failures."""
    store = open_store(spark, data_dir, store_dir)
    _run_until_caught_up(panels.start_summary, store, data_dir, LOGINS, ALERTS)
    return panels.read_summary(store)
