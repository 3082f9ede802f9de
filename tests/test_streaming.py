"""Tests for streaming queries across multiple input files, restarts and replayed micro-batches."""

import pytest

from authlens.functions.clock import DAY
from authlens.models.habits import HabitModel
from authlens.schema import (
    ALERTS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGINS,
    PURGE_REQUESTS,
    USER_ACCOUNTS,
)
from authlens.sources.store import Store
from authlens.sources.tables import read_stream
from authlens.sources.text_logs import read_line_stream
from authlens.streaming import anomalies, context, detection, ingest, monitor, panels
from authlens.workflows.alerting import scan_failed_logins
from authlens.workflows.loading import ATTEMPT_INTAKE
from authlens.workflows.maintenance import purge_logins
from tests.helpers import (
    DEFAULT_IP_ADDRESS,
    make_alert,
    time_at,
    make_attempt,
    write_stream_file,
    make_failures_at,
    populate_store,
    make_df,
    make_login,
    collect_rows,
    user,
    collect_values,
)


@pytest.fixture
def inbox(spark, store, tmp_path):
    """Return a factory for runners that write one batch per table and restart the query."""
    populate_store(store, {USER_ACCOUNTS: map(user, (1, 2, 3))})

    def make_runner(start_query, *tables, **options):
        def run(*batches):
            for table, records in zip(tables, batches):
                write_stream_file(tmp_path / table.name, table, records)
            streams = (
                read_stream(spark, table, str(tmp_path / table.name))
                for table in tables
            )
            start_query(store, *streams, every=None, **options).awaitTermination()
            store.refresh()

        return run

    return make_runner


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every subsequent `Store.read` call, on any store."""
    files, original_read = [], Store.read

    def recording_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read", recording_read)
    return files


@pytest.mark.parametrize("after_publishing", [False, True])
def test_ingest_processes_each_attempt_exactly_once(
    store, inbox, stop_once, after_publishing
):
    run = inbox(ingest.start_ingest, LOGIN_FEED)
    first_batch = [make_attempt(1, 0), make_attempt(2, 0, status="locked")]
    with stop_once(after_publishing):
        run(first_batch)
    run([make_attempt(3, 400 * DAY)])
    run([*first_batch, make_attempt(4, -DAY)])
    assert collect_values(store.read(ingest.LIVE_LOGINS), "attempt_id") == [1, 3, 4]
    assert collect_values(store.read(ATTEMPT_INTAKE.quarantine), "reject_reason") == [
        "bad_status"
    ]


def test_brute_force_state_persists_across_restarts(store, inbox):
    run = inbox(detection.start_bruteforce, LOGIN_FEED)
    future_attempts = [
        make_attempt(10 + n, 0, 2, event_time=time_at(9 * DAY)) for n in range(4)
    ]
    run([*(make_attempt(n, 0) for n in range(1, 5)), *future_attempts])
    run([make_attempt(4, 0), make_attempt(5, 600), make_attempt(6, 601)])
    run([make_attempt(7, DAY), make_attempt(14, DAY, 2)])
    assert collect_values(store.read(detection.LIVE_ALERTS), "attempt_id") == [5, 14]
    assert collect_values(store.read(detection.RECENT_FAILURES), "user_id") == [
        1,
        *[2] * 5,
    ]


def test_ip_is_blacklisted_once_regardless_of_gap(store, inbox):
    populate_store(store, {LOGINS: make_failures_at(0)})
    run = inbox(detection.start_blacklist, ALERTS)
    run(
        [
            make_alert(1, 1, 0),
            make_alert(2, 1, 0),
            make_alert(3, 1, 1, "Brute Force (Scan)"),
        ]
    )
    run([make_alert(4, 1, 1800), make_alert(5, 1, 1800)])
    run([make_alert(n, 1, 99 * DAY) for n in (6, 7, 8)])
    entries = collect_rows(
        store.read(detection.LIVE_BLACKLIST_ENTRIES),
        "ip_address",
        "alert_id",
        "date_added",
    )
    assert entries == [(DEFAULT_IP_ADDRESS, 4, time_at(1800))]
    assert collect_rows(store.read(IP_BLACKLIST), "ip_id", "ip_address") == [
        (1, DEFAULT_IP_ADDRESS)
    ]


def test_screening_picks_up_blacklist_updates_without_restart(spark, store, tmp_path):
    write_stream_file(tmp_path / "feed", LOGIN_FEED, [make_attempt(1, 10)])
    feed_df = read_stream(spark, LOGIN_FEED, str(tmp_path / "feed"))
    query = ingest.start_screening(store, feed_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        populate_store(
            store.refresh(),
            {IP_BLACKLIST: [{"ip_id": 1, "ip_address": DEFAULT_IP_ADDRESS}]},
        )
        write_stream_file(
            tmp_path / "feed", LOGIN_FEED, [make_attempt(1, 10), make_attempt(2, 20)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    decisions_df = store.refresh().read(ingest.SCREENING_DECISIONS)
    assert collect_rows(decisions_df, "attempt_id", "decision") == [
        (1, "allow"),
        (2, "block"),
    ]


def test_bursts_accumulate_across_batches_and_late_attempts_are_stored_separately(
    store, inbox
):
    run = inbox(detection.start_ip_bursts, LOGIN_FEED)
    run(
        [
            make_attempt(9, 0, event_time=time_at(DAY)),
            *(make_attempt(n, 300) for n in range(1, 5)),
        ]
    )
    run(
        [
            make_attempt(5, 900, 2, event_time=time_at(300)),
            make_attempt(6, 901, 3, event_time=time_at(300)),
        ]
    )
    assert collect_rows(store.read(detection.IP_BURSTS)) == [
        (DEFAULT_IP_ADDRESS, time_at(300), 5, 2)
    ]
    run([make_attempt(7, 902, 2, event_time=time_at(899))])
    assert collect_rows(store.read(detection.IP_BURSTS)) == [
        (DEFAULT_IP_ADDRESS, time_at(300), 6, 2)
    ]
    assert collect_values(store.read(detection.LATE_ATTEMPTS), "attempt_id") == [6]


def test_alerts_join_logins_regardless_of_arrival_order(store, inbox):
    run = inbox(context.start_alert_context, ALERTS, LOGINS)
    run(
        [make_alert(1, 1, DAY), make_alert(2, 1, DAY + 1), make_alert(3, 2, 9 * DAY)],
        [],
    )
    run(
        [],
        [
            make_login(1, 0),
            make_login(2, 10 * DAY, 7),
            make_login(3, 11 * DAY),
            make_login(4, 30 * DAY),
        ],
    )
    assert collect_values(store.read(context.ALERT_CONTEXT), "alert_id") == [1, 3]
    run([make_alert(4, 3, 12 * DAY)], [])
    joined_rows = collect_rows(
        store.read(context.ALERT_CONTEXT), "alert_id", "username"
    )
    assert joined_rows == [(1, "user1"), (3, None), (4, "user1")]


def test_unmatched_alert_stays_pending_as_event_time_advances(store, inbox):
    run = inbox(context.start_alert_context, ALERTS, LOGINS)
    run([make_alert(1, 1, 0), make_alert(2, 2, 0)], [make_login(8, 3 * DAY)])
    run([], [make_login(1, 0)])
    run([], [make_login(9, 900 * DAY)])
    assert collect_values(store.read(context.PENDING_ALERTS), "alert_id") == [2]
    run([], [make_login(2, 0)])
    assert store.read(context.PENDING_ALERTS).isEmpty()
    assert collect_values(store.read(context.ALERT_CONTEXT), "alert_id") == [1, 2]


def test_line_stats_count_each_file_once(spark, store, tmp_path, stop_once):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()

    def run(filename, *lines):
        (log_dir / filename).write_text("\n".join(lines), encoding="utf-8")
        ingest.start_line_stats(
            store, read_line_stream(spark, str(log_dir)), None
        ).awaitTermination()

    # Synthetic log lines.
    format_line = "Inserted → 2025-03-{} 02:30:00 | kim | 192.0.2.1 | {}".format
    with stop_once(after_publishing=True):
        run("a.log", format_line("09", "failure"), "starting up")
    run("b.log", format_line("09", "SUCCESS"), format_line("10", "success"))
    daily_stats = [
        row[1:] for row in collect_rows(store.refresh().read(ingest.LINE_STATS))
    ]
    assert daily_stats == [(2, 1, 1, 50.0), (1, 0, 1, 0.0)]
    assert collect_rows(store.read(ingest.SKIPPED_LINES)) == [("starting up", "format")]


def test_summary_counts_replayed_batch_once(store, inbox, stop_once):
    run = inbox(panels.start_summary, LOGINS, ALERTS)
    with stop_once(after_publishing=True):
        run(
            [
                make_login(1, 0, 2, "b"),
                make_login(2, 0, 2, "b"),
                make_login(3, 0, 1, "a"),
            ],
            [make_alert(1, 1, 0)],
        )
    run([make_login(4, 0, 1, "c"), make_login(5, 0, 3, "a", "success")], [])
    assert collect_rows(panels.read_summary(store)) == [(5, 1, "User 1", "b")]


def test_monitor_keeps_store_and_summary_consistent(store, inbox):
    run = inbox(monitor.start_monitor, LOGIN_FEED)
    other_attempts = [
        make_attempt(7, 0, 2, "b"),
        make_attempt(8, 0, 3, "c"),
        make_attempt(9, 0, 4),
    ]
    run([*(make_attempt(n, 0) for n in range(1, 7)), *other_attempts])
    assert collect_rows(monitor.read_summary(store)) == [
        (8, 2, "User 1", DEFAULT_IP_ADDRESS)
    ]

    run([make_attempt(10, 5), *(make_attempt(n, 5, 3, "c") for n in range(11, 14))])
    assert collect_rows(monitor.read_summary(store)) == [
        (12, 3, "User 1", DEFAULT_IP_ADDRESS)
    ]

    run([make_attempt(n, DAY, 3, "c") for n in range(14, 18)])
    assert collect_rows(monitor.read_summary(store)) == [(16, 3, "User 3", "c")]
    assert collect_values(store.read(LOGINS), "log_id") == list(range(1, 17))
    assert collect_rows(store.read(IP_BLACKLIST), "ip_address", "date_added") == [
        (DEFAULT_IP_ADDRESS, time_at(5))
    ]


def test_monitor_does_not_scan_login_history_for_bursts_from_new_ips(
    store, inbox, files_read
):
    run = inbox(monitor.start_monitor, LOGIN_FEED)
    for burst_index, ip_address in enumerate("cab"):
        run(
            [
                make_attempt(
                    5 * burst_index + n, 3600 * burst_index, 3 - burst_index, ip_address
                )
                for n in range(5)
            ]
        )
    assert collect_rows(monitor.read_summary(store)) == [(15, 3, "User 1", "a")]
    assert not [path for path in files_read if "/logins/" in path]


def test_summary_reflects_changes_from_other_jobs(spark, store, inbox):
    run = inbox(monitor.start_monitor, LOGIN_FEED)
    run([make_attempt(n, 0) for n in range(5)])
    scan_failed_logins(store, time_at(0))
    run([make_attempt(5, DAY, 2, "b")])
    assert collect_rows(monitor.read_summary(store)) == [
        (6, 2, "User 1", DEFAULT_IP_ADDRESS)
    ]

    purge_logins(
        store, make_df(spark, PURGE_REQUESTS, [{"log_id": n} for n in range(1, 6)])
    )
    run([make_attempt(6, DAY, status="success")])
    assert collect_rows(monitor.read_summary(store)) == [(2, 0, "User 2", "b")]


def test_concurrent_streams_write_to_same_store(spark, store, tmp_path):
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    write_stream_file(
        tmp_path / "feed", LOGIN_FEED, [make_attempt(1, 0), make_attempt(2, 0)]
    )
    feed_df = read_stream(spark, LOGIN_FEED, str(tmp_path / "feed"))
    queries = [
        start_query(store, feed_df, None)
        for start_query in (ingest.start_ingest, ingest.start_screening)
    ]
    for query in queries:
        query.awaitTermination()
    for table in (ingest.LIVE_LOGINS, ingest.SCREENING_DECISIONS):
        assert collect_values(store.refresh().read(table), "attempt_id") == [1, 2]


def test_repeated_behavior_is_no_longer_flagged_as_outlier(store, inbox, files_read):
    populate_store(
        store,
        {LOGINS: [make_login(n, -n * DAY, status="success") for n in range(1, 40)]},
    )
    run = inbox(
        anomalies.start_anomalies, LOGIN_FEED, model=HabitModel(outlier_bits=12)
    )

    def make_unusual_attempt(attempt_id, day):
        return make_attempt(
            attempt_id, day * DAY + DAY // 2, 1, "198.51.100.9", "success"
        )

    run(
        [
            make_attempt(1, 0, status="success"),
            make_unusual_attempt(2, 0),
            make_unusual_attempt(3, 0),
            make_attempt(4, 0, 2),
        ]
    )
    files_read.clear()
    run([make_unusual_attempt(5, 0)])
    assert not [path for path in files_read if anomalies.ACCOUNT_ACTIVITY.name in path]
    run([make_unusual_attempt(6, 1)])
    scores = dict(
        collect_rows(store.read(anomalies.ATTEMPT_SCORES), "attempt_id", "score")
    )
    assert scores[1] < scores[6] < scores[2] == pytest.approx(scores[5])
    assert collect_values(store.read(anomalies.ANOMALY_ALERTS), "attempt_id") == [
        2,
        3,
        5,
    ]
