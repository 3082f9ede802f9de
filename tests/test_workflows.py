"""Tests for the store state after batch workflows, including interrupted runs and reruns."""

from datetime import timedelta

import pytest
from pyspark.errors import ParseException

from authlens import commands, schema
from authlens.functions.clock import DAY
from authlens.jobs import loading as loading_jobs
from authlens.jobs.reports import analyst_sql
from authlens.plans.integrity import verify_log_hash
from authlens.rules import Rule
from authlens.schema import (
    ALERTS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGINS,
    STORE_TABLES,
    USER_ACCOUNTS,
)
from authlens.sources.store import Store
from authlens.sources.tables import SchemaMismatch
from authlens.workflows import alerting, catalog, daily, loading, maintenance
from tests.awkward import SNAPSHOT_TIME, make_edge_case_tables
from tests.helpers import (
    DEFAULT_IP_ADDRESS,
    make_alert,
    time_at,
    make_attempt,
    make_failures_at,
    populate_store,
    make_df,
    make_login,
    collect_rows,
    user,
    collect_values,
    write_tables,
)


def collect_tables(store, tables=STORE_TABLES):
    return [collect_rows(store.read(table)) for table in tables]


def test_ingest_reports_counts_quarantines_rejects_and_is_idempotent(
    spark, store, stop_once
):
    populate_store(store, {USER_ACCOUNTS: [user(1)], LOGINS: [make_login(40, 0)]})
    attempts = [
        make_attempt(2, 0, status="SUCCESS"),
        make_attempt(1, 5),
        make_attempt(1, 5),
        make_attempt(3, 0, 9),
    ]
    feed_df = make_df(spark, LOGIN_FEED, attempts)
    with stop_once():
        loading.ingest_logins(store, feed_df)

    report = loading.ingest_logins(store, feed_df)
    assert (report.accepted, report.rejected, report.redelivered) == (2, 1, 1)
    assert collect_rows(report.appended, "log_id", "status") == [
        (41, "success"),
        (42, "failure"),
    ]
    assert collect_values(verify_log_hash(report.appended), "verdict") == ["ok", "ok"]

    rerun_report = loading.ingest_logins(Store(spark, store.root), feed_df)
    assert (rerun_report.accepted, rerun_report.rejected, rerun_report.redelivered) == (
        0,
        0,
        4,
    )
    assert collect_values(store.refresh().read(LOGINS), "log_id") == [40, 41, 42]
    quarantine_df = store.read(loading.ATTEMPT_INTAKE.quarantine)
    assert collect_rows(quarantine_df, "attempt_id", "reject_reason") == [
        (3, "unknown_user")
    ]


def test_incremental_batches_match_single_batch(spark, store, tmp_path, stop_once):
    tables = make_edge_case_tables()
    single_batch_store = Store(spark, str(tmp_path / "whole"))
    for target_store in (single_batch_store, store):
        populate_store(target_store, {table: tables[table] for table in STORE_TABLES})
    feed_df = make_df(spark, LOGIN_FEED, tables[LOGIN_FEED])
    alerting.detect_intrusions(single_batch_store, feed_df)

    cutoff = SNAPSHOT_TIME + timedelta(seconds=1500)
    first_batch = [row for row in tables[LOGIN_FEED] if row["ingest_time"] < cutoff]
    alerting.detect_intrusions(store, make_df(spark, LOGIN_FEED, first_batch))
    with stop_once():
        alerting.detect_intrusions(store, feed_df)
    alerting.detect_intrusions(store, feed_df)
    assert collect_tables(store) == collect_tables(single_batch_store)
    assert store.read(IP_BLACKLIST).count() > len(tables[IP_BLACKLIST])


def test_intrusion_detection_applies_custom_alert_and_blacklist_rules(spark, store):
    populate_store(
        store,
        {
            USER_ACCOUNTS: [user(1)],
            LOGINS: [make_login(7, -5)],
            ALERTS: [make_alert(3, 7, -5)],
        },
    )
    feed_df = make_df(spark, LOGIN_FEED, [make_attempt(1, 0), make_attempt(2, 11)])
    alerting.detect_intrusions(
        store, feed_df, brute_force=Rule(2, 10), listing=Rule(2, 5)
    )
    expected_message = "Multiple failed logins detected for user_id=1"
    assert collect_rows(store.read(ALERTS))[1:] == [
        (4, 8, "Brute Force Login Attempt", "high", expected_message, time_at(0))
    ]
    expected_entry = (1, DEFAULT_IP_ADDRESS, "Repeated brute force attacks", time_at(0))
    assert collect_rows(store.read(IP_BLACKLIST)) == [expected_entry]


def test_log_files_are_loaded_exactly_once(store, tmp_path):
    # Synthetic log lines, one of them deliberately malformed.
    line = "Inserted → 2025-03-09 02:30:00 | JOSE | 2001:DB8::1 | Failure\n"
    log_dir = tmp_path / "text logs"
    log_dir.mkdir()
    populate_store(store, {USER_ACCOUNTS: [user(4, "José")]})
    (log_dir / "one [a].log").write_text(
        line * 2 + "Inserted -> broken\n", encoding="utf-8"
    )
    assert loading.load_log_files(store, str(log_dir)).count() == 3
    assert loading.load_log_files(store, str(log_dir)).isEmpty()
    (log_dir / "two 100%.log").write_text(line, encoding="utf-8")
    assert loading.load_log_files(store, str(log_dir)).count() == 1

    stored_rows = collect_rows(
        store.read(LOGINS), "log_id", "user_id", "ip_address", "processed"
    )
    assert stored_rows == [(log_id, 4, "2001:db8::1", 0) for log_id in (1, 2, 3)]
    assert collect_rows(store.read(loading.REJECTED_LINES)) == [
        ("Inserted -> broken", "format")
    ]


def test_log_file_backlog_loads_in_batches_and_resumes(store, tmp_path, stop_once):
    log_dir = tmp_path / "backlog"
    log_dir.mkdir()
    populate_store(store, {USER_ACCOUNTS: [user(4, "kim")]})
    for number in range(1, 6):
        # Synthetic log line.
        line = f"Inserted → 2025-03-09 02:30:00 | kim | 192.0.2.{number} | failure\n"
        (log_dir / f"{number}.log").write_text(line, encoding="utf-8")
    with stop_once(skip=1):
        loading.load_log_files(store, str(log_dir), lot_files=2)
    assert store.read(LOGINS).count() == 2

    assert loading.load_log_files(store, str(log_dir), lot_files=2).count() == 3
    stored_rows = collect_rows(store.read(LOGINS), "log_id", "ip_address")
    assert stored_rows == [(number, f"192.0.2.{number}") for number in range(1, 6)]


def test_user_load_is_idempotent_and_skipped_at_row_threshold(spark, store):
    populate_store(store, {USER_ACCOUNTS: [user(5, "Zoë")]})
    usernames = enumerate(["zoe", "kim", "KIM", None])
    signups = [
        {"signup_id": n, "username": name, "password_hash": "made-up"}
        for n, name in usernames
    ]
    signups = make_df(spark, schema.USER_FEED, signups)
    assert loading.load_users(store, signups, unless_holding=1).isEmpty()
    for _ in range(2):
        loading.load_users(store, signups, unless_holding=3)
    assert collect_rows(store.read(USER_ACCOUNTS)) == [
        (5, "Zoë", "x"),
        (6, "kim", "made-up"),
    ]
    quarantine_df = store.read(loading.SIGNUP_INTAKE.quarantine)
    assert collect_values(quarantine_df, "reject_reason") == [
        "duplicate",
        "exists",
        "invalid",
    ]


def test_append_alerts_fills_defaults_and_is_idempotent(spark, store):
    populate_store(store, {LOGINS: make_failures_at(0)})
    log_ids = enumerate([1, None, 9])
    reports = [
        {"report_id": n, "log_id": log_id, "alert_type": "t"} for n, log_id in log_ids
    ]
    reports = make_df(spark, schema.ALERT_FEED, reports).drop("severity")
    for _ in range(2):
        loading.append_alerts(store, reports, time_at(600))
    stored_rows = collect_rows(
        store.read(ALERTS), "alert_id", "log_id", "severity", "created_at"
    )
    assert stored_rows == [(1, 1, "low", time_at(600)), (2, None, "low", time_at(600))]
    assert collect_values(
        store.read(loading.REPORT_INTAKE.quarantine), "reject_reason"
    ) == ["orphan"]


def test_blacklist_merge_defaults_date_added_to_run_time(spark, store):
    populate_store(
        store, {IP_BLACKLIST: [{"ip_id": 3, "ip_address": "::A", "reason": "old"}]}
    )
    proposals = [
        {"entry_id": n, "ip_address": ip} for n, ip in enumerate(["::a", "::B", None])
    ]
    proposals = make_df(spark, schema.BLACKLIST_FEED, proposals).drop("date_added")
    for run_seconds in (600, 700):
        loading.merge_blacklist(store, proposals, time_at(run_seconds))
    assert collect_rows(store.read(IP_BLACKLIST)) == [
        (3, "::A", "old", None),
        (4, "::b", None, time_at(600)),
    ]
    assert collect_values(
        store.read(loading.PROPOSAL_INTAKE.quarantine), "entry_id"
    ) == [2]


def test_rescan_duplicates_alerts_unless_skip_alerted_is_set(store):
    populate_store(store, {LOGINS: make_failures_at(*range(5))})
    scans = [
        alerting.scan_failed_logins(store, time_at(9), skip_alerted=skip)
        for skip in (True, False, True)
    ]
    assert [collect_rows(scan, "alert_id", "log_id") for scan in scans] == [
        [(1, 5)],
        [(2, 5)],
        [],
    ]
    assert not store.has(IP_BLACKLIST)


def test_pending_logins_are_marked_processed_atomically_with_alerts(store, stop_once):
    logins = [make_login(n, n, processed=1 if n < 4 else None) for n in range(1, 7)]
    populate_store(store, {LOGINS: logins, ALERTS: [make_alert(1, 5, 5)]})
    tables_before = collect_tables(store)
    with stop_once():
        alerting.process_pending_logins(store)
    assert collect_tables(store.refresh()) == tables_before

    outcomes = collect_rows(alerting.process_pending_logins(store))
    assert outcomes == [(4, "quiet", 1), (5, "known", 1), (6, "alerted", 1)]
    assert alerting.process_pending_logins(store).isEmpty()
    alerts = collect_rows(
        store.read(ALERTS), "alert_id", "log_id", "severity", "created_at"
    )
    assert alerts == [(1, 5, "high", time_at(5)), (2, 6, "high", time_at(6))]


def test_purge_cascades_to_alerts_and_preserves_blacklist(spark, store):
    alerts = [
        make_alert(1, 1, 0),
        make_alert(2, 2, DAY),
        make_alert(3, 2, None),
        make_alert(4, None, 0),
    ]
    entry = {"ip_id": 1, "ip_address": DEFAULT_IP_ADDRESS}
    populate_store(
        store, {LOGINS: make_failures_at(0, 1), ALERTS: alerts, IP_BLACKLIST: [entry]}
    )
    requests_df = make_df(
        spark, schema.PURGE_REQUESTS, [{"log_id": n} for n in (2, 2, 9, None)]
    )
    assert [maintenance.purge_logins(store, requests_df) for _ in range(2)] == [
        (1, 2),
        (0, 0),
    ]
    assert collect_values(store.read(ALERTS), "alert_id") == [1, 4]
    assert collect_values(store.read(IP_BLACKLIST), "ip_address") == [
        DEFAULT_IP_ADDRESS
    ]


def test_invalid_id_changes_are_quarantined_with_reason(spark, store):
    populate_store(
        store,
        {
            USER_ACCOUNTS: map(user, (1, 2, 3)),
            LOGINS: [make_login(1, 0, 1), make_login(2, DAY, 2)],
        },
    )
    id_pairs = enumerate([(1, 10), (2, 1), (3, 30), (3, 31), (8, 80), (None, 9)])
    changes = [
        {"change_id": n, "old_user_id": old, "new_user_id": new}
        for n, (old, new) in id_pairs
    ]
    for _ in range(2):
        maintenance.rekey_users(store, make_df(spark, schema.USER_ID_CHANGES, changes))
    assert collect_values(store.read(USER_ACCOUNTS), "user_id") == [2, 3, 10]
    assert collect_rows(store.read(LOGINS), "log_id", "user_id") == [(1, 10), (2, 2)]
    assert collect_rows(store.read(maintenance.REJECTED_ID_CHANGES)) == [
        (None, 9, "incomplete"),
        (2, 1, "new_id_taken"),
        (3, 30, "conflicting"),
        (3, 31, "conflicting"),
        (8, 80, "unknown_old_id"),
    ]


def test_interrupted_daily_refresh_counts_each_batch_once(spark, store, stop_once):
    populate_store(store, {USER_ACCOUNTS: [user(1)], LOGINS: make_failures_at(-DAY, 0)})
    late_attempt = make_attempt(2, 2 * DAY, status="success", event_time=time_at(0))
    feed_df = make_df(spark, LOGIN_FEED, [make_attempt(1, DAY), late_attempt])
    with stop_once(after_publishing=True, skip=1):
        daily.refresh_daily_summary(store, feed_df)
    files_before = set(store.refresh().read(daily.DAILY_SUMMARY).inputFiles())
    daily.refresh_daily_summary(store, feed_df)

    summary_df = store.read(daily.DAILY_SUMMARY)
    counts = [row[1:] for row in collect_rows(summary_df)]
    assert counts == [(1, 1, 0, 100.0, 0), (2, 1, 1, 50.0, 1), (1, 1, 0, 100.0, 1)]
    assert len(files_before & set(summary_df.inputFiles())) == 2


def test_views_reflect_later_jobs_and_create_store_resets_state(spark, tmp_path):
    tables = {
        USER_ACCOUNTS: [user(1)],
        LOGINS: make_failures_at(0),
        LOGIN_FEED: [make_attempt(1, 1)],
    }
    paths = write_tables(tmp_path / "in", tables), str(tmp_path / "store")
    initial_result = collect_rows(loading_jobs.create_store(spark, *paths))
    loading_jobs.ingest_logins(spark, *paths)
    assert collect_values(spark.table("vw_fail_trend"), "rolling_fail_10min") == [1, 2]
    assert collect_rows(loading_jobs.create_store(spark, *paths)) == initial_result
    assert loading_jobs.ingest_logins(spark, *paths).count() == 1


def test_schema_mismatch_is_rejected_before_any_write(spark, store):
    sources = {table: make_df(spark, table, []) for table in STORE_TABLES}
    sources[ALERTS] = sources[ALERTS].drop("severity")
    with pytest.raises(SchemaMismatch, match="alerts: severity is missing"):
        catalog.initialize_store(store, sources)
    assert store.refresh().version == 0


def test_analyst_sql_is_read_only_and_binds_parameters_as_literals(spark, tmp_path):
    # Synthetic SQL injection payload that would match every account if interpolated.
    malicious_name = "x' OR '1'='1"
    input_dir = write_tables(
        tmp_path / "in", {USER_ACCOUNTS: [user(1), user(2, malicious_name)]}
    )
    statement = (
        "SELECT user_id FROM user_accounts WHERE username = :name -- one account"
    )
    result_df = analyst_sql(
        spark, input_dir, statement=statement, parameters={"name": malicious_name}
    )
    assert collect_values(result_df, "user_id") == [2]
    for write_statement in (
        "DROP VIEW logins",
        "INSERT INTO logins SELECT * FROM logins",
        "SET a = b",
    ):
        with pytest.raises(ParseException):
            catalog.run_sql(spark, write_statement)

    for read_statement in (
        "DESCRIBE logins",
        "show tables;",
        "EXPLAIN SELECT * FROM alerts",
        "SELECT 1; -- x",
    ):
        assert catalog.run_sql(spark, read_statement).collect()
    assert collect_rows(catalog.run_sql(spark, "SELECT '; -- java_method(';")) == [
        ("; -- java_method(",)
    ]
    for blocked_function in (
        "java_method",
        "reflect",
        "try_reflect",
        "IDENTIFIER('java_' || 'method')",
    ):
        with pytest.raises(PermissionError):
            catalog.run_sql(
                spark, f"SELECT (SELECT {blocked_function}('java.lang.Math', 'abs', 1))"
            )
    with pytest.raises(PermissionError):
        catalog.run_sql(spark, "SELECT TRANSFORM(log_id) USING 'cat' FROM logins")


def test_daily_summary_deduplicates_attempts_across_overlapping_loads(spark, store):
    populate_store(store, {USER_ACCOUNTS: [user(1)], LOGINS: make_failures_at(0)})
    attempts = [make_attempt(n, n) for n in range(4)]
    loading.ingest_logins(store, make_df(spark, LOGIN_FEED, attempts[:1]))
    for count in (2, 4, 4):
        daily.refresh_daily_summary(store, make_df(spark, LOGIN_FEED, attempts[:count]))
        assert collect_values(store.read(daily.DAILY_SUMMARY), "total_logins") == [
            1 + count
        ]


@pytest.mark.parametrize("apart", [0, DAY])
def test_ids_continue_from_max_remaining_id_after_purge(spark, store, apart):
    populate_store(
        store,
        {USER_ACCOUNTS: [user(1)], LOGINS: [make_login(1, 0), make_login(50, apart)]},
    )
    maintenance.purge_logins(
        store, make_df(spark, schema.PURGE_REQUESTS, [{"log_id": 50}])
    )
    report = loading.ingest_logins(
        store, make_df(spark, LOGIN_FEED, [make_attempt(1, 0)])
    )
    assert collect_values(report.appended, "log_id") == [2]


def test_retry_loads_quarantined_attempts_and_alerts_once_when_parent_rows_exist(
    spark, store
):
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    loading.ingest_logins(
        store,
        make_df(spark, LOGIN_FEED, [make_attempt(1, 0, 2), make_attempt(2, 0, 3)]),
    )
    reports = [{"report_id": n, "log_id": n, "alert_type": "Manual"} for n in (1, 2)]
    loading.append_alerts(store, make_df(spark, schema.ALERT_FEED, reports), time_at(0))
    signup = {"signup_id": 1, "username": "kim", "password_hash": "made-up"}
    loading.load_users(store, make_df(spark, schema.USER_FEED, [signup]))

    for expected_rows in ([(1, 2)], []):
        assert (
            collect_rows(commands.retry_logins(spark, store.root), "log_id", "user_id")
            == expected_rows
        )
        commands.retry_alerts(spark, store.root, time_at(9))
    assert collect_values(verify_log_hash(store.refresh().read(LOGINS)), "verdict") == [
        "ok"
    ]
    assert collect_rows(store.read(ALERTS), "log_id", "created_at") == [(1, time_at(9))]
    assert collect_values(
        store.read(loading.ATTEMPT_INTAKE.quarantine), "attempt_id"
    ) == [2]
    assert collect_values(
        store.read(loading.REPORT_INTAKE.quarantine), "report_id"
    ) == [2]


def test_restore_archives_overwritten_rows_and_is_idempotent(spark, store):
    populate_store(
        store,
        {
            USER_ACCOUNTS: [user(1)],
            LOGINS: [make_login(1, DAY, processed=1), make_login(4, 0)],
        },
    )
    backup_df = make_df(
        spark,
        schema.LOGIN_BACKUP,
        [make_login(1, 0), make_login(2, 2 * DAY), make_login(3, 0, 9)],
    )
    for expected_actions in (
        ["reverted", "reinserted", "unverified"],
        ["kept", "kept", "unverified"],
    ):
        assert [
            row[1] for row in collect_rows(maintenance.restore_logins(store, backup_df))
        ] == expected_actions
        stored_rows = collect_rows(
            store.read(LOGINS), "log_id", "event_time", "processed"
        )
        assert stored_rows == [
            (1, time_at(0), 1),
            (2, time_at(2 * DAY), 0),
            (4, time_at(0), None),
        ]
        assert collect_values(
            store.read(maintenance.OVERWRITTEN_LOGINS), "event_time"
        ) == [time_at(DAY)]
        assert collect_values(
            store.read(maintenance.UNRESTORABLE_LOGINS), "log_id"
        ) == [3]


def test_interrupted_restore_resumes_and_archives_full_rows(spark, store, stop_once):
    tampered_login = make_login(1, 0, status="success", processed=1, log_hash="made-up")
    populate_store(
        store,
        {
            USER_ACCOUNTS: [user(1)],
            LOGINS: [tampered_login, make_login(2, 0), make_login(3, 0)],
        },
    )
    backup_df = make_df(
        spark,
        schema.LOGIN_BACKUP,
        [make_login(1, 0), make_login(2, 5, None), make_login(3, 5, 9)],
    )
    with stop_once():
        maintenance.restore_logins(store, backup_df)

    actions = collect_rows(maintenance.restore_logins(store, backup_df))
    assert actions == [
        (1, "reverted", "status"),
        (2, "unverified", None),
        (3, "unverified", None),
    ]
    overwritten_df = store.read(maintenance.OVERWRITTEN_LOGINS)
    assert collect_rows(overwritten_df) == collect_rows(
        make_df(spark, LOGINS, [tampered_login])
    )
    assert collect_values(store.read(maintenance.UNRESTORABLE_LOGINS), "log_id") == [
        2,
        3,
    ]


def test_restore_archives_only_tampered_row_for_duplicate_id(spark, store):
    tampered_login = make_login(1, 0, status="success", log_hash="made-up")
    populate_store(
        store,
        {
            USER_ACCOUNTS: [user(1)],
            LOGINS: [tampered_login, make_login(1, 0), make_login(None, 0)],
        },
    )
    maintenance.restore_logins(
        store, make_df(spark, schema.LOGIN_BACKUP, [make_login(1, 0)])
    )
    overwritten_df = store.read(maintenance.OVERWRITTEN_LOGINS)
    assert collect_rows(overwritten_df) == collect_rows(
        make_df(spark, LOGINS, [tampered_login])
    )


def test_published_views_are_overwritten_at_stable_paths(spark, store, tmp_path):
    for count in (3, 0):
        populate_store(
            store,
            {
                USER_ACCOUNTS: [user(1)],
                LOGINS: make_failures_at(*range(0, count * DAY, DAY)),
            },
        )
        published_df = commands.publish_views(spark, store.root, str(tmp_path / "out"))
        assert dict(collect_rows(published_df)) == dict.fromkeys(catalog.VIEWS, count)
        for view_name in catalog.VIEWS:
            assert (
                spark.read.parquet(f"{tmp_path}/out/current/{view_name}").count()
                == count
            )
