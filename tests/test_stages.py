"""Tests for separate streaming stages that exchange data through a shared store."""

import os
import time

import pytest

from authlens.cli import main
from authlens.functions.clock import DAY
from authlens.jobs import live
from authlens.schema import ALERTS, LOGIN_FEED, LOGINS, PURGE_REQUESTS, USER_ACCOUNTS
from authlens.workflows import alerting, catalog, maintenance
from tests.helpers import (
    make_attempt,
    write_stream_file,
    populate_store,
    make_df,
    make_login,
    collect_rows,
    user,
    collect_values,
    write_tables,
)


def test_cli_stages_update_views_and_dashboard(spark, store, tmp_path):
    def run_stages(*streams):
        for stream in streams:
            main(
                [
                    "keep",
                    store.root,
                    stream,
                    "--input-dir",
                    str(tmp_path / "feed"),
                    "--once",
                ]
            )

    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    catalog.publish(store)
    write_stream_file(
        tmp_path / "feed", LOGIN_FEED, [make_attempt(n, 0) for n in range(6)]
    )
    run_stages("ingest")
    assert collect_values(spark.table("vw_daily_stats"), "total_logins") == [6]

    # The purged login raises no alert, and the login that reuses its ID is still processed.
    maintenance.purge_logins(
        store.refresh(), make_df(spark, PURGE_REQUESTS, [{"log_id": 6}])
    )
    run_stages("alerting")
    assert collect_values(store.refresh().read(ALERTS), "log_id") == [5]
    write_stream_file(tmp_path / "feed", LOGIN_FEED, [make_attempt(6, 1)])
    run_stages("ingest", "alerting", "dashboard")
    dashboard_df = spark.read.parquet(f"{store.root}/dashboard/current").dropna(
        subset="total"
    )
    assert collect_rows(dashboard_df, "panel", "total") == [
        ("total_alerts", 2),
        ("total_logs", 6),
    ]


ROW_COUNT_EXPRESSIONS = {
    "stream_ingest": "count(*)",
    "stream_screen_logins": "count(*)",
    "stream_login_lines": "sum(total_logins)",
    "stream_dashboard": "max(total)",
    "stream_summary": "total_logs",
}


@pytest.mark.parametrize("job", ROW_COUNT_EXPRESSIONS)
def test_month_old_file_is_processed_exactly_once(spark, store, tmp_path, job):
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    input_dir = write_tables(tmp_path / "in", {}, but=(LOGIN_FEED, LOGINS))
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    options = {"log_dir": str(log_dir)} if job == "stream_login_lines" else {}

    def write_input_files(record_id, age_seconds):
        # Synthetic log line.
        line = "Inserted → 2025-03-09 02:30:00 | kim | 192.0.2.1 | failure"
        (log_dir / f"{record_id}.log").write_text(line, encoding="utf-8")
        for path in (
            log_dir / f"{record_id}.log",
            write_stream_file(
                tmp_path / "in/login_feed.parquet",
                LOGIN_FEED,
                [make_attempt(record_id, 0)],
            ),
            write_stream_file(
                tmp_path / "in/logins.parquet", LOGINS, [make_login(record_id, 0)]
            ),
        ):
            os.utime(path, (time.time() - age_seconds,) * 2)

    write_input_files(1, 0)
    getattr(live, job)(spark, input_dir, store.root, **options)
    write_input_files(2, 0)
    write_input_files(3, 30 * DAY)
    result = getattr(live, job)(spark, input_dir, store.root, **options)
    assert collect_rows(result.selectExpr(ROW_COUNT_EXPRESSIONS[job])) == [(3,)]
