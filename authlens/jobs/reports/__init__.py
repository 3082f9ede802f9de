"""Reporting jobs: views, rankings, trends and monitoring dashboard data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.jobs.common import open_store, read, read_tables
from authlens.plans import detection, trends, views
from authlens.schema import ALERTS, IP_BLACKLIST, LOGINS, STORE_TABLES, USER_ACCOUNTS
from authlens.session import new_scratch_path
from authlens.sources.publishing import publish_table
from authlens.streaming.stages import get_dashboard_root
from authlens.workflows import catalog

ALERTS_PER_ACCOUNT = """
    SELECT username, alert_type, count(*) AS alerts,
           count(DISTINCT ip_address) AS addresses, max(alert_time) AS last_alert
    FROM vw_security_overview
    WHERE severity = :severity
    GROUP BY username, alert_type
"""


def security_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every login joined with its username and alerts, newest first."""
    return views.security_overview(
        *read_tables(spark, data_dir, LOGINS, ALERTS, USER_ACCOUNTS)
    )


def fail_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each login, count the user's attempts in the trailing ten-minute window.

    Despite its name, ``rolling_fail_10min`` counts any status; see ``fail_trend_failures``.
    """
    return views.fail_trend(read(spark, data_dir, LOGINS))


def fail_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each login, compute the row count and failure rate over the user's last 51 logins.

    No baseline comparison is made; use ``spike_flags`` to find logins with an anomalous rate.
    """
    return views.fail_spike(read(spark, data_dir, LOGINS))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily login, failure and success counts and the failure rate, newest first."""
    return views.daily_stats(read(spark, data_dir, LOGINS))


def analyst_sql(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    statement: str | None = None,
    parameters: dict | None = None,
) -> DataFrame:
    """Run a read-only statement with ``:name`` parameters over the published tables and views.

    The default statement counts each account's alerts for a given ``severity`` (high by default).
    """
    if statement is None:
        statement = ALERTS_PER_ACCOUNT
        parameters = {"severity": "high", **(parameters or {})}
    catalog.publish(open_store(spark, data_dir, store_dir, *STORE_TABLES))
    return catalog.run_sql(spark, statement, parameters)


def alerts_with_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user and IP address of its login."""
    return detection.enrich_alerts_with_login(
        *read_tables(spark, data_dir, ALERTS, LOGINS)
    )


def fail_trend_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each login, count recent failures for its user and for its IP address."""
    return trends.fail_trend_failures(read(spark, data_dir, LOGINS))


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins where the user's recent failure rate is far above their overall rate.

    The baseline is per user, so users who often mistype their password are not constantly flagged.
    """
    return trends.spike_flags(read(spark, data_dir, LOGINS))


def hourly_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's failure count with the mean of the preceding 24 hours.

    This detects system-wide attacks that stay below the per-account thresholds.
    """
    return trends.hourly_failure_spikes(read(spark, data_dir, LOGINS))


def daily_top_offenders(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the users and IP addresses with the most failed logins per day."""
    return trends.daily_top_offenders(read(spark, data_dir, LOGINS), count)


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logins by weekday and hour for an activity heat map."""
    return trends.weekly_activity(read(spark, data_dir, LOGINS))


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by day, severity and type, with subtotals."""
    return trends.alert_rollup(*read_tables(spark, data_dir, ALERTS, LOGINS))
