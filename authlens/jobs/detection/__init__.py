"""Jobs that raise alerts, blacklist IP addresses and backtest the detection rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.jobs.common import (
    SNAPSHOT_TIME,
    open_store,
    read,
    read_tables,
    overwrite_table,
)
from authlens.plans import backtests, detection, log_lines
from authlens.plans.admission import normalize_accepted_attempts, validate_attempts
from authlens.rules import BRUTE_FORCE_RULE, BLACKLIST_RULE, Rule
from authlens.schema import (
    ALERTS,
    IP_BLACKLIST,
    LOGIN_FEED,
    LOGIN_LINES,
    LOGIN_REVIEWS,
    LOGINS,
    STORE_TABLES,
    USER_ACCOUNTS,
)
from authlens.workflows import alerting


def detect_intrusions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    brute_force: Rule = BRUTE_FORCE_RULE,
    listing: Rule = BLACKLIST_RULE,
) -> DataFrame:
    """Run the full pipeline on a batch of attempts: ingest, raise alerts and blacklist IPs.

    Stored history is included, so an attack that began before the batch is still detected. Returns
    the new alerts, and whether each caused its IP address to be blacklisted.
    """
    store = open_store(spark, data_dir, store_dir, *STORE_TABLES)
    feed_df = read(spark, data_dir, LOGIN_FEED)
    return alerting.detect_intrusions(store, feed_df, brute_force, listing)


def bruteforce_alerts(
    spark: SparkSession, data_dir: str, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Replay the brute-force rule over all stored logins in event time.

    By default, returns an alert for each failure that is at least the user's fifth in ten minutes.
    """
    return detection.bruteforce_alerts(read(spark, data_dir, LOGINS), rule)


def bruteforce_alerts_arrival(
    spark: SparkSession, data_dir: str, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Compare the brute-force rule's results on the feed by arrival time and by event time.

    Clients set their own event times, so an attacker can spread them out to evade event-time
    detection.
    """
    validated_df = validate_attempts(
        *read_tables(spark, data_dir, LOGIN_FEED, USER_ACCOUNTS)
    )
    return detection.compare_arrival_and_event_time(
        normalize_accepted_attempts(validated_df), rule
    )


def scan_failed_logins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    rule: Rule = BRUTE_FORCE_RULE,
    skip_alerted: bool = False,
) -> DataFrame:
    """Append a medium-severity alert for each user with five or more recent failures.

    Analysts run this check on demand. Rerunning it raises duplicate alerts unless ``skip_alerted``
    is set. Returns the new alerts.
    """
    store = open_store(spark, data_dir, store_dir, LOGINS, ALERTS)
    return alerting.scan_failed_logins(store, as_of, rule, skip_alerted)


def process_pending_logins(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing alerts for unprocessed logins and mark those logins as processed.

    Use this for logins that were loaded without running the detection rules.
    """
    return alerting.process_pending_logins(
        open_store(spark, data_dir, store_dir, LOGINS, ALERTS)
    )


def auto_blacklist(
    spark: SparkSession, data_dir: str, rule: Rule = BLACKLIST_RULE
) -> DataFrame:
    """Apply the blacklist rule to the stored alerts.

    By default, returns each IP address with three brute-force alerts within thirty minutes, and
    the time it first reached that threshold.
    """
    return detection.auto_blacklist(*read_tables(spark, data_dir, ALERTS, LOGINS), rule)


def rebuild_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Rebuild the alerts from the logins alone and write them to a separate table.

    Combines a replay of the brute-force rule with one failed-login scan. Use this when the stored
    alerts are lost or unreliable.
    """
    alerts_df = detection.build_alert_table(read(spark, data_dir, LOGINS), as_of)
    return overwrite_table(alerts_df, "rebuilt_alerts", store_dir)


def rebuild_blacklist(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the blacklist from the logins alone and write it to a separate table.

    Replays both rules. Use this when the stored blacklist is lost or unreliable.
    """
    blacklist_df = detection.build_blacklist_from_logins(read(spark, data_dir, LOGINS))
    return overwrite_table(blacklist_df, "rebuilt_blacklist", store_dir)


def recent_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the failed logins in the brute-force rule's lookback window at ``as_of``."""
    logins_df = read(spark, data_dir, LOGINS, since=BRUTE_FORCE_RULE.horizon(as_of))
    return detection.recent_failures(logins_df, as_of)


def alerts_since(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the brute-force alerts in the blacklist rule's lookback window at ``as_of``."""
    alerts_df = read(spark, data_dir, ALERTS, since=BLACKLIST_RULE.horizon(as_of))
    return detection.alerts_since(alerts_df, as_of)


def current_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the users and IP addresses that are near or over a threshold at ``as_of``."""
    logins_df = read(spark, data_dir, LOGINS, since=BRUTE_FORCE_RULE.horizon(as_of))
    alerts_df = alerts_since(spark, data_dir, as_of)
    # Recent alerts reference recent logins, so a lower bound on log_id lets the scan skip old ones.
    log_id_filter = F.col("log_id") >= alerts_df.agg(F.min("log_id")).scalar()
    enriched_df = detection.enrich_alerts_with_login(
        alerts_df, read(spark, data_dir, LOGINS).filter(log_id_filter)
    )
    return detection.current_watchlist(
        detection.recent_failures(logins_df, as_of), enriched_df
    )


def alerts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attacked usernames in raw log lines, including those with no matching account."""
    return log_lines.find_attacked_usernames(
        *read_tables(spark, data_dir, LOGIN_LINES, USER_ACCOUNTS)
    )


def scheduled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the failed-login scan as if it had run every five minutes.

    Use this to preview what a scheduled scan would report before setting one up.
    """
    return backtests.simulate_scheduled_scans(read(spark, data_dir, LOGINS))


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed and unsupported brute-force alerts by replaying the rule."""
    return backtests.reconcile_alerts(*read_tables(spark, data_dir, LOGINS, ALERTS))


def detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of detected attacks and the detection latency per day."""
    return backtests.detection_delays(*read_tables(spark, data_dir, LOGINS, ALERTS))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of thresholds and lookback windows against analyst labels.

    Use this to tune the brute-force rule: each row compares alert volume with missed attacks.
    """
    return backtests.rule_threshold_sweep(
        *read_tables(spark, data_dir, LOGINS, LOGIN_REVIEWS)
    )
