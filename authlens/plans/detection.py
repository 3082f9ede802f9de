"""Detection rules: brute-force alerts, the on-demand scan, and IP blacklisting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import timestamp_ntz_lit
from authlens.functions.logins import failed
from authlens.operators.bursts import (
    find_triggers_on_arrival,
    find_rule_triggers,
    find_first_triggers,
    verdict,
    with_rule_flags,
)
from authlens.operators.joins import union_by_name
from authlens.operators.ordering import with_sequential_ids
from authlens.rules import (
    BRUTE_FORCE_RULE,
    BRUTE_FORCE_ALERT,
    BLACKLIST_RULE,
    BLACKLIST_REASON,
    SCAN_ALERT,
    AlertKind,
    Rule,
)
from authlens.schema import ALERTS, IP_BLACKLIST
from authlens.session import materialize


def build_alert_columns(kind: AlertKind, created_at: Column) -> list[Column]:
    """Build the column expressions for an alert of ``kind``; input rows need a ``user_id``."""
    prefix, suffix = kind.description.split("%d")
    return [
        F.lit(kind.alert_type).alias("alert_type"),
        F.lit(kind.severity).alias("severity"),
        F.concat(F.lit(prefix), F.col("user_id").cast("string"), F.lit(suffix)).alias(
            "description"
        ),
        created_at.alias("created_at"),
    ]


def filter_by_alert_kind(
    alerts: DataFrame, kind: AlertKind = BRUTE_FORCE_ALERT
) -> DataFrame:
    """Return the alerts whose ``alert_type`` matches ``kind``, regardless of severity."""
    return alerts.filter(F.col("alert_type") == kind.alert_type)


def recent_failures(
    logins: DataFrame,
    as_of: datetime,
    rule: Rule = BRUTE_FORCE_RULE,
    user_id: int | None = None,
) -> DataFrame:
    """Return the failures in the rule's lookback window at ``as_of``, plus any dated later."""
    recent = logins.filter(
        failed() & (F.col("event_time") >= timestamp_ntz_lit(rule.horizon(as_of)))
    )
    return recent if user_id is None else recent.filter(F.col("user_id") == user_id)


def alerts_since(
    alerts: DataFrame,
    as_of: datetime,
    rule: Rule = BLACKLIST_RULE,
    kind: AlertKind = BRUTE_FORCE_ALERT,
) -> DataFrame:
    """Return alerts of ``kind`` in the rule's lookback window at ``as_of``, plus any dated later."""
    return filter_by_alert_kind(alerts, kind).filter(
        F.col("created_at") >= timestamp_ntz_lit(rule.horizon(as_of))
    )


def enrich_alerts_with_login(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    """Add the login's user, IP address and event time to each alert, dropping unmatched alerts."""
    alert_columns = ["alert_id", "log_id", "alert_type", "severity", "created_at"]
    return alerts.join(logins, "log_id").select(
        *alert_columns, "user_id", "ip_address", "event_time"
    )


def bruteforce_alerts(logins: DataFrame, rule: Rule = BRUTE_FORCE_RULE) -> DataFrame:
    """Generate an alert for each failure that triggers ``rule`` for its user in event time.

    By default, that is the fifth and every later failure within ten minutes. The IP address is
    ignored, and a successful login does not reset the count. Ties are broken by id, so seven
    failures in the same second raise three alerts.
    """
    return find_rule_triggers(logins.filter(failed()), ["user_id"], rule).select(
        "log_id",
        "user_id",
        "ip_address",
        *build_alert_columns(BRUTE_FORCE_ALERT, F.col("event_time")),
    )


def replay_rules(logins: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a flag column per rule, named by ``verdict``; only failed logins can be flagged."""
    flagged_failures = with_rule_flags(logins.filter(failed()), ["user_id"], rules)
    false_flags = {verdict(rule): F.lit(False) for rule in rules}
    return union_by_name(
        flagged_failures, logins.filter(~failed()).withColumns(false_flags)
    )


def detect_arrival_time_alerts(
    attempts: DataFrame,
    rule: Rule = BRUTE_FORCE_RULE,
    earlier_failures: DataFrame | None = None,
) -> DataFrame:
    """Return the accepted failures that trigger ``rule`` at ``ingest_time``, with alert columns."""
    triggers = find_triggers_on_arrival(
        attempts.filter(failed()),
        "user_id",
        rule,
        clock="ingest_time",
        time="event_time",
        tie="attempt_id",
        history=earlier_failures,
    )
    return triggers.select(
        "*", *build_alert_columns(BRUTE_FORCE_ALERT, F.col("ingest_time"))
    )


def compare_arrival_and_event_time(
    attempts: DataFrame, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Return the accepted failures that trigger ``rule``, with ``on_arrival``/``on_event`` flags.

    The flags differ for backdated bursts, which are only detected in event time, and for
    spread-out, future-dated attempts, which are only detected in arrival time.
    """
    attempt_columns = ["attempt_id", "user_id", "ingest_time", "event_time"]
    failures = materialize(attempts.filter(failed()).select(*attempt_columns, "status"))
    event_time_triggers = find_rule_triggers(
        failures, ["user_id"], rule, tie="attempt_id"
    )
    triggers = union_by_name(
        detect_arrival_time_alerts(failures, rule).withColumn("_arrival", F.lit(True)),
        event_time_triggers.withColumn("_arrival", F.lit(False)),
    )
    return triggers.groupBy(*attempt_columns).agg(
        F.bool_or("_arrival").alias("on_arrival"),
        F.bool_or(~F.col("_arrival")).alias("on_event"),
    )


def scan_alerts(
    logins: DataFrame, as_of: datetime, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Generate one medium-severity alert per user whose recent failures reach the threshold.

    Each alert references the failure with the highest ``log_id``.
    """
    return (
        recent_failures(logins, as_of, rule)
        .groupBy("user_id")
        .agg(F.max("log_id").alias("log_id"), F.count("*").alias("failures"))
        .filter(F.col("failures") >= rule.threshold)
        .select("log_id", *build_alert_columns(SCAN_ALERT, timestamp_ntz_lit(as_of)))
    )


def build_alert_table(
    logins: DataFrame, as_of: datetime, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Build the full alert table from a rule replay and one scan, assigning ids in time order."""
    alerts = union_by_name(
        bruteforce_alerts(logins, rule).drop("user_id", "ip_address"),
        scan_alerts(logins, as_of, rule),
    )
    scans_first = F.col("alert_type") != SCAN_ALERT.alert_type
    order_by = ["created_at", "log_id", scans_first]
    return with_sequential_ids(alerts, "alert_id", order_by).select(*ALERTS.columns)


def _to_blacklist_entries(first_triggers: DataFrame, *extra_columns: str) -> DataFrame:
    reason = F.lit(BLACKLIST_REASON).alias("reason")
    date_added = F.col("created_at").alias("date_added")
    return first_triggers.select("ip_address", *extra_columns, reason, date_added)


def auto_blacklist(
    alerts: DataFrame, logins: DataFrame, rule: Rule = BLACKLIST_RULE
) -> DataFrame:
    """Blacklist each IP address at its third brute-force alert in thirty minutes, across users."""
    enriched = enrich_alerts_with_login(
        filter_by_alert_kind(alerts).dropna(subset="created_at"), logins
    )
    return _to_blacklist_entries(
        find_first_triggers(enriched, "ip_address", rule, "created_at", "alert_id")
    )


def build_blacklist_from_logins(
    logins: DataFrame,
    brute_force_rule: Rule = BRUTE_FORCE_RULE,
    blacklist_rule: Rule = BLACKLIST_RULE,
) -> DataFrame:
    """Build the full blacklist by replaying both rules, assigning ids in ``date_added`` order."""
    alerts = bruteforce_alerts(logins, brute_force_rule)
    entries = _to_blacklist_entries(
        find_first_triggers(alerts, "ip_address", blacklist_rule, "created_at")
    )
    return with_sequential_ids(entries, "ip_id", ["date_added", "ip_address"]).select(
        *IP_BLACKLIST.columns
    )


def find_new_blacklist_entries(
    alerts: DataFrame,
    earlier_alerts: DataFrame,
    blacklist: DataFrame,
    rule: Rule = BLACKLIST_RULE,
) -> DataFrame:
    """Find the IPs that new brute-force alerts add to the blacklist, with the triggering alert.

    Both ``alerts`` and ``earlier_alerts`` must include the login's ``ip_address``.
    """
    first_triggers = find_first_triggers(
        alerts, "ip_address", rule, "created_at", "alert_id", earlier_alerts
    )
    new_triggers = first_triggers.join(
        blacklist.select("ip_address"), "ip_address", "left_anti"
    )
    return _to_blacklist_entries(new_triggers, "alert_id")


def current_watchlist(
    failures: DataFrame,
    alerts: DataFrame,
    brute_force_rule: Rule = BRUTE_FORCE_RULE,
    blacklist_rule: Rule = BLACKLIST_RULE,
) -> DataFrame:
    """Report how close each user is to an alert, and each IP address to being blacklisted.

    Both inputs must already be filtered to their rule's lookback window, and ``alerts`` must
    include ``ip_address``.
    """

    def summarize_hits(
        kind: str, events: DataFrame, key_column: str, time_column: str, rule: Rule
    ) -> DataFrame:
        counts = events.groupBy(key_column).agg(
            F.count("*").alias("hits"), F.max(time_column).alias("latest")
        )
        return counts.select(
            F.lit(kind).alias("kind"),
            F.col(key_column).cast("string").alias("subject"),
            "hits",
            "latest",
            (F.col("hits") >= rule.threshold).alias("reached"),
        )

    return union_by_name(
        summarize_hits("user", failures, "user_id", "event_time", brute_force_rule),
        summarize_hits("address", alerts, "ip_address", "created_at", blacklist_rule),
    )
