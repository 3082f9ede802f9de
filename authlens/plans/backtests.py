"""Backtest the detection rules against login history, stored alerts and analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import (
    DAY,
    MINUTE,
    day_column,
    from_seconds,
    to_seconds,
    time_bucket,
)
from authlens.functions.logins import failed
from authlens.functions.text import first_matching_label
from authlens.operators.bursts import verdict
from authlens.operators.joins import union_by_name
from authlens.operators.windows import with_session_start
from authlens.plans.detection import filter_by_alert_kind, replay_rules
from authlens.rules import BRUTE_FORCE_RULE, Rule


def labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_attack`` label for each reviewed login."""
    labeled = reviews.dropna(subset="is_attack")
    return labeled.groupBy("log_id").agg(
        F.max_by("is_attack", "review_id").alias("is_attack")
    )


def simulate_scheduled_scans(
    logins: DataFrame, rule: Rule = BRUTE_FORCE_RULE, every: int = 5 * MINUTE
) -> DataFrame:
    """Simulate running the on-demand scan at each multiple of ``every`` seconds."""
    event_seconds = to_seconds("event_time")
    first_scan = time_bucket(event_seconds + (every - 1), every)
    last_scan = time_bucket(event_seconds + rule.lookback, every)
    return (
        logins.filter(failed() & (first_scan <= last_scan))
        .withColumn("scan", F.explode(F.sequence(first_scan, last_scan)))
        .groupBy("scan", "user_id")
        .agg(F.count("*").alias("failures"), F.max("log_id").alias("log_id"))
        .filter(F.col("failures") >= rule.threshold)
        .withColumn("scan_time", from_seconds(F.col("scan") * every))
        .select("scan_time", "user_id", "failures", "log_id")
    )


def reconcile_alerts(
    logins: DataFrame, alerts: DataFrame, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Compare the stored brute-force alerts with a replay: confirmed, missed or unsupported."""
    stored_counts = (
        filter_by_alert_kind(alerts)
        .groupBy("log_id")
        .agg(F.count("*").alias("stored_alerts"))
    )
    is_triggered = F.col(verdict(rule))
    has_alert = F.col("stored_alerts") > 0
    outcome = first_matching_label(
        {"confirmed": is_triggered & has_alert, "missed": is_triggered}, "unsupported"
    )
    return (
        replay_rules(logins, [rule])
        .join(stored_counts, "log_id", "left")
        .fillna(0, "stored_alerts")
        .filter(is_triggered | has_alert)
        .select("log_id", "user_id", "stored_alerts", outcome.alias("verdict"))
    )


def detection_delays(
    logins: DataFrame, alerts: DataFrame, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Count attack episodes and alerted episodes by start day, with detection delays in seconds.

    An episode is a session of at least ``threshold`` failures with no gap above ``lookback``.
    """
    first_alerts = alerts.groupBy("log_id").agg(F.min("created_at").alias("created_at"))
    delay = to_seconds(F.min("created_at")) - to_seconds("started_at")
    return (
        with_session_start(logins.filter(failed()), ["user_id"], rule.lookback)
        .join(first_alerts, "log_id", "left")
        .groupBy("user_id", "started_at")
        .agg(F.count("*").alias("failures"), delay.alias("delay"))
        .filter(F.col("failures") >= rule.threshold)
        .groupBy(day_column("started_at"))
        .agg(
            F.count("*").alias("episodes"),
            F.count("delay").alias("alerted_episodes"),
            F.avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def rule_threshold_sweep(
    logins: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = (3, 5, 10, 20),
    lookbacks: Sequence[int] = (MINUTE, 10 * MINUTE, 30 * MINUTE, DAY),
) -> DataFrame:
    """Compute alert volume and agreement with analyst labels for a grid of rules in one replay."""
    rules = [
        Rule(threshold, lookback) for threshold in thresholds for lookback in lookbacks
    ]
    user_counts = (
        replay_rules(logins, rules)
        .join(labels(reviews), "log_id", "left")
        .groupBy("user_id", "is_attack")
        .agg(
            F.count("*").alias("logins"),
            *(F.count_if(flag).alias(flag) for flag in map(verdict, rules)),
        )
    )
    grid = F.array(
        *(
            F.struct(
                F.lit(rule.threshold).alias("threshold"),
                F.lit(rule.lookback).alias("lookback_seconds"),
                F.col(verdict(rule)).alias("fired"),
            )
            for rule in rules
        )
    )
    # Add an all-null row so that every rule appears in the result even when there are no logins.
    padded = union_by_name(user_counts, logins.sparkSession.range(1).select())
    trigger_count = F.col("fired")
    is_attack = F.col("is_attack")

    def sum_or_zero(value: Column) -> Column:
        return F.zeroifnull(F.sum(value))

    return (
        padded.select("user_id", "is_attack", "logins", F.inline(grid))
        .groupBy("threshold", "lookback_seconds")
        .agg(
            sum_or_zero(trigger_count).alias("alerts"),
            F.count_distinct(F.when(trigger_count > 0, F.col("user_id"))).alias(
                "alerted_users"
            ),
            sum_or_zero(F.when(is_attack, trigger_count)).alias("true_alerts"),
            sum_or_zero(F.when(~is_attack, trigger_count)).alias("false_alerts"),
            sum_or_zero(F.when(is_attack, F.col("logins") - trigger_count)).alias(
                "missed"
            ),
        )
    )
