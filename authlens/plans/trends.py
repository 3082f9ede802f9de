"""Failures and activity over time: rolling counts, spikes and calendar breakdowns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import (
    HOUR,
    day_column,
    from_seconds,
    to_seconds,
    time_bucket,
)
from authlens.functions.logins import failed
from authlens.functions.ratios import percent
from authlens.operators.joins import join_summary, union_by_name
from authlens.operators.ordering import top_n_per_key
from authlens.operators.slicing import is_sampled
from authlens.operators.windows import TrailingCount, with_trailing_counts
from authlens.plans.views import with_recent_history
from authlens.rules import BRUTE_FORCE_RULE
from authlens.session import materialize, materialize_as_table

HOURS_PER_WEEK = 7 * 24
SPIKE_FACTOR = Fraction(3, 2)


def fail_trend_failures(
    logins: DataFrame, lookback: int = BRUTE_FORCE_RULE.lookback
) -> DataFrame:
    """For each login, count the failures by its user and from its IP in the trailing ten minutes."""
    failure_count = TrailingCount(failed(), lookback)
    output_columns = {
        "user_id": "user_failures_10min",
        "ip_address": "address_failures_10min",
    }
    counts = with_trailing_counts(
        logins, {key: {name: failure_count} for key, name in output_columns.items()}
    )
    return counts.select(
        "log_id", "user_id", "event_time", "status", *output_columns.values()
    )


def spike_flags(
    logins: DataFrame,
    factor: Fraction = SPIKE_FACTOR,
    min_logins: int = 10,
    preceding: int = 50,
) -> DataFrame:
    """Return logins where a user's recent failure rate exceeds ``factor`` times their overall rate."""
    # Compute the per-user totals and the sample used to split skewed users in a single pass.
    order_by = ["event_time", "log_id"]
    sample = F.when(
        is_sampled(logins.sparkSession, ["user_id"], order_by), F.struct(*order_by)
    )
    counts = materialize_as_table(
        logins.groupBy("user_id", sample.alias("sample")).agg(
            F.count("*").alias("logins"), F.count_if(failed()).alias("failures")
        )
    )
    sampled = counts.dropna(subset="sample").select("user_id", "sample.*")
    user_totals = counts.groupBy("user_id").agg(
        F.sum("logins").alias("logins"), F.sum("failures").alias("failures")
    )
    # Cross-multiply the rates to keep the comparison exact.
    scaled_recent = F.col("recent_failures") * F.col("logins") * factor.denominator
    scaled_threshold = F.col("failures") * F.col("recent_logins") * factor.numerator
    history = with_recent_history(logins, preceding, sampled)
    return (
        join_summary(
            history.filter(F.col("recent_logins") >= min_logins),
            user_totals,
            ["user_id"],
        )
        .filter(scaled_recent > scaled_threshold)
        .selectExpr(
            "log_id",
            "user_id",
            "event_time",
            "recent_logins",
            "recent_failures / recent_logins AS recent_rate",
            "failures / logins AS overall_rate",
        )
    )


def hourly_failure_spikes(
    logins: DataFrame,
    factor: Fraction = SPIKE_FACTOR,
    min_failures: int = 5,
    baseline_hours: int = 24,
) -> DataFrame:
    """Compare each hour's failures with the mean of the preceding hours, including empty hours."""
    hour = F.col("hour")
    hourly_counts = materialize(
        logins.groupBy(time_bucket(to_seconds("event_time"), HOUR).alias("hour")).agg(
            F.count("*").alias("logins"), F.count_if(failed()).alias("failures")
        )
    )
    start, end = hourly_counts.agg(
        F.zeroifnull(F.min(hour)), F.zeroifnull(F.max(hour) + 1)
    ).first()
    # Explode each hour's failure count to the later hours whose baseline includes it.
    baseline_rows = hourly_counts.select(
        F.explode(F.sequence(hour + 1, hour + baseline_hours)).alias("hour"),
        F.col("failures").alias("earlier"),
    )
    all_hours = (
        union_by_name(
            logins.sparkSession.range(start, end).toDF("hour"),
            hourly_counts,
            baseline_rows.filter(hour < end),
        )
        .groupBy("hour")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("logins", "failures", "earlier")
            )
        )
    )
    failures = F.col("failures")
    baseline_total = F.col("earlier")
    has_baseline = hour >= start + baseline_hours
    exceeds_threshold = (
        failures * (baseline_hours * factor.denominator)
        > baseline_total * factor.numerator
    )
    return all_hours.select(
        from_seconds(hour * HOUR).alias("hour_start"),
        "logins",
        "failures",
        F.when(has_baseline, baseline_total / baseline_hours).alias("baseline"),
        (has_baseline & (failures >= min_failures) & exceeds_threshold).alias(
            "is_spike"
        ),
    )


def daily_top_offenders(logins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top users and IPs by failure count, with their share of the daily total."""
    failures = logins.filter(failed()).select(
        day_column("event_time"), "user_id", "ip_address"
    )
    day, user_id, ip_address = map(F.col, failures.columns)
    # Grouping sets count by user and by IP in one pass; the ungrouped key is null.
    counts = materialize_as_table(
        failures.groupingSets(
            [[day, user_id], [day, ip_address]], day, user_id, ip_address
        ).agg(
            F.when(F.grouping(user_id) == 0, "user").otherwise("address").alias("kind"),
            F.count("*").alias("failures"),
        )
    )
    daily_totals = (
        counts.filter("kind = 'user'")
        .groupBy(day)
        .agg(F.sum("failures").alias("total"))
    )
    ranked = top_n_per_key(
        counts,
        [day, "kind"],
        [F.desc("failures"), user_id, ip_address],
        top_n,
        "position",
    )
    return ranked.join(daily_totals, "day").selectExpr(
        "day",
        "kind",
        "position",
        "coalesce(string(user_id), ip_address) AS subject",
        "failures",
        "failures / total AS share",
    )


def weekly_activity(logins: DataFrame) -> DataFrame:
    """Count logins, failures and active users on a full weekday-by-hour grid; Monday is day 1."""
    # The epoch used by to_seconds falls on a Monday.
    hour_of_week = (time_bucket(to_seconds("event_time"), HOUR) % HOURS_PER_WEEK).alias(
        "id"
    )
    hourly_counts = logins.groupBy(hour_of_week).agg(
        F.count("*").alias("logins"),
        F.count_if(failed()).alias("failures"),
        F.count_distinct("user_id").alias("active_users"),
    )
    grid = (
        logins.sparkSession.range(HOURS_PER_WEEK)
        .join(hourly_counts, "id", "left")
        .fillna(0)
    )
    return grid.select(
        F.expr("int(id div 24 + 1)").alias("weekday"),
        F.expr("int(id % 24)").alias("hour_of_day"),
        "logins",
        "failures",
        "active_users",
        percent("failures", "logins").alias("failure_rate_percent"),
    )


def alert_rollup(alerts: DataFrame, logins: DataFrame) -> DataFrame:
    """Count alerts, users and IP addresses by day, severity and type, with subtotals.

    ``depth`` is the number of grouped columns, which distinguishes a subtotal from a group with a
    null key.
    """
    dimensions = ["day", "severity", "alert_type"]
    alert_counts = (
        alerts.join(logins, "log_id", "left")
        .groupBy(
            day_column("created_at"), "severity", "alert_type", "user_id", "ip_address"
        )
        .agg(F.count("*").alias("n"))
    )
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    padded = union_by_name(alert_counts, alerts.sparkSession.range(1).toDF("n"))
    return (
        padded.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n").alias("alerts"),
            F.count_distinct("user_id").alias("affected_users"),
            F.count_distinct("ip_address").alias("addresses"),
        )
        .filter("alerts > 0 OR depth = 0")
        .select("depth", *dimensions, "alerts", "affected_users", "addresses")
    )
