"""The four reporting views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authlens.functions.clock import day_column
from authlens.functions.logins import failed, is_successful_login
from authlens.functions.ratios import percent, rate
from authlens.operators.ordering import with_trailing_window
from authlens.operators.windows import TrailingCount, with_trailing_counts
from authlens.rules import BRUTE_FORCE_RULE


def logins_with_username(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Replace ``user_id`` with ``username``, dropping logins without a matching user."""
    return logins.join(users, "user_id").select(
        "log_id", "username", "ip_address", "event_time", "status"
    )


def security_overview(
    logins: DataFrame, alerts: DataFrame, users: DataFrame
) -> DataFrame:
    """Return logins with usernames, left-joined to their alerts and sorted newest first."""
    alert_details = alerts.selectExpr(
        "log_id", "alert_type", "severity", "created_at AS alert_time"
    )
    return (
        logins_with_username(logins, users).join(alert_details, "log_id", "left")
        # Sorting by log_id as well avoids partition skew when many logins share a timestamp.
        .orderBy(F.desc("event_time"), F.desc("log_id"))
    )


def fail_trend(
    logins: DataFrame, lookback: int = BRUTE_FORCE_RULE.lookback
) -> DataFrame:
    """For each login, count the user's attempts in the trailing ten minutes, including ties.

    Despite its name, ``rolling_fail_10min`` counts attempts of any status.
    """
    count_specs = {"rolling_fail_10min": TrailingCount(F.lit(True), lookback)}
    counts = with_trailing_counts(logins, {"user_id": count_specs})
    return counts.select("user_id", "event_time", "status", *count_specs)


def with_recent_history(
    logins: DataFrame, preceding: int, sampled: DataFrame | None = None
) -> DataFrame:
    """Add ``recent_logins`` and ``recent_failures`` per user over the current and preceding rows."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        # Subtract two running counts: expanding frames cost O(1) per row, whereas Spark
        # recomputes a sliding frame for every row.
        running_count, expired_count = (
            F.count_if("_failed").over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (0, -preceding - 1)
        )
        frame_size = F.least(F.row_number().over(window), F.lit(preceding + 1))
        return {
            "recent_logins": frame_size.cast("bigint"),
            "recent_failures": running_count - expired_count,
        }

    flagged = logins.select(
        "log_id", "user_id", "event_time", "status", failed().alias("_failed")
    )
    order_by = ["event_time", "log_id"]
    return with_trailing_window(
        flagged, ["user_id"], order_by, preceding, build_window_columns, sampled
    ).drop("_failed")


def fail_spike(logins: DataFrame, preceding: int = 50) -> DataFrame:
    """For each login, compute the row count and failure rate over the user's last 51 logins.

    Despite its name, ``fail_count_window`` counts logins of any status.
    """
    return with_recent_history(logins, preceding).select(
        "user_id",
        "event_time",
        "status",
        F.col("recent_logins").alias("fail_count_window"),
        rate("recent_failures", "recent_logins").alias("avg_fail_rate"),
    )


def status_counts() -> list[Column]:
    """Return the daily view's additive aggregates, which can be summed across batches."""
    return [
        F.count("*").alias("total_logins"),
        F.count_if(failed()).alias("failures"),
        F.count_if(is_successful_login()).alias("successes"),
    ]


def with_failure_rate(daily_counts: DataFrame) -> DataFrame:
    """Add ``failure_rate_percent`` to rows aggregated with :func:`status_counts`."""
    return daily_counts.withColumn(
        "failure_rate_percent", percent("failures", "total_logins")
    )


def daily_stats(logins: DataFrame) -> DataFrame:
    """Compute logins, failures, successes and failure rate per day, sorted newest first."""
    daily_counts = logins.groupBy(day_column("event_time")).agg(*status_counts())
    return with_failure_rate(daily_counts).orderBy(F.desc("day"))
