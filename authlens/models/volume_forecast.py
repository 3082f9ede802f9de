"""Forecast hourly successful login volume as a baseline for detecting outages and spikes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.clock import (
    HOUR,
    from_seconds,
    timestamp_ntz_lit,
    to_seconds,
    seconds_at,
    time_bucket,
)
from authlens.functions.logins import is_successful_login


def forecast_week(
    logins: DataFrame, start: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return ``predicted`` and ``actual`` successful logins per hour for the week from ``start``.

    ``start`` must be on the hour. Each prediction is the historical mean for the same hour of day
    and day type (weekday or weekend). Only the ``history_weeks`` before ``start`` are used for
    fitting; hours without successful logins count as 0.
    """
    if seconds_at(start) % HOUR:
        raise ValueError(f"a forecast starts at a full hour, not at {start}")
    history_start = start - timedelta(weeks=history_weeks)
    end = start + timedelta(weeks=1)
    event_time = F.col("event_time")
    counts = (
        logins.filter(
            is_successful_login()
            & (event_time >= timestamp_ntz_lit(history_start))
            & (event_time < timestamp_ntz_lit(end))
        )
        .groupBy(time_bucket(to_seconds(event_time), HOUR).alias("id"))
        .agg(F.count("*").alias("actual"))
    )
    hourly_series = (
        logins.sparkSession.range(
            seconds_at(history_start) // HOUR, seconds_at(end) // HOUR
        )
        .join(counts, "id", "left")
        .fillna(0)
        .select(from_seconds(F.col("id") * HOUR).alias("hour_start"), "actual")
    )
    is_history = F.col("hour_start") < timestamp_ntz_lit(start)

    def average_history_by(*keys: Column) -> Column:
        return F.avg(F.when(is_history, F.col("actual"))).over(
            Window.partitionBy(*keys)
        )

    is_weekend = F.weekday(F.col("hour_start").cast("date")) >= 5
    return hourly_series.withColumn(
        "predicted", average_history_by(is_weekend, F.hour("hour_start"))
    ).filter(~is_history)
