"""Unsupervised anomaly scores per account and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import day_column
from authlens.functions.logins import failed, is_successful_login
from authlens.session import materialize

_METRIC_COLUMNS = ("failures", "addresses", "stranger_failures")
# Weight, in days, of the population mean in each account's baseline.
_PRIOR_DAYS = 20


def _aggregate_account_days(logins: DataFrame) -> DataFrame:
    """Aggregate by account and day. ``stranger`` flags IPs with under 25% success on the account."""
    join_keys = ["user_id", "ip_address"]
    daily_counts = logins.groupBy(*join_keys, day_column("event_time")).agg(
        F.count("*").alias("logins"), F.count_if(failed()).alias("failures")
    )
    address_flags = logins.groupBy(*join_keys).agg(
        (4 * F.count_if(is_successful_login()) < F.count("*")).alias("stranger")
    )
    return (
        daily_counts.join(address_flags, join_keys)
        .groupBy("user_id", "day")
        .agg(
            F.sum("logins").alias("logins"),
            F.sum("failures").alias("failures"),
            F.count("*").alias("addresses"),
            F.sum(F.expr("if(stranger, failures, 0)")).alias("stranger_failures"),
        )
    )


def score_account_days(logins: DataFrame) -> DataFrame:
    """Score each account-day by how far it exceeds the account's baseline.

    Metrics are log-transformed. The baseline is the account's leave-one-out daily mean, shrunk
    towards the population mean so that a short history or a long-running attack cannot mask an
    anomaly. The score sums the deviations from baseline, in population standard deviations.
    """
    account_days = materialize(_aggregate_account_days(logins))
    log_metrics = {name: F.log1p(name) for name in _METRIC_COLUMNS}
    population_stats = account_days.agg(
        *(
            F.array(F.avg(value), F.stddev_pop(value)).alias(name)
            for name, value in log_metrics.items()
        )
    ).first()
    account_totals = account_days.groupBy("user_id").agg(
        F.count("*").alias("days"),
        *(F.sum(value).alias(f"sum_{name}") for name, value in log_metrics.items()),
    )

    score = F.lit(0.0)
    for name, value in log_metrics.items():
        mean, stddev = population_stats[name]
        if stddev:
            other_days_sum = F.col(f"sum_{name}") - value
            baseline = (other_days_sum + _PRIOR_DAYS * mean) / (
                F.col("days") - 1 + _PRIOR_DAYS
            )
            score += (value - baseline) / stddev
    return account_days.join(account_totals, "user_id").select(
        "user_id", "day", "logins", "failures", "addresses", score.alias("score")
    )
