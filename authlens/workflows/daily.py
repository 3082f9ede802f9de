"""Maintain a daily summary table incrementally by merging batches, without rescanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import day_column
from authlens.operators.joins import union_by_name
from authlens.plans.admission import normalize_accepted_attempts, validate_attempts
from authlens.plans.views import status_counts, with_failure_rate
from authlens.schema import LOGIN_FEED, LOGINS, USER_ACCOUNTS, Table
from authlens.session import materialize, materialize_as_table
from authlens.sources.store import Append, Replace, Rewrite, Store
from authlens.workflows.intake import Intake, filter_unseen
from authlens.workflows.loading import ATTEMPT_INTAKE

DAILY_COLUMNS = {
    "day": "date",
    "total_logins": "bigint",
    "failures": "bigint",
    "successes": "bigint",
    "failure_rate_percent": "double",
}
DAILY_SUMMARY = Table(
    "daily_summary",
    {**DAILY_COLUMNS, "new_logins": "bigint"},
    time_column="day",
    by_day=True,
)
# Attempts already counted in the summary, used for deduplication.
DAILY_SUMMARY_RECEIPTS = Intake(DAILY_SUMMARY.name, LOGIN_FEED).receipts


def upsert_daily_counts(table: Table, counts: DataFrame) -> Rewrite:
    """Return the change that adds per-day ``counts`` to existing days and inserts new days."""
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name != "day"]

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        # There are at most two rows per day, so coalesce to one partition to avoid a shuffle.
        return with_failure_rate(
            union_by_name(existing_df, counts)
            .coalesce(1)
            .groupBy("day")
            .agg(*sum_exprs)
        )

    return Rewrite(table, merge_counts, touching=counts)


def refresh_daily_summary(store: Store, feed: DataFrame) -> None:
    """Merge ``feed`` into the daily summary, with one commit per ingest date.

    The summary is initialized from the stored logins. Each attempt is counted once, under its event
    date, even if it arrives late or is redelivered. A partial day can therefore be merged and then
    merged again once it is complete.
    """
    if not store.has(DAILY_SUMMARY):
        daily_counts = (
            store.read(LOGINS).groupBy(day_column("event_time")).agg(*status_counts())
        )
        initial_summary = with_failure_rate(daily_counts).withColumn(
            "new_logins", F.lit(0).cast("bigint")
        )
        quarantined_attempts = store.read(ATTEMPT_INTAKE.quarantine)
        ingested_attempts = store.read(ATTEMPT_INTAKE.receipts).join(
            quarantined_attempts, "attempt_id", "left_anti"
        )
        store.commit(
            Replace(DAILY_SUMMARY, initial_summary),
            Replace(DAILY_SUMMARY_RECEIPTS, ingested_attempts),
        )

    validated_attempts = validate_attempts(
        filter_unseen(store, DAILY_SUMMARY_RECEIPTS, feed), store.read(USER_ACCOUNTS)
    )
    ingest_date_col = F.col("ingest_time").cast("date").alias("arrived")
    accepted_attempts = materialize_as_table(
        normalize_accepted_attempts(validated_attempts)
        .select(
            *DAILY_SUMMARY_RECEIPTS.columns,
            "status",
            ingest_date_col,
            day_column("event_time"),
        )
        .sortWithinPartitions("arrived")
    )
    # Aggregate the whole feed in a single pass, to one row per ingest date and event date.
    counts = materialize(
        accepted_attempts.groupBy("arrived", "day").agg(
            *status_counts(), F.count("*").alias("new_logins")
        )
    ).coalesce(1)
    for (ingest_date,) in sorted(counts.select("arrived").distinct().collect()):
        date_filter = F.col("arrived") == ingest_date
        store.commit(
            upsert_daily_counts(
                DAILY_SUMMARY, counts.filter(date_filter).drop("arrived")
            ),
            Append(DAILY_SUMMARY_RECEIPTS, accepted_attempts.filter(date_filter)),
        )
