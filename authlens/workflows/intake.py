"""Track which rows of a feed have been processed and which of those were rejected."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from authlens.operators.ordering import with_sequential_ids
from authlens.plans.admission import normalize_accepted_attempts, validate_attempts
from authlens.schema import USER_ACCOUNTS, Table
from authlens.session import materialize
from authlens.sources.store import Append, Change, Replace, Store

ARRIVAL_ORDER = ["ingest_time", "attempt_id"]


@dataclass(frozen=True)
class Intake:
    """One consumer's ingestion state for a feed whose ids are never reused.

    Processed ids are recorded in ``receipts``, in the same commit as the output. This makes reruns
    idempotent and deduplicates arbitrarily late redeliveries without holding every id in streaming
    state. If ``into`` is set, accepted attempts get that table's next ids in arrival order.
    """

    name: str
    feed: Table
    into: Table | None = None

    @property
    def receipts(self) -> Table:
        id_column = self.feed.id_column
        time_column = self.feed.time_column
        columns = (
            self.feed.pick(id_column, time_column)
            if time_column
            else self.feed.pick(id_column)
        )
        return Table(f"{self.name}_receipts", columns, id_column, time_column)

    @property
    def quarantine(self) -> Table:
        return Table(
            f"{self.name}_quarantine", {**self.feed.columns, "reject_reason": "string"}
        )

    def settle(self, validated_df: DataFrame) -> list[Change]:
        """Return changes that mark all rows processed and quarantine the rejected ones."""
        rejected_df = validated_df.filter("reject_reason IS NOT NULL")
        return [
            Append(self.receipts, validated_df),
            Append(self.quarantine, rejected_df),
        ]

    def quarantined(self, store: Store) -> DataFrame:
        """Read the quarantined rows in the feed's schema so they can be retried."""
        return store.read(self.quarantine).drop("reject_reason")

    def resettle(self, validated_df: DataFrame) -> list[Change]:
        """Return changes that overwrite the quarantine with the rows that are still rejected."""
        return [
            Replace(self.quarantine, validated_df.filter("reject_reason IS NOT NULL"))
        ]


def get_earliest_time(df: DataFrame, time_column: str) -> datetime:
    """Return the minimum of ``time_column``, or ``datetime.max`` for an empty batch."""
    return df.agg(F.min(time_column).cast("timestamp_ntz")).first()[0] or datetime.max


def filter_unseen(store: Store, seen_table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``seen_table``.

    A duplicate has the same timestamp as its original, so the scan of ``seen_table`` starts at the
    batch's earliest timestamp.
    """
    if not store.has(seen_table):
        return df
    since = (
        get_earliest_time(df, seen_table.time_column)
        if seen_table.time_column
        else None
    )
    seen_ids = store.read(seen_table, since=since).select(seen_table.id_column)
    return df.join(seen_ids, seen_table.id_column, "left_anti")


@dataclass(frozen=True)
class ValidatedBatch:
    """A validated batch of attempts and the uncommitted changes that record the outcome.

    ``start`` is the earliest ingest time of an accepted attempt, or ``datetime.max`` if there is
    none. If the accepted attempts were assigned ids, those start after ``last_id``.
    """

    accepted: DataFrame
    handled: int
    rejected: int
    start: datetime
    last_id: int | None
    changes: list[Change]


def validate_new_attempts(
    store: Store, intake: Intake, feed: DataFrame
) -> ValidatedBatch:
    """Validate the attempts that ``intake`` has not yet processed against the stored users."""
    return _build_validated_batch(
        store, filter_unseen(store, intake.receipts, feed), intake.into, intake.settle
    )


def revalidate_quarantined_attempts(store: Store, intake: Intake) -> ValidatedBatch:
    """Revalidate the attempts that ``intake`` has quarantined."""
    return _build_validated_batch(
        store, intake.quarantined(store), intake.into, intake.resettle
    )


def _build_validated_batch(
    store: Store,
    attempts: DataFrame,
    target_table: Table | None,
    build_changes: Callable[[DataFrame], list[Change]],
) -> ValidatedBatch:
    observation = Observation()
    metric_exprs = [
        F.count("*").alias("handled"),
        F.count("reject_reason").alias("rejected"),
        F.expr("string(min(if(reject_reason IS NULL, ingest_time, NULL))) AS start"),
    ]

    def materialize_with_metrics(df: DataFrame) -> DataFrame:
        return materialize(df.observe(observation, *metric_exprs))

    validated_df = validate_attempts(attempts, store.read(USER_ACCOUNTS))
    if target_table:
        # Rejected attempts sort last and leave no id gaps, so a single materialization covers
        # both validation and id assignment.
        last_id = store.last_id(target_table)
        validated_df = with_sequential_ids(
            validated_df,
            target_table.id_column,
            ["reject_reason", *ARRIVAL_ORDER],
            last_id,
            materialize_with_metrics,
        )
        accepted_df = normalize_accepted_attempts(validated_df, target_table.id_column)
    else:
        last_id = None
        validated_df = materialize_with_metrics(validated_df)
        accepted_df = normalize_accepted_attempts(validated_df)
    metrics = observation.get
    start = (
        datetime.fromisoformat(metrics["start"]) if metrics["start"] else datetime.max
    )
    return ValidatedBatch(
        accepted_df,
        metrics["handled"],
        metrics["rejected"],
        start,
        last_id,
        build_changes(validated_df),
    )
