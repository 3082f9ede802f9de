"""Score incoming login attempts against per-account baselines and update the baselines over time."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.models.habits import COUNT_COLUMNS, HabitModel, aggregate_habit_counts
from authlens.operators.joins import union_by_name
from authlens.schema import ATTEMPT_COLUMNS, LOGIN_FEED, LOGINS, Table
from authlens.session import materialize
from authlens.sources.store import Append, Change, Replace, Store
from authlens.streaming.runner import start_batch_commit_stream
from authlens.workflows.intake import Intake, validate_new_attempts

SCORING_INTAKE = Intake("attempt_scores", LOGIN_FEED)
ACCOUNT_ACTIVITY = Table(
    "account_habits",
    LOGINS.pick("user_id", "ip_address")
    | {"day": "date"}
    | dict.fromkeys(COUNT_COLUMNS, "bigint"),
    time_column="day",
)
# Baselines for the most recent day on which attempts were ingested.
ACCOUNT_BASELINES = Table(
    "account_baselines",
    {"user_id": "bigint", "today": "date"} | dict.fromkeys(COUNT_COLUMNS, "double"),
)
ADDRESS_BASELINES = Table(
    "address_baselines",
    LOGINS.pick("user_id", "ip_address") | {"today": "date", "visits": "double"},
)
ATTEMPT_SCORES = Table(
    "attempt_scores",
    ATTEMPT_COLUMNS
    | {"baseline_weight": "double", "score": "double", "is_outlier": "boolean"},
    time_column="ingest_time",
)
ANOMALY_ALERTS = Table(
    "anomaly_alerts",
    ATTEMPT_SCORES.pick("attempt_id", "ingest_time", "user_id", "ip_address", "score"),
)


def start_anomalies(
    store: Store,
    feed: DataFrame,
    model: HabitModel = HabitModel(),
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Score each accepted attempt and alert on outliers. The feed must be in arrival order.

    Activity counts are initialized from the stored logins and updated with every attempt. They are
    part of each commit, so they survive restarts and scores do not depend on batch boundaries.
    """
    if not store.refresh().has(ACCOUNT_ACTIVITY):
        store.commit(
            Append(
                ACCOUNT_ACTIVITY,
                aggregate_habit_counts(store.read(LOGINS), "event_time"),
            )
        )

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        validation = validate_new_attempts(store, SCORING_INTAKE, batch_df)
        attempts = validation.accepted
        new_activity = materialize(aggregate_habit_counts(attempts, "ingest_time"))
        scores, baseline_changes = _score_attempts(store, model, attempts, new_activity)
        return [
            Append(ATTEMPT_SCORES, scores),
            Append(ANOMALY_ALERTS, scores.filter("is_outlier")),
            Append(ACCOUNT_ACTIVITY, new_activity),
            *baseline_changes,
            *validation.changes,
        ]

    return start_batch_commit_stream(
        feed, store, ATTEMPT_SCORES.name, process_batch, every
    )


def _score_attempts(
    store: Store, model: HabitModel, attempts: DataFrame, new_activity: DataFrame
) -> tuple[DataFrame, list[Change]]:
    """Score attempts against the stored baselines, recomputing those only when a new day starts."""
    baseline_tables = ACCOUNT_BASELINES, ADDRESS_BASELINES
    min_day, max_day = new_activity.agg(F.min("day"), F.max("day")).first()
    baseline_row = store.read(ACCOUNT_BASELINES).first()
    if min_day is None or baseline_row and min_day == max_day == baseline_row.today:
        scores = model.score_against(
            attempts, *map(store.read, baseline_tables), "ingest_time"
        )
        return materialize(scores), []
    lookback_start = datetime.combine(min_day, time()) - timedelta(
        days=model.memory_days
    )
    activity = union_by_name(
        store.read(ACCOUNT_ACTIVITY, since=lookback_start), new_activity
    )
    baseline_changes = list(
        map(Replace, baseline_tables, model.baselines_on(activity, max_day))
    )
    return materialize(model.score(attempts, activity, "ingest_time")), baseline_changes
