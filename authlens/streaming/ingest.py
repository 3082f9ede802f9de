"""Streaming ingestion of login attempts and text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.clock import day_column
from authlens.plans.log_lines import first_failed_check, split_lines
from authlens.plans.screening import gate_decisions
from authlens.plans.views import status_counts
from authlens.schema import ATTEMPT_COLUMNS, IP_BLACKLIST, LOGIN_FEED, LOGINS, Table
from authlens.session import materialize
from authlens.sources.store import Append, Change, Store
from authlens.streaming.runner import start_batch_commit_stream, build_journal_append
from authlens.workflows.daily import DAILY_COLUMNS, upsert_daily_counts
from authlens.workflows.intake import validate_new_attempts, filter_unseen
from authlens.workflows.loading import ATTEMPT_INTAKE, with_defaults_and_hash

_SCREENING_INPUT_COLUMNS = LOGIN_FEED.pick("attempt_id", "ingest_time", "ip_address")

# Journal of streamed logins. Unlike the logins table, it retains the ingest time.
LIVE_LOGINS = Table(
    "live_logins",
    ATTEMPT_COLUMNS
    | LOGINS.pick("processed", "log_hash", "log_id")
    | {"position": "bigint"},
    id_column="position",
    time_column="ingest_time",
)
SCREENING_DECISIONS = Table(
    "gate_decisions",
    _SCREENING_INPUT_COLUMNS | {"decision": "string", "reason": "string"},
    id_column="attempt_id",
    time_column="ingest_time",
)
LINE_STATS = Table("line_stats", DAILY_COLUMNS, time_column="day")
SKIPPED_LINES = Table("skipped_lines", {"line": "string", "reject_reason": "string"})


def start_ingest(
    store: Store, feed: DataFrame, every: str | None = "1 second"
) -> StreamingQuery:
    """Append valid attempts, in any order, to the logins table and quarantine invalid ones."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        validation = validate_new_attempts(store, ATTEMPT_INTAKE, batch_df)
        logins = with_defaults_and_hash(validation.accepted)
        journal_append = build_journal_append(store, LIVE_LOGINS, LOGINS, logins)
        return [Append(LOGINS, logins), journal_append, *validation.changes]

    return start_batch_commit_stream(
        feed, store, LIVE_LOGINS.name, process_batch, every
    )


def start_screening(
    store: Store, feed: DataFrame, every: str | None = "1 second"
) -> StreamingQuery:
    """Screen each attempt once against the stored blacklist as of processing time."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Change]:
        attempts = filter_unseen(store, SCREENING_DECISIONS, batch_df).distinct()
        return [
            Append(
                SCREENING_DECISIONS, gate_decisions(attempts, store.read(IP_BLACKLIST))
            )
        ]

    return start_batch_commit_stream(
        feed.select(*_SCREENING_INPUT_COLUMNS),
        store,
        SCREENING_DECISIONS.name,
        process_batch,
        every,
    )


def start_line_stats(
    store: Store, lines: DataFrame, every: str | None = "10 seconds"
) -> StreamingQuery:
    """Incrementally update daily statistics from log lines and quarantine invalid lines."""

    def process_batch(_: Store, batch_df: DataFrame) -> list[Change]:
        valid_lines = batch_df.filter("reject_reason IS NULL")
        counts = materialize(
            valid_lines.groupBy(day_column("event_time")).agg(*status_counts())
        )
        rejected_lines = batch_df.filter("reject_reason IS NOT NULL")
        return [
            upsert_daily_counts(LINE_STATS, counts),
            Append(SKIPPED_LINES, rejected_lines),
        ]

    reject_reason = first_failed_check("format", "time", "status").alias(
        "reject_reason"
    )
    parsed_lines = split_lines(lines).select(
        "line", "event_time", "status", reject_reason
    )
    return start_batch_commit_stream(
        parsed_lines, store, LINE_STATS.name, process_batch, every
    )
