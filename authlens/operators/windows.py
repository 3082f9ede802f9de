"""Trailing time windows and sessionization.

A key's history is partitioned into time spans, and any span that is still skewed is salted. Rows
that a task needs from other tasks are first aggregated per second or per time bucket. This uses
map-side partial aggregation, and its size is bounded by the time range even for a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authlens.functions.clock import HOUR, to_seconds, time_bucket
from authlens.operators.joins import union_by_name
from authlens.operators.salting import salt_column, compute_salt_counts

SPAN_SECONDS = 6 * HOUR
# Ensures that on average at most a quarter of the rows are replicated into the next span.
_LOOKBACKS_PER_SPAN = 4


class TrailingCount(NamedTuple):
    """Defines a count of the rows that match ``condition`` in the last ``lookback`` seconds."""

    condition: Column
    lookback: int


def split_into_overlapping_spans(
    df: DataFrame,
    time: str,
    *,
    back: int = 0,
    ahead: int = 0,
    width: int = SPAN_SECONDS,
) -> DataFrame:
    """Partition rows into overlapping time spans that can be windowed independently.

    Adds ``_second`` and ``_span``. A row is replicated into every span that could need it for a
    window reaching ``back`` or ``ahead`` that many seconds; ``_home`` flags the original.
    """
    width = max(width, back, ahead)
    span_ids_sql = (
        f"sequence((_second - {ahead}) div {width}, (_second + {back}) div {width})"
    )
    return (
        df.withColumn("_second", to_seconds(time))
        .withColumn("_span", F.expr(f"explode({span_ids_sql})"))
        .withColumn("_home", F.expr(f"_span = _second div {width}"))
    )


def split_into_salted_spans(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    tie: str,
    back: int,
    summarise: Callable[[DataFrame, list[str]], DataFrame],
    source_df: DataFrame | None = None,
    source_filter: str = "true",
) -> DataFrame:
    """Apply :func:`split_into_overlapping_spans` and add a ``_salt`` to distribute skewed spans.

    The rows of a skewed span (non-null ``_salts``) no longer share a partition. Each salt instead
    gets a copy of the output of ``summarise``, which receives those rows and the grouping columns.
    Pass ``source_df`` to detect and summarise skewed spans from a cheaper source of the same
    events. If it also contains other keys, the ``source_filter`` predicate must exclude them.
    """
    span_keys = [*keys, "_span"]
    width = max(SPAN_SECONDS, _LOOKBACKS_PER_SPAN * back)
    source_spans = spans = split_into_overlapping_spans(
        events, time, back=back, width=width
    )
    if source_df is not None and source_df is not events:
        source_spans = split_into_overlapping_spans(
            source_df, time, back=back, width=width
        )
    salt_counts = compute_salt_counts(
        source_spans, span_keys, tie, leeway=width / SPAN_SECONDS
    )
    detail_df = spans.join(salt_counts, span_keys, "left").filter(
        "_home OR _salts IS NULL"
    )
    summary_df = summarise(
        source_spans.join(salt_counts, span_keys), [*span_keys, "_salts"]
    )
    salts_sql = f"explode(if({source_filter}, sequence(0, _salts - 1), NULL)) AS _salt"
    return union_by_name(
        detail_df.withColumn("_salt", salt_column(tie)),
        summary_df.selectExpr("*", salts_sql, "false AS _home"),
    )


def sum_between(value_col: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum over a range frame in linear time, as the difference of two cumulative sums.

    Spark would otherwise re-aggregate the whole sliding frame for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

    return cumulative_sum(end) - cumulative_sum(start - 1)


def with_trailing_counts(
    events: DataFrame,
    counts_by_key: Mapping[str, Mapping[str, TrailingCount]],
    time: str = "event_time",
    tie: str = "log_id",
) -> DataFrame:
    """Add the named trailing counts per key, including all events with the same timestamp.

    Multiple key columns are encoded into one ``_subject`` column, so that Spark detects and
    summarises their skewed spans in the same passes over ``events``.
    """
    subject_cols = {key: F.col(key) for key in counts_by_key}
    source_df, source_filters = None, dict.fromkeys(subject_cols, "true")
    if len(subject_cols) > 1:
        for index, key in enumerate(subject_cols):
            subject_cols[key] = F.concat_ws(":", F.lit(index), key)
            source_filters[key] = f"substring_index(_subject, ':', 1) = '{index}'"
        source_df = events.withColumn(
            "_subject", F.explode(F.array(*subject_cols.values()))
        )

    def with_counts(
        df: DataFrame, key: str, counts: Mapping[str, TrailingCount]
    ) -> DataFrame:
        def count_per_second(skewed_df: DataFrame, group_cols: list[str]) -> DataFrame:
            agg_exprs = (
                F.count_if(spec.condition).alias(name) for name, spec in counts.items()
            )
            return skewed_df.groupBy(*group_cols, "_second").agg(*agg_exprs)

        # Rows in a skewed span get zero weight, since the per-second summaries already count them.
        weights = {
            name: F.coalesce(name, (spec.condition & F.isnull("_salts")).cast("bigint"))
            for name, spec in counts.items()
        }
        window = Window.partitionBy("_subject", "_span", "_salt").orderBy("_second")
        trailing_sums = {
            name: sum_between(name, window, -spec.lookback, 0)
            for name, spec in counts.items()
        }
        max_lookback = max(spec.lookback for spec in counts.values())
        keyed_df = df.withColumn("_subject", subject_cols[key])
        return (
            split_into_salted_spans(
                keyed_df,
                ["_subject"],
                time,
                tie,
                max_lookback,
                count_per_second,
                source_df,
                source_filters[key],
            )
            .withColumns(weights)
            .withColumns(trailing_sums)
            .filter("_home")
            .select(*df.columns, *counts)
        )

    counted_df = events
    for key, counts in counts_by_key.items():
        counted_df = with_counts(counted_df, key, counts)
    return counted_df


def _cell(time: str, gap: int) -> Column:
    # Events in the same bucket are at most `gap` apart, so a session never splits within a bucket.
    return time_bucket(to_seconds(time), gap + 1).alias("_cell")


def _build_session_buckets(
    events: DataFrame, keys: Sequence[str], gap: int, time: str
) -> DataFrame:
    buckets = events.groupBy(*keys, _cell(time, gap)).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    idle_seconds = to_seconds("_first") - to_seconds(F.lag("_last").over(window))
    session_start = F.when(F.coalesce(idle_seconds > gap, F.lit(True)), F.col("_first"))
    return buckets.withColumn("_opening", session_start).withColumn(
        "started_at", F.max("_opening").over(window)
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], gap: int, time: str = "event_time"
) -> DataFrame:
    """Return ``started_at`` and ``ended_at`` for each of a key's sessions.

    A session ends after more than ``gap`` seconds of inactivity.
    """
    buckets = _build_session_buckets(events, keys, gap, time)
    return buckets.groupBy(*keys, "started_at").agg(F.max("_last").alias("ended_at"))


def with_session_start(
    events: DataFrame, keys: Sequence[str], gap: int, time: str = "event_time"
) -> DataFrame:
    """Add ``started_at``, the start time of each event's session (see :func:`sessionize`)."""
    session_starts = _build_session_buckets(events, keys, gap, time).select(
        *keys, "_cell", "started_at"
    )
    return (
        events.select("*", _cell(time, gap))
        .join(session_starts, [*keys, "_cell"])
        .drop("_cell")
    )
