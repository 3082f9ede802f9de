"""Threshold rules ("n events for one key within s seconds") in event time and arrival time.

Times are whole seconds. ``tie`` names a unique integer id column that breaks ties within a second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.clock import to_seconds, time_bucket
from authlens.operators.joins import union_by_name
from authlens.operators.ordering import top_n_per_key, with_running_totals
from authlens.operators.salting import salt_column
from authlens.operators.windows import split_into_salted_spans
from authlens.rules import Rule

_MIN_TIME_SENTINEL = -1


def verdict(rule: Rule) -> str:
    """Return the name of the flag column that :func:`with_rule_flags` adds for ``rule``."""
    return f"fires_{rule.threshold}_in_{rule.lookback}"


def with_rule_flags(
    events: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    time: str = "event_time",
    tie: str = "log_id",
) -> DataFrame:
    """Add one boolean column per rule (see :func:`verdict`) flagging the events that trigger it.

    An event triggers a rule if, in (time, tie) order, at least ``threshold`` events for its key,
    up to and including it, are at most ``lookback`` seconds older than it. This only requires a
    lag of ``threshold - 1`` rows rather than a count.
    """
    max_lag = max(rule.threshold for rule in rules) - 1
    lookbacks = [rule.lookback for rule in rules]

    def get_bucket_boundary_rows(
        skewed_df: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        # In a time bucket as long as the lookback, all but the first few events trigger, and those
        # depend only on the last few before them. The boundary rows therefore summarise any burst.
        bucket = time_bucket(F.col("_second"), min(lookbacks) + 1)
        own_salt = F.when(F.col("_home"), salt_column(tie)).alias("_own_salt")
        # Inverting all bits reverses the sort order, so one pass finds the first and last rows.
        xor_masks = F.expr("explode(array(0L, -1L)) AS _flip")
        order = [F.col(name).bitwiseXOR(F.col("_flip")) for name in ("_second", tie)]
        df = skewed_df.select(*group_cols, "_second", tie, own_salt, xor_masks)
        return (
            top_n_per_key(df, [*group_cols, bucket, "_flip"], order, max_lag)
            .drop("_flip")
            .distinct()
        )

    window = Window.partitionBy(*keys, "_span", "_salt").orderBy("_second", tie)
    lag_cols = {
        f"_back_{offset}": F.lag("_second", offset).over(window)
        for offset in sorted({rule.threshold - 1 for rule in rules})
    }
    flag_exprs = (
        f"(_second - _back_{rule.threshold - 1} <= {rule.lookback}) IS TRUE AS {verdict(rule)}"
        for rule in rules
    )
    return (
        split_into_salted_spans(
            events, keys, time, tie, max(lookbacks), get_bucket_boundary_rows
        )
        # Drop a replicated row from the salt that holds the original, to avoid double counting.
        .filter("_salt IS DISTINCT FROM _own_salt")
        .withColumns(lag_cols)
        .filter("_home")
        .selectExpr(*events.columns, *flag_exprs)
    )


def find_rule_triggers(
    events: DataFrame,
    keys: Sequence[str],
    rule: Rule,
    time: str = "event_time",
    tie: str = "log_id",
) -> DataFrame:
    """Return the events that trigger ``rule``, as defined by :func:`with_rule_flags`."""
    return (
        with_rule_flags(events, keys, [rule], time, tie)
        .filter(verdict(rule))
        .drop(verdict(rule))
    )


def get_latest_events(events: DataFrame, key: str, rule: Rule, time: str) -> DataFrame:
    """Return the latest ``threshold`` event times per key, which is all the history ``rule`` needs."""
    return top_n_per_key(
        events.select(key, time), [key], [F.desc(time)], rule.threshold
    )


def find_first_triggers(
    events: DataFrame,
    key: str,
    rule: Rule,
    time: str = "event_time",
    tie: str = "log_id",
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the ``time`` and ``tie`` of the first event that triggers ``rule`` for each key.

    Events in ``history`` never trigger the rule. They count towards the threshold from the start,
    regardless of their timestamp, until they expire.
    """
    # In any time bucket as long as the lookback, a key has triggered by its `threshold`-th event.
    # Later events cannot affect the result, so even a hot key keeps only a few rows per bucket.
    bucket = time_bucket(to_seconds(time), rule.lookback + 1)
    candidates = top_n_per_key(
        events.select(key, time, tie), [key, bucket], [time, tie], rule.threshold
    )
    event_second = F.col("_second")
    key_window = Window.partitionBy(key)
    expired_frame = key_window.orderBy(event_second).rangeBetween(
        Window.unboundedPreceding, -rule.lookback - 1
    )
    counted_df = candidates.withColumn("_second", to_seconds(time)).withColumn(
        "_count",
        F.row_number().over(key_window.orderBy(event_second, tie))
        - F.count("*").over(expired_frame),
    )

    event_count = F.col("_count")
    if history is not None:
        latest_history = get_latest_events(history, key, rule, time)
        history_times = latest_history.groupBy(key).agg(
            F.collect_list(to_seconds(time)).alias("_earlier")
        )
        counted_df = counted_df.join(history_times, key, "left")
        unexpired_times = F.filter(
            "_earlier", lambda second: second >= event_second - rule.lookback
        )
        event_count += F.zeroifnull(F.array_size(unexpired_times))
    triggered_df = counted_df.filter(event_count >= rule.threshold)
    return (
        triggered_df.groupBy(key)
        .agg(F.min(F.struct(time, tie)).alias("_at"))
        .select(key, "_at.*")
    )


def find_triggers_on_arrival(
    arrivals: DataFrame,
    key: str,
    rule: Rule,
    *,
    clock: str,
    time: str,
    tie: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the events that trigger ``rule`` when evaluated at their arrival time, ``clock``.

    In (clock, tie) order, an event triggers the rule if at least ``threshold`` events for its key
    have arrived, including itself and all of ``history``, whose ``time`` is at most ``lookback``
    seconds before its ``clock``. Future-dated events count; expired ones do not.

    Every event counts from its arrival until it expires, so the rule is a running sum of +1 and
    -1 deltas. This takes linear work, whereas a self-join would be quadratic in an attack's size.
    """
    events = arrivals.withColumn("_arrival", to_seconds(clock))
    if history is not None:
        latest_history = get_latest_events(history, key, rule, time)
        events = union_by_name(
            events, latest_history.withColumn("_arrival", F.lit(_MIN_TIME_SENTINEL))
        )
    deltas = (
        events.withColumn("_expiry", to_seconds(time) + (rule.lookback + 1))
        .selectExpr("*", "explode(array(true, false)) AS _arrives")
        .filter("_arrives OR _expiry > _arrival")
        .selectExpr(
            *arrivals.columns,
            "_arrives",
            "if(_arrives, _arrival, _expiry) AS _second",
            "if(_arrives, int(_expiry > _arrival), -1) AS _count",
        )
    )
    expiries_first = ["_second", "_arrives", tie]
    counted_df = with_running_totals(
        deltas, [key], expiries_first, {"_count": F.col("_count")}
    )
    is_triggered = (
        f"_arrives AND _second > {_MIN_TIME_SENTINEL} AND _count >= {rule.threshold}"
    )
    return counted_df.filter(is_triggered).select(*arrivals.columns)
