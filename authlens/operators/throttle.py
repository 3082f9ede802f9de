"""Rate limiting: emit an event, then suppress subsequent events for a fixed cooldown period.

Whether an event is emitted depends on the last emitted event, and so on through a key's entire
history. To parallelize that chain, each day is evaluated for every event that could be its first
emitted one. A fold over those candidates, in bounded batches of days, then picks the actual one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.clock import DAY
from authlens.operators.joins import union_by_name
from authlens.operators.windows import split_into_overlapping_spans, sum_between
from authlens.session import materialize_as_table


def throttle_events(
    events: DataFrame,
    keys: Sequence[str],
    cooldown: int,
    time: str,
    tie: str,
    batch_days: int = 128,
) -> DataFrame:
    """Return the keys, ``tie``, ``time`` and suppressed count (``absorbed``) of each emitted event.

    In (time, tie) order, a key's first event is emitted, as is every event more than ``cooldown``
    seconds after the last emitted one. Times are whole seconds. ``batch_days`` limits how many of
    a key's days are collected into one row, and does not affect the result.
    """
    width = max(DAY, cooldown)
    max_emitted = width // (cooldown + 1) + 1
    daily_ticks = materialize_as_table(
        _build_daily_ticks(events, keys, cooldown, width, time, tie)
    )
    entry_points = _entries(
        daily_ticks, keys, _options(cooldown, width, max_emitted), cooldown, batch_days
    )
    emitted_indexes = _passing_tick_indexes(F.col("_entry"), max_emitted)
    emitted_tick = F.explode(
        F.transform(emitted_indexes, lambda index: F.col("_ticks")[index])
    ).alias("_tick")
    return (
        daily_ticks.join(entry_points, [*keys, "_span"])
        .select(*keys, emitted_tick)
        .select(*keys, f"_tick.{tie}", f"_tick.{time}", "_tick.absorbed")
    )


def _build_daily_ticks(
    events: DataFrame,
    keys: Sequence[str],
    cooldown: int,
    width: int,
    time: str,
    tie: str,
) -> DataFrame:
    """Build ``_ticks`` per key and day: one element per second with events, so at most ``width``.

    Each tick records the outcome if it were emitted: the number of events it would suppress, and
    the index of the next tick to be emitted (``_next``).
    """
    ticks = events.groupBy(*keys, time).agg(
        F.min(tie).alias(tie), F.count("*").alias("_events")
    )
    window = Window.partitionBy(*keys, "_span").orderBy("_second")
    lookahead_cols = {
        "absorbed": sum_between("_events", window, 0, cooldown) - 1,
        "_next": F.count("*").over(
            window.rangeBetween(Window.unboundedPreceding, cooldown)
        ),
    }
    tick = F.struct(
        "_second", F.col("_next").cast("int").alias("_next"), tie, time, "absorbed"
    )
    return (
        split_into_overlapping_spans(ticks, time, ahead=cooldown, width=width)
        .withColumns(lookahead_cols)
        .filter("_home")
        .groupBy(*keys, "_span")
        .agg(F.sort_array(F.collect_list(tick)).alias("_ticks"))
    )


def _passing_tick_indexes(entry_index: Column, max_emitted: int) -> Column:
    """Return the ``_ticks`` indexes emitted in a day, starting from ``entry_index``."""
    ticks = F.col("_ticks")

    def append_next_index(acc: Column, _: Column) -> Column:
        next_index = ticks[F.element_at(acc, -1)]["_next"]
        return F.when(
            next_index < F.size(ticks), F.array_append(acc, next_index)
        ).otherwise(acc)

    steps = F.sequence(F.lit(1), F.least(F.size(ticks), F.lit(max_emitted)))
    return F.aggregate(steps, F.array(entry_index), append_next_index)


def _options(cooldown: int, width: int, max_emitted: int) -> Column:
    """Return the ``first`` and ``last`` emitted second for each candidate ``_entry`` of a day."""
    ticks = F.col("_ticks")
    # The previous day can suppress only the first `cooldown` seconds, which bounds the candidates.
    suppressible_ticks = F.filter(
        ticks, lambda tick: tick["_second"] < F.col("_span") * width + cooldown
    )
    return F.transform(
        F.slice(ticks, 1, F.size(suppressible_ticks) + 1),
        lambda tick, index: F.struct(
            tick["_second"].alias("first"),
            ticks[F.element_at(_passing_tick_indexes(index, max_emitted), -1)][
                "_second"
            ].alias("last"),
            F.col("_span"),
            index.alias("_entry"),
        ),
    )


def _entries(
    daily_ticks: DataFrame,
    keys: Sequence[str],
    candidates: Column,
    cooldown: int,
    batch_days: int,
) -> DataFrame:
    """Return the index of the first emitted tick (``_entry``) for each key and day that has one."""
    day_index = F.row_number().over(Window.partitionBy(*keys).orderBy("_span")) - 1
    batches = materialize_as_table(
        daily_ticks.select(*keys, "_span", candidates.alias("_options"))
        .withColumn("_lot", F.floor(day_index / batch_days))
        .groupBy(*keys, "_lot")
        .agg(F.sort_array(F.flatten(F.collect_list("_options"))).alias("_options"))
    )

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        is_past_cooldown = candidate["first"] > F.element_at(acc, -1)["last"] + cooldown
        return F.when(is_past_cooldown, F.array_append(acc, candidate)).otherwise(acc)

    def fold_batch(batch_df: DataFrame, initial_value: Column) -> DataFrame:
        return batch_df.select(
            *keys,
            F.aggregate("_options", initial_value, append_if_eligible).alias("_chosen"),
        )

    batch_results = [fold_batch(batches.filter("_lot = 0"), F.slice("_options", 1, 1))]
    for batch_id in range(batches.agg(F.max("_lot")).first()[0] or 0):
        batch_results[batch_id] = materialize_as_table(batch_results[batch_id])
        next_batch = batches.filter(F.col("_lot") == batch_id + 1).join(
            batch_results[batch_id], list(keys)
        )
        batch_results.append(fold_batch(next_batch, F.slice("_chosen", -1, 1)))
    # Each batch is seeded with the previous batch's last selection, so deduplicate the result.
    selected_df = union_by_name(*batch_results).select(*keys, F.inline("_chosen"))
    return selected_df.select(*keys, "_span", "_entry").distinct()
