"""Replay both rules in order, with IP blocking, over the small set of interdependent failures."""

from __future__ import annotations

from collections import OrderedDict, deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import to_seconds
from authlens.functions.logins import login_sort_key
from authlens.operators.graph import with_component
from authlens.operators.joins import join_summary
from authlens.rules import Rule
from authlens.session import materialize_as_table


def replay_blacklisting_in_order(
    failures: DataFrame,
    dependencies: DataFrame,
    brute_force_rule: Rule,
    blacklist_rule: Rule,
) -> DataFrame:
    """Return each ``in_doubt`` IP that gets blacklisted, with the triggering login (``listed_by``).

    ``dependencies`` maps each such IP to the (``user_id``, ``cell``) pairs whose failures it
    depends on. IPs in different connected components of that graph cannot affect each other, so
    the components are replayed in parallel.
    """
    dependencies = materialize_as_table(
        dependencies.withColumn("need", F.struct("user_id", "cell"))
    )
    components = with_component(dependencies, "ip_address", "need", "group").select(
        "user_id", "cell", "group"
    )
    sorted_failures = (
        join_summary(failures, components.distinct(), ["user_id", "cell"])
        .repartition("group")
        .sortWithinPartitions("group", "event_time", "log_id")
        .select(
            "group",
            to_seconds("event_time").alias("second"),
            "user_id",
            "ip_address",
            "in_doubt",
            login_sort_key().alias("listed_by"),
        )
    )
    blacklisted = sorted_failures.mapInArrow(
        _make_blacklisting_filter(brute_force_rule, blacklist_rule),
        sorted_failures.schema,
    )
    return blacklisted.select("ip_address", "listed_by")


def _make_blacklisting_filter(brute_force_rule: Rule, blacklist_rule: Rule) -> Callable:
    """Build a ``mapInArrow`` function that keeps the sorted failures that trigger blacklisting.

    The function is self-contained, so executors do not need this package installed.
    """
    user_limits, ip_limits = (
        (rule.threshold, rule.lookback) for rule in (brute_force_rule, blacklist_rule)
    )

    def record_and_check(
        state: OrderedDict, key: object, now: int, threshold: int, lookback: int
    ) -> bool:
        """Record an event for ``key`` and return whether it triggers the rule.

        Keeps only the latest ``threshold`` timestamps per key and evicts keys that have no event
        in the lookback window.
        """
        timestamps = state.pop(key, None) or deque(maxlen=threshold)
        timestamps.append(now)
        state[key] = timestamps
        while next(iter(state.values()))[-1] < now - lookback:
            state.popitem(last=False)
        return len(timestamps) == threshold and timestamps[0] >= now - lookback

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        for batch in batches:
            trigger_indices = []
            columns = (column.to_pylist() for column in batch.columns[:-1])
            for row_index, (group, now, user_id, ip, in_doubt) in enumerate(
                zip(*columns)
            ):
                if group != current_group:
                    current_group = group
                    user_state = OrderedDict()
                    ip_state = OrderedDict()
                    blacklisted = set()
                raises_alert = ip not in blacklisted and record_and_check(
                    user_state, user_id, now, *user_limits
                )
                if (
                    raises_alert
                    and in_doubt
                    and record_and_check(ip_state, ip, now, *ip_limits)
                ):
                    blacklisted.add(ip)
                    trigger_indices.append(row_index)
            yield batch.take(pa.array(trigger_indices, pa.int64()))

    return replay_partition
