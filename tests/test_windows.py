"""Compare trailing windows, sessionization and throttling with row-by-row reference results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from authlens.functions.clock import DAY
from authlens.functions.logins import failed
from authlens.operators.salting import (
    MIN_ROWS_SETTING,
    salt_column,
    compute_salt_counts,
)
from authlens.operators.throttle import throttle_events
from authlens.operators.windows import TrailingCount, sessionize, with_trailing_counts
from authlens.schema import LOGINS
from tests.helpers import make_df, make_login, collect_rows
from tests.sequential import sort_logins
from tests.traffic import make_random_logins, seconds_since_start


@pytest.mark.parametrize("lookback", [0, 600, 2 * DAY])
def test_trailing_counts_match_reference(spark, settings, lookback):
    settings({MIN_ROWS_SETTING: "1" if lookback > DAY else "16"})
    logins = make_random_logins(1)

    def get_rows_in_window(row, key):
        ages = (
            (other, seconds_since_start(row) - seconds_since_start(other))
            for other in logins
        )
        return [
            other
            for other, age in ages
            if other[key] == row[key] and 0 <= age <= lookback
        ]

    expected = [
        (
            row["log_id"],
            len(get_rows_in_window(row, "user_id")),
            sum(
                other["status"] == "failure"
                for other in get_rows_in_window(row, "ip_address")
            ),
        )
        for row in logins
    ]
    count_specs = {
        "user_id": {"attempts": TrailingCount(F.lit(True), lookback)},
        "ip_address": {"failures": TrailingCount(failed(), lookback)},
    }
    result_df = with_trailing_counts(make_df(spark, LOGINS, logins), count_specs)
    assert collect_rows(result_df, "log_id", "attempts", "failures") == sorted(expected)


def test_salting_splits_only_skewed_keys_into_even_buckets(spark, settings):
    settings({MIN_ROWS_SETTING: "300"})
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS key")
    salted_df = df.join(compute_salt_counts(df, ["key"], "id"), "key", "left")
    bucket_sizes = collect_rows(salted_df.groupBy("key", salt_column("id")).count())
    assert max(size for _, _, size in bucket_sizes) < 4000
    assert all(salt == 0 for key, salt, _ in bucket_sizes if key != -1)


@pytest.mark.parametrize("gap", [0, 150, 600])
def test_sessions_split_when_inactivity_exceeds_gap(spark, gap):
    logins = make_random_logins(2)
    sessions_by_user = defaultdict(list)
    for row in sort_logins(logins):
        sessions, event_time = sessions_by_user[row["user_id"]], row["event_time"]
        if sessions and (event_time - sessions[-1][1]).total_seconds() <= gap:
            sessions[-1][1] = event_time
        else:
            sessions.append([event_time, event_time])
    expected = [
        (user_id, *session)
        for user_id, sessions in sessions_by_user.items()
        for session in sessions
    ]
    assert collect_rows(
        sessionize(make_df(spark, LOGINS, logins), ["user_id"], gap)
    ) == sorted(expected)


@pytest.mark.parametrize("lot_days", [1, 3, 128])
@pytest.mark.parametrize("quiet", [0, 1800, DAY + 5])
def test_throttling_carries_state_across_days(spark, quiet, lot_days):
    rng = random.Random(3)
    # No gap reaches a nonzero quiet period, so each day's result depends on all previous days.
    steady_logins = [
        make_login(10_000 + i, 600 * i + rng.choice((0, 1, 300)), 99)
        for i in range(700)
    ]
    events = make_random_logins(4) + steady_logins
    emitted_by_user = defaultdict(list)
    for row in sort_logins(events):
        emitted = emitted_by_user[row["user_id"]]
        if emitted and (row["event_time"] - emitted[-1][1]).total_seconds() <= quiet:
            emitted[-1][2] += 1
        else:
            emitted.append([row["log_id"], row["event_time"], 0])
    expected = [
        (user_id, *entry)
        for user_id, emitted in emitted_by_user.items()
        for entry in emitted
    ]
    logins_df = make_df(spark, LOGINS, events)
    result_df = throttle_events(
        logins_df, ["user_id"], quiet, "event_time", "log_id", lot_days
    )
    assert collect_rows(result_df) == sorted(expected)
