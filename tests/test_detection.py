"""Test the detection rules and views on small cases with hand-computed expected results."""

import random

import pytest

from authlens.plans import detection, views
from authlens.plans.trends import fail_trend_failures
from authlens.schema import ALERTS, IP_BLACKLIST, LOGIN_FEED, LOGINS
from tests.helpers import (
    DEFAULT_IP_ADDRESS,
    make_alert,
    time_at,
    make_attempt,
    make_failures_at,
    make_df,
    make_login,
    collect_rows,
    collect_values,
)


def make_user_bursts(*start_times):
    return [
        make_login(5 * user_id + n, start, user_id)
        for user_id, start in enumerate(start_times)
        for n in range(1, 6)
    ]


# Each case is (logins, expected alert log IDs, second at which the IP is blacklisted or None).
CASES = {
    "below the threshold": (make_failures_at(0, 1, 2, 3), [], None),
    "seven in one second": (make_failures_at(*[0] * 7), [5, 6, 7], 0),
    "listed once": (make_failures_at(*range(10)), [5, 6, 7, 8, 9, 10], 6),
    "on the limit": (make_failures_at(0, 150, 300, 450, 600), [5], None),
    "past the limit": (make_failures_at(0, 150, 300, 450, 601), [], None),
    "a success between": (
        make_failures_at(0, 1, 2, 3, 5) + [make_login(9, 4, status="success")],
        [5],
        None,
    ),
    "rotating addresses": (
        [make_login(n, n, 1, f"192.0.2.{n}") for n in range(1, 8)],
        [5, 6, 7],
        None,
    ),
    "rotating users": ([make_login(n, n, n) for n in range(1, 8)], [], None),
    "shared address on the limit": (make_user_bursts(0, 900, 1800), [5, 10, 15], 1800),
    "shared address past the limit": (
        make_user_bursts(0, 900, 1801),
        [5, 10, 15],
        None,
    ),
}


@pytest.mark.parametrize("logins, alerted, listed_at", CASES.values(), ids=CASES)
def test_bruteforce_and_blacklist_rules(spark, logins, alerted, listed_at):
    logins = make_df(spark, LOGINS, logins)
    assert collect_values(detection.bruteforce_alerts(logins), "log_id") == alerted
    blacklist_rows = collect_rows(
        detection.build_blacklist_from_logins(logins), "ip_address", "date_added"
    )
    assert blacklist_rows == (
        [] if listed_at is None else [(DEFAULT_IP_ADDRESS, time_at(listed_at))]
    )


def test_arrival_and_event_time_alerts_differ_for_backdated_and_future_attempts(spark):
    event_times = {
        1: [-3600] * 5,
        2: [3600 * n for n in range(1, 6)],
        3: [0, 1, 2, 3, 4, -3600],
    }
    feed = [
        make_attempt(
            10 * user_id + ingest_second,
            ingest_second,
            user_id,
            event_time=time_at(event_second),
        )
        for user_id, times in event_times.items()
        for ingest_second, event_second in enumerate(times)
    ]
    comparison_df = detection.compare_arrival_and_event_time(
        make_df(spark, LOGIN_FEED, feed)
    )
    assert collect_rows(comparison_df, "attempt_id", "on_arrival", "on_event") == [
        (14, False, True),
        (24, True, False),
        (34, True, True),
        (35, True, False),
    ]


@pytest.mark.parametrize("as_of, alerted", [(600, [7]), (-3600, [7]), (601, [])])
def test_scan_window_has_only_a_lower_bound(spark, as_of, alerted):
    logins_df = make_df(spark, LOGINS, make_failures_at(*[0] * 7))
    assert (
        collect_values(detection.scan_alerts(logins_df, time_at(as_of)), "log_id")
        == alerted
    )


def test_scan_alerts_do_not_trigger_blacklisting(spark):
    alerts = [
        make_alert(0, 1, 0),
        *(make_alert(n, 1, n, "Brute Force (Scan)") for n in range(1, 4)),
    ]
    logins_df = make_df(spark, LOGINS, make_failures_at(0))
    assert detection.auto_blacklist(make_df(spark, ALERTS, alerts), logins_df).isEmpty()


def test_trend_windows_include_ties_and_both_bounds(spark):
    logins = [make_login(1, 0), make_login(2, 0, status="success"), make_login(3, 600)]
    logins = make_df(spark, LOGINS, [*logins, make_login(4, 601, status="success")])
    trend_rows = collect_rows(
        views.fail_trend(logins), "event_time", "rolling_fail_10min"
    )
    assert [count for _, count in trend_rows] == [2, 2, 3, 2]
    failure_rows = collect_rows(
        fail_trend_failures(logins), "log_id", "user_failures_10min"
    )
    assert [count for _, count in failure_rows] == [1, 1, 2, 1]


def test_spike_view_uses_51_row_sliding_window(spark):
    logins = [
        make_login(n, n, status="success" if n > 1 else "failure") for n in range(1, 53)
    ]
    spike_rows = collect_rows(views.fail_spike(make_df(spark, LOGINS, logins)))
    actual = [spike_rows[n - 1][-2:] for n in (1, 32, 51, 52)]
    assert actual == [(1, 1.0), (32, 0.0313), (51, 0.0196), (51, 0.0)]


def make_rotating_ip_attack():
    """Generate a brute-force attack on one account from 30 IP addresses in sequence.

    Blocking each address delays the blacklisting of the next.
    """
    return [make_login(n, 60 * n, 1, f"bot{n // 20}") for n in range(600)]


def make_near_threshold_logins(seed):
    rng = random.Random(seed)
    return [
        make_login(
            n, rng.randrange(0, 9000, 30), rng.randint(1, 4), f"bot{rng.randint(1, 12)}"
        )
        for n in range(300)
    ]
