"""Test the threshold operators against row-by-row reference counts."""

import random

import hypothesis
import pytest
from hypothesis import strategies

from authlens.operators.bursts import (
    find_triggers_on_arrival,
    find_first_triggers,
    verdict,
    with_rule_flags,
)
from authlens.operators.salting import MIN_ROWS_SETTING
from authlens.rules import Rule
from authlens.schema import LOGIN_FEED, LOGINS
from tests.helpers import (
    time_at,
    make_attempt,
    make_df,
    make_login,
    collect_rows,
    collect_values,
)
from tests.traffic import (
    SECONDS_TO_MIDNIGHT,
    make_random_logins,
    seconds_since_start,
    iter_with_history,
)

RULES = [Rule(5, 600), Rule(1, 600), Rule(2, 0), Rule(20, 1800), Rule(40, 100_000)]


def meets_threshold(rule, events, now):
    return (
        sum(seconds_since_start(event) >= now - rule.lookback for event in events)
        >= rule.threshold
    )


def assert_verdicts_match(spark, logins, rules):
    expected = [
        (
            row["log_id"],
            *(
                meets_threshold(rule, user_events, seconds_since_start(row))
                for rule in rules
            ),
        )
        for row, user_events in iter_with_history(logins)
    ]
    flagged_df = with_rule_flags(make_df(spark, LOGINS, logins), ["user_id"], rules)
    assert collect_rows(flagged_df, "log_id", *map(verdict, rules)) == sorted(expected)


@pytest.mark.parametrize("rules", [RULES[:1], RULES[1:2], RULES[2:3], RULES], ids=str)
@pytest.mark.parametrize("min_rows", ["1", "16", "1000000"])
def test_rule_flags_match_reference(spark, settings, rules, min_rows):
    settings({MIN_ROWS_SETTING: min_rows})
    assert_verdicts_match(spark, make_random_logins(1), rules)


@hypothesis.settings(max_examples=8, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    ticks=strategies.lists(strategies.integers(-40, 40), min_size=40, max_size=90),
    rule=strategies.builds(Rule, strategies.integers(2, 6), strategies.integers(0, 8)),
)
def test_rule_flags_match_reference_across_time_bucket_boundary(spark, ticks, rule):
    assert_verdicts_match(
        spark,
        [make_login(i, SECONDS_TO_MIDNIGHT + tick) for i, tick in enumerate(ticks)],
        [rule],
    )


@pytest.mark.parametrize("rule", RULES[:4], ids=str)
@pytest.mark.parametrize("history_size", [0, 25])
def test_first_triggers_match_reference(spark, rule, history_size):
    logins = make_random_logins(2)
    history = make_random_logins(3, history_size)
    expected = {}
    for row, user_events in iter_with_history(logins):
        user_history = [
            event for event in history if event["user_id"] == row["user_id"]
        ]
        if meets_threshold(rule, user_history + user_events, seconds_since_start(row)):
            expected.setdefault(
                row["user_id"], (row["user_id"], row["event_time"], row["log_id"])
            )

    history_df = make_df(spark, LOGINS, history) if history else None
    first_triggers_df = find_first_triggers(
        make_df(spark, LOGINS, logins), "user_id", rule, history=history_df
    )
    assert collect_rows(first_triggers_df) == sorted(expected.values())


@pytest.mark.parametrize("rule", RULES[:4], ids=str)
def test_triggers_on_arrival_match_reference(spark, rule):
    rng = random.Random(4)
    history = make_random_logins(5, 25)
    lags = (0, 0, 0, 600, 601, 5000, -450, -(10**7))
    feed = [
        make_attempt(
            row["log_id"],
            now,
            row["user_id"],
            event_time=time_at(now - rng.choice(lags)),
        )
        for row in make_random_logins(6)
        for now in [seconds_since_start(row)]
    ]
    expected = [
        row["attempt_id"]
        for row, user_events in iter_with_history(
            feed, order=("ingest_time", "attempt_id")
        )
        for user_history in [
            [event for event in history if event["user_id"] == row["user_id"]]
        ]
        if meets_threshold(
            rule, user_history + user_events, seconds_since_start(row, "ingest_time")
        )
    ]
    triggers_df = find_triggers_on_arrival(
        make_df(spark, LOGIN_FEED, feed),
        "user_id",
        rule,
        clock="ingest_time",
        time="event_time",
        tie="attempt_id",
        history=make_df(spark, LOGINS, history),
    )
    assert collect_values(triggers_df, "attempt_id") == sorted(expected)
