from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from authlens.functions import clock, ratios, text
from authlens.functions.logins import integrity_hash
from authlens.rules import Rule
from authlens.schema import LOGINS, USER_ACCOUNTS
from tests.helpers import make_df, collect_rows

TIME_ZONES = ["UTC", "America/New_York", "Asia/Kathmandu"]
TIMES = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59),
]


def evaluate_expression(spark, column, values, expression, table=LOGINS):
    """Evaluate ``expression`` for each value of ``column``, returning results in input order."""
    records = [
        {table.id_column: index, column: value} for index, value in enumerate(values)
    ]
    results = collect_rows(make_df(spark, table, records), table.id_column, expression)
    return [result for _, result in results]


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_second_conversions_ignore_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    seconds = clock.to_seconds("event_time")
    assert evaluate_expression(spark, "event_time", TIMES, seconds) == list(
        map(clock.seconds_at, TIMES)
    )
    assert (
        evaluate_expression(spark, "event_time", TIMES, clock.from_seconds(seconds))
        == TIMES
    )
    hours = evaluate_expression(
        spark, "event_time", TIMES, clock.slot_start("event_time", clock.HOUR)
    )
    assert hours == [time.replace(minute=0, second=0) for time in TIMES]


def test_timestamps_round_half_up_before_and_after_epoch(spark):
    starts = [datetime(1969, 12, 31, 23, 59, 58), datetime(2025, 3, 9, 1, 59, 59)]
    timestamps = [
        start + timedelta(microseconds=micros)
        for start in starts
        for micros in (499999, 500000)
    ]
    expected = [
        start + timedelta(seconds=seconds) for start in starts for seconds in (0, 1)
    ]
    assert (
        evaluate_expression(
            spark, "event_time", timestamps, clock.round_to_second("event_time")
        )
        == expected
    )


def test_ratios_round_half_up_without_floating_point_error(spark):
    cases_df = spark.sql(
        "VALUES (23, 160), (1, 32), (2, 3), (0, 0) AS cases(part, whole)"
    )
    rounded_df = cases_df.select(
        ratios.percent("part", "whole"), ratios.rate("part", "whole")
    )
    assert collect_rows(rounded_df) == [
        (None, None),
        (3.13, 0.0313),
        (14.38, 0.1438),
        (66.67, 0.6667),
    ]


def test_integrity_hash_matches_known_digests(spark):
    fields = ["user_id", "ip_address", "event_time", "status"]
    logins = [
        (1, "192.0.2.1", datetime(2024, 1, 1, 12), "failure"),
        (2, "2001:db8::1", datetime(2024, 1, 2), "success"),
        (3, None, datetime(2024, 1, 2), "success"),
    ]
    df = make_df(spark, LOGINS, (dict(zip(fields, values)) for values in logins))
    assert collect_rows(df, "user_id", integrity_hash()) == [
        (1, "403742988c76f7593c2c863ed03262ea0fa0d8dce056c997e4c351d114e56895"),
        (2, "4f7a0eee2a6be97df752e3e8aeb64a474a4986384a1a176efc4754f6a8fbb315"),
        (3, None),
    ]


def test_only_valid_ipv4_addresses_have_a_subnet(spark):
    valid = ["192.0.2.255", "0.0.0.0"]
    invalid = [
        "192.0.2.256",
        "192.0.02.1",
        "192.0.2.1\n",
        "192.0.2.1:80",
        "192.0.2.٣",
        "::1",
        "",
    ]
    subnets = evaluate_expression(
        spark, "ip_address", valid + invalid, text.subnet("ip_address")
    )
    assert subnets == ["192.0.2.0/24", "0.0.0.0/24", *["other"] * len(invalid)]


def test_name_key_ignores_case_and_accents_but_not_spaces(spark):
    is_jose = text.name_key("username") == F.lit("jose")
    names = ["JOSÉ", "José", "jose ", "jo se"]
    assert evaluate_expression(spark, "username", names, is_jose, USER_ACCOUNTS) == [
        True,
        True,
        False,
        False,
    ]


def test_rules_are_parsed_and_validated():
    assert Rule.parse(str(Rule(5, 600))) == Rule(5, 600)
    assert Rule(5, 600).horizon(datetime.min) == datetime.min
    for invalid_rule in ("0/600", "5/-1", "5", "five/600"):
        with pytest.raises(ValueError):
            Rule.parse(invalid_rule)
