"""Tests for hash-chained log seals and log ID gap detection. All tampering is synthetic."""

import pytest

from authlens.functions.clock import DAY
from authlens.jobs import audit, maintenance
from authlens.plans.integrity import daily_log_seals, find_log_id_gaps, verify_seals
from authlens.schema import LOGIN_BACKUP, LOGINS, PURGE_REQUESTS
from tests.helpers import (
    time_at,
    make_df,
    make_login,
    collect_rows,
    collect_values,
    write_tables,
)

HISTORY = [
    make_login(1, 0),
    make_login(2, DAY),
    make_login(3, DAY, 2, "a|b"),
    make_login(4, 5 * DAY, 1, ""),
]


def compute_seals(spark, logins, secret=""):
    seals_df = daily_log_seals(make_df(spark, LOGINS, logins).repartition(3), secret)
    return [seal for _, seal in collect_rows(seals_df, "day", "seal")]


def make_tampered_history(**overrides):
    return [row | overrides if row["log_id"] == 3 else row for row in HISTORY]


def test_seals_form_a_hash_chain(spark):
    rows = collect_rows(daily_log_seals(make_df(spark, LOGINS, HISTORY)))
    assert [row[1:4] for row in rows] == [(1, 1, 1), (2, 2, 3), (1, 4, 4)]
    seals = [row[5] for row in rows]
    assert [row[4] for row in rows] == [None, *seals[:-1]]
    assert len(set(seals)) == 3 and all(
        bytes.fromhex(seal).hex() == seal for seal in seals
    )
    assert {len(seal) for seal in seals} == {64}


def test_seals_ignore_row_order_and_metadata_columns_but_depend_on_secret(spark):
    original = compute_seals(spark, HISTORY)
    assert (
        compute_seals(spark, make_tampered_history(processed=1, log_hash="x")[::-1])
        == original
    )
    assert set(compute_seals(spark, HISTORY, "made-up secret")).isdisjoint(original)


TAMPERING_CASES = {
    "id": make_tampered_history(log_id=9),
    "user": make_tampered_history(user_id=3),
    "time": make_tampered_history(event_time=time_at(DAY + 1)),
    "status": make_tampered_history(status="success"),
    "text moved between fields": make_tampered_history(
        ip_address="a", status="b|failure"
    ),
    "removed": [row for row in HISTORY if row["log_id"] != 3],
    "copied twice": [*HISTORY, HISTORY[2], HISTORY[2]],
}


@pytest.mark.parametrize("tampered", TAMPERING_CASES.values(), ids=TAMPERING_CASES)
def test_tampering_changes_seals_from_the_affected_day_onward(spark, tampered):
    pairs = zip(compute_seals(spark, HISTORY), compute_seals(spark, tampered))
    assert [before == after for before, after in pairs] == [True, False, False]


def test_verification_flags_only_changed_days(spark):
    seals_df = daily_log_seals(make_df(spark, LOGINS, HISTORY))
    current_df = make_df(
        spark, LOGINS, [*make_tampered_history(user_id=3)[1:], make_login(5, 9 * DAY)]
    )
    verdicts = [
        verdict for _, verdict in collect_rows(verify_seals(current_df, seals_df))
    ]
    assert verdicts == ["emptied", "altered", "intact", "unsealed"]


def test_deleting_a_day_and_its_seal_breaks_the_hash_chain(spark):
    seals_df = daily_log_seals(make_df(spark, LOGINS, HISTORY)).filter(
        "first_log_id != 2"
    )
    result = verify_seals(make_df(spark, LOGINS, HISTORY[::3]), seals_df)
    assert [verdict for _, verdict in collect_rows(result)] == ["intact", "unlinked"]


def test_incremental_sealing_matches_full_recompute(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", {LOGINS: HISTORY})
    seals_dir = str(tmp_path / "seals")
    assert (
        audit.daily_log_seals(
            spark, input_dir, seals_dir=seals_dir, as_of=time_at(DAY)
        ).count()
        == 1
    )
    expected_df = daily_log_seals(make_df(spark, LOGINS, HISTORY))
    assert collect_rows(
        audit.daily_log_seals(spark, input_dir, seals_dir=seals_dir)
    ) == collect_rows(expected_df)


def test_persisted_seals_detect_a_later_purge_even_after_resealing(spark, tmp_path):
    inputs = {LOGINS: HISTORY, LOGIN_BACKUP: HISTORY, PURGE_REQUESTS: [{"log_id": 2}]}
    input_dir = write_tables(tmp_path / "in", inputs)
    dirs = input_dir, str(tmp_path / "store"), str(tmp_path / "seals")
    audit.daily_log_seals(spark, *dirs)
    maintenance.purge_logins(spark, *dirs[:2])
    audit.daily_log_seals(spark, *dirs)
    for dir_args in (dirs, dirs[:2]):
        verdicts = collect_values(audit.verify_log_seals(spark, *dir_args), "verdict")
        assert verdicts == ["altered", "intact", "intact"]


def test_finds_id_gaps_across_block_boundaries_of_every_size(spark):
    boundaries = [0, 2**12, 2**29, 2**46, -(2**46), 2**62]
    ids = sorted(
        {boundary + offset for boundary in boundaries for offset in (-3, -1, 0, 2)}
        | {-(2**63), 2**63 - 1}
    )
    for present_ids in (ids, [log_id for log_id in ids if log_id not in boundaries]):
        gaps_df = find_log_id_gaps(
            make_df(
                spark,
                LOGINS,
                [make_login(log_id, log_id % 7) for log_id in present_ids],
            )
        )
        gap_bounds = ((a, b) for a, b in zip(present_ids, present_ids[1:]) if b - a > 1)
        assert collect_rows(gaps_df) == [
            (a, b, b - a - 1, time_at(a % 7), time_at(b % 7)) for a, b in gap_bounds
        ]
