"""Test that order-dependent operators slice skewed keys evenly and stay exact across slices."""

import pytest
from pyspark.sql import functions as F

from authlens.functions.logins import failed
from authlens.operators.ordering import (
    with_sequential_ids,
    with_trailing_window,
    with_running_totals,
    top_n_rows,
)
from authlens.operators.salting import MIN_ROWS_SETTING
from authlens.operators.slicing import SkewedKeySlicing
from authlens.schema import LOGINS
from tests.helpers import make_df, collect_rows
from tests.sequential import sort_logins
from tests.traffic import make_random_logins, iter_with_history

SORT_COLUMNS = ["event_time", "log_id"]


def test_sequential_ids_are_contiguous_from_a_bigint_offset(spark):
    logins = make_random_logins(1)
    result = with_sequential_ids(
        make_df(spark, LOGINS, logins), "number", SORT_COLUMNS, after=2**40
    )
    expected = enumerate(
        (row["log_id"] for row in sort_logins(logins)), start=2**40 + 1
    )
    assert collect_rows(result, "number", "log_id") == list(expected)


def test_top_n_rows_are_numbered_in_sort_order(spark):
    logins = make_random_logins(1)
    result = top_n_rows(make_df(spark, LOGINS, logins).repartition(5), SORT_COLUMNS, 7)
    expected = enumerate((row["log_id"] for row in sort_logins(logins)[:7]), start=1)
    assert collect_rows(result, "position", "log_id") == list(expected)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_running_totals_match_sequential_reference(spark, settings, adaptive):
    # Without exchange reuse, each branch of the plan computes the slice boundaries independently.
    settings(
        {"spark.sql.adaptive.enabled": adaptive, "spark.sql.exchange.reuse": adaptive}
    )
    logins = make_random_logins(2)
    totals = {"so_far": F.lit(1), "failures": failed().cast("int")}
    result = with_running_totals(
        make_df(spark, LOGINS, logins), ["user_id"], SORT_COLUMNS, totals
    )
    expected = [
        (
            row["log_id"],
            len(history),
            sum(event["status"] == "failure" for event in history),
        )
        for row, history in iter_with_history(logins)
    ]
    assert collect_rows(result, "log_id", *totals) == sorted(expected)


@pytest.mark.parametrize("preceding", [0, 1, 32, 50])
def test_trailing_window_spans_slice_boundaries(spark, preceding):
    logins = make_random_logins(3, 1200)
    result = with_trailing_window(
        make_df(spark, LOGINS, logins),
        ["user_id"],
        SORT_COLUMNS,
        preceding,
        lambda window: {"earlier": F.lag("log_id", preceding).over(window)},
    )
    expected = [
        (
            row["log_id"],
            history[-1 - preceding]["log_id"] if len(history) > preceding else None,
        )
        for row, history in iter_with_history(logins)
    ]
    assert collect_rows(result, "log_id", "earlier") == sorted(expected)


@pytest.mark.parametrize("partitions", [4, 64])
def test_skewed_key_with_identical_timestamps_is_sliced_evenly(
    spark, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions, MIN_ROWS_SETTING: "100"})
    num_rows = 90_000
    df = spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS tick"
    )
    sliced_df = SkewedKeySlicing(df, ["key"], ["tick", "id"]).of_all(df)
    slice_stats = collect_rows(
        sliced_df.groupBy("key", "_slice").agg(F.count("*"), F.min("id"), F.max("id"))
    )

    assert max(size for _, _, size, _, _ in slice_stats) < num_rows / partitions / 2
    assert all(slice_id == 0 for key, slice_id, *_ in slice_stats if key != -1)
    slice_bounds = [
        bound for key, _, _, *bounds in slice_stats if key == -1 for bound in bounds
    ]
    assert slice_bounds == sorted(slice_bounds)
