"""Tests for the graph and similarity operators on chains, hubs and random sets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from authlens.operators.graph import find_nearest_sources, with_component
from authlens.operators.similarity import find_similar_sets
from authlens.schema import IP_BLACKLIST, LOGINS
from tests.helpers import make_df, collect_rows


def links(spark, pairs):
    records = (
        {"user_id": user_id, "ip_address": address} for user_id, address in pairs
    )
    return make_df(spark, LOGINS, records).select("user_id", "ip_address")


def make_user_chain(users, prefix):
    """Return (user, address) edges in which each user shares one address with the next."""
    return [
        (u, f"{prefix}{i}")
        for i, pair in enumerate(zip(users, users[1:]))
        for u in pair
    ]


def test_connected_components_span_long_chains_and_hubs(spark):
    shuffled_ids = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *make_user_chain(shuffled_ids, "link"),
        *((user_id, "hub") for user_id in range(50)),
        (77, "77"),
    ]
    result = with_component(links(spark, edges), "user_id", "ip_address", "root")
    expected = [
        (u, address, 0 if u < 50 else 77 if u == 77 else 100) for u, address in edges
    ]
    assert collect_rows(result) == sorted(expected)


def test_finds_nearest_source_and_breaks_ties_by_smallest_value(spark):
    edges = [
        *make_user_chain(range(1, 8), "link"),
        (1, "west"),
        (7, "east"),
        (9, "island"),
    ]
    sources_df = links(spark, [(None, "west"), (None, "east"), (None, "unused")])
    result = find_nearest_sources(
        links(spark, edges), sources_df, "user_id", "ip_address"
    )
    assert collect_rows(result, "user_id", "hops", "source") == [
        *[(1, 1, "west"), (2, 2, "west"), (3, 3, "west")],
        *[(4, 4, "east"), (5, 3, "east"), (6, 2, "east"), (7, 1, "east")],
    ]


@pytest.mark.parametrize(
    "min_shared, least", [(3, Fraction(1, 2)), (1, Fraction(1, 3))]
)
def test_similar_sets_match_all_pairs_jaccard(spark, min_shared, least):
    rng = random.Random(2)
    sets = {
        f"ip{n:02}": {0, *rng.sample(range(14), rng.randint(0, 9))} for n in range(70)
    }
    sets |= {f"twin{n}": {0, 1, 2} for n in range(4)} | {"own": {0, 1, 2, 90, 91, 92}}
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2)
        if len(set_a & set_b) >= max(min_shared, least * len(set_a | set_b))
    ]
    edges_df = links(
        spark,
        [
            (user_id, address)
            for address, user_ids in sets.items()
            for user_id in user_ids
        ]
        * 2,
    )
    assert (
        collect_rows(
            find_similar_sets(edges_df, "ip_address", "user_id", min_shared, least)
        )
        == expected
    )
