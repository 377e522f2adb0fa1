"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cohortline.analytics import queries
from cohortline.operators.components import connected_components
from cohortline.operators.ordering import rank_amounts, with_previous_value
from cohortline.operators.rows import create_small_df
from cohortline.operators.series import with_decayed_sum
from cohortline.session import run_concurrently, session_settings
from tests.support import assert_same_rows, fetch_rows


def reference_components(edges: list[tuple[str, str]]) -> list[tuple]:
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    rows, unvisited = [], set(adjacency)
    while unvisited:
        members, frontier = set(), {next(iter(unvisited))}
        while frontier:
            members |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - members
        unvisited -= members
        component_id = min(members)
        rows += [
            (node, component_id, len(members), len(adjacency[node])) for node in members
        ]
    return rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *((f"chain{i}", f"chain{i + 1}") for i in range(120)),
        *(("hub", f"spoke{i}") for i in range(60)),
        *((f"n{rng.randrange(70)}", f"n{rng.randrange(70)}") for _ in range(50)),
        *[
            ("loop", "loop"),
            ("", "\U0001f3e0"),
            ("\U0001f3e0", ""),
            ("～", "\U0001f3e1"),
        ],
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a string, b string")
    )
    assert_same_rows(components_df, reference_components(edges))


def test_marketplace_components_match_breadth_first_search(spark, folder):
    query = """-- uses: listing_origins
        SELECT user_id, host_user_id FROM reservations JOIN listing_origins USING (listing_id)
        WHERE user_id NOTNULL AND host_user_id NOTNULL"""
    edges = fetch_rows(folder, query)
    assert_same_rows(
        queries.marketplace_components(spark, folder), reference_components(edges)
    )


@pytest.mark.parametrize("blocks", ["3", "150"])
def test_previous_value_crosses_partition_boundaries_for_hot_key(spark, blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]), seq) for seq in range(300)
    ]
    expected, last_seen = [], {}
    for key, seq in rows:
        expected.append((key, seq, last_seen.get(key)))
        last_seen[key] = seq
    df = create_small_df(spark, rng.sample(rows, len(rows)), "key string, at int")
    no_coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": blocks,
    }
    with session_settings(spark, no_coalesce_settings):
        assert_same_rows(with_previous_value(df, "key", ["at"], "at"), expected)


def test_rank_amounts_is_exact_across_buckets_signs_and_ties(spark):
    rng = random.Random(2)
    cents = [
        rng.choice([0, 1, -1, 10**20, 500_000]) + rng.randrange(-3, 4)
        for _ in range(200)
    ]
    amounts = [
        Decimal(value) / 100 for value in cents + rng.sample(range(-9999, 9999), 200)
    ]
    expected = [
        (amount, tie_count, sum(other > amount for other in amounts), len(amounts))
        for amount, tie_count in Counter(amounts).items()
    ]
    df = create_small_df(
        spark, [(amount,) for amount in amounts], "amount decimal(38,2)"
    )
    assert_same_rows(rank_amounts(df, "amount"), expected)


@pytest.mark.parametrize("rate", [1e-6, 0.1, 0.7, 0.9999])
def test_decayed_sum_matches_recurrence_over_decades(spark, rate):
    rng = random.Random(3)
    day = date(1965, 1, 1)
    decayed_sum = 0.0
    expected = []
    for _ in range(1500):
        gap = rng.choice([1] * 30 + [7, 90, 400])
        amount = rng.choice([0.0, 0.01, 250.0, 1e12])
        day = day + timedelta(gap)
        decayed_sum = amount + decayed_sum * rate**gap
        expected.append(("campaign", day, amount, decayed_sum))
    df = create_small_df(
        spark, [row[:3] for row in expected], "key string, day date, amount double"
    )
    assert_same_rows(
        with_decayed_sum(df, "key", "day", "amount", rate, "stock"), expected
    )


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    jobs = {
        "fails": lambda: 1 / 0,
        "works": lambda: results.append(spark.range(5).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert results == [5]
