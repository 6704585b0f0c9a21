"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from gateline.operators import graphs
from gateline.operators.chains import sessionize
from gateline.operators.graphs import connected_components, shortest_paths
from gateline.operators.joins import join_skewed
from gateline.operators.ordering import (
    exact_percentiles,
    integer_bucket,
    with_running_total,
)
from gateline.sources.literals import literal_table
from tests.comparison import assert_results_equal, sorted_rows


def make_shuffled_chain(length: int) -> list[tuple[int, int]]:
    return list(pairwise(Random(length).sample(range(1000, 1000 + length), length)))


def make_edge_case_graph(chain_length: int) -> list[tuple[int, int]]:
    """Build a sparse graph with cycles, self-loops, duplicate edges, a hub and a long chain."""
    rng = Random(7)
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    hub_edges = [(150, spoke) for spoke in range(100, 200)] + [
        (spoke, 150) for spoke in range(200, 210)
    ]
    return [
        *random_edges,
        *random_edges[:5],
        (99, 99),
        *hub_edges,
        *make_shuffled_chain(chain_length),
    ]


def compute_shortest_distances(
    edges: list[tuple[int, int]], source: int
) -> dict[int, int]:
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        hops += 1
    return distances


def test_connected_components(spark):
    edges = make_edge_case_graph(300)
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    expected = {}
    for node, _ in sorted(undirected_edges):
        if node not in expected:
            expected |= dict.fromkeys(
                compute_shortest_distances(undirected_edges, node), node
            )
    components_df = connected_components(
        literal_table(spark, [*edges, (1, None)], "a int, b int")
    )
    assert sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize("is_small", [True, False])
def test_shortest_paths(spark, monkeypatch, is_small):
    monkeypatch.setattr(graphs, "may_broadcast", lambda _: is_small)
    edges = make_edge_case_graph(40)
    expected = [
        (source, target, hops)
        for source in {a for a, _ in edges}
        for target, hops in compute_shortest_distances(edges, source).items()
        if hops
    ]
    paths_df = shortest_paths(
        literal_table(spark, [*edges, (None, 1)], "source int, target int")
    )
    assert sorted_rows(paths_df) == sorted(expected)


def test_running_totals_accumulate_across_buckets(spark):
    rng = Random(1)
    rows = sorted(
        (group, value, rng.randrange(5))
        for group in "ab"
        for value in rng.sample(range(-300_000, 300_000), 200)
    )
    weighted_df = literal_table(spark, rows, "name string, value bigint, weight int")
    totals_df = with_running_total(
        weighted_df, ["name"], F.col("value"), integer_bucket("value"), F.col("weight")
    )
    assert sorted_rows(totals_df, "name", "value", "weight_before", "weight_total") == [
        (
            group,
            value,
            sum(w for g, v, w in rows if g == group and v < value),
            sum(w for g, _, w in rows if g == group),
        )
        for group, value, _ in rows
    ]


def test_percentiles_are_exact(spark):
    rng = Random(2)
    groups = {
        size: sorted(
            rng.choice([0, 5, rng.randrange(-(10**6), 10**6)]) for _ in range(size)
        )
        for size in (1, 2, 10, 11, 500)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    percentiles_df = exact_percentiles(
        literal_table(spark, rows, "size int, value bigint"),
        ["size"],
        "value",
        {"a": 50, "b": 90},
    )
    assert sorted_rows(percentiles_df) == [
        (size, values[ceil(size * 50 / 100) - 1], values[ceil(size * 90 / 100) - 1])
        for size, values in groups.items()
    ]


def test_sessionize_splits_only_on_gaps_above_threshold(spark):
    rng, events = Random(3), []
    for key in "ab":
        ts, session_id = datetime(1969, 12, 31, 22), 0
        for gap_seconds in [0, *rng.choices([0, 1, 59, 60, 61, 119, 500], k=300)]:
            ts += timedelta(seconds=gap_seconds)
            session_id += gap_seconds > 60
            events.append((key, ts, session_id))
    session_sizes = Counter((key, session_id) for key, _, session_id in events)
    events_df = literal_table(
        spark, [event[:2] for event in events], "key string, moment timestamp_ntz"
    )
    assert sorted_rows(
        sessionize(events_df, "key", "moment", max_pause=60, min_rows=3)
    ) == [
        (key, ts, session_id)
        for key, ts, session_id in events
        if session_sizes[key, session_id] >= 3
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_matches_standard_join(spark, how):
    keys = [(1, None), (None, 1), (1, 1), (1, 2), (2, 1)]
    left_df = literal_table(spark, keys * 2, "a int, b int")
    right_df = literal_table(spark, keys[:4], "a int, b int").withColumn(
        "c", F.lit("x")
    )
    assert_results_equal(
        join_skewed(left_df, right_df, ["a", "b"], how),
        left_df.join(right_df, ["a", "b"], how),
    )


def test_join_skewed_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="equal types"):
        join_skewed(spark.range(1), literal_table(spark, [(0,)], "id int"), ["id"])
