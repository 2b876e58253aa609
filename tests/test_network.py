"""Test the network jobs against brute-force, in-memory reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pytest

from hailstar.dataset import Dataset
from hailstar.network import queries
from hailstar.network.cab_runs import daily_runs
from hailstar.network.catchments import find_catchments
from hailstar.network.communities import find_communities
from hailstar.network.paths import fastest_paths
from hailstar.network.rank import compute_pagerank
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, records
from tests.costs import stages_run
from tests.rows import NOON, make_cleaned_trips, make_trip

CHAIN_COLUMNS = [
    "pickup_datetime_utc",
    "dropoff_datetime_utc",
    "pu_location_id",
    "do_location_id",
    "service_type",
]


@pytest.fixture(params=["small_tables", "odd_tables"])
def data(spark, request) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def make_graph(spark, edges: list[tuple], zones: range):
    return (
        create_literal_df(
            spark, edges, "origin BIGINT, destination BIGINT, trips BIGINT"
        ),
        create_literal_df(
            spark, [(zone, "North") for zone in zones], "zone_sk BIGINT, borough STRING"
        ),
    )


def flow_matrix(dataset: Dataset) -> tuple[list[int], np.ndarray]:
    zones = sorted(zone for zone, in records(dataset.zones.select("zone_sk")))
    flows = np.zeros((len(zones), len(zones)))
    for origin, destination in records(
        dataset.fact.select("pu_zone_sk", "do_zone_sk").dropna()
    ):
        flows[zones.index(origin), zones.index(destination)] += 1
    return zones, flows


def test_pagerank_matches_stationary_distribution(spark, data):
    zones, flows = flow_matrix(data)
    outflow = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0, flows / np.maximum(outflow, 1), 1 / len(zones)
    )
    expected_scores = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(zones), 512
    )[0]

    actual = sorted(records(queries.zone_flow_rank(spark, data.inputs.folder)))
    assert [row[:2] for row in actual] == list(zip(zones, outflow[:, 0]))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=1e-8)


def test_pagerank_is_uniform_without_edges(spark):
    ranks_df = compute_pagerank(*make_graph(spark, [], range(4)))
    assert_same_records(records(ranks_df), [(zone, 0, 0.25) for zone in range(4)])


def test_fastest_paths_match_floyd_warshall(spark, data):
    durations = defaultdict(list)
    trips_df = data.fact.select(
        "pu_zone_sk", "do_zone_sk", "trip_duration_seconds"
    ).dropna()
    for origin, destination, seconds in records(trips_df):
        if origin != destination and seconds > 0:
            durations[origin, destination].append(seconds)
    edges = {
        pair: float(median(values))
        for pair, values in durations.items()
        if len(values) >= 3
    }
    shortest = {pair: (seconds, 1) for pair, seconds in edges.items()}
    for via in {origin for origin, _ in edges}:
        incoming = [(src, cost) for (src, dst), cost in shortest.items() if dst == via]
        outgoing = [(dst, cost) for (src, dst), cost in shortest.items() if src == via]
        for src, in_cost in incoming:
            for dst, out_cost in outgoing:
                candidate = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)

    expected = [
        (src, dst, *cost, edges.get((src, dst)))
        for (src, dst), cost in shortest.items()
        if src != dst
    ]
    assert_same_records(
        records(queries.zone_fastest_paths(spark, data.inputs.folder)), expected
    )


def test_fastest_paths_handle_long_paths_and_break_ties_by_hop_count(spark):
    edges = [(zone, zone + 1, 1.5) for zone in range(14)] + [(0, 2, 3.0), (0, 14, 99.0)]
    schema = "origin BIGINT, destination BIGINT, seconds DOUBLE"
    paths = {
        row[:2]: row[2:]
        for row in records(fastest_paths(create_literal_df(spark, edges, schema)))
    }
    assert (len(paths), paths[0, 14], paths[1, 14]) == (
        105,
        (21.0, 13, 99.0),
        (19.5, 13, None),
    )


def test_catchments_handle_long_chains_and_cycles(spark):
    chain = [(zone, zone + 1, 5) for zone in range(40)]
    cycle = [(50 + step, 50 + (step + 1) % 11, 5) for step in range(11)]
    edges = [*chain, *cycle, (45, 55, 2), (45, 58, 2), (45, 0, 1), (46, 46, 9)]
    actual = {
        row[0]: row[1:]
        for row in records(find_catchments(*make_graph(spark, edges, range(61))))
    }
    assert {actual[zone][1:] for zone in range(41)} == {(0, 41)}
    assert {actual[zone][1:] for zone in range(50, 61)} == {(45, 12)}
    assert (actual[40][0], actual[45][0], actual[46]) == (None, 55, (None, 46, 1))


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data
):
    zones, flows = flow_matrix(data)
    weights = flows + flows.T
    np.fill_diagonal(weights, 0)
    strength = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(strength, strength) / strength.sum()
    ) / strength.sum()

    def compute_modularity(membership: dict) -> float:
        labels = np.array([hash(membership.get(zone)) for zone in zones])
        return modularity_matrix[labels[:, None] == labels].sum()

    actual = records(queries.zone_communities(spark, data.inputs.folder))
    assignments = {zone: community for zone, _, community, _ in actual}
    modularity = compute_modularity(assignments)
    assert {row[:2] for row in actual} == {
        pair for pair in zip(zones, strength) if pair[1]
    }
    assert [row[3] for row in actual] == pytest.approx([modularity] * len(actual))
    assert all(
        assignments[label] == label <= zone for zone, label in assignments.items()
    )
    assert modularity >= compute_modularity(
        dict(records(data.zones.select("zone_sk", "borough")))
    )
    for zone in assignments:
        for candidate in set(assignments.values()):
            assert (
                compute_modularity(assignments | {zone: candidate}) <= modularity + 1e-5
            )


def test_communities_can_split_a_borough(spark):
    cliques = [range(0, 5), range(5, 10), range(10, 15)]
    edges = [(src, dst, 10) for clique in cliques for src in clique for dst in clique]
    communities_df = find_communities(
        *make_graph(spark, [*edges, (0, 5, 1), (6, 11, 1)], range(15))
    )
    assert dict(records(communities_df.select("zone_sk", "community_id"))) == {
        zone: clique[0] for clique in cliques for zone in clique
    }


def reference_trip_chains(trips: list[tuple]) -> list[tuple]:
    queues = defaultdict(list)
    length_by_chain = Counter()
    for index, (pickup, dropoff, origin, destination, service) in enumerate(
        sorted(trips)
    ):
        if dropoff > pickup:
            queue = queues[service, origin]
            candidates = [
                cab
                for cab in queue
                if pickup - timedelta(minutes=30) <= cab[0] <= pickup
            ]
            chain_key = (
                queue.pop(queue.index(min(candidates)))[2]
                if candidates
                else (service, pickup.date(), index)
            )
            length_by_chain[chain_key] += 1
            queues[service, destination].append((dropoff, index, chain_key))
    daily_lengths = defaultdict(list)
    for chain_key, length in length_by_chain.items():
        daily_lengths[chain_key[:2]].append(length)
    return [
        (*key, len(lengths), sum(lengths), max(lengths))
        for key, lengths in daily_lengths.items()
    ]


def test_trip_chains_match_sequential_reference(spark, data):
    expected = reference_trip_chains(records(data.trips.select(CHAIN_COLUMNS)))
    assert_same_records(
        records(queries.trip_chains(spark, data.inputs.folder)), expected
    )


def test_trip_chains_handle_hot_keys_and_duplicates(spark):
    rng = random.Random(1)
    trips = [
        make_trip(
            NOON + timedelta(minutes=5 * rng.randrange(300)),
            seconds=300 * rng.randrange(1, 6),
            pulocationid=rng.randrange(3),
            dolocationid=rng.randrange(3),
        )
        for _ in range(1200)
    ]
    trips_df = make_cleaned_trips(spark, trips + trips[:1] * 600)
    expected = reference_trip_chains(records(trips_df.select(CHAIN_COLUMNS)))
    assert max(row[-1] for row in expected) > 20
    assert_same_records(records(daily_runs(trips_df)), expected)


def test_trip_chain_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("hailstar.operators.layout._ROWS_PER_TASK", 50)
    outbound_trips = [make_trip(NOON + timedelta(days=day)) for day in range(300)]
    return_trips = [
        make_trip(trip["dropoff"], pulocationid=4, dolocationid=1)
        for trip in outbound_trips
    ]
    with stages_run(spark) as stages:
        chains_df = daily_runs(make_cleaned_trips(spark, outbound_trips + return_trips))

    assert (
        records(chains_df.select("chains", "total_trips", "longest_chain"))
        == [(1, 2, 2)] * 300
    )
    # Each trip generates three events.
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 3 * 50
    )
