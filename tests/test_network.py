"""Test graph algorithms on small graphs with known or directly computable results."""

import itertools
from collections import Counter

import numpy as np
import pytest

from flagfall.definitions import expand_sql_references
from flagfall.network.communities import detect_zone_communities, zone_communities
from flagfall.network.travel_times import compute_shortest_paths
from flagfall.network.walks import (
    compute_zone_pagerank,
    compute_expected_shift_earnings,
)
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import fetch_sql_rows

ROUTE_SCHEMA = "pu_location_id bigint, do_location_id bigint"

INTERZONE_TRIPS_SQL = """
SELECT pu_location_id, do_location_id FROM $fct_trips
WHERE pu_location_id <> do_location_id AND pu_zone IS NOT NULL AND do_zone IS NOT NULL
"""


def make_zones_df(spark, count):
    return spark.range(count).toDF("location_id")


def modularity(routes, community_by_zone):
    community_degrees = Counter(
        community_by_zone[zone] for route in routes for zone in route
    )
    internal_edge_count = sum(
        community_by_zone[origin] == community_by_zone[destination]
        for origin, destination in routes
    )
    return internal_edge_count / len(routes) - sum(
        (degree / (2 * len(routes))) ** 2 for degree in community_degrees.values()
    )


def test_pagerank_matches_linear_system_solution(spark):
    # Zones 0 and 1 form a closed cycle, 3 is a dangling node, 4 is isolated and 9 is not in the zone lookup.
    routes = [(0, 1), (1, 0), (2, 0), (2, 0), (2, 2), (2, 3)]
    zone_count = 5
    ranks_df = compute_zone_pagerank(
        make_df(spark, ROUTE_SCHEMA, [*routes, (0, 9), (None, 1)]),
        make_zones_df(spark, zone_count),
    )

    transition_matrix = np.zeros((zone_count, zone_count))
    out_degrees = Counter(origin for origin, _ in routes)
    for origin, destination in routes:
        transition_matrix[destination, origin] += 0.85 / out_degrees[origin]
    visits = np.linalg.solve(
        np.eye(zone_count) - transition_matrix, np.ones(zone_count)
    )
    rows = collect_sorted_tuples(ranks_df)
    assert [row[:3] for row in rows] == [
        (0, 1, 3),
        (1, 1, 1),
        (2, 4, 1),
        (3, 0, 1),
        (4, 0, 0),
    ]
    assert [row[3] for row in rows] == pytest.approx(visits / visits.sum(), abs=1e-9)


def test_shift_ends_early_in_zones_without_outgoing_trips(spark):
    schema = f"{ROUTE_SCHEMA}, time_slot string, total_amount double, trip_duration_min bigint"
    trips_df = make_df(
        spark,
        schema,
        [(0, 0, "day", 10.0, 30), (0, 1, "day", 10.0, 30), (1, 2, "night", 99.0, 60)],
    )
    expected_trip_count = sum(0.5**step for step in range(8))
    assert collect_sorted_tuples(
        compute_expected_shift_earnings(trips_df, make_zones_df(spark, 3))
    ) == [
        ("day", 0, 2, 10 * expected_trip_count, 30 * expected_trip_count, 20.0),
        ("night", 1, 1, 99.0, 60.0, 99.0),
    ]


def test_shortest_paths_match_floyd_warshall(spark):
    edges = {(zone, zone + 1): 1 for zone in range(6)} | {
        (0, 2): 2,
        (0, 6): 50,
        (6, 3): 4,
        (7, 8): 5,
    }
    rows = [(*route, minutes) for route, minutes in edges.items()]
    result_df = compute_shortest_paths(
        make_df(spark, "origin bigint, destination bigint, minutes bigint", rows)
    )

    min_costs = {route: (minutes, 1) for route, minutes in edges.items()}
    for via, origin, destination in itertools.permutations(range(9), 3):
        if (origin, via) in min_costs and (via, destination) in min_costs:
            path_cost = tuple(
                map(sum, zip(min_costs[origin, via], min_costs[via, destination]))
            )
            min_costs[origin, destination] = min(
                path_cost, min_costs.get((origin, destination), path_cost)
            )
    assert Counter(result_df.collect()) == Counter(
        (*route, *path_cost, edges.get(route)) for route, path_cost in min_costs.items()
    )


def test_loosely_connected_cliques_form_separate_communities(spark):
    clique_edges = [
        route
        for first_zone in (0, 4, 8)
        for route in itertools.combinations(range(first_zone, first_zone + 4), 2)
    ]
    routes = [*clique_edges, *clique_edges, (3, 4), (7, 8), (12, 13), (14, 14), (0, 99)]
    community_rows = collect_sorted_tuples(
        detect_zone_communities(
            make_df(spark, ROUTE_SCHEMA, routes), make_zones_df(spark, 16)
        )
    )
    assert [row[:2] for row in community_rows] == [
        (zone, zone - zone % 4) for zone in range(14)
    ]
    assert community_rows[3] == (3, 0, 7, 6)


def test_community_detection_converges_to_local_modularity_optimum(spark):
    # On a dense bipartite graph, synchronous updates can make zones oscillate between communities indefinitely.
    routes = [
        (left, right)
        for left in range(8)
        for right in range(8, 16)
        if (left + right) % 3
    ]
    communities_df = detect_zone_communities(
        make_df(spark, ROUTE_SCHEMA, routes), make_zones_df(spark, 16)
    )
    communities = dict(
        collect_sorted_tuples(communities_df, "location_id", "community_id")
    )
    candidate_assignments = [
        {**communities, zone: community_id}
        for zone in communities
        for community_id in set(communities.values())
    ]
    assert max(
        modularity(routes, assignment) for assignment in candidate_assignments
    ) == pytest.approx(modularity(routes, communities))


def test_community_modularity_is_at_least_borough_modularity(spark, odd_extract):
    routes = fetch_sql_rows(odd_extract, expand_sql_references(INTERZONE_TRIPS_SQL))
    boroughs = dict(
        fetch_sql_rows(odd_extract, "SELECT locationid, borough FROM taxi_zone_lookup")
    )
    communities = dict(
        zone_communities(spark, odd_extract)
        .select("location_id", "community_id")
        .collect()
    )
    assert modularity(routes, communities) >= modularity(routes, boroughs) > 0


def test_empty_input_produces_no_communities(spark, empty_extract):
    assert zone_communities(spark, empty_extract).isEmpty()
