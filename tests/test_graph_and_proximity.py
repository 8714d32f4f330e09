"""Test connected components and neighbour searches against brute-force pairwise comparison."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from feedworks.operators.graph import connected_components, with_groups
from feedworks.operators.proximity import link_within_radius, find_nearest_sites
from tests import brute_force
from tests.support import to_row_multiset, rows

POINTS_SCHEMA = "id int, latitude double, longitude double"


def generate_points(seed, size):
    """Generate sparse and dense point clusters, covering the poles and the antimeridian, plus a few invalid points."""
    rng = random.Random(seed)
    dense_clusters = [(48.1, 11.1, 1e-3, 1e-3), (48.19, 11.1, 1e-3, 1e-3)]
    clusters = [
        (48, 11, 0.5, 0.5),
        *dense_clusters,
        (-5, 180, 0.3, 0.3),
        (89.8, 0, 0.2, 180),
    ]
    positions = [
        (0.0, 0.0),
        (None, 1.0),
        (95.0, 1.0),
        (math.nan, 1.0),
        (48.0, 11.0),
        (48.0, 11.0),
        (-90.0, 7.0),
    ]
    while len(positions) < size:
        center_lat, center_lon, lat_spread, lon_spread = rng.choice(clusters)
        longitude = (
            center_lon + rng.uniform(-lon_spread, lon_spread) + 180
        ) % 360 - 180
        positions.append((center_lat + rng.uniform(-lat_spread, lat_spread), longitude))
    return [(point_id, *position) for point_id, position in enumerate(positions)]


def get_valid_positions(points):
    return {
        point_id: tuple(position)
        for point_id, *position in points
        if brute_force.is_valid_position(*position)
    }


def test_connected_components_on_chain_star_and_random_graphs(spark, at_any_size):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(150)]
    star = [(200, i) for i in range(201, 260)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)
    ]
    edges = [*chain, *star, *random_edges, *chain[:5], (500, 500), (501, None)]
    valid_edges = {
        frozenset(edge) for edge in edges if None not in edge and edge[0] != edge[1]
    }
    expected = brute_force.groups(
        sorted(set().union(*valid_edges)), lambda *pair: frozenset(pair) in valid_edges
    )

    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_members_without_edges_are_grouped_by_node(spark):
    members_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 3)], "node string, id int"
    )
    grouped_df = with_groups(
        members_df, spark.createDataFrame([], "src string, dst string"), F.col("id")
    )
    assert rows(grouped_df.select("id", "group_size", "leader")) == to_row_multiset(
        (1, 1, 1), (2, 2, 2), (3, 2, 2)
    )


def test_nearest_sites_match_brute_force(spark, at_any_size):
    probes = generate_points(seed=1, size=200)
    sites = generate_points(seed=2, size=150)
    expected = []
    for probe_id, probe_pos in get_valid_positions(probes).items():
        distance, site_id = min(
            (brute_force.distance_km(probe_pos, site_pos), site_id)
            for site_id, site_pos in get_valid_positions(sites).items()
        )
        if distance <= 8:
            expected.append((probe_id, site_id, f"{distance:.7f}"))
    sites_df = spark.createDataFrame(sites, POINTS_SCHEMA).withColumnRenamed(
        "id", "site"
    )
    nearest_df = find_nearest_sites(
        spark.createDataFrame(probes, POINTS_SCHEMA), "id", sites_df, 8
    )
    assert 0 < len(expected) < len(get_valid_positions(probes))
    assert rows(
        nearest_df.select("id", "site", F.format_string("%.7f", "distance_km"))
    ) == to_row_multiset(*expected)


def test_link_within_radius_groups_match_brute_force(spark, at_any_size):
    points = generate_points(seed=3, size=250)
    positions = get_valid_positions(points)

    def is_within_radius(a, b):
        return brute_force.distance_km(positions[a], positions[b]) <= 9.85

    expected = brute_force.groups(list(positions), is_within_radius)
    members_df, edges_df = link_within_radius(
        spark.createDataFrame(points, POINTS_SCHEMA), 9.85
    )
    grouped_df = with_groups(members_df, edges_df, F.col("id")).select(
        "id", "group_size", "leader"
    )
    assert rows(grouped_df) == to_row_multiset(
        *[(member, len(group), min(group)) for group in expected for member in group]
    )


def test_clusters_merge_only_when_closest_pair_is_within_radius(spark, at_any_size):
    degrees_per_km = 1 / (6371 * math.pi / 180)
    cluster = [
        (i * 1e-4 * degrees_per_km, 5.0 + j * 1e-5) for i in range(20) for j in range(4)
    ]

    def count_clusters(gap_km):
        positions = [(1 - lat_offset, lon) for lat_offset, lon in cluster]
        positions += [
            (1 + gap_km * degrees_per_km + lat_offset, lon)
            for lat_offset, lon in cluster
        ]
        points_df = spark.createDataFrame(
            [(point_id, *position) for point_id, position in enumerate(positions)],
            POINTS_SCHEMA,
        )
        return (
            with_groups(*link_within_radius(points_df, 10), F.col("id"))
            .select("leader")
            .distinct()
            .count()
        )

    assert (count_clusters(9.99999), count_clusters(10.00001)) == (1, 2)
