"""Test the point-in-polygon join, neighbour search and clustering against brute-force implementations."""

import json
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from airshed.operators.clusters import cluster_by_distance
from airshed.operators.components import (
    connected_components_from_stars,
    connected_components,
)
from airshed.operators.neighbours import (
    find_nearest_neighbours,
    find_pairs_within_radius,
)
from airshed.operators.point_in_polygon import locate_points
from airshed.schemas import BOUNDARY_FILES
from airshed.sources.boundaries import parse_polygons
from tests.building import make_df
from tests.comparing import assert_rows_equal

POINT_SCHEMA = {"id": "bigint", "latitude": "double", "longitude": "double"}
DEGREES_PER_KM = 1 / 111.19492664


def locate_point_in_ring(x, y, ring):
    """Classify a point as "on", "in" or "out" by casting a vertical ray with exact arithmetic."""
    crossings = 0
    for start, end in zip(ring, ring[1:] + ring[:1]):
        (x1, y1), (x2, y2) = sorted(
            [tuple(map(Fraction, start)), tuple(map(Fraction, end))]
        )
        if x1 == x2 == x and y1 <= y <= y2:
            return "on"
        if x1 <= x <= x2 and x1 < x2:
            intersection_y = y1 + (y2 - y1) * (Fraction(x) - x1) / (x2 - x1)
            if intersection_y == y:
                return "on"
            crossings += x < x2 and intersection_y > y
    return "in" if crossings % 2 else "out"


@pytest.mark.parametrize(
    ("unit", "broadcast_limit"),
    [(2**-12, "10m"), (1.0, "10m"), (1.0, "-1"), (256.0, "10m")],
)
def test_point_in_polygon_is_exact_at_any_scale(spark, setting, unit, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(3)

    def generate_ring(vertex_count):
        return [
            [rng.randint(-6, 6) * unit, rng.randint(-6, 6) * unit]
            for _ in range(vertex_count)
        ]

    polygons = {
        f"{i}": [generate_ring(rng.randint(3, 9))]
        + [generate_ring(3) for _ in range(i % 3)]
        for i in range(12)
    }
    points = [
        (100 * x + y, y * unit, x * unit) for x in range(-7, 8) for y in range(-7, 8)
    ]
    expected = []
    for name, rings in polygons.items():
        for point_id, y, x in points:
            locations = [locate_point_in_ring(x, y, ring) for ring in rings]
            if "on" in locations or (
                locations[0] == "in" and "in" not in locations[1:]
            ):
                expected.append((point_id, name, "on" not in locations))

    files = [
        (name, 1, json.dumps({"type": "Polygon", "coordinates": rings}))
        for name, rings in polygons.items()
    ]
    located = locate_points(
        make_df(spark, POINT_SCHEMA, points),
        parse_polygons(make_df(spark, BOUNDARY_FILES, files)),
    )
    assert_rows_equal(located.select("id", "file_name", "inside"), expected)


def test_point_in_polygon_without_broadcast_is_empty_for_no_polygons(
    spark, without_broadcasts
):
    polygons = parse_polygons(make_df(spark, BOUNDARY_FILES, []))
    assert locate_points(
        make_df(spark, POINT_SCHEMA, [(1, 0.0, 0.0)]), polygons
    ).isEmpty()


def generate_edge_case_points():
    """Generate clusters of varying density, coincident, polar and antimeridian points, and a chain spanning grid blocks."""
    rng = np.random.default_rng(5)

    def generate_cluster(latitude, longitude, half_width_km, count):
        return (
            np.array([latitude, longitude])
            + rng.uniform(-1, 1, (count, 2)) * half_width_km * DEGREES_PER_KM
        ).tolist()

    coordinates = [
        *generate_cluster(51, -2, 40, 150),
        *generate_cluster(51, -2, 0.4, 150),
        *generate_cluster(51.001, -2, 0.002, 80),
        *generate_cluster(51.002, -2, 0.00002, 40),
        *[[0.0, 0.0]] * 50,
        *generate_cluster(0, 30, 0.1, 120),
        *generate_cluster(0, 30 + 2.17 * DEGREES_PER_KM, 0.1, 120),
        *generate_cluster(0, 30 - 2.21 * DEGREES_PER_KM, 0.1, 120),
        *[[90.0, 10.0], [90.0, -100.0], [89.99, 45.0], [-90.0, 0.0], [-89.95, 3.0]],
        *[[10.0, 180.0], [10.0, -180.0], [10.0, -179.99]],
        *[[20 + step * 1.9 * DEGREES_PER_KM, 60.0] for step in range(400)],
    ]
    return [
        (int(point_id), *lat_lon)
        for point_id, lat_lon in zip(rng.permutation(len(coordinates)), coordinates)
    ]


@pytest.fixture(scope="module")
def scatter(spark):
    """Return the points DataFrame and a haversine distance matrix indexed by point ID."""
    points = sorted(generate_edge_case_points())
    latitude, longitude = np.radians(np.array(points)[:, 1:]).T
    longitude_term = (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    haversine = np.sin((latitude[:, None] - latitude) / 2) ** 2 + longitude_term
    invalid_points = [(-1, None, 0.0), (-2, 91.0, 0.0), (-3, math.nan, 0.0)]
    return make_df(spark, POINT_SCHEMA, points + invalid_points), 2 * 6371 * np.arcsin(
        np.sqrt(np.minimum(haversine, 1))
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return labels


@pytest.mark.parametrize(("count", "radius_km"), [(3, 10.0), (1, 0.05), (8, 300.0)])
def test_nearest_neighbours_are_exact(scatter, count, radius_km):
    points, distances = scatter
    expected = []
    for point_id, row in enumerate(distances):
        by_distance = np.argsort(np.floor(row * 1000 + 0.5), kind="stable")
        neighbours = by_distance[
            (by_distance != point_id) & (row[by_distance] <= radius_km)
        ][:count]
        expected += [
            (point_id, rank, neighbour, row[neighbour])
            for rank, neighbour in enumerate(neighbours, 1)
        ]
    assert_rows_equal(find_nearest_neighbours(points, "id", count, radius_km), expected)


@pytest.mark.parametrize("radius_km", [2.0, 0.05])
def test_clusters_are_exact(scatter, radius_km):
    points, distances = scatter
    labels = find_connected_components(
        range(len(distances)), np.argwhere(distances <= radius_km).tolist()
    )
    sizes = np.bincount(list(labels.values()))
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_rows_equal(cluster_by_distance(points, "id", radius_km), expected)


def test_each_pair_within_radius_is_returned_once(scatter):
    points, distances = scatter
    pairs = find_pairs_within_radius(points, "id", 2.0).selectExpr(
        "a.id AS a", "b.id AS b", "distance_km"
    )
    assert_rows_equal(
        pairs,
        [(a, b, distances[a, b]) for a, b in np.argwhere(distances <= 2.0) if a < b],
    )


def test_connected_components_are_correct_with_random_block_assignment(spark):
    rng = random.Random(9)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(0, leaf) for leaf in range(1, 40)],
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    rows = [(a, b, rng.randrange(40)) for a, b in edges]
    actual = dict(
        connected_components(
            make_df(spark, dict.fromkeys(["a", "b", "block"], "bigint"), rows)
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_dense_cluster_pairs_are_spread_across_partitions(spark, without_broadcasts):
    points = spark.range(400, numPartitions=1).selectExpr(
        "id", "51.45D + id / 1e7 AS latitude", "-2.55D AS longitude"
    )
    pairs_per_task = (
        find_pairs_within_radius(points, "id", 2.0)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in pairs_per_task.collect()]
    assert sum(counts) == 400 * 399 / 2 and max(counts) < sum(counts) / 3


def test_star_graphs_merge_through_shared_leaves_and_centres(spark):
    large_star = [(a, 0) for a in range(1, 2000)]
    through_leaf = [(7, -1), (-2, -1)]
    through_centre = [(-1, -3)]
    disconnected = [(5001, 5000), (5001, 5000), (5000, 5001)]
    edges = make_df(
        spark,
        {"a": "bigint", "b": "bigint"},
        large_star + through_leaf + through_centre + disconnected,
    )
    actual = connected_components_from_stars(edges).collect()
    groups = [
        sorted(node for node, component in actual if component == label)
        for label in {label for _, label in actual}
    ]
    assert sorted(groups) == [list(range(-3, 2000)), [5000, 5001]]
    assert connected_components_from_stars(edges.limit(0)).isEmpty()
