"""Tests for spatial joins, nearest neighbours and proximity groups against brute-force references."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import NAN, assert_same_rows, create_df, table, sorted_tuples
from vadose.operators.components import connected_components
from vadose.operators.neighbours import nearest_sites
from vadose.operators.proximity import proximity_groups
from vadose.operators.spatial import (
    aggregate_overlaps,
    join_overlapping_boxes,
    points_in_boxes,
)

BOX_SCHEMA_TEMPLATE = (
    "{} int, min_lon double, min_lat double, max_lon double, max_lat double"
)


def random_boxes(seed: int) -> list[tuple]:
    """Generate boxes from point-sized to larger than the globe, grid-aligned so that many edges touch exactly."""
    rng = random.Random(seed)

    def random_bounds() -> tuple:
        lon, lat = (rng.randint(-12, 12) / 16 for _ in range(2))
        half_width, half_height = (
            rng.choice([0, 1 / 16, 1 / 8, 0.5, 3, 400]) for _ in range(2)
        )
        return lon - half_width, lat - half_height, lon + half_width, lat + half_height

    return [(n, *random_bounds()) for n in range(80)]


def boxes_overlap(a: tuple, b: tuple) -> bool:
    return a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]


@pytest.mark.parametrize("limit", [0, 1 << 25])
def test_points_in_boxes_returns_each_match_once_with_or_without_broadcast(
    spark, set_option, limit
):
    set_option("spark.vadose.broadcastBytes", str(limit))
    boxes = random_boxes(1)
    points = [(n, west, north, west, north) for n, west, _, _, north in random_boxes(2)]
    points_df = create_df(
        spark,
        "point int, longitude double, latitude double",
        [point[:3] for point in points],
    )
    pairs = points_in_boxes(
        points_df, create_df(spark, BOX_SCHEMA_TEMPLATE.format("box"), boxes)
    ).select("point", "box")
    assert sorted_tuples(pairs) == [
        (point[0], box[0])
        for point, box in itertools.product(points, boxes)
        if boxes_overlap(point, box)
    ]


def test_overlap_join_returns_each_pair_once_for_any_box_size(spark):
    left, right = random_boxes(3), random_boxes(4)
    pairs = join_overlapping_boxes(
        create_df(spark, BOX_SCHEMA_TEMPLATE.format("a"), left),
        create_df(spark, BOX_SCHEMA_TEMPLATE.format("b"), right),
    )
    assert sorted_tuples(pairs) == [
        (a[0], b[0]) for a, b in itertools.product(left, right) if boxes_overlap(a, b)
    ]


def test_aggregate_overlaps_matches_brute_force(spark):
    regions = random_boxes(5)
    boxes = [
        (n, *box[1:]) for n, box in enumerate(sum(map(random_boxes, range(20)), []))
    ]
    boxes_df = create_df(spark, BOX_SCHEMA_TEMPLATE.format("total"), boxes).withColumn(
        "least", col("total")
    )
    actual = aggregate_overlaps(
        create_df(spark, BOX_SCHEMA_TEMPLATE.format("a"), regions),
        boxes_df,
        {"total": F.sum, "least": F.min},
    )
    overlaps = {
        region: [box[0] for box in boxes if boxes_overlap(region, box)]
        for region in regions
    }
    assert sorted_tuples(actual) == [
        (*region, sum(box_ids), min(box_ids)) for region, box_ids in overlaps.items()
    ]


def distance_km(a: tuple, b: tuple) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(end - start) / 2) for start, end in zip(a, b)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2
                + math.cos(math.radians(a[0]))
                * math.cos(math.radians(b[0]))
                * sin_half_dlon**2
            )
        )
    )


def scattered_positions() -> list[tuple]:
    """Generate dense clusters just under and over 5 km apart, sparse points, and pole and antimeridian cases."""
    rng = random.Random(5)

    def random_cluster(
        latitude: float, longitude: float, dlat: float, dlon: float, count: int
    ) -> list[tuple]:
        return [
            (
                latitude + rng.uniform(-dlat, dlat),
                (longitude + rng.uniform(-dlon, dlon) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    return [
        *random_cluster(10, 20, 1e-3, 1e-3, 120),
        *random_cluster(10.0468, 20, 1e-3, 1e-3, 120),
        *random_cluster(9.95298, 20, 1e-3, 1e-3, 120),
        *random_cluster(10.2, 20, 1e-8, 1e-8, 30),
        *random_cluster(10, 21, 0.5, 0.5, 150),
        *random_cluster(-40, 0, 3, 3, 40),
        *random_cluster(0, 180, 0.1, 0.1, 25),
        *random_cluster(89.9, 0, 0.1, 180, 25),
        *[(-20.0, 0.045 * step) for step in range(60)],
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]


def test_nearest_sites_match_brute_force(spark, like_a_cluster):
    positions = scattered_positions()
    sites = [("africa", "NET", *position) for position in positions]
    sites += [
        ("asia", f"N{n}", *position)
        for n in range(6)
        for position in (positions[0], (55.0, 55.0))
    ]
    expected = []
    for site in sites:
        candidates = (
            (distance_km(site[2:], other[2:]), other)
            for other in sites
            if other != site
        )
        ranked = sorted(
            (round(distance * 1e6), other, distance)
            for distance, other in candidates
            if distance <= 50
        )
        expected += [
            (*site, rank, *other, distance)
            for rank, (_, other, distance) in enumerate(ranked[:3], 1)
        ]
    actual = nearest_sites(
        create_df(
            spark,
            "continent string, network string, latitude double, longitude double",
            sites,
        )
    )
    assert sorted(row[:-1] for row in sorted_tuples(actual)) == sorted(
        row[:-1] for row in expected
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_proximity_groups_match_brute_force_components(spark, like_a_cluster):
    positions = scattered_positions()
    positions += positions[:40]
    random.Random(6).shuffle(positions)
    keys = range(len(positions))
    labels = reference_connected_components(
        keys,
        [
            (a, b)
            for a, b in itertools.combinations(keys, 2)
            if distance_km(positions[a], positions[b]) <= 5
        ],
    )
    sensor_counts = Counter(labels.values())
    position_counts = Counter(
        group for group, _ in {(labels[key], positions[key]) for key in keys}
    )
    rows = [
        {"sensor_key": key, "latitude": lat, "longitude": lon}
        for key, (lat, lon) in enumerate([*positions, (NAN, 0.0)])
    ]
    expected = [
        (key, group, sensor_counts[group], position_counts[group])
        for key, group in labels.items()
    ]
    assert_same_rows(proximity_groups(table(spark, "sensors", rows)), expected)


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_of_long_chains_and_star_graph(
    spark, like_a_cluster, edges_per_task
):
    shuffled = random.Random(8).sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled),
        *((2000, leaf) for leaf in range(1500, 1700)),
        (7, 7),
    ]
    labels = reference_connected_components(set(itertools.chain(*edges)), edges)
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert_same_rows(
        connected_components(
            create_df(spark, "a long, b long", edges * 2), edges_per_task
        ),
        expected,
    )


def test_rejects_invalid_link_distance_and_neighbour_count():
    with pytest.raises(ValueError, match="must be positive"):
        proximity_groups(None, link_km=0)
    with pytest.raises(ValueError, match="at least one neighbour"):
        nearest_sites(None, count=0)
