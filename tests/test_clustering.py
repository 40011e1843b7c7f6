"""Tests for connected components, incidents and hotspots against brute-force references."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, find_reference_components, connect_duckdb
from townledger.operators import components
from townledger.operators.hotspots import find_dense_areas
from townledger.operators.proximity import build_proximity_links
from townledger.topics import crime, crime_sql, tickets, tickets_sql

MILLIS_PER_DAY = 86_400_000
STEP_DEGREES = 1 / 8192
REPORTS_SCHEMA = (
    "item_id bigint, item_date_created bigint, longitude double, latitude double"
)


def expected_incidents(ids, edges):
    clusters = find_reference_components(ids, edges)
    return [
        (item_id, min(cluster), len(cluster)) for item_id, cluster in clusters.items()
    ]


def expected_areas(dense_cells: dict):
    adjacent_pairs = [
        (a, b) for a, b in combinations(dense_cells, 2) if math.dist(a, b) < 2
    ]
    return [
        (
            *cell,
            dense_cells[cell],
            *min(area),
            len(area),
            sum(map(dense_cells.get, area)),
        )
        for cell, area in find_reference_components(dense_cells, adjacent_pairs).items()
    ]


def test_components_merge_across_partitions_and_iterations(
    frame, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 80)
    rng = random.Random(3)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**9), 10**9), 2998)]
    chain_nodes = nodes[:1500]
    star_nodes = nodes[1500:2200]
    random_nodes = nodes[2200:2900]
    edges = [*pairwise(chain_nodes), *((star_nodes[0], leaf) for leaf in star_nodes)]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(400)] + edges[:50]
    labeled_df = components.with_components(
        frame("id bigint", zip(nodes)), "id", frame("a bigint, b bigint", edges)
    )
    actual = labeled_df.groupBy("component").agg(F.collect_list("id")).collect()
    expected = set(find_reference_components(nodes, edges).values())
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )


def scattered(chance):
    return [[chance.uniform(-9, 9) for _ in range(3)] for _ in range(1200)]


def on_a_lattice(chance):
    return [[chance.randint(-36, 36) / 4 for _ in range(3)] for _ in range(1000)]


def facing_sheets(chance):
    """Densely sample pairs of tilted planes whose bounding boxes are a poor proxy for distance."""
    points = []
    for pair_index, gap in enumerate([0.02, 0.001, -0.001, -0.004, -0.02]):
        for shift in (0, 1 + gap):
            for _ in range(120):
                u = chance.uniform(0.3, 0.7)
                v = chance.uniform(0.3, 0.7)
                points.append(
                    [10 * pair_index + u + shift, v + shift, 1.5 - u - v + shift]
                )
    return points


@pytest.mark.parametrize("cloud", [scattered, on_a_lattice, facing_sheets])
def test_proximity_components_match_all_pairs(frame, cloud):
    points = dict(enumerate(cloud(random.Random(4))))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(points, 2)
        if all(abs(p - q) <= 1 for p, q in zip(points[a], points[b]))
    ]
    rows = [(point_id, *point) for point_id, point in points.items()]
    points_df = frame("id bigint, x double, y double, z double", rows)
    edges = build_proximity_links(points_df, "id", {"x": 1, "y": 1, "z": 1}).collect()
    assert find_reference_components(points, edges) == find_reference_components(
        points, nearby_pairs
    )


def test_proximity_link_count_is_linear_in_point_count(spark):
    points_df = spark.range(50_000).withColumns(
        {axis: F.rand(ord(axis)) * 2 for axis in "xyz"}
    )
    assert (
        build_proximity_links(points_df, "id", dict.fromkeys("xyz", 1)).count() < 51_000
    )


def test_incidents_merge_through_shared_ids_with_inclusive_thresholds(frame):
    reports = [
        (5, 0, -122.5, 45.5),
        (5, 0, -122.5, 45.5),
        (4, MILLIS_PER_DAY, -122.5 + STEP_DEGREES, 45.5 - STEP_DEGREES),
        (4, 90 * MILLIS_PER_DAY, 10.0, 10.0),
        (9, 91 * MILLIS_PER_DAY, 10.0, 10.0),
        (10, 92 * MILLIS_PER_DAY + 1, 10.0, 10.0),
        (None, 92 * MILLIS_PER_DAY, 10.0, 10.0),
        (11, None, -122.5, 45.5),
        (12, 0, math.nan, 45.5),
        (13, 0, math.nan, 45.5),
        (14, 2**62, 1.0, 1.0),
        (15, 2**62, 1.0, 1.0),
        (16, 0, 1e30, 0.0),
        (17, 0, 2e30, 0.0),
    ]
    singletons = [(item_id, item_id, 1) for item_id in range(10, 18)]
    clustered = [(4, 4, 3), (5, 4, 3), (9, 4, 3)]
    assert_rows(
        tickets.cluster_pothole_reports(frame(REPORTS_SCHEMA, reports)),
        clustered + singletons,
    )


def test_sample_incidents_match_reference(spark, landing):
    with connect_duckdb(landing) as connection:
        edges = connection.sql(tickets_sql.NEARBY_REPORT_PAIRS).fetchall()
        ids = connection.sql(
            "SELECT item_id FROM pothole_reports WHERE item_id IS NOT NULL"
        ).fetchall()
    expected = expected_incidents((item_id for item_id, in ids), edges)
    assert edges
    assert_rows(tickets.pothole_repeat_clusters(spark, landing), expected)


def test_sample_hotspots_match_reference(spark, landing):
    with connect_duckdb(landing) as connection:
        dense_cells = {
            (x, y): count
            for x, y, count in connection.sql(crime_sql.DENSE_CELLS).fetchall()
        }
    assert_rows(crime.crime_hotspot_areas(spark, landing), expected_areas(dense_cells))


def test_cells_at_mean_count_are_dense_and_adjacent_across_origin(frame):
    dense_cells = {(-1, -1): 2, (0, 0): 3, (1, -1): 2, (5, 5): 2}
    counts = dense_cells | {(4, 4): 1}
    points = [
        (x + 0.5, y + 0.5) for (x, y), count in counts.items() for _ in range(count)
    ]
    areas_df = find_dense_areas(
        frame("longitude double, latitude double", points), cells_per_degree=1
    )
    assert_rows(areas_df, expected_areas(dense_cells))


def test_empty_input_returns_no_clusters(frame):
    assert_rows(
        find_dense_areas(frame("longitude double, latitude double", []), 500), []
    )
    assert_rows(tickets.cluster_pothole_reports(frame(REPORTS_SCHEMA, [])), [])
