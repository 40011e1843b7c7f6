"""Tests for point-in-polygon tagging with the broadcast and join-based indexes."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_matches_sql, assert_rows
from townledger.operators import ray_casting
from townledger.operators.choropleth import count_on_polygons, with_shading
from townledger.operators.polygons import (
    BROADCAST_LIMIT_BYTES,
    BroadcastIndex,
    JoinedIndex,
    index_polygons,
)
from townledger.run import Run
from townledger.settings import DEFAULTS
from townledger.topics import boundaries, permits, permits_sql

POLYGONS_SCHEMA = "feature_id bigint, name string, ring array<array<double>>"
POINTS_SCHEMA = "longitude double, latitude double"


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def contains(ring, x, y) -> bool:
    """Return whether the ring contains the point, using the even-odd rule in exact arithmetic."""
    x, y = Fraction(x), Fraction(y)
    upward_edges = (
        sorted(edge, key=lambda vertex: vertex[1])
        for edge in zip(ring, ring[1:] + ring[:1])
    )
    crossings = sum(
        y1 <= y < y2 and (x - x1) * (y2 - y1) < (x2 - x1) * (y - y1)
        for (x1, y1), (x2, y2) in upward_edges
    )
    return crossings % 2 == 1


@pytest.fixture(params=[BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "joined"])
def index(request, frame):
    return lambda polygons: index_polygons(
        frame(POLYGONS_SCHEMA, polygons), request.param
    )


def test_only_small_layers_are_broadcast(frame):
    square = frame(POLYGONS_SCHEMA, [(1, "a", box(0, 0, 1, 1))])
    assert isinstance(index_polygons(square, broadcast_limit=10_000), BroadcastIndex)
    assert isinstance(index_polygons(square, broadcast_limit=1_000), JoinedIndex)


def test_self_intersecting_rings_and_boundary_points_follow_even_odd_rule(index, frame):
    rng = random.Random(2)
    rings = {
        feature_id: [
            [rng.randint(-9, 9), rng.randint(-9, 9)] for _ in range(3 + feature_id)
        ]
        for feature_id in rng.sample(range(12), 12)
    }
    points = [(x / 2, y / 2) for x in range(-20, 21) for y in range(-20, 21)]
    ids_by_point = {
        p: [key for key in sorted(rings) if contains(rings[key], *p)] for p in points
    }
    tagger = index([(key, f"ring {key}", ring) for key, ring in rings.items()])
    points_df = frame(POINTS_SCHEMA, points)
    assert_rows(
        tagger.with_containing(points_df, "ids"),
        [(*p, ids) for p, ids in ids_by_point.items()],
    )
    expected = [
        (f"ring {ids[0]}" if ids else None, *p) for p, ids in ids_by_point.items()
    ]
    assert_rows(tagger.tag(points_df), expected)


def test_shared_boundary_belongs_to_exactly_one_polygon(index, frame):
    tagger = index([(1, "left", box(0, 0, 3, 3)), (2, "right", box(3, 0, 6, 3))])
    expected = [
        ("right", 3.0, 1.0),
        ("left", 0.0, 0.0),
        (None, 6.0, 1.0),
        (None, 1.0, 3.0),
    ]
    assert_rows(
        tagger.tag(frame(POINTS_SCHEMA, [row[1:] for row in expected])), expected
    )


def test_invalid_points_and_rings_do_not_drop_rows(index, frame):
    malformed = [None, [], [1.0], [math.nan, 1.0], *box(0, 0, 2, 2)]
    tagger = index(
        [
            (1, "empty", []),
            (2, "dot", [[1, 1]]),
            (3, "none", None),
            (4, "real", malformed),
        ]
    )
    invalid = [None, math.nan, math.inf, -math.inf, 1e308]
    points = (
        [(1.0, 1.0)] * 3
        + [(value, 1.0) for value in invalid]
        + [(1.0, value) for value in invalid]
    )
    counts = tagger.tag(frame(POINTS_SCHEMA, points)).groupBy("hood_name").count()
    assert_rows(counts, [("real", 3), (None, 10)])


def test_empty_index_tags_no_points(index, frame):
    assert_rows(index([]).tag(frame(POINTS_SCHEMA, [(1.0, 1.0)])), [(None, 1.0, 1.0)])


def test_dense_cells_are_processed_in_chunks(frame, monkeypatch):
    monkeypatch.setattr(ray_casting, "_TESTS_IN_MEMORY", 50)
    ring = [[x, 9 * (x % 2)] for x in range(41)]
    points = [(x / 4, 4.0) for x in range(170)]
    tagged = index_polygons(frame(POLYGONS_SCHEMA, [(1, "comb", ring)])).tag(
        frame(POINTS_SCHEMA, points)
    )
    assert_rows(tagged, [("comb" if contains(ring, *p) else None, *p) for p in points])


def test_outlier_vertex_does_not_inflate_edges_per_cell(index, frame):
    def make_block(x, y):
        west, south = x / 100 - 122, y / 100 + 45
        return box(west, south, west + 0.009, south + 0.009)

    blocks = [
        (40 * x + y, f"{x} {y}", make_block(x, y)) for x in range(40) for y in range(40)
    ]
    tagger = index([*blocks, (1600, "stray", [*make_block(41, 41), [0, 0]])])
    assert_rows(
        tagger.tag(frame(POINTS_SCHEMA, [(-121.965, 45.075)])),
        [("3 7", -121.965, 45.075)],
    )
    if isinstance(tagger, BroadcastIndex):
        max_edges_per_cell = np.diff(tagger._fields.value["starts"]).max()
    else:
        (max_edges_per_cell,) = tagger._cells.selectExpr(
            "max(size(flatten(near.edges)))"
        ).first()
    assert max_edges_per_cell < 200


def test_lookup_short_circuits_after_first_matching_polygon(frame, monkeypatch):
    overlapping = [(key, str(key), box(0, 0, 2 + key / 1000, 2)) for key in range(1000)]
    grid = ray_casting.EdgeGrid(
        **index_polygons(frame(POLYGONS_SCHEMA, overlapping))._fields.value
    )
    original_crossings = ray_casting._crossings
    batch_sizes = []

    def spy_crossings(*args):
        batch_sizes.append(len(args[-1]))
        return original_crossings(*args)

    monkeypatch.setattr(ray_casting, "_crossings", spy_crossings)
    coords = pa.array([1.0] * 100)
    assert ray_casting.first_names(grid, coords, coords).to_pylist() == ["0"] * 100
    assert sum(batch_sizes) < 50 * len(coords)


def test_finds_first_matching_polygon_at_any_depth_and_across_tiles(
    index, frame, monkeypatch
):
    monkeypatch.setattr("townledger.operators.polygons._EDGES_PER_TILE", 50)
    monkeypatch.setattr("townledger.operators.polygons._POINTS_PER_SHARE", 20)
    rng = random.Random(3)
    rings = [
        [[rng.randint(-size, size), rng.randint(-size, size)] for _ in range(5)]
        for size in range(1, 120)
    ]
    points = [
        (rng.randint(-240, 240) / 2, rng.randint(-240, 240) / 2) for _ in range(200)
    ]
    expected = [
        (
            next(
                (str(key) for key, ring in enumerate(rings) if contains(ring, *p)), None
            ),
            *p,
        )
        for p in points
    ]
    tagger = index([(key, str(key), ring) for key, ring in enumerate(rings)])
    assert_rows(tagger.tag(frame(POINTS_SCHEMA, points)), expected)


def test_skewed_points_are_distributed_across_partitions(frame, configure, monkeypatch):
    monkeypatch.setattr("townledger.operators.polygons._POINTS_PER_SHARE", 10)
    tagger = index_polygons(
        frame(POLYGONS_SCHEMA, [(1, "a", box(0, 0, 2, 2))]), broadcast_limit=0
    )
    configure("spark.sql.adaptive.enabled", "false")
    tagged = tagger.tag(frame(POINTS_SCHEMA, [(1.0, 1.0)] * 300).coalesce(1))
    rows = tagged.selectExpr("hood_name", "spark_partition_id() AS task").collect()
    assert [row.hood_name for row in rows] == ["a"] * 300
    assert len({row.task for row in rows}) > 4


def test_tags_streaming_points(spark, index, frame, tmp_path):
    expected = [([1, 2], "a", 1.5, 1.0), ([2], "b", 2.5, 1.0), ([], None, None, 1.0)]
    source, sink, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    frame(POINTS_SCHEMA, [row[2:] for row in expected]).write.parquet(source)
    tagger = index([(1, "a", box(0, 0, 2, 2)), (2, "b", box(1, 0, 3, 2))])
    points = spark.readStream.schema(POINTS_SCHEMA).parquet(source)
    writer = tagger.tag(tagger.with_containing(points, "ids")).writeStream
    writer.trigger(availableNow=True).start(
        sink, checkpointLocation=checkpoint
    ).awaitTermination()
    assert_rows(spark.read.parquet(sink), expected)


def test_negative_zero_coordinates_are_treated_as_zero(index, frame):
    tagger = index([(1, "north-east", box(0, 0, 1, 1))])
    assert_rows(
        tagger.tag(frame(POINTS_SCHEMA, [(-0.0, -0.0)])), [("north-east", 0.0, 0.0)]
    )


def test_joined_index_matches_sql_on_sample_permits(spark, landing):
    run = Run(spark, landing, DEFAULTS)
    tagger = index_polygons(boundaries.load_neighborhoods(run), broadcast_limit=0)
    tagged = tagger.tag(permits.parse_permits(run.feed("building_permits"), DEFAULTS))
    assert_matches_sql(tagged, permits_sql.TAGGED_PERMITS, landing)


def test_choropleth_fills_zeros_and_repeats_counts_for_duplicate_names(frame):
    polygons = frame(
        POLYGONS_SCHEMA, [(1, "a", []), (2, "a", []), (3, "b", []), (4, "c", [])]
    )
    tagged = frame("hood_name string", [("a",)] * 4 + [("b",), (None,), ("elsewhere",)])
    shaded = with_shading(count_on_polygons(polygons, tagged).select("feature_id", "n"))
    assert_rows(
        shaded,
        [
            (1, 4, 1.0, 184, 73, 46),
            (2, 4, 1.0, 184, 73, 46),
            (3, 1, 0.5, 216, 158, 142),
            (4, 0, 0.0, 247, 244, 239),
        ],
    )
