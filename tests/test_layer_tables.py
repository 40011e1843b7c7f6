"""Tests for raw tables of unknown layers, park point counts and malformed pages, using synthetic data."""

import json

import pytest

from tests.support import assert_rows, column, land, land_pages
from townledger.run import Run
from townledger.sources.pages import (
    POINT_OR_POLYGON_SCHEMA,
    ValidatingPages,
    extract_layer_features,
)
from townledger.storage.releases import Dataset
from townledger.topics import layer_tables, park_points

NOON_MILLIS = 1_780_000_000_000


def test_every_attribute_gets_a_column(spark, tmp_path, settings, warehouse):
    attrs = {"a": " 1.5 ", "A": "", "page_id": [1], "x.`y": True, "Seen": 0}
    page = {
        "fields": [{"name": "Seen", "type": "esriFieldTypeDate"}],
        "features": [{"attributes": attrs}],
    }
    pages = [
        json.dumps(page),
        [{"attributes": {"Seen": 7, "a": None}}],
        '{"features":[',
    ]
    result = layer_tables.layer_raw_tables(
        spark, land_pages(tmp_path, "odd/one", *pages), settings
    )
    assert_rows(
        result.drop("layer", "feature_no"),
        [
            (1, "a", 1.5, None),
            (1, "A", None, ""),
            (1, "page_id", None, "[1]"),
            (1, "x.`y", None, "true"),
            (1, "Seen", None, "1969-12-31 16:00:00"),
            (2, "Seen", 7.0, None),
            *((2, name, None, None) for name in list(attrs)[:-1]),
        ],
    )
    assert column(Dataset(warehouse / "layers").read("invalid_pages"), "page_id") == [3]
    empty_df = layer_tables.layer_raw_tables(
        spark, land_pages(tmp_path, "odd/one", []), settings
    )
    assert (
        empty_df.count() == 0
        and Dataset(warehouse / "layer_odd%2Fone").read().count() == 2
    )


def test_validity_and_values_do_not_depend_on_other_features(spark, tmp_path, settings):
    valid_feature = '{"attributes":{"NAME":1000.0}}'
    malformed_feature = (
        '{"attributes":{"NAME":"b","NAME":"b"},"geometry":{"rings":[7]}}'
    )
    payloads = [
        f'{{"features":[{valid_feature}]}}],"x":[1',
        f'{{"features":[{valid_feature}]}}',
        f'{{"features":[{valid_feature},{malformed_feature}]}}',
    ]
    run = Run(spark, land_pages(tmp_path, "parks", *payloads), settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    features = extract_layer_features(pages, "parks", ["NAME"], POINT_OR_POLYGON_SCHEMA)
    # Both results read the same materialized parse output, so emptying the feed does not affect them.
    land_pages(tmp_path, "parks")
    assert_rows(
        features.select("page_id", "NAME"), [(2, "1000.0"), (3, "1000.0"), (3, "b")]
    )
    assert_rows(pages.invalid["parks"], [(1, "parks", "not one complete JSON object")])


class TestPointsInParks:
    COUNTS = [
        (1, 2, "Green", 1, 2, 0),
        (1, 3, "Green", 1, 0, 1),
        (2, 1, "Again", 0, 0, 0),
    ]

    @pytest.fixture
    def landing(self, tmp_path):
        def make_park(name, west):
            ring = [[west, 0], [west + 2, 0], [west + 2, 2], [west, 2]]
            disjoint_ring = [[9, 0], [11, 0], [10, 5]]
            return {
                "attributes": {"NAME": name},
                "geometry": {"rings": [ring, disjoint_ring]},
            }

        pages = [
            (
                "parks",
                [make_park(None, 0), make_park("Green", 0), make_park("Green", 1)],
            ),
            ("parks", [make_park("Again", 0), {"attributes": {"NAME": "No outline"}}]),
            ("trees", [{"geometry": {"x": x, "y": 1}} for x in (1.5, "2.5", 10, None)]),
        ]
        rows = [
            {
                "page_id": page_id,
                "layer": layer,
                "payload": json.dumps({"features": features}),
            }
            for page_id, (layer, features) in enumerate(pages, start=1)
        ]
        offense = {
            "objectid": 1,
            "reported_datetime": NOON_MILLIS,
            "longitude": 0.5,
            "latitude": 1.0,
        }
        land(
            tmp_path,
            "crime_reports",
            [offense, offense, offense | {"reported_datetime": None}],
        )
        ticket = {
            "id": 1,
            "status": "open",
            "created_at": NOON_MILLIS,
            "longitude": 2.5,
            "latitude": 1.0,
        }
        land(tmp_path, "graffiti_reports", [ticket, ticket | {"status": "?"}])
        land(tmp_path, "pothole_reports", [])
        return land(tmp_path, "layer_pages", rows)

    def test_counts_each_point_in_first_matching_park(
        self, spark, landing, settings, warehouse
    ):
        assert_rows(
            park_points.park_point_counts(spark, landing, settings), self.COUNTS
        )
        assert Dataset(warehouse / "park_points").read().count() == 7

    def test_counts_are_unchanged_above_broadcast_limit(self, spark, landing, settings):
        run = Run(spark, landing, settings)
        parks = park_points.extract_park_polygons(run.feed("layer_pages"))
        tagged = park_points.tag_points_with_park(
            park_points.load_points(run), parks, broadcast_limit=0
        )
        assert_rows(park_points.count_points_by_park(tagged, parks), self.COUNTS)
