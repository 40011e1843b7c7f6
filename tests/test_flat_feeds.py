"""Edge-case tests for topics ingested from flat tables."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows, column, land
from townledger.errors import EmptySourceError, RejectedRowsError
from townledger.functions.dates import epoch_millis
from townledger.settings import DEFAULTS, City, Settings
from townledger.storage.releases import Dataset
from townledger.topics import (
    air,
    boundaries,
    crime,
    inspections,
    permits,
    requests,
    tickets,
    weather,
)

BUILT_AT_MILLIS = epoch_millis(DEFAULTS.built_at)
SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
DOWNTOWN = {
    "feature_id": 1,
    "layer": "neighborhoods",
    "name": "\tDowntown ",
    "rings": [SQUARE],
}


def make_row_variants(base: dict, *overrides: dict) -> list[dict]:
    """Return one copy of ``base`` per override, with sequential ``row_seq`` and ``objectid``."""
    return [
        base | {"row_seq": n, "objectid": n} | override
        for n, override in enumerate(overrides)
    ]


class TestBoundaries:
    def test_keeps_only_named_polygons_with_rings(self, spark, tmp_path):
        others = [
            {"name": " \n"},
            {"name": None},
            {"rings": []},
            {"rings": None},
            {"layer": "ugb"},
        ]
        rows = make_row_variants(
            DOWNTOWN, {}, {"feature_id": 2, "rings": [[]]}, *others
        )
        loaded = boundaries.neighborhoods_load(
            spark, land(tmp_path, "boundary_features", rows)
        )
        assert_rows(
            loaded.drop("boundary_json"),
            [
                (1, "Downtown", 5, 0.0, 0.0, 4.0, 4.0),
                (2, "Downtown", 0, None, None, None, None),
            ],
        )

    def test_growth_boundary_uses_lowest_feature_id(self, spark, tmp_path):
        first = {
            "feature_id": 3,
            "layer": "ugb",
            "area": 27878400 * 0.25,
            "rings": [SQUARE],
        }
        landing = land(
            tmp_path, "boundary_features", [{"feature_id": 4, "layer": "ugb"}, first]
        )
        loaded = boundaries.growth_boundary_load(spark, landing)
        assert_rows(loaded.drop("boundary_json"), [(0.3, 5, 1.6, 1.6)])

    @pytest.mark.parametrize(
        "job", [boundaries.neighborhoods_load, boundaries.growth_boundary_load]
    )
    def test_raises_when_layer_is_missing(self, spark, tmp_path, job):
        with pytest.raises(EmptySourceError):
            job(
                spark,
                land(tmp_path, "boundary_features", [DOWNTOWN | {"layer": "wards"}]),
            )


class TestCrime:
    @pytest.fixture
    def reports(self, tmp_path):
        land(tmp_path, "boundary_features", [DOWNTOWN])
        times = [
            {"reported_datetime": time}
            for time in (BUILT_AT_MILLIS + 999, BUILT_AT_MILLIS + 1000, None, 2**62)
        ]
        base = {
            "layer": "Person",
            "reported_datetime": BUILT_AT_MILLIS,
            "longitude": 1.0,
            "latitude": 1.0,
        }
        return land(
            tmp_path,
            "crime_reports",
            make_row_variants(base, {"latitude": math.nan}, *times),
        )

    def test_future_and_undated_rows_are_stored_but_not_returned(
        self, spark, reports, settings, warehouse
    ):
        loaded = crime.crime_load(spark, reports, settings)
        assert_rows(
            loaded.select(
                "objectid", "reported_hour", "reported_weekday", "hood_name", "latitude"
            ),
            [(0, 7, "Wednesday", None, None), (1, 7, "Wednesday", "Downtown", 1.0)],
        )
        assert Dataset(warehouse / "crime").read().count() == 5

    def test_time_zone_and_build_time_are_configurable(self, spark, reports):
        tokyo_settings = Settings(City(time_zone="Asia/Tokyo"), datetime(2026, 10, 22))
        heat_map = crime.crime_hour_weekday(spark, reports, tokyo_settings)
        assert_rows(heat_map, [("Wednesday", 23, 3)])


def test_sentinel_permit_dates_become_null(spark, tmp_path):
    start = epoch_millis(datetime(1990, 1, 1))
    rows = make_row_variants(
        {}, *({"indate": time} for time in (start, start - 1, 0, -5, None, 2**62))
    )
    days = permits.permit_sentinel_dates(
        spark, land(tmp_path, "building_permits", rows)
    )
    assert column(days.orderBy("objectid"), "intake_day") == ["1990-01-01", *[None] * 5]


class TestRequests:
    TICKET = {"id": 1, "status": " Solved\t", "created_at": BUILT_AT_MILLIS}
    POTHOLE = {
        "objectid": 1,
        "item_id": 1,
        "item_status": "In Progress",
        "item_date_created": 0,
    }

    @pytest.fixture
    def layers(self, tmp_path):
        land(tmp_path, "boundary_features", [DOWNTOWN])
        land(tmp_path, "pothole_reports", [self.POTHOLE])
        outcomes = ["Open - referred", "Unresolved", "  ", " Pending"]
        invalid = [
            {"id": None, "status": None},
            {"status": "hold"},
            {"created_at": None},
        ]
        rows = make_row_variants(
            self.TICKET, *({"graffiti_status": text} for text in outcomes), *invalid
        )
        return land(tmp_path, "graffiti_reports", rows)

    def test_rejected_rows_are_quarantined(
        self, spark, layers, settings, warehouse, caplog
    ):
        loaded = requests.requests_load(spark, layers, settings)
        assert_rows(loaded.groupBy("status").count(), [("Closed", 4), ("Open", 1)])
        quarantine = Dataset(warehouse / "service_requests").read("quarantine")
        reasons = quarantine.select("objectid", "reason")
        assert_rows(reasons, [(4, "null_id"), (5, "unmapped_status")])
        assert "Graffiti layer: 1 undated rows" in caplog.text

    def test_resolution_uses_first_matching_rule_and_quarantines_unmatched(
        self, spark, layers, settings, warehouse
    ):
        assert_rows(
            requests.graffiti_resolution(spark, layers, settings),
            [
                ("Referred to another agency", 1),
                ("Solved (other)", 1),
                ("Not recorded", 1),
            ],
        )
        quarantine = Dataset(warehouse / "mart_graffiti_resolution").read("quarantine")
        assert column(quarantine, "resolution_detail") == [" Pending"]

    @pytest.mark.parametrize(
        ("job", "named"),
        [(requests.requests_load, "hold"), (requests.graffiti_resolution, " Pending")],
    )
    def test_strict_mode_error_includes_unmapped_value(self, spark, layers, job, named):
        with pytest.raises(RejectedRowsError, match=named):
            job(spark, layers, Settings(strict=True))

    def test_audit_reports_every_problem_per_row(self, spark, layers):
        assert_rows(
            requests.request_vocabulary_audit(spark, layers).select(
                "problem", "raw_value"
            ),
            [
                ("null_id", None),
                ("undated", None),
                ("unmapped_status", None),
                ("unmapped_status", "hold"),
                ("unmapped_resolution", " Pending"),
            ],
        )

    @pytest.mark.parametrize("job", [requests.requests_load, requests.requests_summary])
    def test_requires_both_layers(self, spark, tmp_path, layers, job):
        with pytest.raises(EmptySourceError, match="Pothole"):
            job(spark, land(tmp_path, "pothole_reports", []))

    def test_upsert_ignores_stale_ticket_updates(self, spark, tmp_path, settings):
        def upsert(*updates):
            landing = land(
                tmp_path, "graffiti_reports", make_row_variants(self.TICKET, *updates)
            )
            return tickets.graffiti_status_upsert(spark, landing, settings).select(
                "id", "status"
            )

        latest_update = {"updated_at": BUILT_AT_MILLIS, "status": None}
        assert_rows(upsert(latest_update, {"updated_at": 5}, {"id": None}), [(1, None)])
        after_late_update = upsert(
            {"updated_at": BUILT_AT_MILLIS - 1}, {"id": 2, "status": "new"}
        )
        assert_rows(after_late_update, [(1, None), (2, "new")])


class TestAir:
    LINE = {
        "state_code": "41",
        "county_code": "051",
        "site_num": "1",
        "parameter_code": "88101",
        "parameter_name": "Fine (pm2.5)",
        "sample_duration": "24 HOUR",
        "date_local": "2024-12-31",
        "aqi": 100,
    }

    def test_deduplication_prefers_null_then_highest_aqi(self, spark, tmp_path):
        second_site = [{"site_num": "2", "aqi": aqi} for aqi in (100, 100, 3)]
        excluded = [
            {"state_code": "06"},
            {"parameter_code": "44201"},
            {"date_local": "2025-01-01"},
            {"date_local": "2023-02-30"},
        ]
        rows = make_row_variants(
            self.LINE, {"aqi": None}, {"aqi": 500}, *second_site, *excluded
        )
        landing = land(tmp_path, "air_daily", rows)
        assert sorted(column(air.air_quality_load(spark, landing), "row_seq")) == [0, 3]
        assert_rows(air.air_unhealthy_days(spark, landing), [(2024, "PM2.5", 0)])

    def test_metro_area_is_configurable(self, spark, tmp_path):
        landing = land(
            tmp_path, "air_daily", make_row_variants(self.LINE, {"state_code": "06"})
        )
        assert (
            air.air_quality_load(spark, landing, Settings(City(air_state="06"))).count()
            == 1
        )
        with pytest.raises(EmptySourceError):
            air.air_quality_load(spark, landing)


def test_annual_weather_requires_more_than_350_days(spark, tmp_path):
    rows = [
        {
            "station": "S",
            "date_local": str(date(year, 1, 1) + timedelta(day)),
            "prcp": 2 + (day < 9),
        }
        for year, days in ((2000, 351), (2001, 350), (1937, 365))
        for day in range(days)
    ]
    annual = weather.weather_annual(spark, land(tmp_path, "weather_daily", rows))
    assert_rows(annual, [("S", 2000, 2.8, 9, None, None)])


class TestInspections:
    @pytest.fixture
    def results(self, tmp_path):
        rows = make_row_variants(
            {
                "program_name": "Food",
                "inspection_date": "2026-05-01T23:00:00-07:00",
                "score": "100",
            },
            {"inspection_id": "pool first", "program_name": "Pools"},
            {"inspection_id": "pool first"},
            {"inspection_id": ""},
            {"inspection_id": "misdated", "inspection_date": ""},
            {"inspection_id": "a", "permit_id": "cafe", "inspection_date": None},
            {"inspection_id": "c", "permit_id": "cafe", "score": "101"},
            {"inspection_id": "b", "permit_id": "cafe", "score": "0"},
            {"inspection_id": "d", "score": " 94.5 "},
            {"inspection_id": "e", "permit_id": "cart"},
        )
        return land(tmp_path, "inspection_results", rows)

    def test_deduplicates_before_filtering_by_program(
        self, spark, results, settings, warehouse
    ):
        loaded = inspections.inspections_load(spark, results, settings)
        assert sorted(column(loaded, "inspection_id")) == list("abcde")
        assert Dataset(warehouse / "restaurant_inspections").read().count() == 7
        quarantine = Dataset(warehouse / "restaurant_inspections_quarantine").read()
        assert column(quarantine, "inspection_id") == ["misdated"]
        with pytest.raises(RejectedRowsError):
            inspections.inspections_load(spark, results, replace(settings, strict=True))

    def test_kpis_use_latest_inspection_even_if_unscored(self, spark, results):
        assert_rows(
            inspections.inspections_kpis(spark, results), [(5, 3, 2, 98.0, 50.0)]
        )

    def test_perfect_score_band_requires_exactly_100(self, spark, results):
        bands = inspections.inspections_score_bands(spark, results)
        assert_rows(bands, [("100", 6, 2), ("95-99", 5, 2)])

    def test_kpis_return_one_row_for_empty_input(self, spark, tmp_path):
        kpis = inspections.inspections_kpis(
            spark, land(tmp_path, "inspection_results", [])
        )
        assert_rows(kpis, [(0, 0, 0, None, None)])
