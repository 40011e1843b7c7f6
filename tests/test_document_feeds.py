"""Tests for topics ingested from JSON or CSV documents.

All test documents, including the deliberately malformed ones, are synthetic.
"""

import json
from datetime import date, datetime

import pytest

from tests.support import assert_rows, column, land, land_pages
from townledger.errors import EmptySourceError, RejectedRowsError
from townledger.settings import Settings
from townledger.sources.pages import DATE_TYPE
from townledger.sources.schedules import SCHEDULE_FILES
from townledger.storage.releases import Dataset
from townledger.topics import (
    bike,
    heritage,
    historic,
    housing,
    layers,
    marriages,
    parks,
    passengers,
    rentals,
    river,
    transit,
)

LAST_WEEK = datetime(2026, 10, 14, 9)
TODAY = datetime(2026, 10, 21, 9)


def feature(geometry=None, **attributes) -> dict:
    return {"attributes": attributes, "geometry": geometry}


def land_reports(landing_dir, report: str, *files: tuple[str, str]) -> str:
    rows = [
        {
            "file_id": file_id,
            "report": report,
            "publisher": "p",
            "file_name": name,
            "content": text,
        }
        for file_id, (name, text) in enumerate(files)
    ]
    return land(landing_dir, "report_files", rows)


class TestLayers:
    def test_parks_load_derives_location_and_size_class_and_reports_invalid_pages(
        self, spark, tmp_path, settings, warehouse
    ):
        ring = [[-123, 45], [-122.5, 45], [-122, 46.5], [-123, 45]]
        page = [
            feature(ACRES=3),
            feature({"rings": [ring, [[0, 0]] * 9]}, NAME="Ring", ACRES="1"),
            feature({"x": "-122.5", "y": "NaN"}, NAME=7, ACRES=-2),
            feature({"x": 0, "y": None}, NAME=""),
        ]
        landing = land_pages(
            tmp_path, "parks", page, [], None, '{"features":[{}', '{"error":{}}'
        )
        assert_rows(
            parks.parks_load(spark, landing, settings),
            [
                (1, 2, "Ring", 1.0, "2 · Small (1–10 ac)", -122.5, 45.5, True, 100.0),
                (1, 3, "7", -2.0, "1 · Pocket (<1 ac)", -122.5, None, None, None),
                (1, 4, "", None, "4 · Large (50+ ac)", 0.0, None, False, None),
            ],
        )
        report = Dataset(warehouse / "parks").read("invalid_pages")
        assert sorted(column(report, "page_id")) == [3, 4, 5]

    def test_raises_when_all_pages_are_invalid(self, spark, tmp_path):
        with pytest.raises(EmptySourceError):
            housing.housing_load(spark, land_pages(tmp_path, "housing", None, "<html>"))

    def test_excludes_delisted_trees_and_allows_unknown_origin(
        self, spark, tmp_path, settings, warehouse
    ):
        page = [feature(Native=flag, COMMON=" ") for flag in ("No", "No", "yes", None)]
        page += [
            feature({"x": 1, "y": 2}, Native="Yes", TREEID="8.5"),
            feature(Delist_Date=""),
        ]
        landing = land_pages(tmp_path, "heritage_trees", page)
        assert_rows(
            heritage.heritage_summary(spark, landing), [(5, 1, None, None, 33.0)]
        )
        heritage.heritage_trees_load(spark, landing, settings)
        assert column(Dataset(warehouse / "mart_heritage_map").read(), "tree_id") == [9]

    def test_parses_year_from_first_four_digits_only(self, spark, tmp_path):
        texts = ["ca. 1909", 1900, "19105", "lot 0042, built 1950", "2027", "no. 7"]
        landing = land_pages(
            tmp_path, "historic", [feature(YEAR_BUILT=text) for text in texts]
        )
        decades = historic.historic_breakdowns(spark, landing).filter(
            "breakdown = 'decade'"
        )
        assert_rows(decades.select("label", "resources"), [("1900", 2), ("1910", 1)])

    def test_cumulative_bike_miles_sum_rounded_yearly_totals(self, spark, tmp_path):
        page = [
            feature(YearBuilt=year, LengthMiles=0.35)
            for year in (1969, 1970, "2026", 2027)
        ]
        page.append(feature(YearBuilt=1970, LengthMiles=9, YearRetired=1999))
        landing = land_pages(tmp_path, "bike_network", page)
        assert_rows(
            bike.bike_by_year(spark, landing),
            [(1970, 0.4, 1, 0.4), (2026, 0.4, 1, 0.8)],
        )
        next_year = bike.bike_by_year(
            spark, landing, Settings(built_at=datetime(2027, 6, 1))
        )
        assert max(column(next_year, "cumulative_miles")) == 1.2

    def test_converts_only_json_numbers_to_local_time(self, spark, tmp_path):
        texts = ["0", "2020-02-29", "2020-02-29 23:59:59", "2021-02-29"]
        values = [0, -0.5, 1.5e12, *texts, True, None]
        date_field = {"name": "A.b", "type": DATE_TYPE}
        page = {
            "fields": [date_field, date_field, {"name": "n", "type": "x"}],
            "features": [
                *(feature(**{"A.b": value, "a.B": 1, "n": 1}) for value in values),
                {},
            ],
        }
        times = layers.layer_date_fields(
            spark, land_pages(tmp_path, "any", json.dumps(page))
        )
        assert column(times.orderBy("feature_no"), "local_time") == [
            "1969-12-31 16:00:00",
            "1969-12-31 15:59:59",
            "2017-07-13 19:40:00",
            None,
            "2020-02-29 00:00:00",
            "2020-02-29 23:59:59",
            *[None] * 4,
        ]

    def test_schema_drift_distinguishes_missing_from_null(self, spark, tmp_path):
        pages = [feature(a=None, A=""), {}], [feature(a=1), feature()]
        landing = land_pages(tmp_path, "any", *pages)
        assert_rows(
            layers.layer_schema_drift(spark, landing),
            [("any", "a", 4, 2, 1, True), ("any", "A", 4, 1, 1, True)],
        )

    def test_undocumented_layer_raises_only_in_strict_mode(self, spark, tmp_path):
        land(tmp_path, "boundary_features", [{"feature_id": 1, "layer": "ugb"}])
        landing = land_pages(tmp_path, "Parks", None)
        landed = layers.source_catalog_check(spark, landing).filter(
            "status != 'missing'"
        )
        assert_rows(landed, [("ugb", 4, 1, "ok"), ("Parks", None, 0, "undocumented")])
        with pytest.raises(RejectedRowsError, match="Parks"):
            layers.source_catalog_check(spark, landing, Settings(strict=True))


class TestRiver:
    @pytest.fixture
    def responses(self, tmp_path):
        def to_payload(*readings):
            points = [
                {
                    "dateTime": f"2026-10-0{day}T00:00:00.000",
                    "value": value,
                    "qualifiers": flags,
                }
                for day, value, flags in readings
            ]
            ignored = {"value": [{"dateTime": "2026-10-09", "value": "1"}]}
            series = [{"values": [{"value": points}, ignored]}, {"values": [ignored]}]
            return json.dumps({"value": {"timeSeries": series}})

        fetches = [
            ("revised", LAST_WEEK, to_payload((1, "10", ["e", "P"]), (2, "-4", None))),
            (
                "revised",
                TODAY,
                to_payload((1, "11", ["P"]), (1, "12", ["A"]), (2, "-999999.0", [])),
            ),
            ("stale", LAST_WEEK, to_payload((1, "5", "P"))),
            ("stale", TODAY, to_payload((1, "6", []))[:-1]),
            ("frozen", TODAY, to_payload((1, "Ice", []))),
        ]
        columns = ["response_id", "site_no", "fetched_at", "payload"]
        rows = [
            dict(zip(columns, (index, *fetch))) for index, fetch in enumerate(fetches)
        ]
        return land(tmp_path, "gauge_responses", rows)

    def test_uses_latest_valid_response_per_gauge(
        self, spark, responses, settings, warehouse
    ):
        assert_rows(
            river.river_load(spark, responses, settings).drop("obs_date"),
            [
                ("revised", 11.0, True, None),
                ("revised", 12.0, False, None),
                ("stale", 5.0, False, LAST_WEEK),
            ],
        )
        published = Dataset(warehouse / "river")
        assert sorted(column(published.read("unusable_responses"), "response_id")) == [
            3,
            4,
        ]
        assert column(published.read("gauges_without_data"), "site_no") == ["frozen"]

    def test_revision_merge_upserts_without_deleting(self, spark, responses, settings):
        for _ in range(2):
            assert_rows(
                river.river_revision_merge(spark, responses, settings),
                [
                    ("revised", date(2026, 10, 1), 12.0, False, 1, True),
                    ("revised", date(2026, 10, 2), -4.0, False, 0, False),
                    ("stale", date(2026, 10, 1), 5.0, False, 2, False),
                ],
            )


class TestTransit:
    LINES = {
        "routes.txt": ['01,,"Hill, via Main",3.0,', "1,One,,9,00FF00", "idle,,,0,"],
        "stops.txt": ["007,Main,45,-122,", "8,Station,45,-122,1", "9,Lost,,-122,0"],
        "trips.txt": [
            "01,autumn,a,0",
            "01,autumn,b,1",
            "01,winter,c,0",
            "1,weekend,d,0",
            "1,?,e,0",
        ],
        "calendar.txt": [
            "autumn,1,1,1,1,1,0,0,20260901,20261021",
            "winter,1,1,1,1,1,0,0,20261022,20261231",
            "weekend,0,0,0,0,0,1,1,20261025,20261231",
        ],
    }

    def fetch(self, feed, fetched_at, **overrides):
        for name, header in SCHEDULE_FILES.values():
            content = "\r\n".join([",".join(header), *self.LINES[name]])
            content = overrides.get(name.removesuffix(".txt"), content)
            yield {
                "feed": feed,
                "fetched_at": fetched_at,
                "file_name": name,
                "content": content,
            }

    @pytest.fixture
    def files(self, tmp_path):
        rows = [
            *self.fetch("retried", TODAY, trips=None),
            *self.fetch("retried", TODAY),
            *self.fetch("renamed", LAST_WEEK),
            *self.fetch(
                "renamed",
                TODAY,
                trips="Route_id,service_id,trip_id,direction_id\n1,2,3,4",
            ),
            {
                "feed": "other",
                "fetched_at": TODAY,
                "file_name": "agency.txt",
                "content": "a\nb",
            },
        ]
        return land(
            tmp_path,
            "transit_files",
            (row | {"file_id": n} for n, row in enumerate(rows)),
        )

    def test_uses_latest_complete_fetch_per_feed(
        self, spark, files, settings, warehouse
    ):
        report = transit.transit_feed_load(spark, files, settings)
        assert_rows(
            report.filter("table_name = 'transit_trips'").drop("table_name"),
            [
                ("retried", 5, "live", None),
                ("renamed", 5, "snapshot", LAST_WEEK),
                ("other", None, "failed", None),
            ],
        )
        published = Dataset(warehouse / "transit")
        for table, (_, columns) in SCHEDULE_FILES.items():
            assert published.read(table).columns == ["feed", *columns]
        problems = dict(
            published.read("unusable_fetches").select("feed", "problem").collect()
        )
        assert problems["renamed"] == "trips.txt lacks route_id"
        assert problems["other"].count("is missing") == 4

    def test_keeps_previous_release_when_all_feeds_fail(
        self, spark, tmp_path, files, settings
    ):
        transit.transit_feed_load(spark, files, settings)
        land(
            tmp_path,
            "transit_files",
            [next(self.fetch("down", TODAY)) | {"file_id": 1}],
        )
        report = transit.transit_feed_load(spark, files, settings)
        assert set(column(report, "status")) == {"failed"}
        assert len(list(tmp_path.rglob("_SERVED"))) == 1

    def test_summarizes_modes_and_boardable_stops(self, spark, files):
        summary = transit.transit_network_summary(spark, files).filter(
            "feed = 'retried'"
        )
        modes = ("Bus", "Other", "MAX Light Rail")
        assert_rows(summary, [("retried", mode, 1, 3, 1, 3) for mode in modes])

    @pytest.mark.parametrize(
        ("built_at", "wednesday", "trips"),
        [
            (TODAY, date(2026, 10, 21), [("01", 2, 0, 0), ("1", 0, 0, 1)]),
            (
                datetime(2030, 1, 1),
                date(2026, 12, 30),
                [("01", 1, 0, 0), ("1", 0, 1, 1)],
            ),
            (datetime(2020, 1, 1), date(2026, 9, 2), [("01", 2, 0, 0), ("1", 0, 0, 0)]),
        ],
    )
    def test_counts_trips_for_one_service_week(
        self, spark, files, built_at, wednesday, trips
    ):
        frequency = transit.transit_route_frequency(
            spark, files, Settings(built_at=built_at)
        )
        counts = frequency.filter("feed = 'retried'").select(
            "route_id",
            "weekday_trips",
            "saturday_trips",
            "sunday_trips",
            "weekday_date",
        )
        assert_rows(
            counts, [(*route, wednesday) for route in (*trips, ("idle", 0, 0, 0))]
        )


class TestReports:
    def test_deduplicates_rentals_across_pages_keeping_first_row(self, spark, tmp_path):
        landing = land_reports(
            tmp_path,
            "rentals",
            (
                "1",
                "APPLICATION_NUMBER,PERMIT_TYPE,WEB_MERC_X\n1,type a - 2 rooms,0\n1,Type B\n,,",
            ),
            ("2", "Permit_Type,application_number\nType B,\n Type B,01"),
        )
        roster = rentals.rentals_load(spark, landing)
        assert_rows(
            roster.select("application_number", "permit_type", "has_valid_point"),
            [("1", "Type A", False), (None, "Other", None), ("01", " Type B", None)],
        )

    def test_marriages_load_keeps_first_row_per_county_and_year(self, spark, tmp_path):
        landing = land_reports(
            tmp_path,
            "marriages",
            ("2013", 'Title\nCounty,Total\nElm,80\nOak,"1,204"\nOak,5\n ,9'),
            (" 2025P\t", "Title\n, SAME SEX ,total\n ELM\t,1,80\nOak,0,0"),
            ("Notes", "Title\nCounty,Total\nElm,999"),
        )
        loaded = marriages.marriages_load(spark, landing)
        assert_rows(
            loaded.select("county", "year", "same_sex_pct", "preliminary"),
            [
                ("elm", 2013, None, False),
                ("elm", 2025, 1.3, True),
                ("oak", 2025, None, True),
            ],
        )
        assert_rows(
            marriages.latest_and_peak(loaded),
            [
                ("p", "elm", 2013, 80, None, 2013, 80),
                ("p", "oak", None, None, None, 2025, 0),
            ],
        )

    def test_passenger_rows_require_airport_and_month(
        self, spark, tmp_path, settings, warehouse
    ):
        lines = [
            f"{year},{month:02d},AAA,10"
            for year in (2018, 2019)
            for month in range(1, 13)
        ]
        lines += [
            "2020,1,AAA,30",
            "2020,2,AAA,many",
            "2020,13,AAA,1",
            "0,1,AAA,1",
            "2020,1,,1",
        ]
        content = "\n".join(["year,month,usg_apt,total", *lines])
        landing = land_reports(tmp_path, "passengers", ("route", content))
        assert passengers.passengers_load(spark, landing, settings).count() == 25
        reasons = column(Dataset(warehouse / "tourism").read("quarantine"), "reason")
        assert sorted(reasons) == ["bad month", "bad year", "no airport"]
        peak_drop = passengers.passengers_peak_drop(spark, landing)
        assert_rows(peak_drop, [("AAA", 2019, 120, 2018, 120, 30, 75.0)])
