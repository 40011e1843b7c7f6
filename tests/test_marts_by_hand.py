"""Test marts and KPIs on synthetic rows against hand-computed results, covering ties, nulls and rounding."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, column, land
from townledger.cli import jobs
from townledger.run import Run
from townledger.settings import DEFAULTS
from townledger.sources import gauges
from townledger.sources.schedules import SCHEDULE_FILES
from townledger.topics import river

MAY_28_MILLIS = 1_780_000_000_000


def weather() -> list[dict]:
    # Precipitation is in tenths of a millimetre: 254 is one inch, and 3 is just over 0.01 inch.
    columns = ("date_local", "prcp", "tmax", "tmin")
    days = [
        ("2001-03-02", 254, 0, None),
        ("2002-03-01", 254, 5, None),
        ("2002-03-03", 3, None, None),
    ]
    days += [("2002-03-04", None, None, None), ("1938-03-31", 999, 999, 999)]
    rows = [dict(zip(columns, day, strict=True), station="short") for day in days]
    for year, num_rows, prcp in [
        (2001, 351, 508),
        (2002, 351, 508),
        (2003, 350, 2540),
        (2004, 360, 127),
    ]:
        base_row = {
            "station": "long",
            "date_local": f"{year}-01-01",
            "tmax": year - 2001,
            "tmin": -400,
        }
        rows += [base_row | {"prcp": prcp}] + [base_row] * (num_rows - 1)
    return rows


def make_response_rows() -> list[dict]:
    def make_payload(*points) -> str:
        values = [
            {"dateTime": day, "value": flow, "qualifiers": [flag]}
            for day, flow, flag in points
        ]
        return json.dumps({"value": {"timeSeries": [{"values": [{"value": values}]}]}})

    readings = [
        ("2025-02-01", "-2", "A"),
        ("2025-02-02", "-3", "A"),
        ("2025-02-03", "-999999", "A"),
    ]
    readings += [
        ("2026-02-01", "8", "A"),
        ("2026-02-01", "8", "P"),
        ("2026-02-01", "4", "P"),
    ]
    responses = [
        ("A", make_payload(("2020-01-01", "77", "A"))),
        ("A", make_payload(*readings)),
        ("B", make_payload(("2026-07-01", "1", "A"))),
        ("B", make_payload(("2026-07-01", "2.5", "A"))),
        ("B", "<html>"),
    ]
    return [
        {
            "response_id": n,
            "site_no": site,
            "fetched_at": datetime(2026, 8, 1) + timedelta(n),
        }
        | {"payload": payload}
        for n, (site, payload) in enumerate(responses)
    ]


def make_air_quality_rows() -> list[dict]:
    site = {
        "state_code": "41",
        "county_code": "051",
        "site_num": "1",
        "parameter_code": "88101",
    }
    site |= {
        "parameter_name": "pm2.5 local",
        "sample_duration": "24 HOUR",
        "latitude": 45.0,
    }
    readings = [
        (101, -122.0),
        (10, -122.0),
        (10, -123.0),
        (12, -123.0),
        (100, None),
        (None, -1.0),
    ]
    return [
        site
        | {
            "row_seq": day,
            "date_local": f"2020-09-0{day}",
            "aqi": aqi,
            "longitude": longitude,
        }
        for day, (aqi, longitude) in enumerate(readings, start=1)
    ]


def permits() -> list[dict]:
    columns = ("newclass", "valuation", "longitude", "issuedate", "new_units", "sqft")
    rows = [
        (None, " 1e1", "1.5", MAY_28_MILLIS, "2", "2.5"),
        ("Unknown", "15", "2.5", MAY_28_MILLIS, "NaN", "-2.5"),
        ("", "$5", "x", None, "7", "1,200"),
    ]
    return [
        dict(zip(columns, row, strict=True), objectid=1, latitude="1") for row in rows
    ]


def pages() -> list[dict]:
    layers = {
        "trees": (
            "Common_name Genus Native DBH Carbon_Storage_lb Total_Annual_Benefits",
            [
                ("Oak", "Q", "No", 0, 2000, 0.25),
                ("Oak", "Q", "Yes", 0.3, 1000, "0.25"),
                (None,) * 6,
            ],
        ),
        "heritage_trees": (
            "COMMON DIAMETER YEAR_Designated Native Delist_Date",
            [
                ("Elm", 10, 0, "Yes", None),
                ("Elm", 11, 1999, "No", None),
                (" ", None, 1999, "?", None),
            ]
            + [("Fir", 99, 1950, "Yes", MAY_28_MILLIS)],
        ),
        "historic": (
            "STYLE RANK YEAR_BUILT",
            [("Deco", "I", "c. 1929"), (" ", "i", "1700")],
        ),
        "housing": (
            "Building_Type Total_Unit Regulated_Units Year_Complet",
            [("Flats", 10, None, 1900), ("Flats", "4", None, 1901)],
        ),
        "parks": ("NAME ACRES", [("b", 1), ("a", "1.0"), ("c", None), (None, 5)]),
        "bike_network": (
            "Facility LengthMiles YearBuilt YearRetired",
            [
                (None, 0.1, 2016, None),
                (None, 0.05, 2015, None),
                ("Lane", 9, 2020, 2021),
            ],
        ),
    }
    point = {"x": -122.5, "y": 45.5}
    return [
        {
            "page_id": page_id,
            "layer": layer,
            "payload": json.dumps({"features": features}),
        }
        for page_id, (layer, (fields, rows)) in enumerate(layers.items())
        for features in [
            [
                {"attributes": dict(zip(fields.split(), r)), "geometry": point}
                for r in rows
            ]
        ]
    ]


def make_schedule_files() -> list[dict]:
    lines = {
        "routes.txt": ["b,2,,3,", "a,,Airport,0,", "c,3,,3,"],
        "stops.txt": ["1,Depot,45.5,-122.6,0"],
        "trips.txt": ["b,week,1,0", "a,week,2,0"],
        "calendar.txt": ["week,1,1,1,1,1,0,0,20260101,20261231"],
    }
    return [
        {
            "file_id": file_id,
            "feed": "F",
            "fetched_at": datetime(2026, 10, 1),
            "file_name": name,
        }
        | {"content": "\n".join([",".join(columns), *lines[name]])}
        for file_id, (name, columns) in enumerate(SCHEDULE_FILES.values())
    ]


def inspections() -> list[dict]:
    # A score of 0 means unscored, so January has twice the weight of February in the average.
    results = [("01", "90"), ("01", "91"), ("01", "0"), ("02", "80")]
    return [
        {"row_seq": n, "inspection_id": str(n), "program_name": "Food", "score": score}
        | {"inspection_date": f"2026-{month}-15"}
        for n, (month, score) in enumerate(results)
    ]


def make_report_files() -> list[dict]:
    # The latest year is incomplete for passengers and preliminary for marriages.
    routes = [f"AAA,2024,{month},10" for month in range(1, 13)] + ["AAA,2025,1,999"]
    rentals = (
        "IVR_NUMBER,PERMIT_STATUS\n1,Active\n1,Lapsed\n2,active\n3,Active\n4,Active"
    )
    files = [
        ("rentals", None, rentals),
        ("passengers", None, "\n".join(["usg_apt,year,month,total", *routes])),
        ("marriages", "2024", "Title\nCounty,Total\nHill,7\nDale,5\nMoor,*"),
        ("marriages", "2025p", "Title\nCounty,Total\nHill,99"),
    ]
    return [
        {"file_id": n, "report": report, "file_name": name, "content": content}
        for n, (report, name, content) in enumerate(files, start=1)
    ]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    # Three squares: the first two overlap, and the first and the last share a name.
    squares = [
        {"feature_id": feature_id, "layer": "neighborhoods", "name": name}
        | {"rings": [[[west, 0], [west + 2, 0], [west + 2, 2], [west, 2]]]}
        for feature_id, (name, west) in enumerate(
            [("West", 0), ("East", 1), ("West", 5)], start=1
        )
    ]
    ticket = {
        "objectid": 1,
        "id": 1,
        "status": "open",
        "created_at": MAY_28_MILLIS,
        "latitude": 1.0,
    }
    offense = {"objectid": 1, "reported_datetime": MAY_28_MILLIS}
    offenses = [
        ("Property", "Theft"),
        ("Person", "Theft"),
        ("Person", "Assault"),
        (None, "Arson"),
    ]
    growth_boundary = {"feature_id": 4, "layer": "ugb", "area": 2.25 * 5280**2}
    tables = {
        "weather_daily": weather(),
        "gauge_responses": make_response_rows(),
        "air_daily": make_air_quality_rows(),
        "building_permits": permits(),
        "layer_pages": pages(),
        "transit_files": make_schedule_files(),
        "boundary_features": [*squares, growth_boundary],
        "graffiti_reports": [ticket | {"longitude": x} for x in (1.5, 6.0, 4.0, None)],
        "pothole_reports": [],
        "crime_reports": [
            offense | {"category_name": category, "offense_group_description": group}
            for category, group in offenses
        ],
        "inspection_results": inspections(),
        "report_files": make_report_files(),
    }
    landing_dir = tmp_path_factory.mktemp("by_hand")
    return [land(landing_dir, feed, rows) for feed, rows in tables.items()][0]


MAY = date(2026, 5, 1)
WEDNESDAY = date(2026, 10, 21)
# Each key is a job name, optionally followed by the columns to compare (default: all).
EXPECTED_ROWS_BY_MART = {
    "weather_climatology": [
        ("short", 3, "March", 0.671, 0.75, 32.5, None),
        ("long", 1, "January", 3.625, 0.003, 32.3, -40.0),
    ],
    "weather_wettest_days": [
        ("short", 1, date(2001, 3, 2), 1.0),
        ("short", 2, date(2002, 3, 1), 1.0),
        ("short", 3, date(2002, 3, 3), 0.01),
        ("long", 1, date(2003, 1, 1), 10.0),
        ("long", 2, date(2001, 1, 1), 2.0),
        ("long", 3, date(2002, 1, 1), 2.0),
        ("long", 4, date(2004, 1, 1), 0.5),
    ],
    "weather_records station years avg_yearly_precip_in wettest_year record_low_f": [
        ("long", 3, 1.5, 2001, -40.0)
    ],
    "river_monthly": [
        ("A", date(2025, 2, 1), -3.0, -3.0, -2.0),
        ("A", date(2026, 2, 1), 7.0, 4.0, 8.0),
        ("B", date(2026, 7, 1), 3.0, 2.5, 2.5),
    ],
    "river_records": [
        ("A", date(2025, 2, 1), date(2026, 2, 1), 8.0, True, 8.0, -3.0),
        ("B", date(2026, 7, 1), date(2026, 7, 1), 2.5, False, 2.5, 2.5),
    ],
    "river_seasonal": [("A", 2, "February", 3.0), ("B", 7, "July", 2.5)],
    "river_revision_merge site_no discharge_cfs response_id revised": [
        ("A", 77.0, 0, False),
        ("A", -2.0, 1, False),
        ("A", -3.0, 1, False),
        ("A", 4.0, 1, True),
        ("B", 2.5, 3, True),
    ],
    "air_by_site": [(None, None, "PM2.5", 33.3, 101, 4, -122.5, 45.0, 1149.0)],
    "air_monthly": [(date(2020, 9, 1), "PM2.5", 46.6, 101)],
    "air_kpis": [
        ("avg_aqi", "PM2.5", 47.0),
        ("worst_year_unhealthy_days", "2020", 1.0),
    ],
    "permits_load valuation new_units sqft issue_date hood_name": [
        (10.0, 2.0, 3, date(2026, 5, 28), "West"),
        (15.0, None, -3, date(2026, 5, 28), "East"),
        (None, 7.0, None, None, None),
    ],
    "permits_by_work_class": [("Unknown", 2, 25.0, 13.0), ("", 1, None, None)],
    "permits_top_work_classes place work_class": [(1, "Unknown"), (2, "")],
    "permits_kpis": [(2, 25.0, 2.0, MAY, MAY)],
    "boundary_overlap_audit": [
        (1, "West", 1, 1, 1),
        (2, "East", 2, 1, 1),
        (3, "West", 0, 0, 0),
    ],
    "requests_choropleth request_type feature_id n": [
        ("Graffiti", 1, 2),
        ("Graffiti", 2, 0),
        ("Graffiti", 3, 2),
    ],
    "requests_map_gap": [("Graffiti", 4, 2, 2)],
    "crime_kpis": [(4, 1, 2, 0)],
    "crime_top_offense_groups": [(1, "Theft", 2), (2, "Arson", 1), (3, "Assault", 1)],
    "transit_busiest_routes": [
        ("F", "weekday", 1, "a", "Airport", 1, WEDNESDAY, 2),
        ("F", "weekday", 2, "b", "2", 1, WEDNESDAY, 2),
    ],
    "parks_by_size": [
        ("2 · Small (1–10 ac)", 2, 2.0, "a", 1.0, -122.5, 45.5),
        ("4 · Large (50+ ac)", 1, None, None, None, -122.5, 45.5),
    ],
    "parks_kpis": [(3, 2.0, "a", 1.0)],
    "housing_breakdowns": [
        ("type", "Flats", 2, 14, None),
        ("year", "1901", 1, 4, None),
        ("all", "all", 2, 14, None),
    ],
    "rentals_breakdown": [
        ("type", "Other", 4, 3, 75.0),
        ("status", "Active", 3, 3, 100.0),
        ("status", "active", 1, 0, 0.0),
        ("all", "all", 4, 3, 75.0),
    ],
    "trees_by_species": [("Oak", "Q", "Yes", 2, 0.2), ("Unknown", None, None, 1, None)],
    "trees_top_species place common_name": [(1, "Oak"), (2, "Unknown")],
    "trees_summary": [(3, 1, 2.0, 1.0, 0.2)],
    "heritage_breakdowns": [
        ("species", "Elm", 2, 10.5),
        ("species", "Unknown", 1, None),
        ("year", "1999", 2, 11.0),
    ],
    "heritage_top_species place common_name": [(1, "Elm"), (2, "Unknown")],
    "heritage_summary": [(3, 2, 0, 11, 50.0)],
    "historic_breakdowns": [
        ("style", "Deco", 1, 1, 1929, 1),
        ("style", "Unspecified", 1, 1, None, 0),
        ("rank", "I", 1, 1, 1929, 1),
        ("rank", "i", 1, 1, None, 0),
        ("decade", "1920", 1, 1, 1929, 1),
        ("all", "all", 2, 2, 1929, 1),
    ],
    "historic_top_styles place style": [(1, "Deco"), (2, "Unspecified")],
    "bike_by_facility": [("Unknown", 0.2, 2)],
    "bike_kpis": [(0.2, 2, 2016, 0.1)],
    "overview_headlines": [
        ("permits", 2.0),
        ("inspections", 87.0),
        ("river", 7 / 3),
        ("weather", 1.5),
        ("air", 1.0),
        ("bike", 0.2),
        ("passengers", 120.0),
        ("marriages", 12.0),
        ("boundary", 2.3),
        ("housing", None),
        ("parks", 3.0),
        ("crime", 4.0),
        ("rentals", 4.0),
        ("trees", 3.0),
        ("heritage", 3.0),
        ("historic", 2.0),
        ("requests", 4.0),
        ("transit", 1.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, feeds):
    """Yield a future for each job, running them concurrently because one job leaves most cores idle."""
    registry = jobs()
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(registry[case.split()[0]], spark, feeds)
            for case in EXPECTED_ROWS_BY_MART
        }


@pytest.mark.parametrize(
    "case", EXPECTED_ROWS_BY_MART, ids=lambda case: case.split()[0]
)
def test_job_matches_hand_computed_rows(results, case):
    assert_rows(
        results[case].result().select(case.split()[1:] or "*"),
        EXPECTED_ROWS_BY_MART[case],
    )


def test_superseded_response_is_never_parsed(spark, feeds, monkeypatch):
    raise_if_superseded = F.when(F.col("response_id") == 0, F.raise_error("parsed"))
    points = raise_if_superseded.otherwise(gauges.discharge_points())
    monkeypatch.setattr(gauges, "discharge_points", lambda: points)
    readings = river.get_daily_discharge(
        Run(spark, feeds, DEFAULTS).feed("gauge_responses")
    )
    assert set(column(readings, "snapshot_as_of")) == {None, datetime(2026, 8, 4)}
