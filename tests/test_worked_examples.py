"""End-to-end job tests on small inputs with hand-calculated expected results.

All test data is synthetic.
"""

from datetime import date, datetime

import pytest

from tests.support import assert_rows, column, land
from townledger.functions.dates import epoch_millis
from townledger.settings import Settings
from townledger.sources.schedules import SCHEDULE_FILES
from townledger.topics import permits, rentals, tickets, transit


class TestServicePeriods:
    """Covers a year-round ferry with extra seasonal trips and a term-time-only school bus."""

    CALENDAR = [
        "daily,1,1,1,1,1,1,1,20260101,20261231",
        "season,0,0,0,0,1,1,1,20260501,20260704",
        "spring term,1,1,1,1,1,0,0,20260105,20260630",
        "autumn term,1,1,1,1,1,0,0,20260901,20261230",
        "market,0,0,1,0,0,0,0,20260701,20260701",
    ]
    TRIPS = {
        "ferry": {"daily": 6, "season": 7, "market": 1},
        "school": {"spring term": 4, "autumn term": 9, "unlisted": 3},
    }

    @pytest.fixture
    def landing(self, tmp_path):
        lines_by_file = {
            "routes.txt": [f"{route},,,3," for route in self.TRIPS],
            "stops.txt": ["1,Depot,45.5,-122.6,0"],
            "calendar.txt": self.CALENDAR,
            "trips.txt": [
                f"{route},{service},{trip},0"
                for route, services in self.TRIPS.items()
                for service, trip_count in services.items()
                for trip in range(trip_count)
            ],
        }
        files = [
            {
                "file_id": file_id,
                "feed": "city",
                "fetched_at": datetime(2026, 10, 21),
                "file_name": name,
                "content": "\n".join([",".join(columns), *lines_by_file[name]]),
            }
            for file_id, (name, columns) in enumerate(SCHEDULE_FILES.values())
        ]
        return land(tmp_path, "transit_files", files)

    def trips(self, spark, landing, built_at):
        frequency_df = transit.transit_route_frequency(
            spark, landing, Settings(built_at=built_at)
        )
        return frequency_df.select("route_id", *frequency_df.columns[-6:])

    def test_sums_overlapping_periods_with_inclusive_date_bounds(self, spark, landing):
        service_dates = date(2026, 7, 1), date(2026, 7, 4), date(2026, 7, 5)
        trips_df = self.trips(spark, landing, datetime(2026, 6, 29))
        assert_rows(
            trips_df,
            [("ferry", 7, 13, 6, *service_dates), ("school", 0, 0, 0, *service_dates)],
        )

    def test_expired_schedule_uses_its_last_seven_days(self, spark, landing):
        service_dates = date(2026, 12, 30), date(2026, 12, 26), date(2026, 12, 27)
        trips_df = self.trips(spark, landing, datetime(2029, 2, 2))
        assert_rows(
            trips_df,
            [("ferry", 6, 6, 6, *service_dates), ("school", 9, 0, 0, *service_dates)],
        )


def test_permit_issue_month_uses_local_time_zone(spark, tmp_path):
    issue_times = [
        datetime(2024, 2, 1, 3, 30),
        datetime(2024, 7, 1, 12),
        datetime(1970, 1, 1),
    ]
    rows = [
        {"objectid": 1, "issuedate": epoch_millis(issued_at)}
        for issued_at in issue_times
    ]
    landing = land(tmp_path, "building_permits", rows)
    months = column(permits.permits_monthly(spark, landing), "issue_month")
    assert sorted(months) == [date(1969, 12, 1), date(2024, 1, 1), date(2024, 7, 1)]
    utc_days = column(permits.permit_sentinel_dates(spark, landing), "issue_day")
    assert utc_days == ["2024-02-01", "2024-07-01", None]


def test_rental_coordinates_are_converted_from_web_mercator(spark, tmp_path):
    # A degree of longitude is 111,319.49 m, and latitude L lies 6,378,137 ln tan(45 + L/2) m north.
    content = (
        "IVR_NUMBER,WEB_MERC_X,WEB_MERC_Y\n1,-13692297,5700583\n2,10018754,-8399738"
    )
    report_file = {"file_id": 1, "report": "rentals", "content": content}
    rentals_df = rentals.rentals_load(
        spark, land(tmp_path, "report_files", [report_file])
    )
    points_df = rentals_df.selectExpr(
        "round(longitude, 3)", "round(latitude, 3)", "has_valid_point"
    )
    assert_rows(points_df, [(-123.0, 45.5, True), (90.0, -60.0, False)])


def test_out_of_range_timestamp_does_not_block_ticket_updates(spark, tmp_path):
    status_by_ts = {2**63 - 1: "open", epoch_millis(datetime(2026, 5, 1)): "closed"}
    rows = [
        {"objectid": 1, "id": 7, "updated_at": ts, "status": status_by_ts[ts]}
        for ts in status_by_ts
    ]
    current_df = tickets.graffiti_status_upsert(
        spark, land(tmp_path, "graffiti_reports", rows)
    )
    assert column(current_df, "status") == ["closed"]
