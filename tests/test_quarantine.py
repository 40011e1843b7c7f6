"""Tests that the quarantine contains all rejected input and nothing else."""

import json
from datetime import datetime

from tests.support import assert_rows, column, land, land_pages
from townledger.plans.quarantine import QUARANTINE_TABLES, quarantine_report
from townledger.storage.releases import Dataset

FETCHED_AT = datetime(2026, 10, 21)
NOON_MILLIS = 1_780_000_000_000


def land_malformed_feeds(landing_dir) -> str:
    # All invalid records below are synthetic; each non-empty feed also has a valid row.
    ticket = {"id": 1, "status": "open", "created_at": NOON_MILLIS}
    overrides = [
        {},
        {"id": None},
        {"status": "on hold"},
        {"graffiti_status": "painted over"},
    ]
    land(landing_dir, "graffiti_reports", [ticket | override for override in overrides])
    land(
        landing_dir,
        "pothole_reports",
        [{"item_id": 1, "item_status": "Open"}, {"item_id": 2}],
    )
    dates_by_id = {"a": "2026-05-01", "b": "last May", "c": None}
    results = [
        {
            "row_seq": 1,
            "inspection_id": inspection_id,
            "inspection_date": day,
            "program_name": "Food",
        }
        for inspection_id, day in dates_by_id.items()
    ]
    land(landing_dir, "inspection_results", results)
    csv_text = "year,month,usg_apt,total\n2020,1,AAA,5\n2020,13,AAA,5\n2020,13,AAA,5\n2020,1,,5"
    land(
        landing_dir,
        "report_files",
        [{"file_id": 1, "report": "passengers", "content": csv_text}],
    )
    series = {"values": [{"value": [{"value": "7", "dateTime": "2026-10-20T00:00"}]}]}
    payloads = [json.dumps({"value": {"timeSeries": [series]}}), "<html>", None]
    responses = [
        {
            "response_id": response_id,
            "site_no": "S",
            "fetched_at": FETCHED_AT,
            "payload": payload,
        }
        for response_id, payload in enumerate(payloads)
    ]
    land(landing_dir, "gauge_responses", responses)
    land(landing_dir, "transit_files", [])
    return land_pages(landing_dir, "benches", [], '{"features":[', None)


def test_rejected_records_are_stored_and_counted_by_reason(
    spark, tmp_path, settings, warehouse
):
    report = quarantine_report(spark, land_malformed_feeds(tmp_path), settings)
    assert_rows(
        report,
        [
            ("invalid_pages", "not one complete JSON object", 1),
            ("invalid_pages", "no payload", 1),
            ("unusable_responses", "no readings", 2),
            ("rejected_requests", "null_id", 1),
            ("rejected_requests", "unmapped_status", 2),
            ("unmapped_outcomes", "unmapped_resolution", 1),
            ("misdated_inspections", "unreadable date", 1),
            ("rejected_passenger_lines", "bad month", 2),
            ("rejected_passenger_lines", "no airport", 1),
        ],
    )
    release = Dataset(warehouse / "quarantine").served()
    assert release.tables() == sorted(QUARANTINE_TABLES)
    assert column(release.read("misdated_inspections"), "inspection_date") == [
        "last May"
    ]


def test_sample_feeds_populate_every_quarantine_table(spark, landing):
    assert set(column(quarantine_report(spark, landing), "table_name")) == set(
        QUARANTINE_TABLES
    )
