"""Tests for the column functions that parse and clean raw values."""

import math
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from townledger.functions import dates, geometry, numbers, text
from townledger.functions.documents import parse_json_document

PACIFIC = "America/Los_Angeles"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def expect(request, frame, configure):
    """Check a column function against (input, output) pairs, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def check(column_fn, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = frame(
            f"case_no int, value {data_type}", enumerate(value for value, _ in cases)
        )
        result = df.repartition(1).select("case_no", column_fn(F.col("value")))
        assert_rows(result, enumerate(expected for _, expected in cases))

    return check


def test_number_parses_only_finite_decimal_strings(expect):
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2E3": 1200.0,
        "1e300": 1e300,
    }
    invalid = [None, "", " ", "NaN", "Infinity", "1e999"]
    invalid += ["1,200", "$5", "1d", "0x1p3", "7\n", "٣"]
    expect(numbers.number, valid | dict.fromkeys(invalid))


def test_whole_number_rounds_halves_away_from_zero(expect):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        " 04 ": 4,
        "0.49999999999999999999": 0,
        "1e3": 1000,
        "25e-1": 3,
    }
    out_of_range = {
        "2147483647.5": None,
        "1e40": None,
        "9" * 50: None,
        "1e-999999999": 0,
    }
    expect(numbers.whole_number, cases | out_of_range | {"x": None})


def test_whole_number_preserves_bigint_precision(expect):
    expect(
        lambda value: numbers.whole_number(value, "bigint"), {str(2**53 + 1): 2**53 + 1}
    )


def test_rounded_sum_and_mean_avoid_floating_point_error(frame):
    rows = [
        ("half", 0.15),
        ("half", 0.3),
        ("minus", -0.25),
        ("huge", 1e30),
        ("huge", 1.0),
    ]
    result = (
        frame("name string, value double", [*rows, ("none", None)])
        .groupBy("name")
        .agg(numbers.rounded_sum("value", 1), numbers.rounded_mean("value", 2))
    )
    assert 0.15 + 0.3 < 0.45
    assert_rows(
        result,
        [
            ("half", 0.5, 0.23),
            ("minus", -0.3, -0.25),
            ("huge", 1e30, 5e29),
            ("none", None, None),
        ],
    )


def test_rounded_ratio_is_exact_and_null_on_division_by_zero(expect):
    cases = {200: 1.01, -200: -1.01, 0: None, None: None}
    expect(lambda value: numbers.rounded_ratio(F.lit(201), value, 2), cases, "bigint")


@pytest.mark.parametrize("session_zone", ["UTC", PACIFIC, "Asia/Tokyo"])
def test_local_time_conversion_ignores_session_time_zone(
    expect, configure, session_zone
):
    configure("spark.sql.session.timeZone", session_zone)
    to_millis = dates.epoch_millis
    cases = {
        to_millis(datetime(2025, 1, 1, 2, 0, 0, 999_000)): datetime(
            2024, 12, 31, 18, 0
        ),
        to_millis(datetime(2026, 3, 8, 9, 59, 59)): datetime(2026, 3, 8, 1, 59, 59),
        to_millis(datetime(2026, 3, 8, 10)): datetime(2026, 3, 8, 3),
        to_millis(datetime(2025, 11, 2, 8, 30)): datetime(2025, 11, 2, 1, 30),
        to_millis(datetime(2025, 11, 2, 9, 30)): datetime(2025, 11, 2, 1, 30),
        -1: datetime(1969, 12, 31, 15, 59, 59),
    }
    invalid = [
        None,
        2**63 - 1,
        -(2**63),
        to_millis(datetime.max) + 1,
        to_millis(datetime.min),
    ]
    cases |= dict.fromkeys(invalid)
    expect(lambda millis: dates.to_local_timestamp(millis, PACIFIC), cases, "bigint")
    days = {
        millis: local_time and local_time.date() for millis, local_time in cases.items()
    }
    expect(lambda millis: dates.local_date(millis, PACIFIC), days, "bigint")
    hours = {
        millis: local_time and local_time.hour for millis, local_time in cases.items()
    }
    expect(lambda millis: dates.local_hour(millis, PACIFIC), hours, "bigint")


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2026, 10, 21, 7, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(2026, 3, 8, 3),
    ],
    ids=["ordinary", "repeated hour", "after the skipped hour"],
)
def test_cutoff_comparison_uses_local_time(expect, moment):
    zone = ZoneInfo(PACIFIC)
    cutoff = dates.epoch_millis(moment.replace(tzinfo=zone))
    times = [
        cutoff + step * 900_000 + offset
        for step in range(-8, 9)
        for offset in (0, 999, 1000)
    ]
    cases = {
        millis: datetime.fromtimestamp(millis // 1000, zone).replace(tzinfo=None)
        <= moment
        for millis in times
    }
    cases |= {None: None, -(2**63): False, 2**63 - 1: False}
    expect(
        lambda millis: dates.is_at_or_before(millis, moment, PACIFIC), cases, "bigint"
    )


def test_date_parsing_is_strict(expect):
    leap_day = date(2024, 2, 29)
    invalid = ["2023-02-29", "2024", "2024-2-9"]
    invalid += [" 2024-02-29", "2024-02-29\n", "0000-01-01", "", None]
    expect(
        dates.iso_date,
        {"2024-02-29": leap_day, "2024-02-29T01": None} | dict.fromkeys(invalid),
    )
    expect(
        dates.leading_date, {"2024-02-29T23:30:00-08:00": leap_day, "02/29/2024": None}
    )
    expect(
        dates.compact_date, {"20240229": leap_day, "20230229": None, "2024-02-29": None}
    )


def test_parses_local_time_strings_without_time_zone_conversion(expect):
    dst_gap = {"2026-09-27 02:30:00": datetime(2026, 9, 27, 2, 30)}
    cases = {
        "2026-01-02": datetime(2026, 1, 2),
        "2026-01-02 24:00:00": None,
        "spring": None,
    }
    expect(dates.iso_wall_clock, dst_gap | cases)


def test_strip_handles_all_whitespace_and_trim_only_spaces(expect):
    expect(text.strip, {"\t\u00a0 a \n b\u3000\r\n": "a \n b", " \n": "", None: None})
    cases = {" a ": "a", "\ta": "\ta", "  ": "none", None: "none"}
    expect(lambda value: text.trim_or_default(value, "none"), cases)


def test_largest_ring_returns_first_ring_with_most_vertices(expect):
    short = [[0.0, 0.0]]
    first = [[1.0, 1.0], [2.0, 2.0]]
    second = [[3.0, 3.0], [4.0, 4.0]]
    cases = [([short, None, first, second], first), ([], []), (None, []), ([None], [])]
    expect(geometry.largest_ring, cases, "array<array<array<double>>>")


def test_ring_centre_excludes_closing_vertex(expect):
    triangle = [[0.0, 0.0], [6.0, 0.0], [3.0, 3.0]]
    cases = [
        (triangle, 3.0),
        ([*triangle, [0.0, 0.0]], 3.0),
        ([[7.0, 1.0]], 7.0),
        ([], None),
    ]
    cases += [([None, [], [math.nan, 0.0], [4.0, 1.0]], 4.0), (None, None)]
    expect(
        lambda ring: geometry.vertex_mean(
            geometry.without_closing_vertex(ring), geometry.LONGITUDE
        ),
        cases,
        "array<array<double>>",
    )


def test_converts_web_mercator_to_latitude_and_longitude(expect):
    def to_mercator_y(latitude):
        return (
            math.asinh(math.tan(math.radians(latitude)))
            * geometry.MERCATOR_EXTENT
            / math.pi
        )

    cases = {
        to_mercator_y(45.5): 45.5,
        to_mercator_y(-70): -70.0,
        0.0: 0.0,
        1e300: 90.0,
        None: None,
    }
    expect(geometry.mercator_latitude, cases, "double")
    expect(
        geometry.mercator_longitude, {-geometry.MERCATOR_EXTENT / 2: -90.0}, "double"
    )


def test_parse_json_document_requires_one_complete_object(expect):
    # These malformed documents are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        '{"items":[{"a":1}]',
        '{"items":[{"a":1}],"more":[1,',
        '{"items":[]} trailing',
        '{"items":[]}}',
        '{"items":[]},{"items":[]}',
        '{"items":[]}]}',
        '[{"items":[]}]',
        "{'items':[]}",
        '{"items":[{"a":NaN}]}',
        '{"items":[{"a":tru},{"a":1}]}',
        '{"items":{"a":1}}',
        '{"items":""}',
    ]
    valid = {
        '\n {"items": []}\n': [],
        '{"items":[{"a":1,"A":2},{"a":"x"},{}]}': ["1", "x", None],
    }
    type_mismatches = {'{"items":[7,null,{"a":3},[]]}': [None, None, "3", None]}
    expect(
        lambda value: parse_json_document(
            value, "struct<items:array<struct<a:string>>>"
        )["items"]["a"],
        valid | type_mismatches | dict.fromkeys(malformed),
    )
