"""Parse river gauge service responses: nested JSON containing a gauge's full daily history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.functions.dates import leading_date
from townledger.functions.documents import parse_json_document
from townledger.functions.numbers import number
from townledger.operators.frames import with_computed_once

# The service's sentinel for a day without data, and its qualifier for readings subject to revision.
NO_DATA = -999999
PROVISIONAL = "P"

_POINT_SCHEMA = "struct<value:string,qualifiers:array<string>,dateTime:string>"
_SERIES_SCHEMA = f"struct<values:array<struct<value:array<{_POINT_SCHEMA}>>>>"
_RESPONSE_SCHEMA = f"struct<value:struct<timeSeries:array<{_SERIES_SCHEMA}>>>"


def discharge_points() -> Column:
    """Extract the points of the first time series in ``payload``; the rest are other variables."""
    series = F.get(
        parse_json_document(F.col("payload"), _RESPONSE_SCHEMA)["value"]["timeSeries"],
        0,
    )
    return F.get(series["values"], 0)["value"]


def has_reading(points: Column) -> Column:
    """Return whether any point is a valid reading, which makes the response usable."""
    any_valid = F.exists(
        points,
        lambda point: _is_valid_reading(
            _parse_point_date(point), number(point["value"])
        ),
    )
    return any_valid.eqNullSafe(True)


def readings(responses_df: DataFrame, points: Column, *kept: str) -> DataFrame:
    """Return one row per point with a valid date and discharge.

    The output has the passthrough columns in ``kept``, ``obs_date``, ``discharge_cfs``,
    ``provisional`` and the point's ``position`` in its response.
    """
    point = F.col("point")
    points_df = responses_df.select(
        *kept, F.posexplode(points).alias("position", "point")
    )
    is_provisional = F.array_contains(point["qualifiers"], PROVISIONAL).eqNullSafe(True)
    return (
        with_computed_once(
            points_df,
            obs_date=_parse_point_date(point),
            discharge_cfs=number(point["value"]),
        )
        .filter(_is_valid_reading(F.col("obs_date"), F.col("discharge_cfs")))
        .select(
            *kept,
            "obs_date",
            "discharge_cfs",
            is_provisional.alias("provisional"),
            "position",
        )
    )


def _parse_point_date(point: Column) -> Column:
    return leading_date(point["dateTime"])


def _is_valid_reading(day: Column, discharge: Column) -> Column:
    return day.isNotNull() & (discharge != NO_DATA)
