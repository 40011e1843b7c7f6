"""Validate and parse GTFS transit schedules, which consist of four related CSV files per agency.

A fetch is the set of files sharing ``feed`` and ``fetched_at``. IDs are consistent only within a
fetch, so each agency is served from exactly one: the latest in which all four files are valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.functions.dates import WEEKDAYS
from townledger.functions.text import lookup
from townledger.sources.csv_files import parse_csv_headers, parse_csv_rows

DAY_FLAGS = tuple(day.lower() for day in WEEKDAYS)

# The source file and required GTFS columns for each table.
SCHEDULE_FILES = {
    "transit_routes": (
        "routes.txt",
        [
            "route_id",
            "route_short_name",
            "route_long_name",
            "route_type",
            "route_color",
        ],
    ),
    "transit_stops": (
        "stops.txt",
        ["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type"],
    ),
    "transit_trips": (
        "trips.txt",
        ["route_id", "service_id", "trip_id", "direction_id"],
    ),
    "transit_calendar": (
        "calendar.txt",
        ["service_id", *DAY_FLAGS, "start_date", "end_date"],
    ),
}


def validate_fetches(files_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its four ``file_ids`` and its ``problem`` (null if valid).

    Only the headers of required files are parsed. For duplicate names, the last ingested is used.
    """
    file_result = F.struct("file_id", "problem")
    latest_files = {
        name: F.max(F.when(F.col("file_name") == name, file_result))
        for name, _ in SCHEDULE_FILES.values()
    }
    errors = [
        F.concat(
            F.lit(f"{name} "),
            F.when(file.isNull(), "is missing").otherwise(file["problem"]),
        )
        for name, file in latest_files.items()
    ]
    error_message = F.concat_ws("; ", *errors)
    is_required = F.col("file_name").isin(*latest_files)
    return (
        parse_csv_headers(files_df.filter(is_required))
        .withColumn("problem", _file_rejection_reason())
        .unionByName(
            files_df.filter(~is_required).drop("content"), allowMissingColumns=True
        )
        .groupBy("feed", "fetched_at")
        .agg(
            F.array(*(file["file_id"] for file in latest_files.values())).alias(
                "file_ids"
            ),
            F.when(error_message != "", error_message).alias("problem"),
        )
    )


def unusable_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the fetches that failed validation, each with its ``problem``."""
    return fetches_df.dropna(subset="problem").drop("file_ids")


def select_fetches(fetches_df: DataFrame) -> DataFrame:
    """Select each feed's latest valid fetch, with ``file_ids``, ``status`` and ``snapshot_as_of``.

    The status is ``live`` for the most recent fetch, ``snapshot`` for a fallback to an older one
    and ``failed`` if no fetch is valid.
    """
    latest_valid = F.max(
        F.when(F.col("problem").isNull(), F.struct("fetched_at", "file_ids"))
    )
    is_stale = latest_valid["fetched_at"] < F.max("fetched_at")
    return fetches_df.groupBy("feed").agg(
        latest_valid["file_ids"].alias("file_ids"),
        F.when(is_stale, "snapshot")
        .when(~is_stale, "live")
        .otherwise("failed")
        .alias("status"),
        F.when(is_stale, latest_valid["fetched_at"]).alias("snapshot_as_of"),
    )


def parse_schedule_table(
    files_df: DataFrame, selected_fetches_df: DataFrame, table: str
) -> DataFrame:
    """Parse one table from the selected fetches.

    The output has ``feed``, the required GTFS columns as strings and ``snapshot_as_of``.
    """
    file_name, columns = SCHEDULE_FILES[table]
    file_ids_df = selected_fetches_df.select(
        F.explode("file_ids").alias("file_id"), "snapshot_as_of"
    )
    table_files_df = files_df.filter(F.col("file_name") == file_name).join(
        file_ids_df, "file_id"
    )
    return parse_csv_rows(table_files_df, columns).select(
        "feed", *columns, "snapshot_as_of"
    )


def _file_rejection_reason() -> Column:
    required_cols = lookup(F.col("file_name"), dict(SCHEDULE_FILES.values()))
    missing_cols = F.array_except(required_cols, "header")
    has_data = F.col("has_data")
    return (
        F.when(has_data.isNull(), "has no content")
        .when(~has_data, "has no data line")
        .when(
            F.array_size(missing_cols) > 0,
            F.concat(F.lit("lacks "), F.array_join(missing_cols, ", ")),
        )
    )
