"""The landing zone: one Parquet table per feed, in a file or directory named ``<feed>.parquet``."""

from pyspark.sql import DataFrame

from townledger.storage.folders import Location

# Timestamps stored as bigint are UTC epoch milliseconds; ``fetched_at`` is in UTC.
FEED_SCHEMAS = {
    "boundary_features": """
        feature_id bigint, layer string, name string, area double,
        rings array<array<array<double>>>""",
    "crime_reports": """
        objectid bigint, layer string, reported_datetime bigint, category_name string,
        offense_group_description string, crime_type string, block_address string,
        longitude double, latitude double""",
    "building_permits": """
        objectid bigint, foldernumb string, status string, newclass string, newtype string,
        workdesc string, is_adu string, valuation string, new_units string, sqft string,
        issuedate bigint, indate bigint, prop_addre string, longitude string, latitude string,
        folder_des string, nbrhood string, year_ string""",
    "graffiti_reports": """
        objectid bigint, id bigint, status string, created_at bigint, updated_at bigint,
        graffiti_status string, square_footage string, longitude double, latitude double""",
    "pothole_reports": """
        objectid bigint, item_id bigint, item_status string, item_date_created bigint,
        item_category_name string, longitude double, latitude double""",
    "layer_pages": "page_id bigint, layer string, payload string",
    "air_daily": """
        row_seq bigint, state_code string, county_code string, site_num string,
        parameter_code string, parameter_name string, sample_duration string, date_local string,
        arithmetic_mean double, units_of_measure string, aqi int, latitude double,
        longitude double, local_site_name string, county_name string""",
    "weather_daily": """
        station string, date_local string, prcp int, snow int, snwd int, tmax int, tmin int""",
    "gauge_responses": """
        response_id bigint, site_no string, fetched_at timestamp_ntz, payload string""",
    "inspection_results": """
        row_seq bigint, inspection_id string, permit_id string, establishment_name string,
        address_line1 string, address_line2 string, city string, zip string,
        inspection_type string, purpose string, permit_type string, inspection_date string,
        score string, program_name string""",
    "transit_files": """
        file_id bigint, feed string, fetched_at timestamp_ntz, file_name string, content string""",
    "report_files": """
        file_id bigint, report string, publisher string, file_name string, content string""",
}

# Unique keys of the feeds that store a whole document per row.
DOCUMENT_KEYS = {
    "layer_pages": "page_id",
    "gauge_responses": "response_id",
    "transit_files": "file_id",
    "report_files": "file_id",
}

# Jobs filter on these columns, so partitioning a feed by its column lets Spark skip irrelevant
# files through partition pruning.
PARTITION_COLUMNS = {
    "layer_pages": "layer",
    "transit_files": "file_name",
    "report_files": "report",
    "air_daily": "state_code",
}

# Spark's default minimum input split size, in bytes on disk.
_SMALLEST_SPLIT = 4 * 1024 * 1024


def feed_columns(feed: str) -> list[str]:
    """Return a feed's column names in schema order."""
    return [column.split()[0] for column in FEED_SCHEMAS[feed].split(",")]


def feed_location(landing: Location, feed: str) -> Location:
    """Return the location of a feed's table."""
    return landing / f"{feed}.parquet"


def read_feed(landing: Location, feed: str) -> DataFrame:
    """Read a feed with its declared schema.

    Documents compress well, so a document feed with fewer input splits than cores can still be
    expensive to parse. Only those feeds are repartitioned across cores; others are never shuffled.
    """
    location = feed_location(landing, feed)
    df = landing.spark.read.schema(FEED_SCHEMAS[feed]).parquet(location.path)
    if feed in PARTITION_COLUMNS:
        df = df.selectExpr(*feed_columns(feed))
    parallelism = landing.spark.sparkContext.defaultParallelism
    if feed in DOCUMENT_KEYS and _has_fewer_splits(location, parallelism):
        return df.repartition(parallelism, DOCUMENT_KEYS[feed])
    return df


def _has_fewer_splits(location: Location, min_splits: int) -> bool:
    if location.smaller_than(min_splits * _SMALLEST_SPLIT):
        return True
    return location.is_file() and len(location.row_groups()) < min_splits
