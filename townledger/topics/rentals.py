"""Short-term rental permits parsed from a paginated CSV report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import leading_date
from townledger.functions.geometry import (
    mercator_latitude,
    mercator_longitude,
    point_within,
)
from townledger.functions.numbers import number
from townledger.functions.text import first_match, fill_null
from townledger.operators.frames import explode_breakdowns
from townledger.operators.ranking import first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.csv_files import parse_csv_rows

PERMIT_KEY = ["application_number", "ivr_number"]
PERMIT_TYPES = ("Type A", "Type B")
_DETAIL_COLUMNS = [
    "address",
    "permit_type",
    "permit_status",
    "issued_date",
    "web_merc_x",
    "web_merc_y",
]


def roster(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return the first record per permit, with normalized labels and coordinates in degrees."""
    pages = reports.filter(F.col("report") == "rentals").select("file_id", "content")
    parsed_rows = parse_csv_rows(
        pages, PERMIT_KEY + _DETAIL_COLUMNS, normalize_header=F.lower
    )
    raw_type = F.col("permit_type")
    permit_type = first_match(
        [(raw_type.ilike(f"{label}%"), label) for label in PERMIT_TYPES],
        fill_null(raw_type, "Other"),
    )
    in_city = point_within(settings.city.longitudes, settings.city.latitudes)
    return (
        first_per_key(parsed_rows, PERMIT_KEY, ["file_id", "line_no"])
        .select(
            *PERMIT_KEY,
            "address",
            permit_type.alias("permit_type"),
            fill_null("permit_status").alias("permit_status"),
            leading_date(F.col("issued_date")).alias("issued_date"),
            mercator_longitude(number(F.col("web_merc_x"))).alias("longitude"),
            mercator_latitude(number(F.col("web_merc_y"))).alias("latitude"),
        )
        .withColumn("has_valid_point", in_city)
    )


def breakdown(roster: DataFrame) -> DataFrame:
    """Compute permit counts and the percentage active by type, by status and overall."""
    exploded = explode_breakdowns(
        roster,
        type=F.col("permit_type"),
        status=F.col("permit_status"),
        all=F.lit("all"),
    )
    return (
        exploded.groupBy("breakdown", "label")
        .agg(
            F.count("*").alias("permits"),
            F.count_if(F.col("permit_status") == "Active").alias("active"),
        )
        .withColumn("active_pct", 100 * F.col("active") / F.col("permits"))
    )


def rentals_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the deduplicated short-term rental permits."""
    run = Run(spark, landing, settings)
    return run.load("short_term_rentals", roster(run.feed("report_files"), settings))


def rentals_breakdown(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rental permit counts and the percentage active by type and by status."""
    return breakdown(
        roster(Run(spark, landing, settings).feed("report_files"), settings)
    )
