"""Bike network mileage by facility type and construction year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townledger.functions.numbers import number, rounded_sum, whole_number
from townledger.functions.text import fill_null
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    NO_GEOMETRY,
    Pages,
    ValidatingPages,
    extract_layer_features,
)
from townledger.storage.scratch import materialize

LAYER = "bike_network"
FIRST_YEAR = 1970
RECENT_YEARS = 10

_ATTRIBUTES = [
    "SegmentName",
    "Status",
    "Facility",
    "YearBuilt",
    "YearRetired",
    "LengthMiles",
]


def segments(pages: Pages) -> DataFrame:
    """Parse all bike network segments, including retired ones."""
    return extract_layer_features(pages, LAYER, _ATTRIBUTES, NO_GEOMETRY).select(
        "page_id",
        "feature_no",
        F.col("SegmentName").alias("segment_name"),
        F.col("Status").alias("status"),
        F.col("Facility").alias("facility"),
        whole_number(F.col("YearBuilt")).alias("year_built"),
        whole_number(F.col("YearRetired")).alias("year_retired"),
        number(F.col("LengthMiles")).alias("length_miles"),
    )


def by_year(segments: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate in-service mileage by construction year, with a running total."""
    # The window input has one row per year. Values are already rounded to tenths of a mile,
    # so the running total has no rounding ties.
    running_total = F.sum("miles_built").over(Window.orderBy("year_built"))
    return (
        _filter_in_service(segments)
        .filter(F.col("year_built").between(FIRST_YEAR, settings.built_at_local.year))
        .groupBy("year_built")
        .agg(
            rounded_sum("length_miles", 1).alias("miles_built"),
            F.count("*").alias("segments"),
        )
        .withColumn("cumulative_miles", F.round(running_total, 1))
    )


def by_facility(segments: DataFrame) -> DataFrame:
    """Aggregate in-service mileage and segment counts by facility type."""
    return (
        _filter_in_service(segments)
        .groupBy(fill_null("facility").alias("facility"))
        .agg(
            rounded_sum("length_miles", 1).alias("miles"),
            F.count("*").alias("segments"),
        )
    )


def compute_kpis(
    facility_totals: DataFrame, yearly_totals: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row with network totals, the latest construction year and recently added miles."""
    is_recent = F.col("year_built") >= settings.built_at_local.year - RECENT_YEARS
    growth = yearly_totals.select(
        "year_built", F.when(is_recent, F.col("miles_built")).alias("recent_miles")
    )
    return facility_totals.unionByName(growth, allowMissingColumns=True).agg(
        rounded_sum("miles", 1).alias("miles"),
        F.sum("segments").alias("segments"),
        F.max("year_built").alias("newest_year"),
        rounded_sum("recent_miles", 1).alias("recent_miles"),
    )


def _filter_in_service(segments: DataFrame) -> DataFrame:
    return segments.filter(
        F.col("year_retired").isNull() & F.col("length_miles").isNotNull()
    )


def bike_by_year(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish annual network growth through the year of the run and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    growth = by_year(segments(pages), settings)
    return run.mart("bike_by_year", growth, invalid_pages=pages.invalid[LAYER])


def bike_by_facility(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish network mileage by facility type."""
    run = Run(spark, landing, settings)
    return run.mart("bike_by_facility", by_facility(segments(run.feed("layer_pages"))))


def bike_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return KPIs for network size and recent growth."""
    network = materialize(segments(Run(spark, landing, settings).feed("layer_pages")))
    return compute_kpis(by_facility(network), by_year(network, settings), settings)
