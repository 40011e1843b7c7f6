"""Neighborhood polygons for point-in-polygon tagging, and the urban growth boundary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.geometry import (
    LATITUDE,
    LONGITUDE,
    coordinates,
    largest_ring,
    vertex_mean,
)
from townledger.functions.numbers import finite_or_null, rounded_ratio
from townledger.functions.text import strip
from townledger.operators.polygons import PolygonIndex, index_polygons
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings

SQUARE_FEET_PER_SQUARE_MILE = 27878400


def neighborhoods(features: DataFrame) -> DataFrame:
    """Return each named neighborhood polygon with its largest ``ring``; names may repeat."""
    return (
        features.filter(
            (F.col("layer") == "neighborhoods") & (F.array_size("rings") > 0)
        )
        .select(
            "feature_id",
            strip(F.col("name")).alias("name"),
            largest_ring(F.col("rings")).alias("ring"),
        )
        .filter(F.col("name") != "")
    )


def with_outlines(polygons: DataFrame) -> DataFrame:
    """Add each ring as JSON for map clients, along with its vertex count and bounding box."""
    longitudes, latitudes = (
        coordinates(F.col("ring"), axis) for axis in (LONGITUDE, LATITUDE)
    )
    return polygons.select(
        "*",
        *_outline_columns(),
        F.array_min(longitudes).alias("min_lon"),
        F.array_min(latitudes).alias("min_lat"),
        F.array_max(longitudes).alias("max_lon"),
        F.array_max(latitudes).alias("max_lat"),
    )


def growth_boundary(features: DataFrame) -> DataFrame:
    """Return the area, outline and map centre of the first feature in the ``ugb`` layer."""
    square_miles = rounded_ratio(
        finite_or_null(F.col("area")), F.lit(SQUARE_FEET_PER_SQUARE_MILE), 1
    )
    return (
        features.filter(F.col("layer") == "ugb")
        .orderBy("feature_id")
        .limit(1)
        .withColumn("ring", largest_ring(F.col("rings")))
        .select(
            square_miles.alias("area_sqmi"),
            *_outline_columns(),
            vertex_mean(F.col("ring"), LONGITUDE).alias("centre_lon"),
            vertex_mean(F.col("ring"), LATITUDE).alias("centre_lat"),
        )
    )


def _outline_columns() -> list[Column]:
    return [
        F.to_json("ring").alias("boundary_json"),
        F.array_size("ring").alias("vertex_count"),
    ]


def load_neighborhoods(run: Run) -> DataFrame:
    """Read the neighborhood polygons from the run's boundary feed."""
    return neighborhoods(run.feed("boundary_features"))


def build_neighborhood_index(run: Run) -> PolygonIndex:
    """Build the spatial index used to tag points with ``hood_name``."""
    return index_polygons(load_neighborhoods(run))


def neighborhoods_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the named neighborhood rings and their bounding boxes; fail if there are none."""
    run = Run(spark, landing, settings)
    return run.load(
        "neighborhoods", with_outlines(load_neighborhoods(run)).drop("ring")
    )


def growth_boundary_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the urban growth boundary; fail if its layer is empty."""
    run = Run(spark, landing, settings)
    return run.load("ugb", growth_boundary(run.feed("boundary_features")))
