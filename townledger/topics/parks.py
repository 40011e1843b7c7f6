"""Convert park geometries to map markers and summarize park acreage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.geometry import (
    LATITUDE,
    LONGITUDE,
    point_within,
    vertex_mean,
    without_closing_vertex,
)
from townledger.functions.numbers import number, whole_number
from townledger.functions.text import first_match
from townledger.operators.ranking import argmax
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    POINT_OR_POLYGON_SCHEMA,
    Pages,
    ValidatingPages,
    extract_layer_features,
)

# Exclusive upper bound in acres for each size class. Labels sort from smallest to largest.
SIZE_CLASSES = (
    (1, "1 · Pocket (<1 ac)"),
    (10, "2 · Small (1–10 ac)"),
    (50, "3 · Medium (10–50 ac)"),
)
LARGEST_CLASS = "4 · Large (50+ ac)"


def parse_parks(pages: Pages) -> DataFrame:
    """Parse park features, using the point geometry or the first ring's vertex mean as location."""
    features = extract_layer_features(
        pages, "parks", ["PROPERTYID", "NAME", "ACRES"], POINT_OR_POLYGON_SCHEMA
    )
    return features.withColumn(
        "ring", without_closing_vertex(F.get("geometry.rings", 0))
    ).select(
        "page_id",
        "feature_no",
        whole_number(F.col("PROPERTYID"), "bigint").alias("property_id"),
        F.col("NAME").alias("name"),
        number(F.col("ACRES")).alias("acres"),
        _centre_coordinate("x", LONGITUDE).alias("longitude"),
        _centre_coordinate("y", LATITUDE).alias("latitude"),
    )


def build_map_markers(parks: DataFrame, settings: Settings) -> DataFrame:
    """Return named parks with a size class, location validity flag and marker sized by acreage."""
    acres = F.col("acres")
    size_class = first_match(
        [(acres < limit, label) for limit, label in SIZE_CLASSES], LARGEST_CLASS
    )
    return parks.filter(F.col("name").isNotNull()).select(
        "page_id",
        "feature_no",
        "name",
        "acres",
        size_class.alias("size_class"),
        "longitude",
        "latitude",
        point_within(settings.city.longitudes, settings.city.latitudes).alias(
            "has_valid_point"
        ),
        F.when(acres >= 0, 60 + 40 * F.sqrt(acres)).alias("dot_radius"),
    )


def by_size(parks: DataFrame) -> DataFrame:
    """Return the park count, total acreage, largest park and map centre per size class."""
    has_valid_point = F.col("has_valid_point")
    return parks.groupBy("size_class").agg(
        *_count_and_acreage_aggs(),
        F.avg(F.when(has_valid_point, F.col("longitude"))).alias("centre_lon"),
        F.avg(F.when(has_valid_point, F.col("latitude"))).alias("centre_lat"),
    )


def headlines(parks: DataFrame) -> DataFrame:
    """Return a single row with the park count, total acreage and largest park."""
    return parks.agg(*_count_and_acreage_aggs())


def _count_and_acreage_aggs() -> list[Column]:
    return [
        F.count("*").alias("park_count"),
        F.sum("acres").alias("total_acres"),
        argmax("name", F.col("acres")).alias("largest_name"),
        F.max("acres").alias("largest_acres"),
    ]


def _centre_coordinate(field: str, axis: int) -> Column:
    return F.coalesce(
        number(F.col("geometry")[field]), vertex_mean(F.col("ring"), axis)
    )


def _load_map_markers(run: Run) -> DataFrame:
    return build_map_markers(parse_parks(run.feed("layer_pages")), run.settings)


def parks_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load parks as map markers and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    markers = build_map_markers(parse_parks(pages), settings)
    return run.load("parks", markers, invalid_pages=pages.invalid["parks"])


def parks_by_size(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return park counts and acreage per size class."""
    return by_size(_load_map_markers(Run(spark, landing, settings)))


def parks_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with the park count, total acreage and largest park."""
    return headlines(_load_map_markers(Run(spark, landing, settings)))
