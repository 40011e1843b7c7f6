"""Neighborhood choropleths for topics with too many points to plot individually."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.operators.choropleth import count_on_polygons
from townledger.operators.frames import union_with_labels
from townledger.operators.polygons import index_polygons
from townledger.operators.quality import not_null
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import extract_layer_features, point_columns
from townledger.topics import crime, permits
from townledger.topics.boundaries import load_neighborhoods

MAP_CHECKS = (not_null("neighborhood"), not_null("boundary_json"), not_null("n"))


def build_topic_layers(
    tagged_dfs: Mapping[str, DataFrame], polygons: DataFrame
) -> DataFrame:
    """Count rows per topic and polygon. Rows must already be tagged with their neighborhood."""
    return count_on_polygons(
        polygons, union_with_labels(tagged_dfs, "topic", "hood_name"), topic=tagged_dfs
    )


def topic_choropleths(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish zero-filled choropleths of offenses, permits, historic resources and trees."""
    run = Run(spark, landing, settings)
    pages = run.feed("layer_pages")
    polygons = load_neighborhoods(run)
    offenses = crime.offenses(
        crime.normalize_reports(run.feed("crime_reports")), settings
    )
    unweighted_points = {
        "permits": permits.parse_permits(run.feed("building_permits"), settings),
        "historic": extract_layer_features(pages, "historic", []).select(
            point_columns()
        ),
        "trees": extract_layer_features(pages, "trees", []).select(point_columns()),
    }
    sources = {"crime": crime.by_block(offenses)} | {
        topic: df.withColumn("weight", F.lit(1))
        for topic, df in unweighted_points.items()
    }
    points = union_with_labels(sources, "topic", "weight", "longitude", "latitude")
    layers = count_on_polygons(
        polygons, index_polygons(polygons).tag(points), topic=sources
    )
    return run.mart("topic_choropleths", layers, MAP_CHECKS)
