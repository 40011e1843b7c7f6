"""Spatial join of trees, offenses and service requests to park polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.operators.frames import union_with_labels
from townledger.operators.polygons import BROADCAST_LIMIT_BYTES, index_polygons
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    POINT_OR_POLYGON_SCHEMA,
    extract_layer_features,
    point_columns,
)
from townledger.storage.scratch import materialize
from townledger.topics import crime, requests

POINT_TYPES = ("trees", "offenses", "requests")
_PARK_KEY = ["page_id", "feature_no"]


def extract_park_polygons(pages: DataFrame) -> DataFrame:
    """Extract the first ring of each named park, skipping parks without rings."""
    return (
        extract_layer_features(pages, "parks", ["NAME"], POINT_OR_POLYGON_SCHEMA)
        .filter(F.col("NAME").isNotNull() & (F.array_size("geometry.rings") > 0))
        .select(
            *_PARK_KEY,
            F.col("NAME").alias("name"),
            F.get("geometry.rings", 0).alias("ring"),
        )
    )


def load_points(run: Run) -> DataFrame:
    """Union trees, offenses and requests, with each row's ``kind``, source ID and coordinates."""
    trees = extract_layer_features(run.feed("layer_pages"), "trees", ["OBJECTID"])
    offenses = crime.offenses(
        crime.normalize_reports(run.feed("crime_reports")), run.settings
    )
    service_requests = requests.filter_past_requests(
        requests.filter_valid_requests(requests.load_unified_requests(run)),
        run.settings,
    )
    sources_with_keys = [
        (trees.select(*_PARK_KEY, *point_columns()), _PARK_KEY),
        (offenses, ["layer", "objectid"]),
        (service_requests, ["request_type", "request_id"]),
    ]
    points_by_type = {
        point_type: df.withColumn("point_id", F.concat_ws(":", *key_columns))
        for point_type, (df, key_columns) in zip(
            POINT_TYPES, sources_with_keys, strict=True
        )
    }
    return union_with_labels(
        points_by_type, "kind", "point_id", "longitude", "latitude"
    )


def tag_points_with_park(
    points: DataFrame, parks: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add the ``page_id`` and ``feature_no`` of the first park containing each point, or nulls."""
    # Deduplicate parks with identical rings, since only the first can be assigned a point.
    deduped_parks = parks.groupBy("ring").agg(F.min(F.struct(*_PARK_KEY)).alias("park"))
    sorted_parks = deduped_parks.select("park.*", "ring").orderBy(*_PARK_KEY)
    polygons = sorted_parks.select(
        F.monotonically_increasing_id().alias("feature_id"),
        F.concat_ws(":", *_PARK_KEY).alias("name"),
        "ring",
    )
    tagged_points = index_polygons(materialize(polygons), broadcast_limit).tag(
        points, "park"
    )
    return tagged_points.select(
        *points.columns,
        F.substring_index("park", ":", 1).cast("bigint").alias("page_id"),
        F.substring_index("park", ":", -1).cast("int").alias("feature_no"),
    )


def count_points_by_park(tagged_points: DataFrame, parks: DataFrame) -> DataFrame:
    """Count points of each type per park, including parks with no points."""
    count_aggs = (
        F.count_if(F.col("kind") == point_type).alias(point_type)
        for point_type in POINT_TYPES
    )
    counts = tagged_points.dropna(subset="page_id").groupBy(*_PARK_KEY).agg(*count_aggs)
    return (
        parks.drop("ring").join(counts, _PARK_KEY, "left").fillna(0, list(POINT_TYPES))
    )


def park_point_counts(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish every tree, offense and request tagged with its park, and return counts per park."""
    run = Run(spark, landing, settings)
    parks = materialize(extract_park_polygons(run.feed("layer_pages")))
    return count_points_by_park(
        run.publish("park_points", tag_points_with_park(load_points(run), parks)), parks
    )
