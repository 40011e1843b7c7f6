"""Reported offenses by time, type and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import (
    local_date,
    local_hour,
    month_start,
    is_at_or_before,
    to_local_timestamp,
    weekday_name,
)
from townledger.functions.geometry import point_within
from townledger.functions.numbers import nan_to_null
from townledger.functions.text import fill_null
from townledger.operators.choropleth import count_on_polygons, with_shading
from townledger.operators.hotspots import find_dense_areas
from townledger.operators.polygons import index_polygons
from townledger.operators.ranking import top_n
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.scratch import materialize
from townledger.topics.boundaries import load_neighborhoods, build_neighborhood_index

TOP_OFFENSE_GROUPS = 15
HOTSPOT_CELLS_PER_DEGREE = 500
# Maps each KPI column to the offense category it counts.
CATEGORIES = {
    "against_property": "Property",
    "against_persons": "Person",
    "against_society": "Society",
}


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Map reports from all layers to the warehouse schema, including undated reports."""
    return reports.select(
        "objectid",
        "layer",
        F.col("reported_datetime").alias("reported_millis"),
        F.col("category_name").alias("crime_against"),
        F.col("offense_group_description").alias("offense_group"),
        "crime_type",
        nan_to_null("longitude").alias("longitude"),
        nan_to_null("latitude").alias("latitude"),
    )


def offenses(reports: DataFrame, settings: Settings) -> DataFrame:
    """Drop undated and future-dated reports and add date/time columns in the city's time zone."""
    epoch_millis = F.col("reported_millis")
    time_zone = settings.city.time_zone
    reported_date = local_date(epoch_millis, time_zone)
    return reports.filter(
        is_at_or_before(epoch_millis, settings.built_at_local, time_zone)
    ).withColumns(
        {
            "reported_at": to_local_timestamp(epoch_millis, time_zone),
            "reported_date": reported_date,
            "reported_hour": local_hour(epoch_millis, time_zone),
            "reported_weekday": weekday_name(reported_date),
        }
    )


def by_month(offenses: DataFrame) -> DataFrame:
    """Count offenses by local month and category."""
    return _count_offenses(
        offenses, month_start("reported_date").alias("month"), "crime_against"
    )


def by_type(offenses: DataFrame) -> DataFrame:
    """Count offenses by category and offense group."""
    return _count_offenses(
        offenses, "crime_against", fill_null("offense_group").alias("offense_group")
    )


def by_hour_and_weekday(offenses: DataFrame) -> DataFrame:
    """Count offenses by local weekday and hour."""
    return _count_offenses(offenses, "reported_weekday", "reported_hour")


def by_block(offenses: DataFrame) -> DataFrame:
    """Count offenses per location as ``weight``; offenses on the same block share coordinates."""
    return offenses.groupBy("longitude", "latitude").agg(F.count("*").alias("weight"))


def headlines(types: DataFrame) -> DataFrame:
    """Aggregate ``by_type`` output into one row of total and per-category offense counts."""
    count = F.col("offense_count")
    category = F.col("crime_against")
    category_totals = [
        F.sum(F.when(category == label, count)).alias(name)
        for name, label in CATEGORIES.items()
    ]
    return types.agg(F.sum(count).alias("offenses"), *category_totals).fillna(0)


def top_offense_groups(types: DataFrame) -> DataFrame:
    """Return the most reported offense groups in ``by_type`` output, across all categories."""
    group_counts = types.groupBy("offense_group").agg(
        F.sum("offense_count").alias("offense_count")
    )
    return top_n(
        group_counts, [F.desc("offense_count"), "offense_group"], TOP_OFFENSE_GROUPS
    )


def _count_offenses(offenses: DataFrame, *group_keys) -> DataFrame:
    return offenses.groupBy(*group_keys).agg(F.count("*").alias("offense_count"))


def _load_offenses(run: Run) -> DataFrame:
    return offenses(normalize_reports(run.feed("crime_reports")), run.settings)


def crime_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store every report with its neighborhood, and return those dated up to the build time."""
    run = Run(spark, landing, settings)
    tagged_reports = build_neighborhood_index(run).tag(
        normalize_reports(run.feed("crime_reports"))
    )
    return offenses(run.load("crime", tagged_reports), settings).select(
        "objectid",
        "layer",
        "reported_at",
        "reported_date",
        "reported_hour",
        "reported_weekday",
        "crime_against",
        "offense_group",
        "crime_type",
        "hood_name",
        "longitude",
        "latitude",
    )


def crime_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish monthly counts of offenses against persons, property and society."""
    run = Run(spark, landing, settings)
    return run.mart("crime_monthly", by_month(_load_offenses(run)))


def crime_by_type(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish offense counts by category and offense group."""
    run = Run(spark, landing, settings)
    return run.mart("crime_by_type", by_type(_load_offenses(run)))


def crime_hour_weekday(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish offense counts by reported weekday and hour for the heat map."""
    run = Run(spark, landing, settings)
    return run.mart("crime_hour_weekday", by_hour_and_weekday(_load_offenses(run)))


def crime_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row counting all offenses and those against property, persons and society."""
    return headlines(by_type(_load_offenses(Run(spark, landing, settings))))


def crime_top_offense_groups(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most reported offense groups across all categories."""
    return top_offense_groups(by_type(_load_offenses(Run(spark, landing, settings))))


def crime_shaded_map(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offense count and choropleth fill colour for each neighborhood polygon."""
    run = Run(spark, landing, settings)
    polygons = load_neighborhoods(run)
    polygon_counts = count_on_polygons(
        polygons, index_polygons(polygons).tag(by_block(_load_offenses(run)))
    )
    # Shading reads its input twice, so materialize it to avoid repeating the spatial join.
    return with_shading(materialize(polygon_counts.drop("boundary_json")))


def crime_hotspot_areas(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return grid cells with at least the mean offense count, grouped into contiguous areas."""
    in_city = point_within(settings.city.longitudes, settings.city.latitudes)
    points = _load_offenses(Run(spark, landing, settings)).filter(in_city)
    return find_dense_areas(points, HOTSPOT_CELLS_PER_DEGREE).withColumnsRenamed(
        {"points": "offense_count", "area_points": "area_offenses"}
    )
