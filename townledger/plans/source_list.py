"""Catalog of the warehouse's documented sources, with provenance from the latest build."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from townledger.operators.frames import constant_rows
from townledger.operators.quality import fail_on_invalid_rows
from townledger.plans.provenance import topic_freshness
from townledger.plans.raw_build import warehouse_raw_build
from townledger.settings import DEFAULTS, City, Settings

# The name, overview topic and grain of each raw table.
SOURCES = (
    ("neighborhoods", "maps", "a named neighborhood polygon"),
    ("ugb", "boundary", "the urban growth boundary"),
    ("building_permits", "permits", "a residential building permit"),
    ("housing", "housing", "a regulated affordable-housing project"),
    ("short_term_rentals", "rentals", "a short-term rental permit"),
    ("historic", "historic", "a historic building or place"),
    ("bike_network", "bike", "a segment of bikeway"),
    ("transit_routes", "transit", "a route of an agency"),
    ("transit_stops", "transit", "a stop, station or entrance"),
    ("transit_trips", "transit", "a scheduled trip"),
    ("transit_calendar", "transit", "a service period"),
    ("parks", "parks", "a park"),
    ("trees", "trees", "an inventoried tree"),
    ("heritage_trees", "heritage", "a tree that was ever designated"),
    ("river", "river", "a gauge's discharge on one day"),
    ("weather", "weather", "a station's weather on one day"),
    ("air_quality", "air", "a monitor's reading of one parameter on one day"),
    ("crime", "crime", "a reported offense"),
    (
        "service_requests",
        "requests",
        "a delivery of a graffiti ticket or pothole report",
    ),
    ("restaurant_inspections", "inspections", "a health inspection"),
    ("tourism", "passengers", "an airport's international passengers in one month"),
    ("marriage", "marriages", "a county's marriages in one yearly sheet"),
)
ATTRIBUTION_COLUMNS = ("publisher", "coverage", "license", "url")


def documented_sources(provenance_df: DataFrame) -> DataFrame:
    """Return each documented source with its provenance; fail if a loaded table is undocumented."""
    catalog_df = constant_rows(
        provenance_df.sparkSession,
        [(position, *source) for position, source in enumerate(SOURCES, start=1)],
        "catalog_order int, table_name string, topic string, grain string",
    )
    undocumented_df = provenance_df.select("table_name").join(
        catalog_df, "table_name", "left_anti"
    )
    fail_on_invalid_rows(undocumented_df, "raw tables are not documented")
    return catalog_df.join(provenance_df, "table_name", "left")


def with_attributions(sources_df: DataFrame, city: City) -> DataFrame:
    """Add each source's publisher and license details, as most open-data licenses require."""
    attributions_df = constant_rows(
        sources_df.sparkSession,
        [
            (name, *map(metadata.get, ATTRIBUTION_COLUMNS))
            for name, metadata in city.attributions.items()
        ],
        ", ".join(
            f"{column} string" for column in ("table_name", *ATTRIBUTION_COLUMNS)
        ),
    )
    return sources_df.join(attributions_df, "table_name", "left")


def summarize_freshness(provenance_df: DataFrame) -> DataFrame:
    """Summarize data freshness per topic, plus an ``all`` topic for the build-level banner."""
    tables_by_topic = defaultdict(list)
    for table, topic, _ in SOURCES:
        tables_by_topic[topic].append(table)
        tables_by_topic["all"].append(table)
    return topic_freshness(provenance_df, tables_by_topic)


def warehouse_sources(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the raw build and return each documented source with its row count and freshness."""
    return documented_sources(warehouse_raw_build(spark, landing, settings))
