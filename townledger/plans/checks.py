"""Data-quality checks that a mart release must pass."""

from pyspark.sql import DataFrame, SparkSession

from townledger.operators.quality import (
    Suite,
    accepted_values,
    key,
    not_null,
    run_suite,
    summarize,
    unique,
)
from townledger.plans.models import Models
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.topics import air, inspections, maps, permits, requests

RESULTS_TABLE = "test_results"

RELEASE_CHECKS: Suite = {
    "requests_load": (
        *key("request_id", within=["request_type"]),
        not_null("status"),
        accepted_values("status", ["Open", "Closed"]),
    ),
    "permits_monthly": permits.MONTHLY_CHECKS,
    "inspections_monthly": inspections.MONTHLY_CHECKS,
    "bike_by_year": key("year_built"),
    "transit_route_frequency": key("route_id", within=["feed"]),
    "transit_stops_map": key("stop_id", within=["feed"]),
    "marriages_load": key("year", within=["publisher", "county"]),
    "crime_monthly": (not_null("month"), not_null("crime_against")),
    "air_unhealthy_days": (
        not_null("year"),
        not_null("pollutant"),
        accepted_values("pollutant", air.POLLUTANTS),
    ),
}

# Checks on the grain and key metrics of the other marts. They hold by construction for any
# non-empty input, so they mainly catch code regressions rather than bad data.
GRAIN_CHECKS: Suite = {
    "permits_by_work_class": key("work_class"),
    "crime_by_type": key("offense_group", within=["crime_against"]),
    "crime_hour_weekday": key("reported_hour", within=["reported_weekday"]),
    "requests_summary": (
        *key("request_type"),
        accepted_values("request_type", requests.REQUEST_TYPES),
    ),
    "requests_monthly": (
        *key("month", within=["request_type"]),
        not_null("request_type"),
    ),
    "graffiti_resolution": key("resolution"),
    "air_monthly": key("month", within=["pollutant"]),
    "weather_annual": key("year", within=["station"]),
    "weather_climatology": key("month_num", within=["station"]),
    "river_monthly": key("month", within=["site_no"]),
    "inspections_latest": (unique("permit_id"), *key("inspection_id")),
    "passengers_annual": key("year", within=["airport"]),
    "growth_boundary_load": (not_null("area_sqmi"), not_null("boundary_json")),
    "transit_network_summary": (*key("mode", within=["feed"]), not_null("total_stops")),
    "trees_summary": (not_null("total_trees"),),
    "heritage_breakdowns": key("label", within=["breakdown"]),
    "heritage_summary": (not_null("total_trees"),),
    "historic_breakdowns": key("label", within=["breakdown"]),
    "housing_breakdowns": key("label", within=["breakdown"]),
    "bike_by_facility": key("facility"),
}

ALL_CHECKS: Suite = {
    **RELEASE_CHECKS,
    **GRAIN_CHECKS,
    "topic_choropleths": maps.MAP_CHECKS,
    "requests_choropleth": maps.MAP_CHECKS,
}


def quality_test_report(
    spark: SparkSession,
    landing: str,
    settings: Settings = DEFAULTS,
    suite: Suite = RELEASE_CHECKS,
) -> DataFrame:
    """Check models computed from the landed feeds, without a build, and publish the results."""
    run = Run(spark, landing, settings)
    return run.publish(RESULTS_TABLE, run_suite(spark, Models.landed(run), suite))


def quality_test_summary(
    spark: SparkSession,
    landing: str,
    settings: Settings = DEFAULTS,
    suite: Suite = RELEASE_CHECKS,
) -> DataFrame:
    """Count passed and failed checks, by test type and overall."""
    return summarize(quality_test_report(spark, landing, settings, suite))


def mart_grain_report(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the grain of marts not covered by the release checks, and publish the results."""
    run = Run(spark, landing, settings)
    return run.publish(
        "grain_results", run_suite(spark, Models.landed(run), GRAIN_CHECKS)
    )
