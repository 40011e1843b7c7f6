"""Reports for the KPIs, charts and maps on each topic's page, computed only from the marts.

Reports read a published release rather than the feeds, so rendering a page never scans raw data
and all pages are consistent. If a job with the same name exists, it returns the same rows
directly from the landed feeds.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.errors import UnknownTableError
from townledger.operators.choropleth import with_shading
from townledger.plans.catalog import MartCatalog
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.topics import (
    air,
    bike,
    crime,
    heritage,
    historic,
    housing,
    inspections,
    marriages,
    parks,
    passengers,
    permits,
    rentals,
    requests,
    river,
    transit,
    trees,
    weather,
)


@dataclass(frozen=True)
class Reports:
    """Reports over a single mart release, accessible by name or through SQL."""

    marts: MartCatalog
    settings: Settings = DEFAULTS

    def __getitem__(self, name: str) -> DataFrame:
        if name not in REPORTS:
            raise UnknownTableError(f"{name!r} is not a report")
        return REPORTS[name](self)

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the named marts and reports (all by default) as temporary views."""

        def register_view(name: str) -> None:
            df = self[name] if name in REPORTS else self.marts.open(name).rows
            df.createOrReplaceTempView(name)

        run_concurrently(
            self.marts.spark, register_view, self._names() if names is None else names
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the marts and reports. Other statement types are rejected."""
        self.register_views(self._names() & set(re.findall(r"\w+", query.lower())))
        # Only queries are valid inside parentheses, so Spark's parser rejects inserts and commands.
        return self.marts.spark.sql(f"({query.strip().removesuffix(';')}\n)")

    def _names(self) -> set[str]:
        return {*self.marts.names, *REPORTS}


Report = Callable[[Reports], DataFrame]


def _make_report(transformation: Callable[..., DataFrame], *marts: str) -> Report:
    return lambda reports: transformation(*(reports.marts[name] for name in marts))


def _make_projection_report(mart: str, *columns: str) -> Report:
    return _make_report(lambda df: df.select(*columns), mart)


def _make_point_report(mart: str) -> Report:
    return _make_report(
        lambda df: df.filter("has_valid_point").drop("has_valid_point"), mart
    )


def _make_choropleth_report(mart: str, column: str, layer: str) -> Report:
    return _make_report(
        lambda df: with_shading(df.filter(F.col(column) == layer).drop(column)), mart
    )


def _bike_kpis(reports: Reports) -> DataFrame:
    marts = reports.marts
    return bike.compute_kpis(
        marts["bike_by_facility"], marts["bike_by_year"], reports.settings
    )


REPORTS: dict[str, Report] = {
    "air_kpis": _make_report(air.headlines, "air_monthly", "air_unhealthy_days"),
    "bike_kpis": _bike_kpis,
    "crime_choropleth": _make_choropleth_report("topic_choropleths", "topic", "crime"),
    "crime_kpis": _make_report(crime.headlines, "crime_by_type"),
    "crime_top_offense_groups": _make_report(crime.top_offense_groups, "crime_by_type"),
    "graffiti_choropleth": _make_choropleth_report(
        "requests_choropleth", "request_type", "Graffiti"
    ),
    "heritage_by_species": _make_report(heritage.by_species, "heritage_breakdowns"),
    "heritage_by_year": _make_report(heritage.by_year, "heritage_breakdowns"),
    "heritage_map": _make_report(heritage.map_points, "heritage_trees_load"),
    "heritage_top_species": _make_report(heritage.top_species, "heritage_breakdowns"),
    "historic_by_decade": _make_report(historic.by_decade, "historic_breakdowns"),
    "historic_by_rank": _make_report(historic.by_rank, "historic_breakdowns"),
    "historic_by_style": _make_report(historic.by_style, "historic_breakdowns"),
    "historic_choropleth": _make_choropleth_report(
        "topic_choropleths", "topic", "historic"
    ),
    "historic_summary": _make_report(historic.summary, "historic_breakdowns"),
    "historic_top_styles": _make_report(historic.top_styles, "historic_breakdowns"),
    "housing_by_type": _make_report(housing.by_type, "housing_breakdowns"),
    "housing_by_year": _make_report(housing.by_year, "housing_breakdowns"),
    "housing_map": _make_report(housing.map_points, "housing_load"),
    "housing_summary": _make_report(housing.summary, "housing_breakdowns"),
    "inspections_current_scores": _make_report(
        inspections.current_scores, "inspections_latest"
    ),
    "marriages_latest_peak": _make_report(marriages.latest_and_peak, "marriages_load"),
    "parks_by_size": _make_report(parks.by_size, "parks_load"),
    "parks_kpis": _make_report(parks.headlines, "parks_load"),
    "parks_map": _make_point_report("parks_load"),
    "passengers_peak_drop": _make_report(passengers.peak_and_drop, "passengers_annual"),
    "permits_choropleth": _make_choropleth_report(
        "topic_choropleths", "topic", "permits"
    ),
    "permits_kpis": _make_report(permits.headlines, "permits_monthly"),
    "permits_top_work_classes": _make_report(
        permits.top_work_classes, "permits_by_work_class"
    ),
    "pothole_choropleth": _make_choropleth_report(
        "requests_choropleth", "request_type", "Pothole"
    ),
    "rentals_breakdown": _make_report(rentals.breakdown, "rentals_load"),
    "rentals_map": _make_point_report("rentals_load"),
    "requests_map_gap": _make_report(
        requests.published_map_gap, "requests_summary", "requests_choropleth"
    ),
    "river_records": _make_report(river.records, "river_load"),
    "river_seasonal": _make_report(river.by_season, "river_load"),
    "transit_busiest_routes": _make_report(
        transit.busiest_routes, "transit_route_frequency"
    ),
    "transit_by_mode": _make_projection_report(
        "transit_network_summary", "feed", "mode", "route_count"
    ),
    "transit_routes": _make_projection_report(
        "transit_route_frequency", *transit.ROUTE_COLUMNS
    ),
    "transit_summary": _make_report(transit.agency_totals, "transit_network_summary"),
    "trees_choropleth": _make_choropleth_report("topic_choropleths", "topic", "trees"),
    "trees_top_species": _make_report(trees.top_species, "trees_by_species"),
    "weather_records": _make_report(weather.records, "weather_annual"),
}
