"""Table definitions for the three warehouse layers: raw tables, staging views and marts.

This module only defines the tables. Build jobs materialize them, and reports evaluate the same
definitions lazily against the landed feeds.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from townledger.operators.frames import TableProvider
from townledger.run import Run
from townledger.settings import Settings
from townledger.sources.schedules import SCHEDULE_FILES
from townledger.topics import (
    air,
    bike,
    boundaries,
    crime,
    heritage,
    historic,
    housing,
    inspections,
    maps,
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

RAW_TABLES: dict[str, Callable[[Run], DataFrame]] = {
    "neighborhoods": lambda run: boundaries.with_outlines(
        boundaries.load_neighborhoods(run)
    ),
    "crime": lambda run: crime.normalize_reports(run.feed("crime_reports")),
    "building_permits": lambda run: permits.parse_permits_with_labels(
        run.feed("building_permits"), run.settings
    ),
    "service_requests": lambda run: requests.filter_valid_requests(
        requests.load_unified_requests(run)
    ),
    "river": lambda run: river.get_daily_discharge(run.feed("gauge_responses")),
    "trees": lambda run: trees.parse_trees(run.feed("layer_pages")),
    "historic": lambda run: historic.parse_resources(
        run.feed("layer_pages"), run.settings
    ),
    "heritage_trees": lambda run: heritage.parse_heritage_trees(
        run.feed("layer_pages")
    ),
    "housing": lambda run: housing.projects(run.feed("layer_pages")),
    "parks": lambda run: parks.parse_parks(run.feed("layer_pages")),
    "bike_network": lambda run: bike.segments(run.feed("layer_pages")),
    "air_quality": lambda run: air.observations(run.feed("air_daily"), run.settings),
    "weather": lambda run: weather.parse_observation_dates(run.feed("weather_daily")),
    "restaurant_inspections": lambda run: inspections.deduplicate_inspections(
        run.feed("inspection_results")
    ),
    "short_term_rentals": lambda run: rentals.roster(
        run.feed("report_files"), run.settings
    ),
    "marriage": lambda run: marriages.parse_yearly_county_totals(
        run.feed("report_files")
    ),
    "tourism": lambda run: passengers.aggregate_by_month(
        passengers.parse_route_records(run.feed("report_files"))
    ),
    "ugb": lambda run: boundaries.growth_boundary(run.feed("boundary_features")),
}

STAGING: dict[str, Callable[["Models"], DataFrame]] = {
    "crime_load": lambda m: crime.offenses(m.raw["crime"], m.settings),
    "requests_load": lambda m: requests.filter_past_requests(
        m.raw["service_requests"], m.settings
    ),
    "weather_load": lambda m: weather.build_daily_observations(
        m.raw["weather"], m.settings
    ),
    "inspections_load": lambda m: inspections.food_inspections(
        m.raw["restaurant_inspections"]
    ),
    "transit_routes": lambda m: transit.add_route_mode(
        m.raw["transit_routes"], m.settings
    ),
    "transit_calendar": lambda m: transit.parse_service_periods(
        m.raw["transit_calendar"]
    ),
}

MARTS: dict[str, Callable[["Models"], DataFrame]] = {
    "permits_monthly": lambda m: permits.by_month(m.raw["building_permits"]),
    "permits_by_work_class": lambda m: permits.aggregate_by_work_class(
        m.raw["building_permits"]
    ),
    "crime_monthly": lambda m: crime.by_month(m["crime_load"]),
    "crime_by_type": lambda m: crime.by_type(m["crime_load"]),
    "crime_hour_weekday": lambda m: crime.by_hour_and_weekday(m["crime_load"]),
    "topic_choropleths": lambda m: maps.build_topic_layers(
        {
            "crime": m["crime_load"],
            "permits": m.raw["building_permits"],
            "historic": m.raw["historic"],
            "trees": m.raw["trees"],
        },
        m.raw["neighborhoods"],
    ),
    "requests_summary": lambda m: requests.summary(m["requests_load"]),
    "requests_monthly": lambda m: requests.by_month(m["requests_load"]),
    "requests_choropleth": lambda m: requests.build_map_layers(
        m["requests_load"], m.raw["neighborhoods"]
    ),
    "graffiti_resolution": lambda m: requests.aggregate_by_resolution(
        m["requests_load"], m.settings
    ),
    "air_unhealthy_days": lambda m: air.unhealthy_days(m.raw["air_quality"]),
    "air_by_site": lambda m: air.by_site(m.raw["air_quality"]),
    "air_monthly": lambda m: air.by_month(m.raw["air_quality"]),
    "weather_annual": lambda m: weather.by_year(m["weather_load"]),
    "weather_climatology": lambda m: weather.compute_climatology(m["weather_load"]),
    "weather_wettest_days": lambda m: weather.rank_wettest_days(m["weather_load"]),
    "river_load": lambda m: m.raw["river"],
    "river_monthly": lambda m: river.by_month(m.raw["river"]),
    "inspections_latest": lambda m: inspections.latest_per_establishment(
        m["inspections_load"]
    ),
    "inspections_monthly": lambda m: inspections.by_month(m["inspections_load"]),
    "inspections_score_bands": lambda m: inspections.by_score_band(
        m["inspections_load"]
    ),
    "passengers_load": lambda m: m.raw["tourism"],
    "passengers_annual": lambda m: passengers.aggregate_by_year(m.raw["tourism"]),
    "marriages_load": lambda m: m.raw["marriage"],
    "rentals_load": lambda m: m.raw["short_term_rentals"],
    "parks_load": lambda m: parks.build_map_markers(m.raw["parks"], m.settings),
    "growth_boundary_load": lambda m: m.raw["ugb"],
    "transit_route_frequency": lambda m: transit.compute_route_frequency(
        m["transit_routes"],
        m.raw["transit_trips"],
        m["transit_calendar"],
        m.settings.built_at_utc.date(),
    ),
    "transit_network_summary": lambda m: transit.build_network_summary(
        m["transit_routes"], m["transit_stops_map"]
    ),
    "transit_stops_map": lambda m: transit.filter_boardable_stops(
        m.raw["transit_stops"]
    ),
    "trees_by_species": lambda m: trees.aggregate_by_species(m.raw["trees"]),
    "trees_summary": lambda m: trees.summary(m.raw["trees"]),
    "heritage_trees_load": lambda m: heritage.designated(m.raw["heritage_trees"]),
    "heritage_breakdowns": lambda m: heritage.breakdowns(m["heritage_trees_load"]),
    "heritage_summary": lambda m: heritage.summary(m["heritage_trees_load"]),
    "historic_breakdowns": lambda m: historic.breakdowns(m.raw["historic"]),
    "housing_load": lambda m: m.raw["housing"],
    "housing_breakdowns": lambda m: housing.breakdowns(m.raw["housing"]),
    "bike_by_year": lambda m: bike.by_year(m.raw["bike_network"], m.settings),
    "bike_by_facility": lambda m: bike.by_facility(m.raw["bike_network"]),
}


class LandedTables:
    """Raw tables computed from a run's feeds, without materialization or neighborhood tagging."""

    def __init__(self, run: Run):
        self.run = run
        self._schedules = transit.ScheduleTables(run)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._schedules[name]
            if name in SCHEDULE_FILES
            else RAW_TABLES[name](self.run)
        )


@dataclass(frozen=True)
class Models:
    """Staging views and marts derived from a set of raw tables.

    ``used`` tracks lineage by recording each model name accessed, directly or as a dependency.
    """

    raw: TableProvider
    settings: Settings
    used: set[str] = field(default_factory=set)

    @classmethod
    def landed(cls, run: Run) -> "Models":
        """Create models directly from a run's feeds. Neighborhood maps require a raw build."""
        return cls(LandedTables(run), run.settings)

    def __getitem__(self, name: str) -> DataFrame:
        self.used.add(name)
        return (STAGING | MARTS)[name](self)
