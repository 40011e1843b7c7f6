"""Public transit routes, stops and scheduled service by agency."""

from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import compact_date
from townledger.functions.numbers import number, whole_number
from townledger.functions.text import fill_null
from townledger.operators.frames import union_all, union_with_labels, with_computed_once
from townledger.operators.ranking import top_n_per_key
from townledger.run import Run, warn_if_quarantined
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.sources.schedules import (
    DAY_FLAGS,
    SCHEDULE_FILES,
    select_fetches,
    validate_fetches,
    parse_schedule_table,
    unusable_fetches,
)
from townledger.storage.releases import Dataset
from townledger.storage.scratch import materialize

# Maps each day type to its representative day of the week.
DAY_TYPES = {"weekday": "wednesday", "saturday": "saturday", "sunday": "sunday"}
BUSIEST_ROUTES = 20
ROUTE_COLUMNS = (
    "feed",
    "route_id",
    "route_short_name",
    "route_long_name",
    "mode",
    "route_color",
)


class ScheduleTables:
    """Provides a run's GTFS tables by name. Fetches are validated once, on first access."""

    def __init__(self, run: Run):
        self._run = run
        self._chosen: DataFrame | None = None
        self._choosing = Lock()

    def __getitem__(self, table_name: str) -> DataFrame:
        files = self._run.feed("transit_files")
        with self._choosing:
            if self._chosen is None:
                self._chosen = materialize(select_fetches(validate_fetches(files)))
        return parse_schedule_table(files, self._chosen, table_name)


def add_route_mode(routes: DataFrame, settings: Settings) -> DataFrame:
    """Replace each route's GTFS route type with the city's name for that mode."""
    mode = F.get(
        F.lit(list(settings.city.transit_modes)), whole_number(F.col("route_type"))
    )
    return routes.withColumn("mode", fill_null(mode, "Other")).select(*ROUTE_COLUMNS)


def filter_boardable_stops(stops: DataFrame) -> DataFrame:
    """Return boardable stops that have coordinates, excluding parent stations and entrances."""
    platforms = stops.filter(
        F.coalesce(whole_number(F.col("location_type")), F.lit(0)) == 0
    )
    with_coordinates = with_computed_once(
        platforms.select("feed", "stop_id", "stop_name", "stop_lon", "stop_lat"),
        longitude=number(F.col("stop_lon")),
        latitude=number(F.col("stop_lat")),
    )
    return with_coordinates.dropna(subset=["longitude", "latitude"]).drop(
        "stop_lon", "stop_lat"
    )


def parse_service_periods(calendar: DataFrame) -> DataFrame:
    """Parse the calendar's day-of-week flags as booleans and its start and end as dates."""
    day_flags = {day: F.col(day) == "1" for day in DAY_FLAGS}
    date_bounds = {
        bound: compact_date(F.col(bound)) for bound in ("start_date", "end_date")
    }
    return calendar.withColumns(day_flags | date_bounds)


def build_network_summary(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Count routes per agency and mode, adding the agency's route, stop and mode totals."""
    route_counts = routes.groupBy("feed", "mode").count()
    stop_counts = (
        stops.groupBy("feed").count().withColumn("mode", F.lit(None).cast("string"))
    )
    has_mode = F.col("mode").isNotNull()
    mode_count = F.struct("mode", F.col("count").alias("route_count"))
    return (
        union_all([route_counts, stop_counts])
        .groupBy("feed")
        .agg(
            # The list is bounded: at most one entry per configured mode, plus "Other".
            F.collect_list(F.when(has_mode, mode_count)).alias("modes"),
            F.sum(F.when(has_mode, F.col("count"))).alias("total_routes"),
            F.sum(F.when(has_mode, 0).otherwise(F.col("count"))).alias("total_stops"),
            F.count("mode").alias("total_modes"),
        )
        .select("feed", F.inline("modes"), "total_routes", "total_stops", "total_modes")
    )


def agency_totals(network: DataFrame) -> DataFrame:
    """Deduplicate ``build_network_summary`` output to one row of totals per agency."""
    return network.select(
        "feed", "total_routes", "total_stops", "total_modes"
    ).distinct()


def compute_route_frequency(
    routes: DataFrame, trips: DataFrame, periods: DataFrame, build_date: date
) -> DataFrame:
    """Return each route's Wednesday, Saturday and Sunday trip counts and their reference dates.

    Schedules list trips for multiple service periods, so summing all "weekday" trips would
    overcount a route's service. Trips are instead counted on specific dates in the week starting
    at ``build_date``, falling back to the nearest week that the agency's schedule covers.
    """
    week_start = F.least(
        F.greatest(F.lit(build_date), F.min("start_date")),
        F.date_sub(F.max("end_date"), 6),
    )
    date_aggs, service_aggs, trip_aggs = [], [], []
    for day_type, weekday in DAY_TYPES.items():
        date_aggs.append(
            F.next_day(F.date_sub(week_start, 1), weekday).alias(f"{day_type}_date")
        )
        in_period = F.col(f"{day_type}_date").between(
            F.col("start_date"), F.col("end_date")
        )
        service_aggs.append(F.count_if(in_period & F.col(weekday)).alias(day_type))
        trip_aggs.append(
            F.sum(F.col("count") * F.col(day_type)).alias(f"{day_type}_trips")
        )
    # Materialize so the dates are computed once and joins skewed by a large agency can be split.
    reference_dates = materialize(periods.groupBy("feed").agg(*date_aggs))
    services = (
        periods.join(reference_dates, "feed")
        .groupBy("feed", "service_id")
        .agg(*service_aggs)
    )
    trips_per_route = (
        trips.groupBy("feed", "service_id", "route_id")
        .count()
        .join(services, ["feed", "service_id"])
        .groupBy("feed", "route_id")
        .agg(*trip_aggs)
    )
    trip_columns = [f"{day_type}_trips" for day_type in DAY_TYPES]
    return (
        routes.join(trips_per_route, ["feed", "route_id"], "left")
        .join(reference_dates, "feed")
        .select(
            *routes.columns,
            *(
                F.coalesce(name, F.lit(0)).cast("int").alias(name)
                for name in trip_columns
            ),
            *(f"{day_type}_date" for day_type in DAY_TYPES),
        )
    )


def busiest_routes(frequency: DataFrame) -> DataFrame:
    """Return the top routes by trips per agency and day type, with the active route count."""
    day_structs = [
        F.struct(
            F.lit(day_type).alias("day_type"),
            F.col(f"{day_type}_trips").alias("trips"),
            F.col(f"{day_type}_date").alias("ref_date"),
        )
        for day_type in DAY_TYPES
    ]
    route_name = F.coalesce("route_short_name", "route_long_name").alias("route")
    active_routes = frequency.select(
        "feed", "route_id", route_name, F.inline(F.array(*day_structs))
    ).filter(F.col("trips") > 0)
    group_keys = ["feed", "day_type"]
    return (
        top_n_per_key(
            active_routes,
            group_keys,
            [F.desc("trips"), "route_id", F.asc_nulls_last("route")],
            BUSIEST_ROUTES,
        )
        .join(
            active_routes.groupBy(*group_keys).agg(
                F.count("*").alias("routes_running")
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "place",
            "route_id",
            "route",
            "trips",
            "ref_date",
            "routes_running",
        )
    )


def build_load_report(
    selected_fetches: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Report the row count per feed and table, and whether the data is live, stale or missing."""
    grain = ["feed", "table_name"]
    row_counts = union_with_labels(tables, "table_name", "feed").groupBy(*grain).count()
    return (
        selected_fetches.withColumn("table_name", F.explode(F.lit(list(tables))))
        .join(row_counts, grain, "left")
        .select(*grain, F.col("count").alias("row_count"), "status", "snapshot_as_of")
    )


def _load_route_frequency(run: Run) -> DataFrame:
    schedules = ScheduleTables(run)
    return compute_route_frequency(
        add_route_mode(schedules["transit_routes"], run.settings),
        schedules["transit_trips"],
        parse_service_periods(schedules["transit_calendar"]),
        run.settings.built_at_utc.date(),
    )


def transit_feed_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace the four schedule tables in a single release and return each agency's load status.

    Unusable fetches are quarantined in the same release with their rejection reasons. If no agency
    has a usable fetch, the previous release remains current.
    """
    run = Run(spark, landing, settings)
    files = run.feed("transit_files")
    fetches = materialize(validate_fetches(files))
    selected_fetches = select_fetches(fetches)
    with Dataset(run.warehouse / "transit").draft() as release:

        def write_table(table_name: str) -> DataFrame:
            return release.write(
                table_name,
                parse_schedule_table(files, selected_fetches, table_name).drop(
                    "snapshot_as_of"
                ),
            )

        written_tables = run_concurrently(spark, write_table, SCHEDULE_FILES)
        quarantined = release.write("unusable_fetches", unusable_fetches(fetches))
        warn_if_quarantined(quarantined, release.folder / "unusable_fetches")
        if not written_tables["transit_routes"].isEmpty():
            release.mark()
    return build_load_report(selected_fetches, written_tables)


def transit_routes(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each agency's list of routes with their modes and colours."""
    run = Run(spark, landing, settings)
    routes = ScheduleTables(run)["transit_routes"]
    return run.mart("transit_routes", add_route_mode(routes, settings))


def transit_stops_map(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each agency's boardable stops for the map."""
    run = Run(spark, landing, settings)
    return run.mart(
        "transit_stops_map",
        filter_boardable_stops(ScheduleTables(run)["transit_stops"]),
    )


def transit_network_summary(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the size of each agency's network by mode."""
    run = Run(spark, landing, settings)
    schedules = ScheduleTables(run)
    routes = add_route_mode(schedules["transit_routes"], settings)
    stops = filter_boardable_stops(schedules["transit_stops"])
    return run.mart("transit_network_summary", build_network_summary(routes, stops))


def transit_route_frequency(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each route's scheduled trip counts for the week of the build."""
    run = Run(spark, landing, settings)
    return run.mart("transit_route_frequency", _load_route_frequency(run))


def transit_busiest_routes(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each agency's busiest weekday, Saturday and Sunday routes."""
    return busiest_routes(
        materialize(_load_route_frequency(Run(spark, landing, settings)))
    )
