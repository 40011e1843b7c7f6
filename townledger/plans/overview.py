"""Overview page tiles, with one headline KPI per warehouse topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.operators.frames import TableProvider, union_all
from townledger.plans.models import Models
from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.storage.scratch import materialize_each
from townledger.topics import heritage, transit

BUILT = "built"
NATURAL = "natural"
EVERYDAY = "everyday"


@dataclass(frozen=True)
class Tile:
    """Definition of a topic's KPI tile on the overview page.

    ``value`` and ``detail`` are SQL aggregates over ``mart``, evaluated after the optional
    ``prepare`` transformation. ``detail`` fills the ``%`` placeholder in ``caption``.
    """

    title: str
    theme: str
    mart: str
    value: str
    caption: str
    detail: str = "NULL"
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def row(self, topic: str, marts: TableProvider) -> DataFrame:
        """Aggregate the mart into a single row of topic, title, theme, value and caption."""
        df = self.prepare(marts[self.mart]) if self.prepare else marts[self.mart]
        return df.agg(
            F.lit(topic).alias("topic"),
            F.lit(self.title).alias("title"),
            F.lit(self.theme).alias("theme"),
            F.expr(f"double({self.value})").alias("value"),
            F.format_string(self.caption, F.expr(f"double({self.detail})")).alias(
                "caption"
            ),
        )


def _yearly_total(
    column: str, condition: str = "true"
) -> Callable[[DataFrame], DataFrame]:
    return (
        lambda df: df.filter(condition)
        .groupBy("year")
        .agg(F.sum(column).alias("total"))
    )


TILES = {
    "permits": Tile(
        "Building permits",
        BUILT,
        "permits_monthly",
        "sum(permit_count)",
        "permits worth $%,.0f",
        "sum(total_valuation)",
    ),
    "parks": Tile(
        "Parks", NATURAL, "parks_load", "count(*)", "parks on %,.0f acres", "sum(acres)"
    ),
    "crime": Tile(
        "Crime",
        EVERYDAY,
        "crime_by_type",
        "coalesce(sum(offense_count), 0)",
        "reported offenses",
    ),
    "rentals": Tile(
        "Short-term rentals", BUILT, "rentals_load", "count(*)", "rental permits"
    ),
    "inspections": Tile(
        "Food inspections",
        EVERYDAY,
        "inspections_monthly",
        "try_divide(sum(avg_score * scored), sum(scored))",
        "mean sanitation score",
    ),
    "river": Tile(
        "River", NATURAL, "river_monthly", "avg(avg_cfs)", "cubic feet per second"
    ),
    "weather": Tile(
        "Weather",
        NATURAL,
        "weather_annual",
        "avg(total_precip_in)",
        "inches of rain a year",
    ),
    "air": Tile(
        "Air quality",
        NATURAL,
        "air_unhealthy_days",
        "max_by(total, year)",
        "unhealthy days in %.0f, counted per pollutant",
        "max(year)",
        _yearly_total("unhealthy_days"),
    ),
    "trees": Tile(
        "Trees",
        NATURAL,
        "trees_summary",
        "max(total_trees)",
        "trees with benefits of $%,.0f a year",
        "max(annual_benefits_usd)",
    ),
    "bike": Tile(
        "Bike network",
        BUILT,
        "bike_by_year",
        "max_by(cumulative_miles, year_built)",
        "miles of bikeway with a known year",
    ),
    "passengers": Tile(
        "Air travel",
        EVERYDAY,
        "passengers_annual",
        "max_by(total, year)",
        "international passengers in %.0f",
        "max(year)",
        _yearly_total("passengers", "months_reported = 12"),
    ),
    "marriages": Tile(
        "Marriages",
        EVERYDAY,
        "marriages_load",
        "max_by(total, year)",
        "marriages in %.0f",
        "max(year)",
        _yearly_total("total", "not preliminary"),
    ),
    "boundary": Tile(
        "Growth boundary",
        BUILT,
        "growth_boundary_load",
        "max(area_sqmi)",
        "square miles inside",
    ),
    "transit": Tile(
        "Transit",
        BUILT,
        "transit_network_summary",
        "coalesce(sum(total_stops), 0)",
        "stops on %,.0f routes",
        "sum(total_routes)",
        transit.agency_totals,
    ),
    "housing": Tile(
        "Affordable housing",
        BUILT,
        "housing_load",
        "sum(regulated_units)",
        "regulated units in %,.0f projects",
        "count(*)",
    ),
    "heritage": Tile(
        "Heritage trees",
        NATURAL,
        "heritage_trees_load",
        "count(*)",
        "trees designated since %.0f",
        f"min(year_designated) FILTER (WHERE year_designated > {heritage.PLACEHOLDER_YEAR})",
    ),
    "historic": Tile(
        "Historic resources",
        BUILT,
        "historic_breakdowns",
        "coalesce(sum(resources), 0)",
        "resources, the oldest from %.0f",
        "min(oldest_year)",
        lambda df: df.filter("breakdown = 'all'"),
    ),
    "requests": Tile(
        "Service requests",
        EVERYDAY,
        "requests_summary",
        "coalesce(sum(total_requests), 0)",
        "graffiti and pothole reports",
    ),
}


def build_tiles(
    spark: SparkSession,
    marts: TableProvider,
    theme: str | None = None,
    search_term: str = "",
) -> DataFrame:
    """Build the overview tiles, optionally filtered by ``theme`` and ``search_term``.

    The search is a case-insensitive substring match on the title and caption. ``marts`` can be
    the catalog of a published release or the models built from landed feeds.
    """
    topics = [topic for topic, tile in TILES.items() if theme in (None, tile.theme)]
    if not topics:
        raise ValueError(
            f"theme must be {BUILT}, {NATURAL} or {EVERYDAY}, not {theme!r}"
        )
    dfs_by_topic = run_concurrently(
        spark, lambda topic: TILES[topic].row(topic, marts), topics
    )
    tiles_df = union_all(dfs_by_topic.values())
    if search_term := search_term.strip().lower():
        return tiles_df.filter(
            F.lower(F.concat_ws(" ", "title", "caption")).contains(search_term)
        )
    return tiles_df


def _build_tiles_from_landing(run: Run, *columns: str) -> DataFrame:
    models = Models.landed(run)

    def build_tile(topic: str) -> DataFrame:
        return TILES[topic].row(topic, models).select(*columns)

    return materialize_each(run.spark, build_tile, TILES)


def overview_tiles(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each topic's title, theme, KPI and caption, computed directly from landed feeds."""
    return _build_tiles_from_landing(Run(spark, landing, settings), "*")


def overview_headlines(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each topic's headline KPI, computed directly from landed feeds."""
    return _build_tiles_from_landing(Run(spark, landing, settings), "topic", "value")
