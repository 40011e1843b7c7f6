"""Regulated affordable housing projects and unit counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import whole_number
from townledger.functions.text import trim_or_default
from townledger.operators.frames import select_breakdown, explode_breakdowns
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    Pages,
    ValidatingPages,
    extract_layer_features,
    point_columns,
)

# Years at or below this value are placeholders for missing data.
PLACEHOLDER_YEAR = 1900

_ATTRIBUTES = [
    "OBJECTID",
    "Project_Name",
    "Total_Unit",
    "Regulated_Units",
    "Building_Type",
    "Year_Complet",
]


def projects(pages: Pages) -> DataFrame:
    """Parse all housing projects into typed columns."""
    return extract_layer_features(pages, "housing", _ATTRIBUTES).select(
        "page_id",
        "feature_no",
        whole_number(F.col("OBJECTID"), "bigint").alias("project_id"),
        F.col("Project_Name").alias("project_name"),
        whole_number(F.col("Total_Unit")).alias("total_units"),
        whole_number(F.col("Regulated_Units")).alias("regulated_units"),
        trim_or_default(F.col("Building_Type"), "Unspecified").alias("building_type"),
        whole_number(F.col("Year_Complet")).alias("year_completed"),
        *point_columns(),
    )


def map_points(projects: DataFrame) -> DataFrame:
    """Select the map columns for projects with non-null coordinates."""
    return projects.dropna(subset=["longitude", "latitude"]).select(
        "project_name", "total_units", "regulated_units", "longitude", "latitude"
    )


def breakdowns(projects: DataFrame) -> DataFrame:
    """Aggregate project and unit counts by building type, by completion year and overall."""
    year = F.col("year_completed")
    exploded_df = explode_breakdowns(
        projects,
        type=F.col("building_type"),
        year=F.when(year > PLACEHOLDER_YEAR, year),
        all=F.lit("all"),
    )
    return exploded_df.groupBy("breakdown", "label").agg(
        F.count("*").alias("projects"),
        F.sum("total_units").alias("total_units"),
        F.sum("regulated_units").alias("regulated_units"),
    )


def by_type(breakdowns: DataFrame) -> DataFrame:
    """Return project and regulated unit counts per building type."""
    return select_breakdown(breakdowns, "type", "building_type").drop("total_units")


def by_year(breakdowns: DataFrame) -> DataFrame:
    """Return project and regulated unit counts per completion year."""
    return select_breakdown(breakdowns, "year", "year", "int").drop("total_units")


def summary(breakdowns: DataFrame) -> DataFrame:
    """Return one row with the total number of projects, units and regulated units."""
    return breakdowns.filter(F.col("breakdown") == "all").select(
        F.col("projects").alias("total_projects"), "total_units", "regulated_units"
    )


def housing_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the projects, publish their map points and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    projects_df = projects(pages)
    stored_df = run.load("housing", projects_df, invalid_pages=pages.invalid["housing"])
    run.mart("housing_map", map_points(stored_df))
    return stored_df


def housing_map(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish only the map points for housing projects."""
    run = Run(spark, landing, settings)
    return run.mart("housing_map", map_points(projects(run.feed("layer_pages"))))


def housing_breakdowns(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish project and unit counts by type and by year, with the overall totals."""
    run = Run(spark, landing, settings)
    return run.mart("housing_breakdowns", breakdowns(projects(run.feed("layer_pages"))))
