"""Inventory of historic buildings and places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import whole_number
from townledger.functions.text import trim_or_default
from townledger.operators.frames import select_breakdown, explode_breakdowns
from townledger.operators.ranking import top_n
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    Pages,
    ValidatingPages,
    extract_layer_features,
    point_columns,
)
from townledger.topics.boundaries import build_neighborhood_index

EARLIEST_YEAR = 1800
SIGNIFICANT_RANKS = ("I", "II", "designated")
TOP_STYLES = 12

_ATTRIBUTES = [
    "RESOURCE_ID",
    "ORIG_NAME",
    "STYLE",
    "RANK",
    "RESOURCE_TYPE",
    "YEAR_BUILT",
]


def parse_resources(pages: Pages, settings: Settings) -> DataFrame:
    """Parse all historic resources.

    ``year_built`` is the first four-digit sequence in text like "ca. 1910", or null if that
    year is out of range.
    """
    year = F.regexp_extract("YEAR_BUILT", "[0-9]{4}", 0).try_cast("int")
    is_valid_year = year.between(EARLIEST_YEAR, settings.built_at_local.year)
    return extract_layer_features(pages, "historic", _ATTRIBUTES).select(
        "page_id",
        "feature_no",
        whole_number(F.col("RESOURCE_ID"), "bigint").alias("resource_id"),
        F.col("ORIG_NAME").alias("orig_name"),
        trim_or_default(F.col("STYLE"), "Unspecified").alias("style"),
        trim_or_default(F.col("RANK"), "unranked").alias("significance_rank"),
        F.col("RESOURCE_TYPE").alias("resource_type"),
        F.when(is_valid_year, year).alias("year_built"),
        *point_columns(),
    )


def breakdowns(resources: DataFrame) -> DataFrame:
    """Aggregate resources by decade built, by style, by rank and overall."""
    year = F.col("year_built")
    rank = F.col("significance_rank")
    exploded_df = explode_breakdowns(
        resources,
        decade=year - year % 10,
        style=F.col("style"),
        rank=rank,
        all=F.lit("all"),
    )
    return exploded_df.groupBy("breakdown", "label").agg(
        F.count("*").alias("resources"),
        F.count_distinct("style").alias("style_count"),
        F.min(year).alias("oldest_year"),
        F.count_if(rank.isin(*SIGNIFICANT_RANKS)).alias("significant_count"),
    )


def by_decade(breakdowns: DataFrame) -> DataFrame:
    """Return the resource count per construction decade."""
    return select_breakdown(breakdowns, "decade", "decade", "int").select(
        "decade", "resources"
    )


def by_style(breakdowns: DataFrame) -> DataFrame:
    """Return the resource count per architectural style."""
    return select_breakdown(breakdowns, "style", "style").select("style", "resources")


def by_rank(breakdowns: DataFrame) -> DataFrame:
    """Return the resource count per significance rank."""
    rank_stats = select_breakdown(breakdowns, "rank", "significance_rank")
    return rank_stats.select("significance_rank", "resources")


def summary(breakdowns: DataFrame) -> DataFrame:
    """Return one row with total and significant resource counts, style count and oldest year."""
    return breakdowns.filter(F.col("breakdown") == "all").select(
        F.col("resources").alias("total_resources"),
        "style_count",
        "oldest_year",
        "significant_count",
    )


def top_styles(breakdowns: DataFrame) -> DataFrame:
    """Return the most common architectural styles."""
    return top_n(by_style(breakdowns), [F.desc("resources"), "style"], TOP_STYLES)


def _load_resources(run: Run) -> DataFrame:
    return parse_resources(run.feed("layer_pages"), run.settings)


def historic_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the resources tagged with their neighborhoods and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    tagged_resources = build_neighborhood_index(run).tag(
        parse_resources(pages, settings)
    )
    return run.load(
        "historic", tagged_resources, invalid_pages=pages.invalid["historic"]
    )


def historic_breakdowns(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish resource statistics by decade, style and rank, with the overall summary."""
    run = Run(spark, landing, settings)
    return run.mart("historic_breakdowns", breakdowns(_load_resources(run)))


def historic_top_styles(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common architectural styles."""
    return top_styles(breakdowns(_load_resources(Run(spark, landing, settings))))
