"""Heritage trees designated for protection by the city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import (
    rounded_integer_mean,
    rounded_ratio,
    whole_number,
)
from townledger.functions.text import lookup, trim_or_default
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

# Years at or below this value are placeholders for missing data.
PLACEHOLDER_YEAR = 1900
TOP_SPECIES = 15

_ATTRIBUTES = [
    "TREEID",
    "COMMON",
    "SCIENTIFIC",
    "HEIGHT",
    "DIAMETER",
    "YEAR_Designated",
    "Neighborhood",
    "Native",
    "Delist_Date",
]


def parse_heritage_trees(pages: Pages) -> DataFrame:
    """Parse all heritage trees, including delisted ones. ``native`` is null when unknown."""
    return extract_layer_features(pages, "heritage_trees", _ATTRIBUTES).select(
        "page_id",
        "feature_no",
        whole_number(F.col("TREEID"), "bigint").alias("tree_id"),
        trim_or_default(F.col("COMMON"), "Unknown").alias("common_name"),
        F.col("SCIENTIFIC").alias("scientific_name"),
        whole_number(F.col("HEIGHT")).alias("height_ft"),
        whole_number(F.col("DIAMETER")).alias("diameter_in"),
        whole_number(F.col("YEAR_Designated")).alias("year_designated"),
        F.col("Neighborhood").alias("neighborhood"),
        lookup(F.col("Native"), {"Yes": True, "No": False}).alias("native"),
        F.col("Delist_Date").isNotNull().alias("delisted"),
        *point_columns(),
    )


def designated(trees: DataFrame) -> DataFrame:
    """Filter out delisted trees."""
    return trees.filter(~F.col("delisted")).drop("delisted")


def map_points(trees: DataFrame) -> DataFrame:
    """Select the map columns for trees with non-null coordinates."""
    return trees.dropna(subset=["longitude", "latitude"]).select(
        "tree_id", "common_name", "neighborhood", "diameter_in", "longitude", "latitude"
    )


def breakdowns(trees: DataFrame) -> DataFrame:
    """Compute tree counts and mean diameters by species and by designation year."""
    year = F.col("year_designated")
    exploded_df = explode_breakdowns(
        trees, species=F.col("common_name"), year=F.when(year > PLACEHOLDER_YEAR, year)
    )
    return exploded_df.groupBy("breakdown", "label").agg(
        F.count("*").alias("tree_count"),
        rounded_integer_mean("diameter_in", 1).alias("avg_diameter_in"),
    )


def by_species(breakdowns: DataFrame) -> DataFrame:
    """Return the tree count and mean diameter per species."""
    return select_breakdown(breakdowns, "species", "common_name")


def by_year(breakdowns: DataFrame) -> DataFrame:
    """Return the tree count per designation year."""
    yearly_stats = select_breakdown(breakdowns, "year", "year", "int")
    return yearly_stats.select("year", F.col("tree_count").alias("designated"))


def top_species(breakdowns: DataFrame) -> DataFrame:
    """Return the species with the most designated trees."""
    return top_n(
        by_species(breakdowns), [F.desc("tree_count"), "common_name"], TOP_SPECIES
    )


def summary(trees: DataFrame) -> DataFrame:
    """Return a one-row summary. ``native_pct`` excludes trees of unknown origin."""
    return trees.agg(
        F.count("*").alias("total_trees"),
        F.count_distinct("common_name").alias("species_count"),
        F.min("year_designated").alias("first_year"),
        F.max("diameter_in").alias("max_diameter_in"),
        rounded_ratio(100 * F.count_if("native"), F.count("native"), 0).alias(
            "native_pct"
        ),
    )


def _load_designated_trees(run: Run) -> DataFrame:
    return designated(parse_heritage_trees(run.feed("layer_pages")))


def heritage_trees_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the designated trees, publish their map points and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    trees = designated(parse_heritage_trees(pages))
    stored_df = run.load(
        "heritage_trees", trees, invalid_pages=pages.invalid["heritage_trees"]
    )
    run.mart("heritage_map", map_points(stored_df))
    return stored_df


def heritage_map(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish only the map points for designated trees."""
    run = Run(spark, landing, settings)
    return run.mart("heritage_map", map_points(_load_designated_trees(run)))


def heritage_breakdowns(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish designated tree statistics by species and by year."""
    run = Run(spark, landing, settings)
    return run.mart("heritage_breakdowns", breakdowns(_load_designated_trees(run)))


def heritage_summary(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the one-row summary of the designated trees."""
    run = Run(spark, landing, settings)
    return run.mart("heritage_summary", summary(_load_designated_trees(run)))


def heritage_top_species(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the species with the most designated trees."""
    return top_species(
        breakdowns(_load_designated_trees(Run(spark, landing, settings)))
    )
