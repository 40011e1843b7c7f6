"""Street and park tree inventory and its ecosystem benefits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import number, rounded_mean, rounded_sum
from townledger.functions.text import fill_null
from townledger.operators.ranking import top_n
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    NO_GEOMETRY,
    Pages,
    ValidatingPages,
    extract_layer_features,
    point_columns,
)
from townledger.storage.scratch import materialize
from townledger.topics.boundaries import build_neighborhood_index

POUNDS_PER_TON = 2000
TOP_SPECIES = 15

# Map output column names to the source layer's attribute names.
_LABELS = {
    "common_name": "Common_name",
    "genus": "Genus",
    "species": "Genus_species",
    "native": "Native",
    "condition": "Condition",
}
_MEASURES = {
    "dbh_in": "DBH",
    "height_ft": "TreeHeight",
    "carbon_storage_lb": "Carbon_Storage_lb",
    "stormwater_cf": "Stormwater_ft",
    "annual_benefits_usd": "Total_Annual_Benefits",
}
_ATTRIBUTES = _LABELS | _MEASURES


def parse_trees(pages: Pages) -> DataFrame:
    """Parse one typed row per tree. ``dbh_in`` is diameter at breast height (DBH) in inches."""
    features = extract_layer_features(pages, "trees", list(_ATTRIBUTES.values()))
    return features.select(
        "page_id", "feature_no", *map(_parse_attribute, _ATTRIBUTES), *point_columns()
    )


def parse_tree_columns(pages: DataFrame, *columns: str) -> DataFrame:
    """Parse only the given ``parse_trees`` columns, as Spark cannot prune a parsed array."""
    attributes = [_ATTRIBUTES[name] for name in columns]
    return extract_layer_features(pages, "trees", attributes, NO_GEOMETRY).select(
        *map(_parse_attribute, columns)
    )


def aggregate_by_species(trees: DataFrame) -> DataFrame:
    """Compute the tree count, mean DBH and native flag per common name and genus."""
    return trees.groupBy(fill_null("common_name").alias("common_name"), "genus").agg(
        F.max("native").alias("native"),
        F.count("*").alias("tree_count"),
        rounded_mean("dbh_in", 1).alias("avg_dbh_in"),
    )


def top_species(species: DataFrame) -> DataFrame:
    """Return the most common species from the output of ``aggregate_by_species``."""
    order_by = [F.desc("tree_count"), "common_name", F.asc_nulls_last("genus")]
    return top_n(species, order_by, TOP_SPECIES)


def summary(trees: DataFrame) -> DataFrame:
    """Summarize tree and species counts, ecosystem benefits and mean DBH in a single row."""
    return trees.agg(
        F.count("*").alias("total_trees"),
        F.count_distinct("common_name").alias("species_count"),
        rounded_sum("carbon_storage_lb", 0, per=POUNDS_PER_TON).alias(
            "carbon_storage_tons"
        ),
        rounded_sum("annual_benefits_usd", 0).alias("annual_benefits_usd"),
        rounded_mean("dbh_in", 1).alias("avg_dbh_in"),
    )


def impute_carbon_storage(trees: DataFrame) -> DataFrame:
    """Regress ln(carbon) on ln(DBH) per genus and estimate total carbon for unmeasured trees."""
    dbh = F.col("dbh_in")
    carbon = F.col("carbon_storage_lb")
    training_dbh = F.when(carbon > 0, dbh)
    # ``ln`` returns null for non-positive values, which excludes those trees from the regression.
    regression_inputs = F.ln(carbon), F.ln(dbh)
    can_fit = F.min(training_dbh) < F.max(training_dbh)
    # Fit and count in a single pass. For each genus, the row with a null ``unmeasured_trunk`` holds
    # the coefficients, and the other rows count the unmeasured trees by DBH.
    genus_stats = materialize(
        trees.filter(dbh > 0)
        .groupBy("genus", F.when(carbon.isNull(), dbh).alias("unmeasured_trunk"))
        .agg(
            F.count(training_dbh).alias("trained_on"),
            F.when(can_fit, F.regr_intercept(*regression_inputs)).alias("intercept"),
            F.when(can_fit, F.regr_slope(*regression_inputs)).alias("slope"),
            F.count_if(carbon.isNull()).alias("unmeasured"),
        )
    )
    coefficients = genus_stats.filter(F.col("unmeasured_trunk").isNull()).select(
        F.col("genus").alias("line_genus"), "intercept", "slope"
    )
    carbon_per_tree = F.exp(
        F.col("intercept") + F.col("slope") * F.ln("unmeasured_trunk")
    )
    imputed_total = F.coalesce(F.sum(carbon_per_tree * F.col("unmeasured")), F.lit(0.0))
    return (
        genus_stats.drop("intercept", "slope")
        .join(coefficients, F.col("genus").eqNullSafe(F.col("line_genus")), "left")
        .groupBy("genus")
        .agg(
            F.sum("trained_on").alias("trained_on"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            F.sum("unmeasured").alias("unmeasured"),
            F.when(F.max("slope").isNotNull(), imputed_total).alias(
                "estimated_carbon_lb"
            ),
        )
    )


def _parse_attribute(name: str) -> Column:
    raw_value = F.col(_ATTRIBUTES[name])
    return (number(raw_value) if name in _MEASURES else raw_value).alias(name)


def _load_trees(run: Run, *columns: str) -> DataFrame:
    return parse_tree_columns(run.feed("layer_pages"), *columns)


def _load_species_summary(run: Run) -> DataFrame:
    return aggregate_by_species(
        _load_trees(run, "common_name", "genus", "native", "dbh_in")
    )


def trees_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load trees tagged with their neighborhoods and report invalid pages."""
    run = Run(spark, landing, settings)
    pages = ValidatingPages(run.feed("layer_pages"))
    tagged_trees = build_neighborhood_index(run).tag(parse_trees(pages))
    return run.load("trees", tagged_trees, invalid_pages=pages.invalid["trees"])


def trees_by_species(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the tree counts per species."""
    run = Run(spark, landing, settings)
    return run.mart("trees_by_species", _load_species_summary(run))


def trees_summary(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the one-row summary of the inventory."""
    run = Run(spark, landing, settings)
    trees = _load_trees(
        run, "common_name", "carbon_storage_lb", "annual_benefits_usd", "dbh_in"
    )
    return run.mart("trees_summary", summary(trees))


def trees_top_species(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common species in the inventory."""
    return top_species(_load_species_summary(Run(spark, landing, settings)))


def tree_carbon_fill(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute carbon storage per genus for the unmeasured trees that the totals omit."""
    run = Run(spark, landing, settings)
    return impute_carbon_storage(
        _load_trees(run, "genus", "dbh_in", "carbon_storage_lb")
    )
