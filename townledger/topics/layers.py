"""Profile the inventory layers from their pages, without predefined per-layer schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import iso_wall_clock, to_local_timestamp
from townledger.functions.documents import parse_json_document
from townledger.functions.numbers import number
from townledger.operators.frames import constant_rows, union_all, with_computed_once
from townledger.operators.quality import fail_on_invalid_rows
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import FIELDS_SCHEMA, date_field_names, parse_features
from townledger.storage.scratch import materialize

# Map layers documented in the warehouse catalog, in catalog order.
DOCUMENTED_LAYERS = (
    "parks",
    "trees",
    "bike_network",
    "ugb",
    "housing",
    "heritage_trees",
    "historic",
    "neighborhoods",
    "tree_canopy",
)

# The variant type preserves the distinction between JSON numbers and JSON strings.
_PAGE_SCHEMA = f"""struct<
    fields:{FIELDS_SCHEMA},
    features:array<struct<attributes:map<string,variant>>>>"""


def extract_date_fields(pages: DataFrame, time_zone: str) -> DataFrame:
    """Return one row per feature and date field declared by its page, converted to local time."""
    date_fields = date_field_names(F.col("page.fields"))
    value = F.try_element_at("feature.attributes", "field_name")
    return (
        with_computed_once(
            pages, page=parse_json_document(F.col("payload"), _PAGE_SCHEMA)
        )
        .select("page_id", "layer", "page.features", date_fields.alias("names"))
        .select(
            "page_id",
            "layer",
            "names",
            F.posexplode("features").alias("position", "feature"),
        )
        .withColumn("field_name", F.explode("names"))
        .select(
            "page_id",
            (F.col("position") + 1).alias("feature_no"),
            "field_name",
            "layer",
            local_time(value, time_zone).cast("string").alias("local_time"),
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count occurrences and non-null values per layer and attribute.

    An attribute is flagged as drifted if it is missing from some of the layer's features.
    """
    features = F.explode(parse_features("struct<attributes:map<string,string>>"))
    entries = F.posexplode_outer("feature.attributes").alias(
        "position", "attribute", "value"
    )
    # True for exactly one row per feature; a feature without attributes has a null position.
    is_first_entry = F.coalesce("position", F.lit(0)) == 0
    attribute_counts = materialize(
        pages.select("layer", features.alias("feature"))
        .select("layer", entries)
        .groupBy("layer", "attribute")
        .agg(
            F.count_if(is_first_entry).alias("first_entries"),
            F.count("*").alias("present"),
            F.count("value").alias("filled"),
        )
    )
    feature_counts = attribute_counts.groupBy("layer").agg(
        F.sum("first_entries").alias("features")
    )
    has_drift = F.col("present") < F.col("features")
    return (
        attribute_counts.filter(F.col("attribute").isNotNull())
        .join(feature_counts, "layer")
        .select(
            "layer",
            "attribute",
            "features",
            "present",
            "filled",
            has_drift.alias("drifted"),
        )
    )


def reconcile_catalog(
    pages: DataFrame,
    boundaries: DataFrame,
    documented_layers: Sequence[str] = DOCUMENTED_LAYERS,
) -> DataFrame:
    """Return the feature count and catalog status of every documented or ingested layer."""
    feature_count = F.coalesce(F.array_size(parse_features()), F.lit(0))
    layer_counts = [
        pages.select("layer", feature_count.alias("n")),
        boundaries.select("layer", F.lit(1).alias("n")),
        constant_rows(
            pages.sparkSession,
            [(layer, None) for layer in documented_layers],
            "layer string, n int",
        ),
    ]
    position = F.array_position(F.lit(list(documented_layers)), F.col("source")).cast(
        "int"
    )
    status = F.when(position == 0, "undocumented").when(
        F.col("row_count").isNull(), "missing"
    )
    return (
        union_all(layer_counts)
        .groupBy(F.col("layer").alias("source"))
        .agg(F.sum("n").alias("row_count"))
        .select(
            "source",
            F.when(position > 0, position).alias("catalog_order"),
            "row_count",
            status.otherwise("ok").alias("status"),
        )
    )


def local_time(value: Column, time_zone: str) -> Column:
    """Convert a variant to a local timestamp.

    JSON numbers are treated as epoch milliseconds; JSON strings are already in local time.
    """
    # Strings keep their quotes when serialized to JSON, so they never parse as numbers.
    millis = F.floor(number(F.to_json(value)))
    return F.coalesce(
        to_local_timestamp(millis, time_zone), iso_wall_clock(value.try_cast("string"))
    )


def layer_date_fields(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every layer's date fields as strings in the city's time zone."""
    return extract_date_fields(
        Run(spark, landing, settings).feed("layer_pages"), settings.city.time_zone
    )


def layer_schema_drift(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each layer's attributes across all pages, flagging those missing from some features."""
    return detect_schema_drift(Run(spark, landing, settings).feed("layer_pages"))


def source_catalog_check(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile ingested layers with the catalog; in strict mode, fail on undocumented layers."""
    run = Run(spark, landing, settings)
    sources = reconcile_catalog(run.feed("layer_pages"), run.feed("boundary_features"))
    if settings.strict:
        sources = materialize(sources)
        undocumented = sources.filter(F.col("status") == "undocumented").select(
            "source"
        )
        fail_on_invalid_rows(
            undocumented, "sources are not documented", settings.output_dir
        )
    return sources
