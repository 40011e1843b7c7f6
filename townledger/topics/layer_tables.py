"""Build a raw table for each inventory layer, preserving every source attribute.

Topic modules select only the attributes they need. These tables retain all attributes, regardless
of name or when they first appear. Publishers mix numbers and text within an attribute, so each
attribute column is a struct of ``number_value`` and ``text_value``.
"""

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.documents import parse_json_document
from townledger.functions.numbers import number
from townledger.operators.frames import constant_rows, union_all, with_computed_once
from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    FIELDS_SCHEMA,
    date_field_names,
    page_rejection_reason,
)
from townledger.storage.scratch import Scratch
from townledger.topics.layers import local_time

_PAGE_SCHEMA = f"""struct<
    fields:{FIELDS_SCHEMA},
    features:array<struct<attributes:map<string,variant>,geometry:string>>>"""
_RESERVED_COLUMNS = ("page_id", "feature_no", "geometry")
_VALUES_SCHEMA = """
    layer string, page_id bigint, feature_no int, attribute string, number_value double,
    text_value string"""


def parse_typed_features(pages: DataFrame, time_zone: str) -> DataFrame:
    """Parse pages into one row per feature, with an ``attributes`` map and JSON ``geometry``.

    Pages without features still produce one row. For invalid pages, ``problem`` holds the
    rejection reason.
    """

    def variant_to_string(name: Column, value: Column) -> Column:
        json = F.to_json(value)
        is_date = F.array_contains("dates", name).eqNullSafe(True)
        text = F.when(json.startswith('"'), value.try_cast("string")).when(
            json != "null", json
        )
        return F.when(is_date, local_time(value, time_zone).cast("string")).otherwise(
            text
        )

    def to_value_struct(_: Column, text: Column) -> Column:
        text_value = F.when(number(text).isNull(), text)
        return F.struct(
            number(text).alias("number_value"), text_value.alias("text_value")
        )

    reason = F.when(F.col("page.features").isNull(), page_rejection_reason())
    attributes = F.transform_values(
        F.transform_values("feature.attributes", variant_to_string), to_value_struct
    )
    return (
        with_computed_once(
            pages, page=parse_json_document(F.col("payload"), _PAGE_SCHEMA)
        )
        .withColumns(
            {"problem": reason, "dates": date_field_names(F.col("page.fields"))}
        )
        .select("*", F.posexplode_outer("page.features").alias("position", "feature"))
        .withColumns({"feature_no": F.col("position") + 1, "attributes": attributes})
        .select(
            "layer",
            "page_id",
            "problem",
            "feature_no",
            "attributes",
            "feature.geometry",
        )
    )


def flatten_attributes(features: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Create one column per attribute, storing its original name in the column metadata.

    Column names are case-insensitive, so collisions are resolved by appending underscores.
    """
    used_names, columns = {"", *_RESERVED_COLUMNS}, []
    for attribute in sorted(attributes):
        name = attribute
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        value = F.try_element_at("attributes", F.lit(attribute))
        columns.append(value.alias(name, metadata={"attribute": attribute}))
    return features.select(*_RESERVED_COLUMNS, *columns)


def unpivot_attributes(table: DataFrame, layer: str) -> DataFrame:
    """Unpivot a layer table to one row per feature and attribute."""
    names = [
        field.metadata["attribute"] for field in table.schema[len(_RESERVED_COLUMNS) :]
    ]
    values = [
        F.struct(F.lit(name).alias("attribute"), F.col(f"c{i}").alias("value"))
        for i, name in enumerate(names)
    ]
    if not values:
        return constant_rows(table.sparkSession, [], _VALUES_SCHEMA)
    return (
        table.toDF(*_RESERVED_COLUMNS, *(f"c{i}" for i in range(len(values))))
        .select(
            F.lit(layer).alias("layer"),
            "page_id",
            "feature_no",
            F.inline(F.array(*values)),
        )
        .select("layer", "page_id", "feature_no", "attribute", "value.*")
    )


def layer_raw_tables(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each non-empty layer to ``layer_<name>`` and return all stored values in long format.

    Dates are formatted as local time strings, numeric values are parsed as numbers, and booleans,
    objects and arrays are serialized as JSON. Invalid pages are reported in the ``layers`` dataset.
    """
    run = Run(spark, landing, settings)
    pages = run.feed("layer_pages")
    with Scratch() as scratch:
        parsed = scratch.materialize(
            parse_typed_features(pages, settings.city.time_zone)
        )
        features = parsed.dropna(subset="feature_no")
        names = features.select(
            "layer", F.explode_outer(F.map_keys("attributes")).alias("name")
        )
        schemas = names.groupBy("layer").agg(F.collect_set("name").alias("attributes"))
        invalid_pages = parsed.dropna(subset="problem").select(
            "page_id", "layer", "problem"
        )
        # Collect the schemas because the driver needs them to build each table's query plan.
        attributes = dict(
            run.publish("layers", schemas, invalid_pages=invalid_pages).collect()
        )

        def write_layer(layer: str) -> DataFrame:
            table = flatten_attributes(
                features.filter(F.col("layer") == layer), attributes[layer]
            )
            return unpivot_attributes(
                run.load(f"layer_{quote(layer, safe='')}", table), layer
            )

        values_by_layer = run_concurrently(spark, write_layer, attributes)
    return union_all(
        [constant_rows(spark, [], _VALUES_SCHEMA), *values_by_layer.values()]
    )
