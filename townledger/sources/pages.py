"""Parse paginated JSON from a map feature service, stored one page per row in ``layer_pages``.

A page is valid if its payload is one complete JSON object with a ``features`` list. Invalid pages
(missing or truncated payloads and error responses) yield no features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.functions.documents import parse_json_document
from townledger.functions.numbers import number
from townledger.operators.frames import with_computed_once
from townledger.storage.scratch import materialize

# Publishers encode numbers as either JSON numbers or strings, so scalars are read as strings.
POINT_SCHEMA = "struct<x:string,y:string>"
POINT_OR_POLYGON_SCHEMA = "struct<x:string,y:string,rings:array<array<array<double>>>>"
NO_GEOMETRY = ""

FIELDS_SCHEMA = "array<struct<name:string,type:string>>"
DATE_TYPE = "esriFieldTypeDate"


def parse_features(feature_schema: str = "struct<>") -> Column:
    """Parse the features in ``payload``, returning null for an invalid page.

    The parser skips fields that are not in ``feature_schema``, so the default is a cheap way to
    validate a page and count its features.
    """
    page = parse_json_document(
        F.col("payload"), f"struct<features:array<{feature_schema}>>"
    )
    return page["features"]


class ValidatingPages:
    """A page parser that also reports invalid pages, reusing one materialized parse for both.

    Attributes:
        invalid: The invalid pages of each parsed layer, as ``invalid_pages`` would return them.
    """

    def __init__(self, pages_df: DataFrame):
        self._pages = pages_df
        self.invalid: dict[str, DataFrame] = {}

    def parse(self, layer: str, features: Column) -> DataFrame:
        """Return the layer's pages with parsed ``features`` and record the invalid ones."""
        rejection_reason = F.when(
            F.col("features").isNull(), page_rejection_reason()
        ).alias("problem")
        parsed_df = with_computed_once(
            self._pages.filter(F.col("layer") == layer), features=features
        )
        materialized_df = materialize(
            parsed_df.select("page_id", "layer", rejection_reason, "features")
        )
        self.invalid[layer] = materialized_df.drop("features").dropna(subset="problem")
        return materialized_df


Pages = DataFrame | ValidatingPages


def date_field_names(fields: Column) -> Column:
    """Return the distinct date field names in a page's field list (see ``FIELDS_SCHEMA``)."""
    date_fields = F.filter(
        fields, lambda field: (field["type"] == DATE_TYPE) & field["name"].isNotNull()
    )
    return F.array_distinct(date_fields["name"])


def extract_layer_features(
    pages: Pages,
    layer: str,
    attributes: Sequence[str],
    geometry_schema: str = POINT_SCHEMA,
) -> DataFrame:
    """Explode a layer's pages into one row per feature.

    The columns are ``page_id``, ``feature_no`` (1-based within the page), the ``attributes`` as
    strings (null if missing) and, unless ``geometry_schema`` is empty, ``geometry``.
    """
    attribute_fields = ",".join(f"`{name}`:string" for name in attributes)
    geometry_field = f",geometry:{geometry_schema}" if geometry_schema else ""
    features = parse_features(
        f"struct<attributes:struct<{attribute_fields}>{geometry_field}>"
    )
    if isinstance(pages, ValidatingPages):
        layer_df = pages.parse(layer, features)
        features = F.col("features")
    else:
        layer_df = pages.filter(F.col("layer") == layer)
    return layer_df.select(
        "page_id", F.posexplode(features).alias("position", "feature")
    ).select(
        "page_id",
        (F.col("position") + 1).alias("feature_no"),
        "feature.attributes.*",
        *(["feature.geometry"] if geometry_schema else []),
    )


def point_columns() -> list[Column]:
    """Extract ``longitude`` and ``latitude`` from a point ``geometry``."""
    return [
        number(F.col("geometry.x")).alias("longitude"),
        number(F.col("geometry.y")).alias("latitude"),
    ]


def page_rejection_reason() -> Column:
    """Return the reason an invalid page's ``payload`` was rejected."""
    payload = F.col("payload")
    return (
        F.when(payload.isNull(), "no payload")
        .when(
            parse_json_document(payload, "struct<>").isNull(),
            "not one complete JSON object",
        )
        .otherwise("no features list")
    )


def invalid_pages(pages_df: DataFrame, layer: str | None = None) -> DataFrame:
    """Return the pages to refetch, each with its ``problem``, optionally filtered by layer."""
    layer_filter = F.lit(True) if layer is None else F.col("layer") == layer
    invalid_df = pages_df.filter(
        layer_filter & F.when(layer_filter, parse_features().isNull())
    )
    return invalid_df.select(
        "page_id", "layer", page_rejection_reason().alias("problem")
    )
