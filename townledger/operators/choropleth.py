"""Choropleth map layers with one row per polygon, including polygons with no matching records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.functions.geometry import interpolate_channel

# RGB colours for a count of zero and for the maximum count, respectively.
BASE_COLOUR = (247, 244, 239)
ACCENT_COLOUR = (184, 73, 46)


def count_on_polygons(
    polygons: DataFrame, tagged_df: DataFrame, **categories: Iterable[str]
) -> DataFrame:
    """Count ``tagged_df`` rows per polygon as ``n``, matching ``hood_name`` to the polygon name.

    If ``tagged_df`` has a ``weight`` column, it is summed instead. Each keyword maps a category
    column to its values, and every polygon gets a row for each combination of values. Rows are
    aggregated before the join, so high-volume neighborhoods do not skew it.
    """
    grid = polygons.select(
        "feature_id",
        F.col("name").alias("neighborhood"),
        F.to_json("ring").alias("boundary_json"),
    )
    for column, values in categories.items():
        grid = grid.withColumn(column, F.explode(F.lit(list(values))))
    counts = tagged_df.groupBy(
        *categories, F.col("hood_name").alias("neighborhood")
    ).agg(F.sum("weight" if "weight" in tagged_df.columns else F.lit(1)).alias("n"))
    return grid.join(counts, [*categories, "neighborhood"], "left").select(
        *categories,
        "feature_id",
        "neighborhood",
        "boundary_json",
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def with_shading(layer: DataFrame) -> DataFrame:
    """Add ``shade`` (0 to 1) and RGB columns. Square-root scaling keeps low counts distinct."""
    max_count = layer.agg(F.greatest(F.max("n"), F.lit(1))).scalar()
    channels = zip(("red", "green", "blue"), BASE_COLOUR, ACCENT_COLOUR, strict=True)
    return layer.withColumn("shade", F.sqrt(F.col("n") / max_count)).withColumns(
        {
            name: interpolate_channel(base, accent, F.col("shade"))
            for name, base, accent in channels
        }
    )
