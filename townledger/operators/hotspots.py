"""Hotspot detection by clustering adjacent high-density grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.operators.components import with_components
from townledger.storage.scratch import materialize

# A cell's id is ``cell_x * _CELL_X_STRIDE + cell_y``, so ids sort by column and then by row.
_CELL_X_STRIDE = 2**32
_NORTH_AND_EAST_NEIGHBOURS = [1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1]


def find_dense_areas(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return one row per cell whose ``points`` count is at least the mean over non-empty cells.

    Dense cells that share a side or corner form one area. ``area_x`` and ``area_y`` identify the
    area by its lowest-id cell; ``area_cells`` and ``area_points`` are its cell and point counts.
    Points are aggregated first, so the remaining work is bounded by the grid size.
    """
    cells = materialize(
        points.groupBy(
            F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
            F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        ).agg(F.count("*").alias("points"))
    )
    mean_rounded_up = F.expr("(sum(points) + count(*) - 1) div greatest(count(*), 1)")
    dense_cells = cells.filter(
        F.col("points") >= cells.agg(mean_rounded_up).scalar()
    ).withColumn("cell", F.col("cell_x") * _CELL_X_STRIDE + F.col("cell_y"))
    adjacent_pairs = (
        dense_cells.select(
            "cell", F.explode(F.lit(_NORTH_AND_EAST_NEIGHBOURS)).alias("step")
        )
        .select("cell", (F.col("cell") + F.col("step")).alias("neighbour"))
        .join(
            dense_cells.select(F.col("cell").alias("neighbour")),
            "neighbour",
            "left_semi",
        )
    )
    clustered_cells = with_components(dense_cells, "cell", adjacent_pairs)
    areas = clustered_cells.groupBy("component").agg(
        F.min_by("cell_x", "cell").alias("area_x"),
        F.min_by("cell_y", "cell").alias("area_y"),
        F.count("*").alias("area_cells"),
        F.sum("points").alias("area_points"),
    )
    return clustered_cells.join(areas, "component").drop("component", "cell")
