"""Point-in-polygon tagging that returns exactly one output row per input row.

Containment is tested by ray casting: a ring contains a point if an eastward ray from the point
crosses an odd number of its edges. Only edges spanning the point's latitude matter, so edges are
indexed in a grid with very thin rows, and each point is tested against the few in its own cell.
Grid lines are spaced by vertex count rather than by degrees, so resolution follows polygon density
and a distant outlier vertex does not inflate the cells.

City-sized layers are small enough to broadcast, which avoids shuffling the points. Larger layers
are partitioned into tiles, and points are shuffled to their tile's edges. Both strategies give the
same result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.operators import ray_casting
from townledger.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# ``ray_casting.compute_grid_spacing`` limits the grid to an average of nine entries per edge. Each
# entry takes 24 bytes, and the edge itself takes 72.
_INDEX_BYTES_PER_EDGE = 9 * 24 + 72
# Number of quantiles per coordinate used to pick grid lines for a layer too large to broadcast.
_QUANTILES = 4096
# Target number of edges per tile and of points per salted group for such a layer.
_EDGES_PER_TILE = 10_000
_POINTS_PER_SHARE = 200_000
_GRID_KEYS = ["grid_row", "grid_column"]


def index_polygons(
    polygons: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> "PolygonIndex":
    """Build a spatial index from (``feature_id``, ``name``, ``ring``); rings need not be closed.

    The edge count gives an upper bound on the index size. The index is built in memory and
    broadcast only if that bound is within ``broadcast_limit``.
    """
    edges = _edges(polygons)
    edge_bytes = _INDEX_BYTES_PER_EDGE + F.coalesce(F.octet_length("name"), F.lit(0))
    (size_bound,) = edges.agg(F.sum(edge_bytes)).first()
    return (
        BroadcastIndex(edges)
        if (size_bound or 0) <= broadcast_limit
        else JoinedIndex(edges)
    )


class PolygonIndex(ABC):
    """Spatial index of polygons for tagging rows that have ``longitude`` and ``latitude``."""

    def tag(self, points: DataFrame, output_col: str = "hood_name") -> DataFrame:
        """Add the name of the containing polygon with the lowest ``feature_id``, or null."""
        coord_cols = ["longitude", "latitude"]
        other_cols = [name for name in points.columns if name not in coord_cols]
        return self._with_first_name(points, output_col).select(
            *other_cols, output_col, *coord_cols
        )

    @abstractmethod
    def with_containing(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add the ascending ``feature_id`` list of all polygons that contain each point."""

    @abstractmethod
    def _with_first_name(self, points: DataFrame, output_col: str) -> DataFrame: ...


class BroadcastIndex(PolygonIndex):
    """Index that broadcasts the whole grid and tests points in Arrow batches without a shuffle.

    Spark interprets higher-order function lambdas row by row, which makes the native equivalent
    (``_containing_polygons``) about three times slower. Only the two coordinates leave the JVM.
    """

    def __init__(self, edges: DataFrame):
        grid = ray_casting.file_edges(edges.toArrow())
        # Broadcast only the fields, since executors may not be able to import the grid's class.
        self._fields = edges.sparkSession.sparkContext.broadcast(vars(grid))

    def with_containing(self, points: DataFrame, output_col: str) -> DataFrame:
        return points.withColumn(
            output_col, self._column(ray_casting.all_ids, "array<bigint>")
        )

    def _with_first_name(self, points: DataFrame, output_col: str) -> DataFrame:
        return points.withColumn(
            output_col, self._column(ray_casting.first_names, "string")
        )

    def _column(self, search_fn: Callable, data_type: str) -> Column:
        fields = self._fields
        grid_type = ray_casting.EdgeGrid

        @F.arrow_udf(data_type)
        def locate(longitude: pa.Array, latitude: pa.Array) -> pa.Array:
            return search_fn(grid_type(**fields.value), longitude, latitude)

        # The UDF is deterministic; the flag only stops Spark from re-evaluating it inside filters.
        return locate.asNondeterministic()("longitude", "latitude")


class JoinedIndex(PolygonIndex):
    """Index that cogroups points and edges by tile and searches each tile in memory.

    Skewed tiles are salted: their points are split across salts and their edges are replicated to
    each. Streaming DataFrames cannot be counted or cogrouped, so their points are instead joined
    to a lookup table with one row per cell.
    """

    def __init__(self, edges: DataFrame):
        self._edges = materialize(edges)
        self._cell_lines = _compute_grid_lines(self._edges)
        tiles_per_axis = math.isqrt(self._edges.count() // _EDGES_PER_TILE) + 1
        self._tile_lines = [
            lines[:: math.ceil(len(lines) / tiles_per_axis)]
            for lines in self._cell_lines
        ]

    def with_containing(self, points: DataFrame, output_col: str) -> DataFrame:
        if points.isStreaming:
            return self._by_cell(
                points,
                output_col,
                F.coalesce(_containing_polygons()["feature_id"], F.array()),
            )
        return self._by_tile(points, output_col, ray_casting.all_ids, "array<bigint>")

    def _with_first_name(self, points: DataFrame, output_col: str) -> DataFrame:
        if points.isStreaming:
            return self._by_cell(
                points, output_col, F.get(_containing_polygons(), 0)["name"]
            )
        return self._by_tile(points, output_col, ray_casting.first_names, "string")

    def _by_tile(
        self, points: DataFrame, output_col: str, search_fn: Callable, data_type: str
    ) -> DataFrame:
        build_edge_grid = ray_casting.file_edges

        def locate(tile_points: pa.Table, edges: pa.Table) -> pa.Table:
            coordinates = (
                tile_points[name].combine_chunks() for name in ("longitude", "latitude")
            )
            matches = search_fn(build_edge_grid(edges), *coordinates)
            return tile_points.drop_columns([*_GRID_KEYS, "grid_share"]).append_column(
                output_col, matches
            )

        points_with_tile = materialize(
            _assign_points_to_cells(points, *self._tile_lines)
        )
        salt_counts = points_with_tile.groupBy(*_GRID_KEYS).agg(
            F.ceil(F.count("*") / _POINTS_PER_SHARE).alias("grid_shares")
        )
        # Safe to broadcast: each row represents more than ``_POINTS_PER_SHARE`` points.
        skewed_tiles = F.broadcast(
            materialize(salt_counts.filter(F.col("grid_shares") > 1))
        )
        num_salts = F.coalesce("grid_shares", F.lit(1))
        salted_points = (
            points_with_tile.withColumn("grid_share", F.col("_metadata.row_index"))
            .join(skewed_tiles, _GRID_KEYS, "left")
            .withColumn("grid_share", F.col("grid_share") % num_salts)
        )
        replicated_edges = (
            _assign_edges_to_cells(self._edges, *self._tile_lines)
            .join(skewed_tiles, _GRID_KEYS, "left")
            .withColumn("grid_share", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        )
        grouped_points, grouped_edges = (
            df.drop("grid_shares").groupBy(*_GRID_KEYS, "grid_share")
            for df in (salted_points, replicated_edges)
        )
        schema = points.select(
            "*", F.lit(None).cast(data_type).alias(output_col)
        ).schema
        return grouped_points.cogroup(grouped_edges).applyInArrow(
            locate, schema.toNullable()
        )

    @cached_property
    def _cells(self) -> DataFrame:
        polygon = F.struct("feature_id", "name", "edges")
        return materialize(
            _assign_edges_to_cells(self._edges, *self._cell_lines)
            .groupBy(*_GRID_KEYS, "feature_id", "name")
            .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
            .groupBy(*_GRID_KEYS)
            .agg(F.sort_array(F.collect_list(polygon)).alias("near"))
        )

    def _by_cell(
        self, points: DataFrame, output_col: str, output_expr: Column
    ) -> DataFrame:
        joined = _assign_points_to_cells(points, *self._cell_lines).join(
            self._cells, _GRID_KEYS, "left"
        )
        return joined.select(*points.columns, output_expr.alias(output_col))


def _edges(polygons: DataFrame) -> DataFrame:
    """Return an edge from each finite vertex (x1, y1) to the previous one, with its search bounds.

    The bounds cover the points whose ray must be tested against the edge: those within its
    latitude range, from the polygon's westernmost longitude to the edge's easternmost.
    """
    return (
        polygons.selectExpr(
            "feature_id",
            "name",
            "filter(ring, v -> abs(get(v, 0) + get(v, 1)) < double('inf')) AS ring",
        )
        .selectExpr(
            "*", "array_min(ring)[0] AS west", "slice(ring, -1, 1) || ring AS shifted"
        )
        .selectExpr(
            "*", "inline(slice(arrays_zip(ring, shifted), 1, size(ring))) AS (a, b)"
        )
        .selectExpr(
            "feature_id",
            "name",
            "a[0] AS x1",
            "a[1] AS y1",
            "b[0] AS x2",
            "b[1] AS y2",
            "west",
            "greatest(a[0], b[0]) AS east",
            "least(a[1], b[1]) AS south",
            "greatest(a[1], b[1]) AS north",
        )
    )


def _compute_grid_lines(edges: DataFrame) -> tuple[list[float], list[float]]:
    """Compute grid-line longitudes and latitudes for a large layer from its vertex quantiles."""
    probabilities = [i / _QUANTILES for i in range(_QUANTILES)]
    quantiles = edges.approxQuantile(["x1", "y1"], probabilities, 1 / _QUANTILES)
    longitudes, latitudes = (sorted(set(values)) or [0.0] for values in quantiles)
    x_span = F.col("east") - F.col("west")
    y_span = F.col("north") - F.col("south")
    edge_bounds = _bucketize_edge_bounds(edges, longitudes, latitudes)
    means = (
        edge_bounds.agg(F.avg(x_span), F.avg(y_span), F.avg(x_span * y_span))
        .fillna(0)
        .first()
    )
    width, height = ray_casting.compute_grid_spacing(*means)
    return longitudes[::width], latitudes[::height]


def _assign_edges_to_cells(
    edges: DataFrame, longitudes: Sequence[float], latitudes: Sequence[float]
) -> DataFrame:
    """Replicate each edge to every ``grid_row`` and ``grid_column`` within its search bounds."""
    return (
        _bucketize_edge_bounds(
            edges.withColumn("edge", F.struct("*")), longitudes, latitudes
        )
        .withColumn("grid_row", F.explode(F.sequence("south", "north")))
        .withColumn("grid_column", F.explode(F.sequence("west", "east")))
        .select(*_GRID_KEYS, "edge.*")
    )


def _assign_points_to_cells(
    points: DataFrame, longitudes: Sequence[float], latitudes: Sequence[float]
) -> DataFrame:
    """Add each point's ``grid_row`` and ``grid_column``."""
    keyed_df = points.selectExpr(
        "*", "latitude AS grid_row", "longitude AS grid_column"
    )
    bucketed_df = _bucketize_coordinates(
        keyed_df, grid_row=latitudes, grid_column=longitudes
    )
    # Points with null coordinates would all be shuffled to one task. Avoid the skew by giving them
    # a different negative grid row in each partition.
    has_null_coord = F.isnull("grid_row") | F.isnull("grid_column")
    grid_row = F.when(has_null_coord, -1 - F.spark_partition_id()).otherwise(
        F.col("grid_row")
    )
    return bucketed_df.withColumn("grid_row", grid_row).fillna(0, "grid_column")


def _bucketize_edge_bounds(
    edges: DataFrame, longitudes: Sequence[float], latitudes: Sequence[float]
) -> DataFrame:
    return _bucketize_coordinates(
        edges, west=longitudes, east=longitudes, south=latitudes, north=latitudes
    )


def _bucketize_coordinates(df: DataFrame, **splits: Sequence[float]) -> DataFrame:
    """Replace each named coordinate with its bucket index: the number of splits at or below it."""
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *values, math.inf] for values in splits.values()],
        inputCols=list(splits),
        outputCols=[f"{name}_step" for name in splits],
        handleInvalid="keep",
    )
    # Adding zero normalises -0.0 to 0.0; otherwise it would sort before a split at zero.
    bucketed_df = bucketizer.transform(
        df.withColumns({name: F.col(name) + 0.0 for name in splits})
    )
    bucket_indices = {name: F.col(f"{name}_step").cast("int") for name in splits}
    return bucketed_df.withColumns(bucket_indices).select(df.columns)


def _containing_polygons() -> Column:
    """Filter the candidate polygons in ``near`` to those that contain the row's point."""
    x, y = F.col("longitude"), F.col("latitude")

    def crosses_eastward_ray(edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        return ((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)

    def contains_point(polygon: Column) -> Column:
        return F.array_size(F.filter(polygon["edges"], crosses_eastward_ray)) % 2 == 1

    return F.filter("near", contains_point)
