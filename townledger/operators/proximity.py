"""Link nearby points without an all-pairs comparison.

Two points are neighbours if they are within the distance threshold on every axis. On a grid whose
cell size equals the threshold, all points in a cell are neighbours, so linking each to the cell's
lowest id is enough to connect them. It remains to check whether each pair of adjacent cells has
any neighbouring points. Bounding boxes resolve most pairs. Otherwise, both boxes are subdivided
until the pair is resolved or few enough points remain for a brute-force comparison. Dense cells are
only aggregated, never compared pairwise, so a single cell may hold any fraction of the points.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.functions.numbers import finite_or_null
from townledger.operators.frames import union_all
from townledger.storage.scratch import materialize

DistanceThresholds = Mapping[str, float]

# Boxes with at most this many points are compared point by point instead of being bisected.
_MAX_BRUTE_FORCE_POINTS = 16
# Number of cells along each side of a tile.
_TILE_WIDTH = 3


def build_proximity_links(
    points: DataFrame, id_col: str, thresholds: DistanceThresholds
) -> DataFrame:
    """Build links between ids with the same connectivity as linking every pair of neighbours.

    Args:
        points: Rows with an id and coordinates. An id may have several rows. A row with a missing
            coordinate has no neighbours.
        id_col: The name of the bigint id column.
        thresholds: The maximum distance (inclusive) between neighbours, per coordinate column.
    """
    coordinates = [
        finite_or_null(F.col(axis).cast("double")).alias(axis) for axis in thresholds
    ]
    cell = F.struct(
        *(
            _floor_as_double(F.col(axis) / threshold).alias(axis)
            for axis, threshold in thresholds.items()
        )
    )
    members = (
        points.select(F.col(id_col).alias("id"), *coordinates)
        .dropna()
        .withColumn("box", cell)
    )
    boxes = _aggregate_bounding_boxes(members, thresholds, leader=F.min("id"))
    links = [members.join(boxes, "box").select("id", "leader")]
    pairs = _find_adjacent_cell_pairs(boxes, thresholds)
    while True:
        classified = materialize(_classify_box_pairs(pairs, thresholds))
        linked = classified.filter("linked").select("leader", "other_leader")
        links.append(linked.toDF("id", "leader"))
        unresolved = classified.filter(~F.col("linked")).join(
            linked, linked.columns, "left_anti"
        )
        links.append(
            _link_small_boxes(members, unresolved.filter(~F.col("crowded")), thresholds)
        )
        unresolved = unresolved.filter("crowded")
        if unresolved.isEmpty():
            return union_all(links)
        members = _split(members, boxes, unresolved, thresholds)
        boxes = _aggregate_bounding_boxes(
            members, thresholds, leader=F.min("leader"), parents=["parent"]
        )
        pairs = _expand_to_child_pairs(boxes, unresolved)


def _floor_as_double(value: Column) -> Column:
    """Return ``floor`` as a double, so that very large coordinates are not clamped to one cell."""
    return F.when(F.abs(value) < 2.0**52, F.floor(value).cast("double")).otherwise(
        value
    )


def _aggregate_bounding_boxes(
    members: DataFrame,
    thresholds: DistanceThresholds,
    leader: Column,
    parents: Sequence[str] = (),
) -> DataFrame:
    """Compute each box's point count (``size``), ``low``/``high`` corners and cell ``leader``."""
    return materialize(
        members.groupBy("box", *parents).agg(
            leader.alias("leader"),
            F.count("*").alias("size"),
            F.struct(*(F.min(axis).alias(axis) for axis in thresholds)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in thresholds)).alias("high"),
        )
    )


def _find_adjacent_cell_pairs(
    cells: DataFrame, thresholds: DistanceThresholds
) -> DataFrame:
    """Return each adjacent cell pair, plus some other nearby pairs, once as ``one`` and ``other``.

    Each cell is replicated to the few tiles it touches, which shuffles far less than one copy per
    neighbour. A tile has a fixed number of cells, so the join has no hot keys.
    """

    def tile_index(axis: str, offset: int = 0) -> Column:
        return _floor_as_double((F.col("box")[axis] + offset) / _TILE_WIDTH)

    replicated_cells = cells
    for axis_index, axis in enumerate(thresholds):
        # The other cell sorts after this one, so the first axis needs no negative offset.
        adjacent_tiles = F.array(
            tile_index(axis, -1 if axis_index else 0), tile_index(axis, 1)
        )
        replicated_cells = replicated_cells.withColumn(
            f"tile_{axis}", F.explode(F.array_distinct(adjacent_tiles))
        )
    cell_struct = F.struct(*cells.columns)
    replica_tile_key = F.xxhash64(*(f"tile_{axis}" for axis in thresholds))
    own_tile_key = F.xxhash64(*map(tile_index, thresholds))
    return (
        replicated_cells.select(
            cell_struct.alias("one"), replica_tile_key.alias("tile")
        )
        .join(
            cells.select(cell_struct.alias("other"), own_tile_key.alias("tile")), "tile"
        )
        .filter(F.col("one.box") < F.col("other.box"))
    )


def _classify_box_pairs(pairs: DataFrame, thresholds: DistanceThresholds) -> DataFrame:
    """Prune box pairs that cannot contain neighbours and flag those guaranteed to contain some."""
    min_within_threshold = []
    max_exceeds_threshold = []
    for axis, threshold in thresholds.items():
        low = F.col("one.low")[axis]
        high = F.col("one.high")[axis]
        other_low = F.col("other.low")[axis]
        other_high = F.col("other.high")[axis]
        min_within_threshold.append(
            F.greatest(other_low - high, low - other_high) <= threshold
        )
        max_exceeds_threshold.append(
            (F.greatest(other_high - low, high - other_low) > threshold).cast("int")
        )
    # If at most one axis can exceed its threshold, the closest pair on that axis are neighbours.
    return pairs.filter(reduce(and_, min_within_threshold)).select(
        "one.box",
        "one.leader",
        F.col("other.box").alias("other_box"),
        F.col("other.leader").alias("other_leader"),
        (reduce(add, max_exceeds_threshold) <= 1).alias("linked"),
        (F.greatest("one.size", "other.size") > _MAX_BRUTE_FORCE_POINTS).alias(
            "crowded"
        ),
    )


def _link_small_boxes(
    members: DataFrame, pairs: DataFrame, thresholds: DistanceThresholds
) -> DataFrame:
    """Compare small box pairs by brute force and link their leaders if any points are neighbours."""
    points = members.select("box", F.struct(*thresholds).alias("point"))
    within_threshold = [
        F.abs(F.col("point")[axis] - F.col("other_point")[axis]) <= threshold
        for axis, threshold in thresholds.items()
    ]
    return (
        pairs.join(points, "box")
        .join(points.toDF("other_box", "other_point"), "other_box")
        .filter(reduce(and_, within_threshold))
        .select(F.col("other_leader").alias("id"), "leader")
    )


def _split(
    members: DataFrame,
    boxes: DataFrame,
    unresolved: DataFrame,
    thresholds: DistanceThresholds,
) -> DataFrame:
    """Reassign the points of unresolved boxes to child boxes, keeping the old box as ``parent``.

    A child is keyed by the nearest corner of its parent, or by the point itself if the parent has
    at most ``_MAX_BRUTE_FORCE_POINTS`` points.
    """

    def child_coordinate(axis: str) -> Column:
        value = F.col(axis)
        low = F.col("low")[axis]
        high = F.col("high")[axis]
        nearest_bound = F.when(value - low > high - value, high).otherwise(low)
        return (
            F.when(F.col("size") <= _MAX_BRUTE_FORCE_POINTS, value)
            .otherwise(nearest_bound)
            .alias(axis)
        )

    boxes_to_split = unresolved.select(
        F.explode(F.array("box", "other_box")).alias("box")
    )
    child_key = F.struct(*map(child_coordinate, thresholds))
    return materialize(
        members.select("box", *thresholds)
        .join(boxes.join(boxes_to_split, "box", "left_semi"), "box")
        .select(
            F.col("box").alias("parent"), child_key.alias("box"), "leader", *thresholds
        )
    )


def _expand_to_child_pairs(child_boxes: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Expand each unresolved box pair into all pairs of their children, of which there are few."""
    box_struct = F.struct(*child_boxes.columns)
    return (
        unresolved.select("box", "other_box")
        .join(
            child_boxes.select(F.col("parent").alias("box"), box_struct.alias("one")),
            "box",
        )
        .join(
            child_boxes.select(
                F.col("parent").alias("other_box"), box_struct.alias("other")
            ),
            "other_box",
        )
    )
