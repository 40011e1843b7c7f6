"""Geometry and map colour functions. A ring is an array of [longitude, latitude] vertices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from townledger.functions.numbers import finite_or_null

LONGITUDE, LATITUDE = 0, 1

# Half the width of the Web Mercator plane, in metres.
MERCATOR_EXTENT = 20037508.34


def largest_ring(rings: Column) -> Column:
    """Return the ring with the most vertices (the first on ties), or an empty array if none."""
    empty_ring = F.array().cast("array<array<double>>")
    largest = F.aggregate(
        rings,
        empty_ring,
        lambda acc, ring: F.when(
            F.array_size(ring) > F.array_size(acc), ring
        ).otherwise(acc),
    )
    return F.coalesce(largest, empty_ring)


def coordinates(ring: Column, axis: int) -> Column:
    """Extract a ring's longitudes or latitudes, dropping null and non-finite values."""
    return F.array_compact(
        F.transform(ring, lambda vertex: finite_or_null(F.get(vertex, axis)))
    )


def vertex_mean(ring: Column, axis: int) -> Column:
    """Return the mean longitude or latitude of a ring's vertices, or null if there are none."""
    values = coordinates(ring, axis)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.array_size(values))


def without_closing_vertex(ring: Column) -> Column:
    """Drop a ring's last vertex if it duplicates the first."""
    last_index = F.array_size(ring) - 1
    is_closed = (last_index > 0) & (F.get(ring, 0) == F.get(ring, last_index))
    return F.when(is_closed, F.slice(ring, 1, last_index)).otherwise(ring)


def mercator_longitude(x: Column) -> Column:
    """Convert a Web Mercator easting in metres to degrees of longitude."""
    return x / MERCATOR_EXTENT * 180


def mercator_latitude(y: Column) -> Column:
    """Convert a Web Mercator northing in metres to degrees of latitude."""
    return F.degrees(2 * F.atan(F.exp(y / MERCATOR_EXTENT * math.pi)) - math.pi / 2)


def point_within(lon_bounds: Sequence[float], lat_bounds: Sequence[float]) -> Column:
    """Check whether ``longitude`` and ``latitude`` fall within a bounding box.

    The result is null if a coordinate is null, unless the other is out of bounds.
    """
    return F.col("longitude").between(*lon_bounds) & F.col("latitude").between(
        *lat_bounds
    )


def interpolate_channel(base: int, accent: int, fraction: Column) -> Column:
    """Linearly interpolate a colour channel from ``base`` to ``accent``, rounding half to even."""
    return F.bround(base + (accent - base) * fraction).cast("int")
