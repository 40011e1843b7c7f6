"""Vectorized ray casting for the point-in-polygon tests in ``polygons``."""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TESTS_IN_MEMORY = 2_000_000
# Initial number of cell entries scanned by the first-match search. It quadruples on each pass.
_FIRST_DEPTH = 16


@dataclass(frozen=True)
class EdgeGrid:
    """A grid-based spatial index of polygon edges.

    Attributes:
        longitudes: Sorted boundaries between grid columns.
        latitudes: Sorted boundaries between grid rows.
        cells: Sorted IDs of the non-empty cells.
        starts: Start offset of each cell in ``edges``, followed by the total number of entries.
        edges: Edge index of each entry. Within a cell, entries are sorted by polygon.
        ends: Edge endpoints as four rows: x1, y1, x2 and y2.
        polygon: Each edge's polygon, as an index into ``ids`` and ``names``.
        ids: Sorted polygon ``feature_id`` values.
        names: Polygon names, aligned with ``ids``.
    """

    longitudes: np.ndarray
    latitudes: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    edges: np.ndarray
    ends: np.ndarray
    polygon: np.ndarray
    ids: np.ndarray
    names: pa.Array


def compute_grid_spacing(
    mean_width: float, mean_height: float, area: float
) -> tuple[int, int]:
    """Return the cell width and height, measured in candidate grid lines.

    The arguments are the mean width, height and area of the edges' search bounds, in the same
    units. With this spacing, an edge is indexed in at most three rows of three cells on average.
    """
    cell_height = max(mean_height, 1)
    return math.ceil(max(mean_width, area / cell_height, 1)), math.ceil(cell_height)


def file_edges(edges: pa.Table) -> EdgeGrid:
    """Build a spatial index that assigns each edge to every cell its search bounds overlap."""
    ids, first_edge, polygon = np.unique(
        edges["feature_id"], return_index=True, return_inverse=True
    )
    endpoints = _stack_columns(edges, "x1", "y1", "x2", "y2")
    x_bounds = _stack_columns(edges, "west", "east")
    y_bounds = _stack_columns(edges, "south", "north")
    longitudes, latitudes = _compute_grid_lines(x_bounds, y_bounds)
    edge, row = _expand_grid_intervals(latitudes, y_bounds)
    entry, column = _expand_grid_intervals(longitudes, x_bounds[:, edge])
    edge = edge[entry]
    cell = _encode_cell_id(row[entry], column)
    sort_order = np.lexsort((polygon[edge], cell))
    cells, starts = np.unique(cell[sort_order], return_index=True)
    return EdgeGrid(
        longitudes=longitudes,
        latitudes=latitudes,
        cells=cells,
        starts=np.append(starts, len(sort_order)),
        edges=edge[sort_order],
        ends=endpoints,
        polygon=polygon,
        ids=ids,
        names=edges["name"].combine_chunks().take(first_edge),
    )


def first_names(grid: EdgeGrid, longitude: pa.Array, latitude: pa.Array) -> pa.Array:
    """Return the name of the lowest-ID polygon containing each point, or null if there is none.

    Each point's cell is scanned at increasing depth, stopping once a match is confirmed, so the
    cost does not grow with the number of overlapping higher-ID polygons.
    """
    xs, ys = _coordinates_to_numpy(longitude, latitude)
    start, size = _lookup_cell_entries(grid, xs, ys)
    matches = np.full(len(xs), -1)
    pending = np.flatnonzero(size)
    depth = _FIRST_DEPTH
    while len(pending):
        scan_size = np.minimum(size[pending], depth)
        pending_idx, polygon = _find_containing_polygons(
            grid, xs[pending], ys[pending], start[pending], scan_size
        )
        first_match, _ = _find_runs(pending_idx)
        matches[pending[pending_idx[first_match]]] = polygon[first_match]
        pending = pending[size[pending] > depth]
        # Discard matches on partially scanned polygons, whose crossing counts are incomplete.
        partial_polygon = grid.polygon[grid.edges[start[pending] + depth]]
        matches[pending[matches[pending] == partial_polygon]] = -1
        pending = pending[matches[pending] < 0]
        depth = 4 * depth
    return grid.names.take(pa.array(matches, mask=matches < 0))


def all_ids(grid: EdgeGrid, longitude: pa.Array, latitude: pa.Array) -> pa.Array:
    """Return the IDs of all polygons containing each point, in ascending order."""
    xs, ys = _coordinates_to_numpy(longitude, latitude)
    point, polygon = _find_containing_polygons(
        grid, xs, ys, *_lookup_cell_entries(grid, xs, ys)
    )
    offsets = np.searchsorted(point, np.arange(len(longitude) + 1))
    return pa.ListArray.from_arrays(offsets, grid.ids[polygon])


def _coordinates_to_numpy(
    longitude: pa.Array, latitude: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Null coordinates become NaN, which fails every comparison and so crosses no edge.
    return longitude.to_numpy(zero_copy_only=False), latitude.to_numpy(
        zero_copy_only=False
    )


def _find_containing_polygons(
    grid: EdgeGrid, xs: np.ndarray, ys: np.ndarray, start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (point, polygon) indices with an odd crossing count in the given entries."""
    num_polygons = max(len(grid.ids), 1)
    chunk_starts, _ = _find_runs(np.cumsum(size) // _TESTS_IN_MEMORY)
    matched_keys = []
    for chunk in np.split(np.arange(len(xs)), chunk_starts[1:]):
        local_idx, entry = _expand_ranges(start[chunk], size[chunk])
        point, edge = _crossings(grid, xs, ys, chunk[local_idx], grid.edges[entry])
        pair_keys = point * num_polygons + grid.polygon[edge]
        run_starts, crossing_counts = _find_runs(pair_keys)
        matched_keys.append(pair_keys[run_starts[crossing_counts % 2 == 1]])
    return np.divmod(np.concatenate(matched_keys), num_polygons)


def _lookup_cell_entries(
    grid: EdgeGrid, xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and entry count of each point's cell."""
    row = np.searchsorted(grid.latitudes, ys)
    column = np.searchsorted(grid.longitudes, xs)
    cells, cell_idx = np.unique(_encode_cell_id(row, column), return_inverse=True)
    start = grid.starts[np.searchsorted(grid.cells, cells)]
    end = grid.starts[np.searchsorted(grid.cells, cells, side="right")]
    return start[cell_idx], (end - start)[cell_idx]


def _crossings(
    grid: EdgeGrid, xs: np.ndarray, ys: np.ndarray, point: np.ndarray, edge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (point, edge) pairs where an eastward ray from the point crosses the edge."""
    y = ys[point]
    spanning_idx = np.flatnonzero((grid.ends[1][edge] > y) != (grid.ends[3][edge] > y))
    point = point[spanning_idx]
    edge = edge[spanning_idx]
    y = y[spanning_idx]
    x1, y1, x2, y2 = grid.ends.take(edge, axis=1)
    crossing_idx = np.flatnonzero(xs[point] < (x2 - x1) * (y - y1) / (y2 - y1) + x1)
    return point[crossing_idx], edge[crossing_idx]


def _stack_columns(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names])


def _compute_grid_lines(
    x_bounds: np.ndarray, y_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select every nth distinct longitude and latitude of the search bounds as a grid line."""
    longitudes = np.unique(x_bounds)
    latitudes = np.unique(y_bounds)
    widths = np.ptp(np.searchsorted(longitudes, x_bounds), axis=0)
    heights = np.ptp(np.searchsorted(latitudes, y_bounds), axis=0)
    num_edges = max(len(widths), 1)
    x_step, y_step = compute_grid_spacing(
        widths.sum() / num_edges,
        heights.sum() / num_edges,
        widths @ heights / num_edges,
    )
    return longitudes[::x_step], latitudes[::y_step]


def _encode_cell_id(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    return (row << 32) + column


def _expand_grid_intervals(
    lines: np.ndarray, intervals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_expand_ranges`` to the range of grid rows or columns that each interval overlaps."""
    first, last = np.searchsorted(lines, intervals)
    return _expand_ranges(first, last - first + 1)


def _expand_ranges(
    start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and value of each element."""
    range_idx = np.repeat(np.arange(len(start)), length)
    offsets = start - (np.cumsum(length) - length)
    return range_idx, np.arange(len(range_idx)) + offsets[range_idx]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values in a sorted, non-negative array."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) > 0)
    return run_starts, np.diff(run_starts, append=len(sorted_values))
