"""DuckDB SQL equivalents of the boundary queries, with a brute-force point-in-polygon join."""

from townledger.functions.duckdb_sql import strip

_LARGEST_RING = """coalesce(rings[list_position(
    list_transform(rings, lambda r: len(r)),
    list_max(list_transform(rings, lambda r: len(r))))], [])"""

RINGS = f"""
SELECT feature_id, {strip("name")} AS name, {_LARGEST_RING} AS ring
FROM boundary_features
WHERE layer = 'neighborhoods' AND len(rings) > 0 AND {strip("name")} <> ''
"""

NEIGHBORHOODS = f"""
SELECT feature_id, name, to_json(ring)::VARCHAR AS boundary_json, len(ring)::INT AS vertex_count,
       list_min([v[1] FOR v IN ring]) AS min_lon, list_min([v[2] FOR v IN ring]) AS min_lat,
       list_max([v[1] FOR v IN ring]) AS max_lon, list_max([v[2] FOR v IN ring]) AS max_lat
FROM ({RINGS})
"""

GROWTH_BOUNDARY = f"""
SELECT round(area / 27878400, 1) AS area_sqmi, to_json(ring)::VARCHAR AS boundary_json,
       len(ring)::INT AS vertex_count,
       list_avg([v[1] FOR v IN ring]) AS centre_lon, list_avg([v[2] FOR v IN ring]) AS centre_lat
FROM (SELECT *, {_LARGEST_RING} AS ring FROM boundary_features WHERE layer = 'ugb')
ORDER BY feature_id
LIMIT 1
"""


def point_in_polygon_sql(points_table: str) -> str:
    """Return SQL joining each distinct point in ``points_table`` to all polygons containing it."""
    return f"""
SELECT longitude, latitude, feature_id, name
FROM (SELECT DISTINCT longitude, latitude FROM {points_table})
JOIN (
    SELECT feature_id, name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT feature_id, name, unnest(ring) AS a, unnest(ring[-1:] || ring[:-2]) AS b
          FROM ({RINGS}))
) ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
GROUP BY ALL
HAVING count_if(longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1) % 2 = 1
"""


def tagged(query: str) -> str:
    """Return SQL that adds ``hood_name`` before the coordinate columns of ``query``."""
    return f"""
WITH points AS MATERIALIZED ({query})
SELECT points.* EXCLUDE (longitude, latitude), hood_name, longitude, latitude
FROM points
LEFT JOIN (
    SELECT longitude, latitude, arg_min(name, feature_id) AS hood_name
    FROM ({point_in_polygon_sql("points")}) GROUP BY ALL
) USING (longitude, latitude)
"""


def polygon_counts_sql(query: str) -> str:
    """Return SQL that counts ``query`` rows by ``hood_name`` and joins counts to all polygons."""
    return f"""
SELECT feature_id, name AS neighborhood, boundary_json, coalesce(n, 0) AS n
FROM ({NEIGHBORHOODS})
LEFT JOIN (SELECT hood_name, count(*) AS n FROM ({query}) GROUP BY ALL) ON hood_name = name
"""
