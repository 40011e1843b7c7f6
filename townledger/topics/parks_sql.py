"""DuckDB SQL queries for the park results."""

from townledger.functions.duckdb_sql import (
    IN_CITY,
    POINT_COLUMNS_SQL,
    attribute,
    features,
    number,
)

MAP_MARKERS = f"""
WITH listed AS (
    SELECT page_id, feature_no, {attribute("NAME")} AS name, {number(attribute("ACRES"))} AS acres,
           {POINT_COLUMNS_SQL}, try_cast(feature -> '$.geometry.rings[0]' AS DOUBLE[][]) AS ring
    FROM {features("parks")}
), placed AS (
    SELECT * REPLACE (coalesce(longitude, list_avg([v[1] FOR v IN corners])) AS longitude,
                      coalesce(latitude, list_avg([v[2] FOR v IN corners])) AS latitude)
    FROM (SELECT *, if(len(ring) > 1 AND ring[1] = ring[-1], ring[:-2], ring) AS corners
          FROM listed)
)
SELECT page_id, feature_no, name, acres,
       CASE WHEN acres < 1 THEN '1 · Pocket (<1 ac)' WHEN acres < 10 THEN '2 · Small (1–10 ac)'
            WHEN acres < 50 THEN '3 · Medium (10–50 ac)'
            ELSE '4 · Large (50+ ac)' END AS size_class,
       longitude, latitude, {IN_CITY} AS has_valid_point,
       60 + 40 * sqrt(if(acres >= 0, acres, NULL)) AS dot_radius
FROM placed WHERE name IS NOT NULL
"""

_TOTALS = """count(*) AS park_count, sum(acres) AS total_acres,
       first(name ORDER BY acres DESC, name) FILTER (acres IS NOT NULL) AS largest_name,
       max(acres) AS largest_acres"""

BY_SIZE = f"""
SELECT size_class, {_TOTALS}, avg(longitude) FILTER (has_valid_point) AS centre_lon,
       avg(latitude) FILTER (has_valid_point) AS centre_lat
FROM ({MAP_MARKERS}) GROUP BY size_class
"""

SUMMARY = f"SELECT {_TOTALS} FROM ({MAP_MARKERS})"
