"""DuckDB SQL for reports with no standalone job. These queries read the feeds, not the marts."""

from townledger.functions.duckdb_sql import mean
from townledger.topics import (
    heritage_sql,
    historic_sql,
    housing_sql,
    inspections_sql,
    maps_sql,
    parks_sql,
    rentals_sql,
    requests_sql,
    transit_sql,
)


def _choropleth_sql(layers_sql: str, condition: str) -> str:
    return f"""
SELECT feature_id, neighborhood, boundary_json, n, sqrt(n / greatest(max(n) OVER (), 1)) AS shade,
       round_even(247 - 63 * shade, 0)::INT AS red, round_even(244 - 171 * shade, 0)::INT AS green,
       round_even(239 - 193 * shade, 0)::INT AS blue
FROM ({layers_sql}) WHERE {condition}
"""


CRIME_MAP = _choropleth_sql(maps_sql.TOPIC_LAYERS, "topic = 'crime'")
PERMIT_MAP = _choropleth_sql(maps_sql.TOPIC_LAYERS, "topic = 'permits'")
HISTORIC_MAP = _choropleth_sql(maps_sql.TOPIC_LAYERS, "topic = 'historic'")
TREE_MAP = _choropleth_sql(maps_sql.TOPIC_LAYERS, "topic = 'trees'")
GRAFFITI_MAP = _choropleth_sql(requests_sql.MAP_LAYERS, "request_type = 'Graffiti'")
POTHOLE_MAP = _choropleth_sql(requests_sql.MAP_LAYERS, "request_type = 'Pothole'")

PARK_POINTS = f"SELECT * EXCLUDE (has_valid_point) FROM ({parks_sql.MAP_MARKERS}) WHERE has_valid_point"

RENTAL_POINTS = f"""
SELECT * EXCLUDE (has_valid_point) FROM ({rentals_sql.ROSTER}) WHERE has_valid_point
"""

HERITAGE_BY_SPECIES = f"""
SELECT common_name, count(*) AS tree_count, {mean("diameter_in", 1)} AS avg_diameter_in
FROM ({heritage_sql.DESIGNATED}) GROUP BY 1
"""

HERITAGE_BY_YEAR = f"""
SELECT year_designated AS year, count(*) AS designated
FROM ({heritage_sql.DESIGNATED}) GROUP BY 1 HAVING year > 1900
"""

HISTORIC_BY_DECADE = f"""
SELECT (10 * floor(year_built / 10))::INT AS decade, count(*) AS resources
FROM ({historic_sql.RESOURCES}) GROUP BY 1 HAVING decade IS NOT NULL
"""

HISTORIC_BY_RANK = f"""
SELECT significance_rank, count(*) AS resources FROM ({historic_sql.RESOURCES}) GROUP BY 1
"""

HISTORIC_BY_STYLE = f"""
SELECT style, count(*) AS resources FROM ({historic_sql.RESOURCES}) GROUP BY 1
"""

HISTORIC_SUMMARY = f"""
SELECT resources AS total_resources, style_count, oldest_year, significant_count
FROM ({historic_sql.BREAKDOWNS}) WHERE breakdown = 'all'
"""

_HOUSING_MEASURES = (
    "count(*) AS projects, sum(regulated_units)::BIGINT AS regulated_units"
)

HOUSING_BY_TYPE = f"""
SELECT building_type, {_HOUSING_MEASURES} FROM ({housing_sql.PROJECTS}) GROUP BY 1
"""

HOUSING_BY_YEAR = f"""
SELECT year_completed AS year, {_HOUSING_MEASURES}
FROM ({housing_sql.PROJECTS}) GROUP BY 1 HAVING year > 1900
"""

HOUSING_SUMMARY = f"""
SELECT projects AS total_projects, total_units, regulated_units
FROM ({housing_sql.BREAKDOWNS}) WHERE breakdown = 'all'
"""

CURRENT_SCORES = f"SELECT * EXCLUDE (inspections) FROM ({inspections_sql.HEADLINES})"

ROUTES_BY_MODE = f"""
SELECT feed, mode, count(*) AS route_count FROM ({transit_sql.ROUTES}) GROUP BY ALL
"""

AGENCY_TOTALS = f"""
SELECT DISTINCT feed, total_routes, total_stops, total_modes FROM ({transit_sql.NETWORK_SUMMARY})
"""
