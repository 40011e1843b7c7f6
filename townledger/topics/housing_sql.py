"""DuckDB SQL equivalents of the affordable housing queries."""

from townledger.functions.duckdb_sql import (
    POINT_COLUMNS_SQL,
    attribute,
    features,
    whole,
)

PROJECTS = f"""
SELECT page_id, feature_no, {whole(attribute("OBJECTID"), "BIGINT")} AS project_id,
       {attribute("Project_Name")} AS project_name, {whole(attribute("Total_Unit"))} AS total_units,
       {whole(attribute("Regulated_Units"))} AS regulated_units,
       coalesce(nullif(trim({attribute("Building_Type")}, ' '), ''), 'Unspecified')
           AS building_type,
       {whole(attribute("Year_Complet"))} AS year_completed, {POINT_COLUMNS_SQL}
FROM {features("housing")}
"""

MAP_POINTS = f"""
SELECT project_name, total_units, regulated_units, longitude, latitude
FROM ({PROJECTS}) WHERE longitude + latitude IS NOT NULL
"""

BREAKDOWNS = f"""
SELECT breakdown, label, count(*) AS projects, sum(total_units)::BIGINT AS total_units,
       sum(regulated_units)::BIGINT AS regulated_units
FROM (SELECT *, unnest(['type', 'year', 'all']) AS breakdown,
             unnest([building_type,
                     if(year_completed > 1900, year_completed::VARCHAR, NULL), 'all'])
                 AS label
      FROM ({PROJECTS}))
WHERE label IS NOT NULL
GROUP BY 1, 2
"""
