"""DuckDB reference queries for each stream's expected output after processing a full feed."""

from townledger.functions.duckdb_sql import PAGES_SQL, POINT_COLUMNS_SQL, features
from townledger.topics import air_sql, crime_sql, inspections_sql, requests_sql

OFFENSES_BY_NEIGHBORHOOD = f"""
SELECT date_trunc('month', reported_at)::DATE AS month, hood_name, count(*) AS offense_count,
       max(reported_at) AS last_reported_at
FROM ({crime_sql.TAGGED_OFFENSES}) GROUP BY ALL
"""

WORST_AIR_BY_DAY = f"""
SELECT obs_date, pollutant, count(*) AS readings, max(aqi) AS worst_aqi,
       first(site_num ORDER BY aqi DESC, site_num) AS worst_site_num, max(aqi) > 100 AS unhealthy
FROM ({air_sql.METRO_READINGS}) WHERE aqi IS NOT NULL GROUP BY 1, 2
"""

DAILY_REQUESTS = f"""
SELECT request_type, created_at::DATE AS created_date, count(DISTINCT request_id) AS request_count
FROM ({requests_sql.REQUESTS}) GROUP BY ALL
"""

ROSTER = f"""
SELECT permit_id, inspection_id, inspection_date, sanitation_score,
       count(*) OVER (PARTITION BY permit_id) AS inspections
FROM ({inspections_sql.FOOD_INSPECTIONS})
QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY inspection_date DESC, inspection_id) = 1
"""

INGEST_SUMMARY = f"""
SELECT layer, pages, bad_pages, coalesce(features, 0) AS features, coalesce(located, 0) AS located
FROM (SELECT layer, count(*) AS pages, count(*) - count(features) AS bad_pages
      FROM ({PAGES_SQL}) GROUP BY layer)
LEFT JOIN (SELECT layer, count(*) AS features, count(longitude + latitude) AS located
           FROM (SELECT layer, {POINT_COLUMNS_SQL} FROM {features()}) GROUP BY layer) USING (layer)
"""
