"""DuckDB reference queries for the air quality results."""

from townledger.functions.duckdb_sql import day, nan_to_null_sql, mean

METRO_READINGS = f"""
SELECT *, {day("date_local")} AS obs_date,
       CASE WHEN contains(lower(parameter_name), 'pm2.5') THEN 'PM2.5'
            WHEN contains(lower(parameter_name), 'ozone') THEN 'Ozone'
            ELSE parameter_name END AS pollutant
FROM air_daily
WHERE state_code = '41' AND county_code IN ('051', '067', '005')
  AND year(obs_date) BETWEEN 2019 AND 2024
  AND (parameter_code = '88101' AND sample_duration IN ('24 HOUR', '24-HR BLK AVG')
       OR parameter_code = '44201' AND sample_duration = '8-HR RUN AVG BEGIN HOUR')
"""

OBSERVATIONS = f"""
SELECT row_seq, county_name AS county, site_num, local_site_name AS site_name, obs_date, pollutant,
       arithmetic_mean AS concentration, units_of_measure AS units, aqi,
       {nan_to_null_sql("latitude")} AS latitude, {nan_to_null_sql("longitude")} AS longitude
FROM ({METRO_READINGS})
QUALIFY row_number() OVER (PARTITION BY county_code, site_num, obs_date, parameter_name
                           ORDER BY aqi DESC NULLS FIRST, row_seq DESC) = 1
"""

UNHEALTHY_DAYS = f"""
SELECT year(obs_date)::INT AS year, pollutant,
       count(DISTINCT obs_date) FILTER (aqi > 100) AS unhealthy_days
FROM ({OBSERVATIONS}) WHERE aqi IS NOT NULL GROUP BY ALL
"""

BY_SITE = f"""
SELECT *, avg_aqi * 30 + 150 AS dot_radius
FROM (
    SELECT county, site_name, pollutant, {mean("aqi", 1)} AS avg_aqi, max(aqi) AS max_aqi,
           count(*) AS observations, avg(longitude) AS longitude, avg(latitude) AS latitude
    FROM ({OBSERVATIONS}) WHERE aqi + longitude + latitude IS NOT NULL GROUP BY 1, 2, 3)
"""

MONTHLY = f"""
SELECT date_trunc('month', obs_date)::DATE AS month, pollutant, {mean("aqi", 1)} AS avg_aqi,
       max(aqi) AS max_aqi
FROM ({OBSERVATIONS}) WHERE aqi IS NOT NULL GROUP BY 1, 2
"""

HEADLINES = f"""
SELECT 'avg_aqi' AS measure, pollutant AS label, {mean("avg_aqi", 0)} AS value
FROM ({MONTHLY}) GROUP BY pollutant
UNION ALL (
    SELECT 'worst_year_unhealthy_days', year::VARCHAR, sum(unhealthy_days)::DOUBLE AS days
    FROM ({UNHEALTHY_DAYS}) GROUP BY year ORDER BY days DESC, year LIMIT 1)
"""
