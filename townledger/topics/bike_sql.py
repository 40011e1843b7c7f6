"""DuckDB SQL equivalents of the bike network queries."""

from townledger.functions.duckdb_sql import attribute, features, number, total, whole

_IN_SERVICE = f"""
SELECT {attribute("Facility")} AS facility, {whole(attribute("YearBuilt"))} AS year_built,
       {number(attribute("LengthMiles"))} AS length_miles
FROM {features("bike_network")}
WHERE {whole(attribute("YearRetired"))} IS NULL AND length_miles IS NOT NULL
"""

BY_YEAR = f"""
SELECT *, (sum(miles_built::DECIMAL(18, 1)) OVER (ORDER BY year_built))::DOUBLE AS cumulative_miles
FROM (SELECT year_built, {total("length_miles", 1)} AS miles_built, count(*) AS segments
      FROM ({_IN_SERVICE}) WHERE year_built BETWEEN 1970 AND 2026 GROUP BY 1)
"""

BY_FACILITY = f"""
SELECT coalesce(facility, 'Unknown') AS facility, {total("length_miles", 1)} AS miles,
       count(*) AS segments
FROM ({_IN_SERVICE}) GROUP BY 1
"""

HEADLINES = f"""
WITH years AS MATERIALIZED ({BY_YEAR})
SELECT {total("miles", 1)} AS miles, sum(segments)::BIGINT AS segments,
       (SELECT max(year_built) FROM years) AS newest_year,
       (SELECT {total("miles_built", 1)} FROM years WHERE year_built >= 2016) AS recent_miles
FROM ({BY_FACILITY})
"""
