"""DuckDB SQL equivalents of the heritage tree queries."""

from townledger.functions.duckdb_sql import (
    POINT_COLUMNS_SQL,
    attribute,
    features,
    mean,
    top_n_sql,
    rounded_ratio_sql,
    whole,
)

DESIGNATED = f"""
SELECT page_id, feature_no, {whole(attribute("TREEID"), "BIGINT")} AS tree_id,
       coalesce(nullif(trim({attribute("COMMON")}, ' '), ''), 'Unknown') AS common_name,
       {attribute("SCIENTIFIC")} AS scientific_name, {whole(attribute("HEIGHT"))} AS height_ft,
       {whole(attribute("DIAMETER"))} AS diameter_in,
       {whole(attribute("YEAR_Designated"))} AS year_designated,
       {attribute("Neighborhood")} AS neighborhood,
       CASE {attribute("Native")} WHEN 'Yes' THEN true WHEN 'No' THEN false END AS native, {POINT_COLUMNS_SQL}
FROM {features("heritage_trees")}
WHERE {attribute("Delist_Date")} IS NULL
"""

MAP_POINTS = f"""
SELECT tree_id, common_name, neighborhood, diameter_in, longitude, latitude
FROM ({DESIGNATED}) WHERE longitude + latitude IS NOT NULL
"""

_MEASURES = f"count(*) AS tree_count, {mean('diameter_in', 1)} AS avg_diameter_in"

BREAKDOWNS = f"""
WITH trees AS MATERIALIZED ({DESIGNATED})
SELECT 'species' AS breakdown, common_name AS label, {_MEASURES} FROM trees GROUP BY 2
UNION ALL
SELECT 'year', year_designated::VARCHAR, {_MEASURES} FROM trees
WHERE year_designated > 1900 GROUP BY 2
"""

TOP_SPECIES = top_n_sql(
    f"SELECT common_name, {_MEASURES} FROM ({DESIGNATED}) GROUP BY 1",
    "tree_count DESC, common_name",
    15,
)

SUMMARY = f"""
SELECT count(*) AS total_trees, count(DISTINCT common_name) AS species_count,
       min(year_designated) AS first_year, max(diameter_in) AS max_diameter_in,
       {rounded_ratio_sql("100 * count_if(native)", "count(native)", 0)} AS native_pct
FROM ({DESIGNATED})
"""
