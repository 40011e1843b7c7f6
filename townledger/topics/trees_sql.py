"""DuckDB SQL equivalents of the tree outputs."""

from townledger.functions.duckdb_sql import (
    POINT_COLUMNS_SQL,
    attribute,
    features,
    mean,
    number,
    top_n_sql,
    total,
)
from townledger.topics.boundaries_sql import tagged

TREES = f"""
SELECT page_id, feature_no, {attribute("Common_name")} AS common_name,
       {attribute("Genus")} AS genus,
       {attribute("Genus_species")} AS species, {attribute("Native")} AS native,
       {attribute("Condition")} AS condition, {number(attribute("DBH"))} AS dbh_in,
       {number(attribute("TreeHeight"))} AS height_ft,
       {number(attribute("Carbon_Storage_lb"))} AS carbon_storage_lb,
       {number(attribute("Stormwater_ft"))} AS stormwater_cf,
       {number(attribute("Total_Annual_Benefits"))} AS annual_benefits_usd, {POINT_COLUMNS_SQL}
FROM {features("trees")}
"""

TAGGED_TREES = tagged(TREES)

BY_SPECIES = f"""
SELECT coalesce(common_name, 'Unknown') AS common_name, genus, max(native) AS native,
       count(*) AS tree_count, {mean("dbh_in", 1)} AS avg_dbh_in
FROM ({TREES}) GROUP BY 1, 2
"""

TOP_SPECIES = top_n_sql(BY_SPECIES, "tree_count DESC, common_name, genus", 15)

SUMMARY = f"""
SELECT count(*) AS total_trees, count(DISTINCT common_name) AS species_count,
       {total("carbon_storage_lb", 0, 2000)} AS carbon_storage_tons,
       {total("annual_benefits_usd", 0)} AS annual_benefits_usd, {mean("dbh_in", 1)} AS avg_dbh_in
FROM ({TREES})
"""

CARBON_IMPUTATION = f"""
WITH trees AS MATERIALIZED (SELECT * FROM ({TREES}) WHERE dbh_in > 0), lines AS (
    SELECT genus, regr_intercept(ln(carbon_storage_lb), ln(dbh_in)) AS intercept,
           regr_slope(ln(carbon_storage_lb), ln(dbh_in)) AS slope
    FROM trees WHERE carbon_storage_lb > 0 GROUP BY genus HAVING count(DISTINCT dbh_in) > 1
)
SELECT trees.genus, count(*) FILTER (carbon_storage_lb > 0) AS trained_on, intercept, slope,
       count(*) FILTER (carbon_storage_lb IS NULL) AS unmeasured,
       sum((carbon_storage_lb IS NULL)::INT * exp(intercept + slope * ln(dbh_in)))
           AS estimated_carbon_lb
FROM trees LEFT JOIN lines ON trees.genus IS NOT DISTINCT FROM lines.genus
GROUP BY trees.genus, intercept, slope
"""
