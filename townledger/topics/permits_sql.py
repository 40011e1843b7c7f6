"""DuckDB SQL queries for the building permit results."""

from townledger.functions.duckdb_sql import (
    mean,
    number,
    top_n_sql,
    local_timestamp_sql,
    whole,
)
from townledger.topics.boundaries_sql import RINGS, point_in_polygon_sql, tagged

PERMITS = f"""
SELECT objectid, foldernumb AS permit_number, status, newclass AS work_class,
       newtype AS structure_type, workdesc AS work_description, is_adu,
       {number("valuation")} AS valuation, {number("new_units")} AS new_units,
       {whole("sqft")} AS sqft,
       {local_timestamp_sql("issuedate")}::DATE AS issue_date, {local_timestamp_sql("indate")}::DATE AS intake_date,
       prop_addre AS address, {number("longitude")} AS longitude, {number("latitude")} AS latitude
FROM building_permits
"""

TAGGED_PERMITS = tagged(PERMITS)

MONTHLY = f"""
SELECT date_trunc('month', issue_date)::DATE AS issue_month, count(*) AS permit_count,
       sum(valuation) AS total_valuation, {mean("valuation", 0)} AS avg_valuation,
       sum(new_units) AS total_new_units
FROM ({PERMITS}) WHERE issue_date IS NOT NULL GROUP BY 1
"""

BY_WORK_CLASS = f"""
SELECT coalesce(work_class, 'Unknown') AS work_class, count(*) AS permit_count,
       sum(valuation) AS total_valuation, {mean("valuation", 0)} AS avg_valuation
FROM ({PERMITS}) GROUP BY 1
"""

HEADLINES = f"""
SELECT sum(permit_count)::BIGINT AS permits, sum(total_valuation) AS total_valuation,
       sum(total_new_units) AS total_new_units,
       min(issue_month) AS first_month, max(issue_month) AS last_month
FROM ({MONTHLY})
"""

TOP_WORK_CLASSES = top_n_sql(BY_WORK_CLASS, "permit_count DESC, work_class", 15)

CLEANED_DATES = f"""
SELECT objectid, if(year(intake) >= 1990, strftime(intake, '%Y-%m-%d'), NULL) AS intake_day,
       if(year(issue) >= 1990, strftime(issue, '%Y-%m-%d'), NULL) AS issue_day
FROM (SELECT objectid, {local_timestamp_sql("indate", "UTC")} AS intake,
             {local_timestamp_sql("issuedate", "UTC")} AS issue
      FROM building_permits)
"""

OVERLAP_AUDIT = f"""
WITH permits AS ({PERMITS}), inside AS (
    SELECT *, min(feature_id) OVER spot AS first_owner, count(*) OVER spot AS owners
    FROM ({point_in_polygon_sql("permits")})
    WINDOW spot AS (PARTITION BY longitude, latitude)
)
SELECT feature_id, polygons.name AS neighborhood, count(owners) AS contained,
       count(*) FILTER (feature_id = first_owner) AS tagged, count(*) FILTER (owners > 1) AS shared
FROM ({RINGS}) AS polygons
LEFT JOIN (SELECT * FROM inside JOIN permits USING (longitude, latitude)) USING (feature_id)
GROUP BY 1, 2
"""
