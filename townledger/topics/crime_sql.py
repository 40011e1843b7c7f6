"""DuckDB SQL equivalents of the crime queries."""

from townledger.functions.duckdb_sql import (
    BUILT_AT_LOCAL,
    IN_CITY,
    nan_to_null_sql,
    top_n_sql,
    local_timestamp_sql,
)
from townledger.topics.boundaries_sql import polygon_counts_sql, tagged

OFFENSES = f"""
SELECT objectid, layer, reported_at, reported_at::DATE AS reported_date,
       hour(reported_at)::INT AS reported_hour, dayname(reported_at) AS reported_weekday,
       category_name AS crime_against, offense_group_description AS offense_group, crime_type,
       {nan_to_null_sql("longitude")} AS longitude, {nan_to_null_sql("latitude")} AS latitude
FROM (SELECT *, {local_timestamp_sql("reported_datetime")} AS reported_at FROM crime_reports)
WHERE reported_at <= {BUILT_AT_LOCAL}
"""

TAGGED_OFFENSES = tagged(OFFENSES)

MONTHLY = f"""
SELECT date_trunc('month', reported_at)::DATE AS month, crime_against, count(*) AS offense_count
FROM ({OFFENSES}) GROUP BY ALL
"""

BY_TYPE = f"""
SELECT crime_against, coalesce(offense_group, 'Unknown') AS offense_group, count(*) AS offense_count
FROM ({OFFENSES}) GROUP BY ALL
"""

BY_HOUR_AND_WEEKDAY = f"""
SELECT reported_weekday, reported_hour, count(*) AS offense_count FROM ({OFFENSES}) GROUP BY ALL
"""

HEADLINES = f"""
SELECT count(*) AS offenses,
       count(*) FILTER (crime_against = 'Property') AS against_property,
       count(*) FILTER (crime_against = 'Person') AS against_persons,
       count(*) FILTER (crime_against = 'Society') AS against_society
FROM ({OFFENSES})
"""

TOP_OFFENSE_GROUPS = top_n_sql(
    f"""SELECT offense_group, sum(offense_count)::BIGINT AS offense_count
        FROM ({BY_TYPE}) GROUP BY 1""",
    "offense_count DESC, offense_group",
    15,
)

CHOROPLETH = f"""
SELECT *, round_even(247 - 63 * shade, 0)::INT AS red,
       round_even(244 - 171 * shade, 0)::INT AS green,
       round_even(239 - 193 * shade, 0)::INT AS blue
FROM (SELECT feature_id, neighborhood, n, sqrt(n / greatest(max(n) OVER (), 1)) AS shade
      FROM ({polygon_counts_sql(TAGGED_OFFENSES)}))
"""

DENSE_CELLS = f"""
SELECT floor(longitude * 500)::BIGINT AS cell_x, floor(latitude * 500)::BIGINT AS cell_y,
       count(*) AS offense_count
FROM ({OFFENSES})
WHERE {IN_CITY}
GROUP BY 1, 2
QUALIFY offense_count >= avg(offense_count) OVER ()
"""
