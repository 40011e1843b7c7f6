"""DuckDB SQL queries for the short-term rental results."""

from townledger.functions.duckdb_sql import (
    IN_CITY,
    csv_lines_sql,
    day,
    csv_field_sql,
    number,
)

_PAGES = "report_files WHERE report = 'rentals'"
_TYPE = csv_field_sql("permit_type")

ROSTER = f"""
SELECT *, {IN_CITY} AS has_valid_point
FROM (
    SELECT {csv_field_sql("application_number")} AS application_number, {csv_field_sql("ivr_number")} AS ivr_number,
           {csv_field_sql("address")} AS address,
           CASE lower(left({_TYPE}, 6)) WHEN 'type a' THEN 'Type A' WHEN 'type b' THEN 'Type B'
                ELSE coalesce({_TYPE}, 'Other') END AS permit_type,
           coalesce({csv_field_sql("permit_status")}, 'Unknown') AS permit_status,
           {day(f"left({csv_field_sql('issued_date')}, 10)")} AS issued_date,
           180 * {number(csv_field_sql("web_merc_x"))} / 20037508.34 AS longitude,
           degrees(atan(sinh(pi() * {number(csv_field_sql("web_merc_y"))} / 20037508.34))) AS latitude
    FROM {csv_lines_sql(_PAGES, heading="lower(h)")}
    QUALIFY row_number() OVER (PARTITION BY application_number, ivr_number
                               ORDER BY file_id, line_no) = 1)
"""

BREAKDOWN = f"""
SELECT breakdown, label, count(*) AS permits, count(*) FILTER (permit_status = 'Active') AS active,
       100 * active / permits AS active_pct
FROM (SELECT permit_status, unnest(['type', 'status', 'all']) AS breakdown,
             unnest([permit_type, permit_status, 'all']) AS label
      FROM ({ROSTER}))
GROUP BY 1, 2
"""
