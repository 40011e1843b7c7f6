"""DuckDB SQL queries for latest ticket states and brute-force pairing of nearby pothole reports."""

from townledger.functions.duckdb_sql import valid_millis_sql

LATEST_STATES = f"""
SELECT DISTINCT ON (id) id, objectid, updated_at, status, graffiti_status
FROM graffiti_reports
WHERE id IS NOT NULL
ORDER BY id, {valid_millis_sql("updated_at")} DESC, objectid DESC, status DESC, graffiti_status DESC,
         updated_at DESC
"""

NEARBY_REPORT_PAIRS = """
WITH reports AS (SELECT * FROM pothole_reports WHERE isfinite(longitude) AND isfinite(latitude))
SELECT DISTINCT a.item_id AS low, b.item_id AS high
FROM reports AS a
JOIN reports AS b
  ON b.item_date_created BETWEEN a.item_date_created - 86400000 AND a.item_date_created + 86400000
WHERE abs(a.longitude - b.longitude) <= 1 / 8192 AND abs(a.latitude - b.latitude) <= 1 / 8192
  AND b.item_id - a.item_id > 0
"""
