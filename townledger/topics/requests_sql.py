"""DuckDB SQL queries for the service request results."""

from townledger.functions.duckdb_sql import (
    BUILT_AT_LOCAL,
    nan_to_null_sql,
    strip,
    local_timestamp_sql,
)
from townledger.topics.boundaries_sql import NEIGHBORHOODS, tagged

_RESOLUTION = """CASE
    WHEN coalesce(trim(resolution_detail, ' '), '') = '' THEN 'Not recorded'
    WHEN resolution_detail ILIKE '%cleaned by contractor%' THEN 'Cleaned by contractor'
    WHEN resolution_detail ILIKE '%cleaned by pbot%' THEN 'Cleaned by PBOT'
    WHEN resolution_detail ILIKE '%cleaned by property owner%' THEN 'Cleaned by property owner'
    WHEN resolution_detail ILIKE '%referred%' THEN 'Referred to another agency'
    WHEN regexp_matches(lower(resolution_detail), '^(open|pending)') THEN 'Open / pending'
    WHEN resolution_detail ILIKE '%solved%' THEN 'Solved (other)'
END"""

UNIFIED = f"""
SELECT request_type, id::VARCHAR AS request_id,
       CASE WHEN lower({strip("state")}) IN ('closed', 'solved') THEN 'Closed'
            WHEN lower({strip("state")}) IN ('open', 'new', 'pending', 'in progress') THEN 'Open'
       END AS status,
       state AS raw_status, outcome AS resolution_detail, {local_timestamp_sql("created")} AS created_at,
       {nan_to_null_sql("x")} AS longitude, {nan_to_null_sql("y")} AS latitude
FROM (
    SELECT 'Graffiti', id, status, graffiti_status, created_at, longitude, latitude
    FROM graffiti_reports
    UNION ALL
    SELECT 'Pothole', item_id, item_status, NULL, item_date_created, longitude, latitude
    FROM pothole_reports
) AS layers(request_type, id, state, outcome, created, x, y)
"""

REQUESTS = f"""
SELECT * FROM ({UNIFIED})
WHERE request_id IS NOT NULL AND status IS NOT NULL AND created_at <= {BUILT_AT_LOCAL}
"""

TAGGED_REQUESTS = tagged(REQUESTS)

SUMMARY = f"""
SELECT request_type, count(*) AS total_requests, count_if(status = 'Open')::BIGINT AS open_requests,
       count_if(status = 'Closed')::BIGINT AS closed_requests,
       min(created_at)::DATE AS first_date, max(created_at)::DATE AS last_date
FROM ({REQUESTS}) GROUP BY ALL
"""

MONTHLY = f"""
SELECT date_trunc('month', created_at)::DATE AS month, request_type, count(*) AS request_count
FROM ({REQUESTS}) GROUP BY ALL
"""

MAP_LAYERS = f"""
WITH requests AS MATERIALIZED ({TAGGED_REQUESTS}), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT request_type) FROM requests)) AS request_type
    FROM ({NEIGHBORHOODS})
)
SELECT request_type, feature_id, name AS neighborhood, boundary_json, coalesce(n, 0) AS n
FROM grid
LEFT JOIN (SELECT request_type, hood_name AS name, count(*) AS n FROM requests GROUP BY ALL)
USING (request_type, name)
"""

MAP_COVERAGE = f"""
SELECT request_type, total_requests, mapped, total_requests - mapped AS unmapped
FROM ({SUMMARY})
JOIN (SELECT request_type, sum(n)::BIGINT AS mapped
      FROM (SELECT DISTINCT request_type, neighborhood, n FROM ({MAP_LAYERS}))
      GROUP BY ALL) USING (request_type)
"""

BY_RESOLUTION = f"""
SELECT {_RESOLUTION} AS resolution, count(*) AS request_count
FROM ({REQUESTS}) WHERE request_type = 'Graffiti' AND resolution IS NOT NULL GROUP BY ALL
"""

VOCABULARY_AUDIT = f"""
WITH unified AS ({UNIFIED}), findings(request_type, problem, raw_value) AS (
    SELECT request_type, 'unmapped_status', raw_status FROM unified WHERE status IS NULL
    UNION ALL
    SELECT request_type, 'unmapped_resolution', resolution_detail FROM unified
    WHERE {_RESOLUTION} IS NULL
    UNION ALL SELECT request_type, 'null_id', NULL FROM unified WHERE request_id IS NULL
    UNION ALL SELECT request_type, 'undated', NULL FROM unified WHERE created_at IS NULL
    UNION ALL
    SELECT request_type, 'future_dated', NULL FROM unified WHERE created_at > {BUILT_AT_LOCAL}
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
"""
