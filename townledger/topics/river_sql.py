"""DuckDB SQL queries for the river discharge results."""

from townledger.functions.duckdb_sql import day, mean, number

_ALL_READINGS = f"""
SELECT site_no, fetched_at, response_id, listed,
       {day("left(point ->> 'dateTime', 10)")} AS obs_date,
       {number("(point ->> 'value')")} AS discharge_cfs,
       coalesce(list_contains(point ->> '$.qualifiers[*]', 'P'), false) AS provisional
FROM (
    SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS listed
    FROM (SELECT * EXCLUDE (payload),
                 json_extract(if(json_valid(payload), payload, NULL),
                              '$.value.timeSeries[0].values[0].value[*]') AS points
          FROM gauge_responses))
WHERE obs_date IS NOT NULL AND discharge_cfs <> -999999
"""

DAILY_DISCHARGE = f"""
SELECT site_no, obs_date, discharge_cfs, provisional,
       if(response_id = newest_id, NULL, fetched_at) AS snapshot_as_of
FROM ({_ALL_READINGS})
JOIN (SELECT site_no, first(response_id ORDER BY fetched_at DESC, response_id DESC) AS newest_id
      FROM gauge_responses GROUP BY site_no) USING (site_no)
QUALIFY rank() OVER (PARTITION BY site_no ORDER BY fetched_at DESC, response_id DESC) = 1
"""

MONTHLY = f"""
SELECT site_no, date_trunc('month', obs_date)::DATE AS month, {mean("discharge_cfs", 0)} AS avg_cfs,
       min(discharge_cfs) AS min_cfs, max(discharge_cfs) AS max_cfs
FROM ({DAILY_DISCHARGE}) GROUP BY 1, 2
"""

RECORDS = f"""
SELECT site_no, min(obs_date) AS first_date, max(obs_date) AS latest_date,
       last(discharge_cfs ORDER BY obs_date, discharge_cfs) AS latest_cfs,
       last(provisional ORDER BY obs_date, discharge_cfs, provisional) AS latest_provisional,
       max(discharge_cfs) AS record_high_cfs, min(discharge_cfs) AS record_low_cfs
FROM ({DAILY_DISCHARGE}) GROUP BY site_no
"""

SEASONAL = f"""
SELECT site_no, month(obs_date)::INT AS month_num, monthname(obs_date) AS month_name,
       avg(discharge_cfs) AS avg_cfs
FROM ({DAILY_DISCHARGE}) GROUP BY ALL
"""

MERGED_REVISIONS = f"""
SELECT site_no, obs_date, discharge_cfs, provisional, response_id,
       count(DISTINCT discharge_cfs) OVER (PARTITION BY site_no, obs_date) > 1 AS revised
FROM ({_ALL_READINGS})
QUALIFY row_number() OVER (PARTITION BY site_no, obs_date
                           ORDER BY fetched_at DESC, response_id DESC, listed DESC) = 1
"""
