"""DuckDB SQL equivalents of the transit outputs."""

from townledger.functions.duckdb_sql import csv_lines_sql, csv_field_sql, number, whole

_FILES = """(SELECT * FROM transit_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY feed, fetched_at, file_name))"""

# Defines the ``served`` CTE: the data rows from each feed's latest usable fetch.
_WITH_SERVED = f"""
WITH well_headed AS MATERIALIZED (
    SELECT * FROM {csv_lines_sql(_FILES)}
    WHERE list_has_all(header, CASE file_name
        WHEN 'routes.txt'
            THEN ['route_id', 'route_short_name', 'route_long_name', 'route_type', 'route_color']
        WHEN 'stops.txt' THEN ['stop_id', 'stop_name', 'stop_lat', 'stop_lon', 'location_type']
        WHEN 'trips.txt' THEN ['route_id', 'service_id', 'trip_id', 'direction_id']
        WHEN 'calendar.txt' THEN ['service_id', 'monday', 'tuesday', 'wednesday', 'thursday',
                                  'friday', 'saturday', 'sunday', 'start_date', 'end_date'] END)
), served AS MATERIALIZED (
    SELECT * FROM well_headed
    JOIN (SELECT feed, max(fetched_at) AS fetched_at
          FROM (SELECT feed, fetched_at FROM well_headed
                GROUP BY ALL HAVING count(DISTINCT file_name) = 4)
          GROUP BY feed) USING (feed, fetched_at)
)"""

_ROUTES = f"""
SELECT feed, {csv_field_sql("route_id")} AS route_id, {csv_field_sql("route_short_name")} AS route_short_name,
       {csv_field_sql("route_long_name")} AS route_long_name,
       coalesce(map(range(8), ['MAX Light Rail', 'Subway', 'WES Commuter Rail', 'Bus', 'Ferry',
                               'Streetcar', 'Aerial Tram', 'Funicular'])
                    [{whole(csv_field_sql("route_type"))}], 'Other') AS mode,
       {csv_field_sql("route_color")} AS route_color
FROM served WHERE file_name = 'routes.txt'
"""

_STOPS = f"""
SELECT feed, {csv_field_sql("stop_id")} AS stop_id, {csv_field_sql("stop_name")} AS stop_name,
       {number(csv_field_sql("stop_lon"))} AS longitude, {number(csv_field_sql("stop_lat"))} AS latitude
FROM served
WHERE file_name = 'stops.txt' AND coalesce({whole(csv_field_sql("location_type"))}, 0) = 0
  AND longitude + latitude IS NOT NULL
"""


def _parse_calendar_date(name: str) -> str:
    return rf"""if(regexp_full_match({csv_field_sql(name)}, '\d{{8}}'),
                   try_strptime({csv_field_sql(name)}, '%Y%m%d')::DATE, NULL)"""


LOAD_REPORT = f"""{_WITH_SERVED}
SELECT feed, 'transit_' || file_name[:-5] AS table_name, row_count,
       CASE WHEN fetched_at = newest THEN 'live' WHEN fetched_at < newest THEN 'snapshot'
            ELSE 'failed' END AS status,
       nullif(fetched_at, newest) AS snapshot_as_of
FROM (SELECT *, unnest(['routes.txt', 'stops.txt', 'trips.txt', 'calendar.txt']) AS file_name
      FROM (SELECT feed, max(fetched_at) AS newest FROM transit_files GROUP BY feed))
LEFT JOIN (SELECT feed, file_name, fetched_at, count(*) AS row_count FROM served GROUP BY ALL)
USING (feed, file_name)
"""

ROUTES = _WITH_SERVED + _ROUTES

BOARDABLE_STOPS = _WITH_SERVED + _STOPS

NETWORK_SUMMARY = f"""{_WITH_SERVED}
SELECT feed, mode, route_count, sum(route_count) OVER (PARTITION BY feed)::BIGINT AS total_routes,
       coalesce(stops, 0) AS total_stops, count(*) OVER (PARTITION BY feed) AS total_modes
FROM (SELECT feed, mode, count(*) AS route_count FROM ({_ROUTES}) GROUP BY ALL)
LEFT JOIN (SELECT feed, count(*) AS stops FROM ({_STOPS}) GROUP BY ALL) USING (feed)
"""

ROUTE_FREQUENCY = f"""{_WITH_SERVED}, calendar AS (
    SELECT *, {csv_field_sql("service_id")} AS service_id,
           {_parse_calendar_date("start_date")} AS first_day, {_parse_calendar_date("end_date")} AS last_day
    FROM served WHERE file_name = 'calendar.txt'
), week AS (
    SELECT feed, anchor + unnest([0, 1, 2, 3, 4, 5, 6]) AS on_day
    FROM (SELECT feed,
                 least(greatest(DATE '2026-10-21', min(first_day)), max(last_day) - 6) AS anchor
          FROM calendar GROUP BY feed)
), runs AS (
    SELECT feed, route_id, count_if(isodow(on_day) = 3) AS wed, count_if(isodow(on_day) = 6) AS sat,
           count_if(isodow(on_day) = 7) AS sun
    FROM (SELECT feed, {csv_field_sql("route_id")} AS route_id, {csv_field_sql("service_id")} AS service_id
          FROM served WHERE file_name = 'trips.txt')
    JOIN (SELECT feed, service_id, on_day FROM calendar JOIN week USING (feed)
          WHERE on_day BETWEEN first_day AND last_day
            AND fields[list_position(header, lower(dayname(on_day)))] = '1')
    USING (feed, service_id)
    GROUP BY ALL
)
SELECT routes.*, coalesce(wed, 0)::INT AS weekday_trips, coalesce(sat, 0)::INT AS saturday_trips,
       coalesce(sun, 0)::INT AS sunday_trips,
       dates[3] AS weekday_date, dates[6] AS saturday_date, dates[7] AS sunday_date
FROM ({_ROUTES}) AS routes
LEFT JOIN runs USING (feed, route_id)
JOIN (SELECT feed, list(on_day ORDER BY isodow(on_day)) AS dates FROM week GROUP BY 1) USING (feed)
"""

BUSIEST_ROUTES = f"""
SELECT feed, day_type,
       row_number() OVER (PARTITION BY feed, day_type ORDER BY trips DESC, route_id, route)::INT
           AS place,
       route_id, route, trips, ref_date,
       count(*) OVER (PARTITION BY feed, day_type) AS routes_running
FROM (SELECT feed, route_id, coalesce(route_short_name, route_long_name) AS route,
             unnest(['weekday', 'saturday', 'sunday']) AS day_type,
             unnest([weekday_trips, saturday_trips, sunday_trips]) AS trips,
             unnest([weekday_date, saturday_date, sunday_date]) AS ref_date
      FROM ({ROUTE_FREQUENCY}))
WHERE trips > 0
QUALIFY place <= 20
"""
