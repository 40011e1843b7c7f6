"""DuckDB SQL queries for profiling the inventory layers."""

from townledger.functions.duckdb_sql import PAGES_SQL, features, local_timestamp_sql

DATE_FIELDS = rf"""
SELECT page_id, feature_no, field_name, layer, strftime(CASE
           WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN {local_timestamp_sql("try_cast(value AS DOUBLE)")}
           WHEN regexp_full_match(value ->> '$', '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                AND (value ->> '$') >= '0001'
               THEN try_cast(value ->> '$' AS TIMESTAMP)
       END, '%Y-%m-%d %H:%M:%S') AS local_time
FROM (
    SELECT *, json_extract(feature, '/attributes/' || field_name) AS value
    FROM {features()}
    JOIN (SELECT DISTINCT page_id, entry ->> 'name' AS field_name
          FROM (SELECT page_id, unnest(json_extract(page, '$.fields[*]')) AS entry FROM ({PAGES_SQL}))
          WHERE (entry ->> 'type') = 'esriFieldTypeDate' AND field_name IS NOT NULL)
    USING (page_id))
"""

SCHEMA_DRIFT = f"""
SELECT layer, attribute, features, count(*) AS present,
       count(json_extract_string(feature, '/attributes/' || attribute)) AS filled,
       present < features AS drifted
FROM (SELECT *, unnest(json_keys(feature, '$.attributes')) AS attribute
      FROM (SELECT *, count(*) OVER (PARTITION BY layer) AS features FROM {features()}))
GROUP BY 1, 2, 3
"""

CATALOG_CHECK = f"""
SELECT source, catalog_order, row_count,
       CASE WHEN catalog_order IS NULL THEN 'undocumented' WHEN row_count IS NULL THEN 'missing'
            ELSE 'ok' END AS status
FROM (SELECT unnest(['parks', 'trees', 'bike_network', 'ugb', 'housing', 'heritage_trees',
                     'historic', 'neighborhoods', 'tree_canopy']) AS source,
             unnest(range(1, 10))::INT AS catalog_order)
FULL JOIN (
    SELECT layer AS source, sum(n)::BIGINT AS row_count
    FROM (SELECT layer, coalesce(len(features), 0) AS n FROM ({PAGES_SQL})
          UNION ALL SELECT layer, 1 FROM boundary_features)
    GROUP BY layer
) USING (source)
"""
