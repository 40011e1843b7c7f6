"""DuckDB SQL queries for the air passenger results."""

from townledger.functions.duckdb_sql import csv_lines_sql, csv_field_sql, whole

MONTHLY = f"""
SELECT airport, year, month, make_date(year, month, 1) AS month_date,
       sum(total)::BIGINT AS passengers
FROM (SELECT {csv_field_sql("usg_apt")} AS airport, {whole(csv_field_sql("year"))} AS year,
             {whole(csv_field_sql("month"))} AS month, {whole(csv_field_sql("total"), "BIGINT")} AS total
      FROM {csv_lines_sql("report_files WHERE report = 'passengers'")})
WHERE airport IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
  AND total IS NOT NULL
GROUP BY 1, 2, 3
"""

ANNUAL = f"""
SELECT airport, year, sum(passengers)::BIGINT AS passengers, count(*)::INT AS months_reported
FROM ({MONTHLY}) GROUP BY 1, 2
"""

PEAK_AND_DROP = f"""
WITH annual AS MATERIALIZED ({ANNUAL})
SELECT *, (1 - passengers_2020 / nullif(peak_passengers, 0)) * 100 AS drop_pct
FROM (SELECT airport, max(year) AS latest_year, arg_max(passengers, year) AS latest_passengers,
             first(year ORDER BY passengers DESC, year) AS peak_year,
             max(passengers) AS peak_passengers
      FROM annual WHERE months_reported = 12 GROUP BY airport)
LEFT JOIN (SELECT airport, passengers AS passengers_2020 FROM annual WHERE year = 2020)
USING (airport)
"""
