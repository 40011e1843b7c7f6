"""DuckDB SQL queries for the marriage results."""

from townledger.functions.duckdb_sql import (
    csv_lines_sql,
    csv_field_sql,
    rounded_ratio_sql,
    strip,
    whole,
)

_SHEETS = rf"""(
    SELECT *, {strip("file_name")} AS sheet FROM report_files
    WHERE report = 'marriages' AND regexp_full_match(sheet, '\d{{4}}[pP]?'))"""

COUNTY_YEARS = f"""
SELECT file_id, county, publisher, try_cast(sheet[:4] AS INT) AS year, total, same_sex,
       if(total > 0, {rounded_ratio_sql("100::BIGINT * same_sex", "total", 1)}, NULL) AS same_sex_pct,
       sheet ILIKE '%p' AS preliminary
FROM (
    SELECT *, lower({strip("fields[1]")}) AS county, {whole(csv_field_sql("total"))} AS total,
           {whole(csv_field_sql("same sex"))} AS same_sex
    FROM {csv_lines_sql(_SHEETS, 2, f"lower({strip('h')})")}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, county))
WHERE county <> '' AND total IS NOT NULL
"""

LATEST_AND_PEAK = f"""
SELECT publisher, county, max(year) FILTER (NOT preliminary) AS latest_year,
       last(total ORDER BY year, file_id) FILTER (NOT preliminary) AS latest_total,
       last(same_sex_pct ORDER BY year, file_id) FILTER (NOT preliminary) AS latest_same_sex_pct,
       first(year ORDER BY total DESC, year) AS peak_year, max(total) AS peak_total
FROM ({COUNTY_YEARS}) GROUP BY 1, 2
"""
