"""DuckDB SQL queries for the inspection results."""

from townledger.functions.duckdb_sql import day, mean, rounded_ratio_sql, whole

_INSPECTION_DATE = day("left(inspection_date, 10)")

FOOD_INSPECTIONS = f"""
SELECT inspection_id, permit_id, establishment_name,
       trim(address_line1 || concat(' ', address_line2), ' ') AS address, city, zip,
       inspection_type, purpose, permit_type, inspected_on AS inspection_date, points AS score,
       if(points > 0, points, NULL) AS sanitation_score
FROM (
    SELECT *, {_INSPECTION_DATE} AS inspected_on, {whole("score")} AS points
    FROM inspection_results
    WHERE inspection_id <> ''
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY inspection_id)
) AS landed
WHERE program_name = 'Food' AND (landed.inspection_date IS NULL OR inspected_on IS NOT NULL)
"""

LATEST = f"""
SELECT DISTINCT ON (permit_id)
       permit_id, inspection_id, establishment_name, address, city, zip, inspection_type,
       permit_type, purpose, inspection_date, sanitation_score
FROM ({FOOD_INSPECTIONS})
ORDER BY permit_id, inspection_date DESC, inspection_id
"""

MONTHLY = f"""
SELECT date_trunc('month', inspection_date)::DATE AS month, count(*) AS inspections,
       count(sanitation_score) AS scored, {mean("sanitation_score", 1)} AS avg_score
FROM ({FOOD_INSPECTIONS}) WHERE inspection_date IS NOT NULL GROUP BY 1
"""

SCORE_BANDS = f"""
SELECT ['< 70', '70-79', '80-89', '90-94', '95-99', '100'][band_order] AS score_band, band_order,
       count(*) AS inspections
FROM (
    SELECT (1 + (score = 100)::INT + len([f FOR f IN [70, 80, 90, 95] IF score >= f]))::INT
               AS band_order
    FROM ({FOOD_INSPECTIONS}) WHERE sanitation_score IS NOT NULL)
GROUP BY band_order
"""

HEADLINES = f"""
SELECT (SELECT count(*) FROM ({FOOD_INSPECTIONS})) AS inspections, count(*) AS establishments,
       count(sanitation_score) AS scored, round(median(sanitation_score)) AS median_score,
       {rounded_ratio_sql("100 * count_if(sanitation_score = 100)", "count(sanitation_score)", 0)}
           AS pct_perfect
FROM ({LATEST})
"""

EXACT_ESTABLISHMENTS = f"""
SELECT period, count(*) AS row_count, count(DISTINCT permit_id) AS establishments
FROM (SELECT permit_id, unnest([strftime({_INSPECTION_DATE}, '%Y-%m'), 'all']) AS period
      FROM inspection_results
      WHERE program_name = 'Food' AND permit_id IS NOT NULL AND {_INSPECTION_DATE} IS NOT NULL)
GROUP BY period
"""
