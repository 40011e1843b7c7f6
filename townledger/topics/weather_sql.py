"""DuckDB SQL equivalents of the weather outputs."""

from townledger.functions.duckdb_sql import day, rounded_ratio_sql

_DAYS = f"""
SELECT *, {day("date_local")} AS obs_date FROM weather_daily WHERE obs_date >= DATE '1938-04-01'
"""

DAILY_OBSERVATIONS = f"""
SELECT station, obs_date, tmax / 10 * 9 / 5 + 32 AS tmax_f, tmin / 10 * 9 / 5 + 32 AS tmin_f,
       prcp / 10 / 25.4 AS precip_in, snow / 25.4 AS snow_in, snwd / 25.4 AS snow_depth_in
FROM ({_DAYS})
"""

ANNUAL = f"""
SELECT station, year(obs_date)::INT AS year, {rounded_ratio_sql("sum(prcp)", 254, 2)} AS total_precip_in,
       count(*) FILTER (prcp > 2.54) AS rainy_days,
       round(max(tmax) * 0.18 + 32, 1)::DOUBLE AS record_high_f,
       round(min(tmin) * 0.18 + 32, 1)::DOUBLE AS record_low_f
FROM ({_DAYS}) GROUP BY 1, 2 HAVING count(*) > 350
"""

CLIMATOLOGY = f"""
SELECT station, month(obs_date)::INT AS month_num, monthname(obs_date) AS month_name,
       {rounded_ratio_sql("sum(prcp)", "254 * count(prcp)", 3)} AS avg_precip_in,
       {rounded_ratio_sql("count(*) FILTER (prcp > 2.54)", "count(*)", 3)} AS rainy_day_frac,
       {rounded_ratio_sql("sum(tmax::BIGINT * 18 + 3200)", "100 * count(tmax)", 1)} AS avg_tmax_f,
       {rounded_ratio_sql("sum(tmin::BIGINT * 18 + 3200)", "100 * count(tmin)", 1)} AS avg_tmin_f
FROM ({_DAYS}) GROUP BY 1, 2, 3
"""

WETTEST_DAYS = f"""
SELECT station,
       row_number() OVER (PARTITION BY station ORDER BY precip_in DESC, obs_date)::INT AS place,
       obs_date, precip_in
FROM (SELECT *, {rounded_ratio_sql("prcp", 254, 2)} AS precip_in FROM ({_DAYS}) WHERE prcp IS NOT NULL)
QUALIFY place <= 25
"""

RECORDS = f"""
SELECT station, count(*) AS years, avg(total_precip_in) AS avg_yearly_precip_in,
       first(year ORDER BY total_precip_in DESC, year) FILTER (total_precip_in IS NOT NULL)
           AS wettest_year,
       max(record_high_f) AS record_high_f, min(record_low_f) AS record_low_f
FROM ({ANNUAL}) GROUP BY station
"""
