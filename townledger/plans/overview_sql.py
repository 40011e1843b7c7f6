"""DuckDB SQL for the overview page KPIs."""

from townledger.plans.builds_sql import MART_QUERIES
from townledger.topics import crime_sql, historic_sql, requests_sql, trees_sql


def _latest_total_sql(mart: str, column: str, condition: str = "true") -> str:
    return f"""arg_max(total, year) FROM (
    SELECT year, sum({column}) AS total FROM ({MART_QUERIES[mart]}) WHERE {condition} GROUP BY year)"""


KPIS = f"""
SELECT 'permits' AS topic, sum(permit_count)::DOUBLE AS value FROM ({MART_QUERIES["permits_monthly"]})
UNION ALL SELECT 'inspections', sum(avg_score * scored) / nullif(sum(scored), 0)
          FROM ({MART_QUERIES["inspections_monthly"]})
UNION ALL SELECT 'river', avg(avg_cfs) FROM ({MART_QUERIES["river_monthly"]})
UNION ALL SELECT 'weather', avg(total_precip_in) FROM ({MART_QUERIES["weather_annual"]})
UNION ALL SELECT 'air', {_latest_total_sql("air_unhealthy_days", "unhealthy_days")}
UNION ALL SELECT 'bike', arg_max(cumulative_miles, year_built) FROM ({MART_QUERIES["bike_by_year"]})
UNION ALL SELECT 'passengers',
                 {_latest_total_sql("passengers_annual", "passengers", "months_reported = 12")}
UNION ALL SELECT 'marriages', {_latest_total_sql("marriages_load", "total", "NOT preliminary")}
UNION ALL SELECT 'boundary', max(area_sqmi) FROM ({MART_QUERIES["growth_boundary_load"]})
UNION ALL SELECT 'housing', sum(regulated_units) FROM ({MART_QUERIES["housing_load"]})
UNION ALL SELECT 'parks', count(*) FROM ({MART_QUERIES["parks_load"]})
UNION ALL SELECT 'crime', count(*) FROM ({crime_sql.OFFENSES})
UNION ALL SELECT 'rentals', count(*) FROM ({MART_QUERIES["rentals_load"]})
UNION ALL SELECT 'trees', count(*) FROM ({trees_sql.TREES})
UNION ALL SELECT 'heritage', count(*) FROM ({MART_QUERIES["heritage_trees_load"]})
UNION ALL SELECT 'historic', count(*) FROM ({historic_sql.RESOURCES})
UNION ALL SELECT 'requests', count(*) FROM ({requests_sql.REQUESTS})
UNION ALL SELECT 'transit', count(*) FROM ({MART_QUERIES["transit_stops_map"]})
"""
