"""DuckDB SQL equivalents of the build results and their data-quality checks."""

from townledger.functions.duckdb_sql import features
from townledger.topics import (
    air_sql,
    bike_sql,
    boundaries_sql,
    crime_sql,
    heritage_sql,
    historic_sql,
    housing_sql,
    inspections_sql,
    maps_sql,
    marriages_sql,
    parks_sql,
    passengers_sql,
    permits_sql,
    rentals_sql,
    requests_sql,
    river_sql,
    transit_sql,
    trees_sql,
    weather_sql,
)

_LAYERS = ("parks", "housing", "historic", "trees", "heritage_trees", "bike_network")

_ALWAYS_LIVE = {
    "building_permits": "FROM building_permits",
    "crime": "FROM crime_reports",
    "weather": "FROM weather_daily",
    **{layer: f"FROM {features(layer)}" for layer in _LAYERS},
    "neighborhoods": boundaries_sql.NEIGHBORHOODS,
    "ugb": boundaries_sql.GROWTH_BOUNDARY,
    "air_quality": air_sql.OBSERVATIONS,
    "short_term_rentals": rentals_sql.ROSTER,
    "marriage": marriages_sql.COUNTY_YEARS,
    "tourism": passengers_sql.MONTHLY,
    "service_requests": f"FROM ({requests_sql.UNIFIED}) WHERE request_id || status IS NOT NULL",
    "restaurant_inspections": """
        SELECT DISTINCT inspection_id FROM inspection_results WHERE inspection_id <> ''""",
}

MART_QUERIES = {
    "permits_monthly": permits_sql.MONTHLY,
    "permits_by_work_class": permits_sql.BY_WORK_CLASS,
    "crime_monthly": crime_sql.MONTHLY,
    "crime_by_type": crime_sql.BY_TYPE,
    "crime_hour_weekday": crime_sql.BY_HOUR_AND_WEEKDAY,
    "topic_choropleths": maps_sql.TOPIC_LAYERS,
    "requests_summary": requests_sql.SUMMARY,
    "requests_monthly": requests_sql.MONTHLY,
    "requests_choropleth": requests_sql.MAP_LAYERS,
    "graffiti_resolution": requests_sql.BY_RESOLUTION,
    "air_unhealthy_days": air_sql.UNHEALTHY_DAYS,
    "air_by_site": air_sql.BY_SITE,
    "air_monthly": air_sql.MONTHLY,
    "weather_annual": weather_sql.ANNUAL,
    "weather_climatology": weather_sql.CLIMATOLOGY,
    "weather_wettest_days": weather_sql.WETTEST_DAYS,
    "river_load": river_sql.DAILY_DISCHARGE,
    "river_monthly": river_sql.MONTHLY,
    "inspections_latest": inspections_sql.LATEST,
    "inspections_monthly": inspections_sql.MONTHLY,
    "inspections_score_bands": inspections_sql.SCORE_BANDS,
    "passengers_load": passengers_sql.MONTHLY,
    "passengers_annual": passengers_sql.ANNUAL,
    "marriages_load": marriages_sql.COUNTY_YEARS,
    "rentals_load": rentals_sql.ROSTER,
    "parks_load": parks_sql.MAP_MARKERS,
    "growth_boundary_load": boundaries_sql.GROWTH_BOUNDARY,
    "transit_route_frequency": transit_sql.ROUTE_FREQUENCY,
    "transit_network_summary": transit_sql.NETWORK_SUMMARY,
    "transit_stops_map": transit_sql.BOARDABLE_STOPS,
    "trees_by_species": trees_sql.BY_SPECIES,
    "trees_summary": trees_sql.SUMMARY,
    "heritage_trees_load": heritage_sql.DESIGNATED,
    "heritage_breakdowns": heritage_sql.BREAKDOWNS,
    "heritage_summary": heritage_sql.SUMMARY,
    "historic_breakdowns": historic_sql.BREAKDOWNS,
    "housing_load": housing_sql.PROJECTS,
    "housing_breakdowns": housing_sql.BREAKDOWNS,
    "bike_by_year": bike_sql.BY_YEAR,
    "bike_by_facility": bike_sql.BY_FACILITY,
}

_CHECKED_MODEL_QUERIES = {**MART_QUERIES, "requests_load": requests_sql.REQUESTS}


def _row_counts_sql(queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


def _column_checks_sql(
    model: str, column: str, unique_by: str | None = None, among: str | None = None
) -> str:
    """Build SQL for a column's not-null check and optional unique and accepted-values checks."""
    failure_queries = {"not_null": f"FROM tested WHERE {column} IS NULL"}
    if unique_by:
        failure_queries["unique"] = f"""
            SELECT 1 FROM tested WHERE {column} IS NOT NULL
            GROUP BY {unique_by} HAVING count(*) > 1"""
    if among:
        failure_queries["accepted_values"] = f"""
            SELECT DISTINCT {column} FROM tested WHERE {column} NOT IN ({among})"""
    return f"""(
    WITH tested AS MATERIALIZED ({_CHECKED_MODEL_QUERIES[model]})
    SELECT '{model}' AS model, name AS test_type, '{column}' AS column_name, row_count AS failures
    FROM ({_row_counts_sql(failure_queries)}))"""


RAW_PROVENANCE = f"""
SELECT table_name, row_count::BIGINT AS row_count, TIMESTAMP '2026-10-21 14:30:00' AS built_at,
       snapshot_as_of IS NOT NULL AS from_snapshot, snapshot_as_of
FROM (
    SELECT table_name, sum(row_count) AS row_count, min(snapshot_as_of) AS snapshot_as_of
    FROM ({transit_sql.LOAD_REPORT}) GROUP BY table_name
    UNION ALL SELECT 'river', count(*), min(snapshot_as_of) FROM ({river_sql.DAILY_DISCHARGE})
    UNION ALL SELECT *, NULL FROM ({_row_counts_sql(_ALWAYS_LIVE)}))
"""

CHECK_RESULTS = f"""
SELECT *, failures = 0 AS passed
FROM (
    {_column_checks_sql("requests_load", "request_id", unique_by="request_type, request_id")}
    UNION ALL {_column_checks_sql("requests_load", "status", among="'Open', 'Closed'")}
    UNION ALL {_column_checks_sql("permits_monthly", "issue_month", unique_by="issue_month")}
    UNION ALL {_column_checks_sql("inspections_monthly", "month", unique_by="month")}
    UNION ALL {_column_checks_sql("bike_by_year", "year_built", unique_by="year_built")}
    UNION ALL {_column_checks_sql("transit_route_frequency", "route_id", unique_by="feed, route_id")}
    UNION ALL {_column_checks_sql("transit_stops_map", "stop_id", unique_by="feed, stop_id")}
    UNION ALL {_column_checks_sql("marriages_load", "year", unique_by="publisher, county, year")}
    UNION ALL {_column_checks_sql("crime_monthly", "month")}
    UNION ALL {_column_checks_sql("crime_monthly", "crime_against")}
    UNION ALL {_column_checks_sql("air_unhealthy_days", "year")}
    UNION ALL {_column_checks_sql("air_unhealthy_days", "pollutant", among="'Ozone', 'PM2.5'")})
"""

CHECK_SUMMARY = f"""
SELECT coalesce(results.test_type, 'all') AS test_type, count(*) AS total,
       count(*) FILTER (failures = 0) AS passed, count(*) FILTER (failures > 0) AS failed
FROM ({CHECK_RESULTS}) AS results GROUP BY ROLLUP (results.test_type)
"""

MART_STATUS = f"""
WITH failing AS MATERIALIZED (SELECT model FROM ({CHECK_RESULTS}) WHERE NOT passed)
SELECT name AS mart, row_count,
       CASE WHEN name IN (FROM failing) THEN 'failed'
            WHEN 'requests_load' IN (FROM failing)
                 AND (starts_with(name, 'requests_') OR name = 'graffiti_resolution') THEN 'blocked'
            ELSE 'passed' END AS status,
       NOT EXISTS (FROM failing) AS released
FROM ({_row_counts_sql(MART_QUERIES)})
"""
