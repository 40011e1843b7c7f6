"""Check that each job with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from townledger.plans import (
    builds_sql,
    catalog,
    catalog_sql,
    checks,
    mart_build,
    overview,
    overview_sql,
    raw_build,
)
from townledger.streaming import (
    monitors,
    page_ingest,
    request_counts,
    results_sql,
    roster,
)
from townledger.topics import (
    air,
    air_sql,
    bike,
    bike_sql,
    boundaries,
    boundaries_sql,
    crime,
    crime_sql,
    heritage,
    heritage_sql,
    historic,
    historic_sql,
    housing,
    housing_sql,
    inspections,
    inspections_sql,
    layers,
    layers_sql,
    maps,
    maps_sql,
    marriages,
    marriages_sql,
    parks,
    parks_sql,
    passengers,
    passengers_sql,
    permits,
    permits_sql,
    rentals,
    rentals_sql,
    requests,
    requests_sql,
    river,
    river_sql,
    tickets,
    tickets_sql,
    transit,
    transit_sql,
    trees,
    trees_sql,
    weather,
    weather_sql,
)

EXPECTED_SQL_BY_JOB = {
    raw_build.warehouse_raw_build: builds_sql.RAW_PROVENANCE,
    mart_build.warehouse_mart_build: builds_sql.MART_STATUS,
    checks.quality_test_report: builds_sql.CHECK_RESULTS,
    checks.quality_test_summary: builds_sql.CHECK_SUMMARY,
    overview.overview_headlines: overview_sql.KPIS,
    catalog.mart_page_read: catalog_sql.ROSTER_PAGES,
    boundaries.neighborhoods_load: boundaries_sql.NEIGHBORHOODS,
    boundaries.growth_boundary_load: boundaries_sql.GROWTH_BOUNDARY,
    maps.topic_choropleths: maps_sql.TOPIC_LAYERS,
    crime.crime_load: crime_sql.TAGGED_OFFENSES,
    crime.crime_monthly: crime_sql.MONTHLY,
    crime.crime_by_type: crime_sql.BY_TYPE,
    crime.crime_hour_weekday: crime_sql.BY_HOUR_AND_WEEKDAY,
    crime.crime_kpis: crime_sql.HEADLINES,
    crime.crime_top_offense_groups: crime_sql.TOP_OFFENSE_GROUPS,
    crime.crime_shaded_map: crime_sql.CHOROPLETH,
    permits.permits_load: permits_sql.TAGGED_PERMITS,
    permits.permits_monthly: permits_sql.MONTHLY,
    permits.permits_by_work_class: permits_sql.BY_WORK_CLASS,
    permits.permits_kpis: permits_sql.HEADLINES,
    permits.permits_top_work_classes: permits_sql.TOP_WORK_CLASSES,
    permits.permit_sentinel_dates: permits_sql.CLEANED_DATES,
    permits.boundary_overlap_audit: permits_sql.OVERLAP_AUDIT,
    requests.requests_load: requests_sql.TAGGED_REQUESTS,
    requests.requests_summary: requests_sql.SUMMARY,
    requests.requests_monthly: requests_sql.MONTHLY,
    requests.requests_choropleth: requests_sql.MAP_LAYERS,
    requests.requests_map_gap: requests_sql.MAP_COVERAGE,
    requests.graffiti_resolution: requests_sql.BY_RESOLUTION,
    requests.request_vocabulary_audit: requests_sql.VOCABULARY_AUDIT,
    tickets.graffiti_status_upsert: tickets_sql.LATEST_STATES,
    air.air_quality_load: air_sql.OBSERVATIONS,
    air.air_unhealthy_days: air_sql.UNHEALTHY_DAYS,
    air.air_by_site: air_sql.BY_SITE,
    air.air_monthly: air_sql.MONTHLY,
    air.air_kpis: air_sql.HEADLINES,
    weather.weather_load: weather_sql.DAILY_OBSERVATIONS,
    weather.weather_annual: weather_sql.ANNUAL,
    weather.weather_climatology: weather_sql.CLIMATOLOGY,
    weather.weather_wettest_days: weather_sql.WETTEST_DAYS,
    weather.weather_records: weather_sql.RECORDS,
    river.river_load: river_sql.DAILY_DISCHARGE,
    river.river_monthly: river_sql.MONTHLY,
    river.river_records: river_sql.RECORDS,
    river.river_seasonal: river_sql.SEASONAL,
    river.river_revision_merge: river_sql.MERGED_REVISIONS,
    inspections.inspections_load: inspections_sql.FOOD_INSPECTIONS,
    inspections.inspections_latest: inspections_sql.LATEST,
    inspections.inspections_monthly: inspections_sql.MONTHLY,
    inspections.inspections_score_bands: inspections_sql.SCORE_BANDS,
    inspections.inspections_kpis: inspections_sql.HEADLINES,
    transit.transit_feed_load: transit_sql.LOAD_REPORT,
    transit.transit_routes: transit_sql.ROUTES,
    transit.transit_stops_map: transit_sql.BOARDABLE_STOPS,
    transit.transit_network_summary: transit_sql.NETWORK_SUMMARY,
    transit.transit_route_frequency: transit_sql.ROUTE_FREQUENCY,
    transit.transit_busiest_routes: transit_sql.BUSIEST_ROUTES,
    rentals.rentals_load: rentals_sql.ROSTER,
    rentals.rentals_breakdown: rentals_sql.BREAKDOWN,
    marriages.marriages_load: marriages_sql.COUNTY_YEARS,
    marriages.marriages_latest_peak: marriages_sql.LATEST_AND_PEAK,
    passengers.passengers_load: passengers_sql.MONTHLY,
    passengers.passengers_annual: passengers_sql.ANNUAL,
    passengers.passengers_peak_drop: passengers_sql.PEAK_AND_DROP,
    parks.parks_load: parks_sql.MAP_MARKERS,
    parks.parks_by_size: parks_sql.BY_SIZE,
    parks.parks_kpis: parks_sql.SUMMARY,
    trees.trees_load: trees_sql.TAGGED_TREES,
    trees.trees_by_species: trees_sql.BY_SPECIES,
    trees.trees_summary: trees_sql.SUMMARY,
    trees.trees_top_species: trees_sql.TOP_SPECIES,
    trees.tree_carbon_fill: trees_sql.CARBON_IMPUTATION,
    heritage.heritage_trees_load: heritage_sql.DESIGNATED,
    heritage.heritage_map: heritage_sql.MAP_POINTS,
    heritage.heritage_breakdowns: heritage_sql.BREAKDOWNS,
    heritage.heritage_summary: heritage_sql.SUMMARY,
    heritage.heritage_top_species: heritage_sql.TOP_SPECIES,
    historic.historic_load: historic_sql.TAGGED_RESOURCES,
    historic.historic_breakdowns: historic_sql.BREAKDOWNS,
    historic.historic_top_styles: historic_sql.TOP_STYLES,
    housing.housing_load: housing_sql.PROJECTS,
    housing.housing_map: housing_sql.MAP_POINTS,
    housing.housing_breakdowns: housing_sql.BREAKDOWNS,
    bike.bike_by_year: bike_sql.BY_YEAR,
    bike.bike_by_facility: bike_sql.BY_FACILITY,
    bike.bike_kpis: bike_sql.HEADLINES,
    layers.layer_date_fields: layers_sql.DATE_FIELDS,
    layers.layer_schema_drift: layers_sql.SCHEMA_DRIFT,
    layers.source_catalog_check: layers_sql.CATALOG_CHECK,
    page_ingest.stream_layer_ingest: results_sql.INGEST_SUMMARY,
    monitors.stream_crime_neighborhoods: results_sql.OFFENSES_BY_NEIGHBORHOOD,
    monitors.stream_air_daily_worst: results_sql.WORST_AIR_BY_DAY,
    request_counts.stream_requests_daily: results_sql.DAILY_REQUESTS,
    roster.stream_inspections_latest: results_sql.ROSTER,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, landing):
    """Run the selected jobs' comparisons concurrently, since one alone leaves most cores idle."""

    def compare(job) -> None:
        assert_matches_sql(job(spark, landing), EXPECTED_SQL_BY_JOB[job], landing)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = [test.callspec.params["job"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
