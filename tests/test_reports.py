"""Tests that reports built from published marts match reference SQL over the raw feeds."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from tests.support import assert_matches_sql, column
from tests.test_jobs_match_sql import EXPECTED_SQL_BY_JOB
from townledger.errors import UnknownTableError
from townledger.plans import reports_sql
from townledger.plans.catalog import MartCatalog
from townledger.plans.checks import RESULTS_TABLE
from townledger.plans.mart_build import get_mart_dataset
from townledger.plans.reports import REPORTS, Reports

EXPECTED_SQL_BY_NAME = {
    job.__name__: sql for job, sql in EXPECTED_SQL_BY_JOB.items()
} | {
    "crime_choropleth": reports_sql.CRIME_MAP,
    "permits_choropleth": reports_sql.PERMIT_MAP,
    "historic_choropleth": reports_sql.HISTORIC_MAP,
    "trees_choropleth": reports_sql.TREE_MAP,
    "graffiti_choropleth": reports_sql.GRAFFITI_MAP,
    "pothole_choropleth": reports_sql.POTHOLE_MAP,
    "parks_map": reports_sql.PARK_POINTS,
    "rentals_map": reports_sql.RENTAL_POINTS,
    "heritage_by_species": reports_sql.HERITAGE_BY_SPECIES,
    "heritage_by_year": reports_sql.HERITAGE_BY_YEAR,
    "historic_by_decade": reports_sql.HISTORIC_BY_DECADE,
    "historic_by_rank": reports_sql.HISTORIC_BY_RANK,
    "historic_by_style": reports_sql.HISTORIC_BY_STYLE,
    "historic_summary": reports_sql.HISTORIC_SUMMARY,
    "housing_by_type": reports_sql.HOUSING_BY_TYPE,
    "housing_by_year": reports_sql.HOUSING_BY_YEAR,
    "housing_summary": reports_sql.HOUSING_SUMMARY,
    "inspections_current_scores": reports_sql.CURRENT_SCORES,
    "transit_by_mode": reports_sql.ROUTES_BY_MODE,
    "transit_summary": reports_sql.AGENCY_TOTALS,
}


@pytest.fixture(scope="module")
def reports(released) -> Reports:
    return Reports(MartCatalog(get_mart_dataset(released).served()))


@pytest.mark.parametrize("name", REPORTS)
def test_report_reads_only_marts_and_matches_reference_sql(
    reports, small_landing, name
):
    report = reports[name]
    assert {path.split("/")[-4] for path in report.inputFiles()} == {"marts"}
    assert_matches_sql(report, EXPECTED_SQL_BY_NAME[name], small_landing)


def test_sql_joins_marts_with_reports_and_preserves_sort_order(reports):
    result = reports.sql("""
        WITH gaps AS (SELECT * FROM Requests_Map_Gap WHERE mapped > 0)
        SELECT request_type FROM mart_requests_summary JOIN gaps USING (request_type)
        ORDER BY 1 DESC;
    """)
    assert column(result, "request_type") == ["Pothole", "Graffiti"]


def test_sql_is_read_only_and_limited_to_published_tables(reports, tmp_path):
    with pytest.raises(ParseException):
        reports.sql(f"INSERT OVERWRITE DIRECTORY '{tmp_path}' USING csv SELECT 1")
    with pytest.raises(AnalysisException, match=RESULTS_TABLE):
        reports.sql(f"SELECT * FROM {RESULTS_TABLE}")
    with pytest.raises(UnknownTableError):
        reports.register_views([RESULTS_TABLE])
    with pytest.raises(UnknownTableError, match="not a report"):
        reports["mart_crime_monthly"]
