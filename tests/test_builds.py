"""Tests for raw and mart builds across multiple runs, and for reading their published output."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    column,
    connect_duckdb,
    land,
    stopped_at_publication,
)
from townledger.cli import jobs, main
from townledger.errors import EmptySourceError, RejectedRowsError
from townledger.operators.quality import accepted_values, not_null, run_checks
from townledger.plans import builds_sql, checks, overview, overview_sql, source_list
from townledger.plans.catalog import MartCatalog
from townledger.plans.mart_build import build_marts, get_mart_dataset
from townledger.plans.models import MARTS
from townledger.plans.quarantine import QUARANTINE_TABLES
from townledger.plans.raw_build import TAGGED_TABLES, RawBuild, build_raw
from townledger.run import Run
from townledger.settings import DEFAULTS, City
from townledger.storage.folders import Location
from townledger.storage.releases import CANDIDATE_MARKER, Dataset

NEXT_WEEK = datetime(2026, 10, 28, 14, 30)


@pytest.fixture
def copied(released, warehouse) -> Location:
    """Copy the released warehouse so a test can run further builds on it."""
    shutil.copytree(released.path, warehouse.path)
    return warehouse


@pytest.fixture
def feeds(small_landing, tmp_path):
    """Copy the sample feeds so a test can corrupt them."""
    landing_dir = shutil.copytree(
        small_landing, tmp_path / "landing", copy_function=shutil.copyfile
    )
    landing_dir.chmod(0o755)
    return landing_dir


def test_raw_build_tags_point_layers_with_neighborhood(released):
    tables = RawBuild.served(released).tables
    assert set(tables) == {table for table, _, _ in source_list.SOURCES}
    assert {name for name in tables if "hood_name" in tables[name].columns} == set(
        TAGGED_TABLES
    )


def test_released_marts_match_reference_sql(released, small_landing):
    catalog = MartCatalog(get_mart_dataset(released).served())
    assert len(catalog.names) == len(MARTS)
    for name in MARTS:
        assert_matches_sql(catalog[name], builds_sql.MART_QUERIES[name], small_landing)


def test_rebuild_recovers_from_crash_and_unavailable_sources(
    spark, feeds, copied, settings, caplog
):
    land(feeds, "pothole_reports", [])
    land(feeds, "transit_files", [])
    # Deliberately not a Parquet file.
    (feeds / "crime_reports.parquet").write_text("service unavailable")
    previous_rows = {
        row.table_name: row for row in RawBuild.served(copied).provenance.collect()
    }
    run = Run(spark, feeds, replace(settings, built_at=NEXT_WEEK))

    with stopped_at_publication(1, after=True), pytest.raises(SimulatedCrash):
        build_raw(run)
    assert set(column(RawBuild.served(copied).provenance, "built_at")) == {
        DEFAULTS.built_at_utc
    }

    build_raw(run)
    provenance_df = RawBuild.served(copied).provenance
    for row in provenance_df.collect():
        previous = previous_rows[row.table_name]
        used_fallback = row.table_name.startswith(
            ("crime", "service_requests", "transit_")
        )
        as_of = previous.snapshot_as_of or (
            previous.built_at if used_fallback else None
        )
        assert row[1:] == (previous.row_count, NEXT_WEEK, as_of is not None, as_of)
    assert "crime is stale, with data as of 2026-10-21 14:30:00" in caplog.text
    freshness = {
        row.topic: row
        for row in source_list.summarize_freshness(provenance_df).collect()
    }
    assert (freshness["crime"].stale_tables, freshness["parks"].stale_tables) == (
        "crime",
        None,
    )
    assert freshness["all"].total_rows == sum(
        row.row_count for row in previous_rows.values()
    )


def test_build_quarantines_rejected_rows(spark, released, small_landing):
    release = Dataset(released / "raw").served()
    run = Run(spark, small_landing, DEFAULTS)
    assert set(QUARANTINE_TABLES) < set(release.tables())
    rejected_rows = QUARANTINE_TABLES["rejected_requests"](run).collect()
    assert rejected_rows
    assert_rows(release.read("rejected_requests"), rejected_rows)


def test_released_marts_are_paginated_in_order(released):
    catalog = MartCatalog.served(released)
    pages = [
        catalog.open("mart_crime_monthly").page(15, offset) for offset in (0, 15, 30)
    ]
    months = [
        month for page in pages for month in column(page.orderBy("row_no"), "month")
    ]
    assert len(set(months)) > 5 and months == sorted(months)
    counts = column(
        catalog.open("mart_crime_by_type").page().orderBy("row_no"), "offense_count"
    )
    assert counts == sorted(counts, reverse=True)


def test_duplicate_row_fails_grain_check(released):
    catalog = MartCatalog.served(released)
    name = next(
        name
        for name, mart_checks in checks.GRAIN_CHECKS.items()
        if mart_checks[-1].test_type == "unique"
    )
    duplicated_df = catalog[name].union(catalog[name].limit(1))
    failed_df = run_checks(duplicated_df, name, checks.GRAIN_CHECKS[name]).filter(
        "not passed"
    )
    assert_rows(failed_df.select("test_type", "failures"), [("unique", 1)])


def test_neighborhoods_never_fall_back(spark, feeds, copied, settings):
    land(feeds, "boundary_features", [])
    with pytest.raises(EmptySourceError, match="neighborhoods"):
        build_raw(Run(spark, feeds, settings))


def test_failing_candidate_is_retained_but_not_served(copied, settings):
    dataset = get_mart_dataset(copied)
    previous_release = dataset.served()
    suite = {
        "weather_load": [accepted_values("station", ["nowhere"])],
        "bike_by_year": [accepted_values("year_built", [1])],
        "crime_monthly": [not_null("month")],
    }
    report = build_marts(
        RawBuild.served(copied).tables, copied, settings, suite
    ).collect()
    assert {row.mart: row.status for row in report if row.status != "passed"} == {
        "bike_by_year": "failed",
        "weather_annual": "blocked",
        "weather_climatology": "blocked",
        "weather_wettest_days": "blocked",
    }
    assert not any(row.released for row in report)
    candidate = dataset.latest(CANDIDATE_MARKER)
    assert dataset.served() == previous_release != candidate
    assert len(MartCatalog(candidate).names) == len(report) == len(MARTS)
    assert sorted(column(candidate.read(checks.RESULTS_TABLE), "passed")) == [
        False,
        False,
        True,
    ]


def test_tiles_use_served_marts_and_support_search(spark, released, small_landing):
    catalog = MartCatalog(get_mart_dataset(released).served())
    kpis_df = overview.build_tiles(spark, catalog).select("topic", "value")
    assert_matches_sql(kpis_df, overview_sql.KPIS, small_landing)
    matched_df = overview.build_tiles(spark, catalog, overview.NATURAL, " TREES ")
    captions = dict(matched_df.select("topic", "caption").collect())
    years = column(catalog["heritage_trees_load"], "year_designated")
    first_year = min(year for year in years if year and year > 1900)
    assert set(captions) == {"heritage", "trees"}
    assert captions["heritage"] == f"trees designated since {first_year}"


def test_tiles_from_feeds_match_tiles_from_marts(spark, released, small_landing):
    mart_tiles_df = overview.build_tiles(
        spark, MartCatalog(get_mart_dataset(released).served())
    )
    assert_rows(overview.overview_tiles(spark, small_landing), mart_tiles_df.collect())


def test_source_list_includes_build_provenance(spark, small_landing):
    sources_df = source_list.warehouse_sources(spark, small_landing)
    assert_rows(sources_df.select("table_name", "topic", "grain"), source_list.SOURCES)
    provenance_df = sources_df.drop("catalog_order", "topic", "grain")
    assert_matches_sql(provenance_df, builds_sql.RAW_PROVENANCE, small_landing)


def test_rejects_undocumented_raw_table(frame):
    with pytest.raises(RejectedRowsError, match="fountains"):
        source_list.documented_sources(
            frame("table_name string", [("parks",), ("fountains",)])
        )


def test_grain_checks_pass_on_sample_feeds(spark, small_landing):
    results = column(checks.mart_grain_report(spark, small_landing), "passed")
    assert results == [True] * sum(map(len, checks.GRAIN_CHECKS.values()))


class TestCommandLine:
    def test_every_mart_has_a_job(self, capsys):
        assert set(MARTS) <= set(jobs())
        assert main(["jobs"]) == 0
        assert "crime_monthly: Publish" in capsys.readouterr().out

    @pytest.mark.parametrize(
        ("command", "expected"),
        [
            (["marts", "mart_crime_monthly"], "offense_count"),
            (["page", "mart_requests_summary", "--limit", "1"], "total: 2"),
            (["overview", "--theme", "built", "--search", "bike"], "Bike network"),
            (["sources"], "a reported offense"),
            (["checks"], "accepted_values"),
            (["report", "crime_kpis"], "against_property"),
            (["sql", "SELECT max(request_type) FROM mart_requests_summary"], "Pothole"),
        ],
    )
    def test_read_commands_print_expected_output(
        self, released, capsys, command, expected
    ):
        assert main([*command, "--output", released.path]) == 0
        assert expected in capsys.readouterr().out

    def test_single_job_mart_can_be_paginated(self, tmp_path, warehouse, capsys):
        rows = [
            {
                "objectid": 1,
                "reported_datetime": 1_780_000_000_000,
                "category_name": "Society",
            }
        ]
        landing_dir = land(tmp_path, "crime_reports", rows)
        assert (
            main(
                [
                    "run",
                    "crime_monthly",
                    "--landing",
                    landing_dir,
                    "--output",
                    warehouse.path,
                ]
            )
            == 0
        )
        capsys.readouterr()
        assert main(["page", "mart_crime_monthly", "--output", warehouse.path]) == 0
        assert "Society" in capsys.readouterr().out

    def test_unused_command_lists_nothing_for_new_warehouse(self, released, capsys):
        assert main(["unused", "--keep", "1", "--output", released.path]) == 0
        assert capsys.readouterr().out == ""

    def test_rejected_command_returns_nonzero_exit_code(self, released):
        assert main(["page", checks.RESULTS_TABLE, "--output", released.path]) == 1
        assert (
            main(["sql", "DROP VIEW mart_crime_monthly", "--output", released.path])
            == 1
        )

    def test_waived_failures_are_recorded_without_blocking_release(
        self, copied, small_landing
    ):
        with connect_duckdb(small_landing) as connection:
            results = connection.sql(builds_sql.CHECK_RESULTS).fetchall()
        failing_models = {model for model, *_, passed in results if not passed}
        dataset = get_mart_dataset(copied)
        previous_release = dataset.served()
        assert main(["build", "--output", copied.path, "--waive", *failing_models]) == 0
        assert dataset.served() != previous_release
        assert_rows(dataset.read(checks.RESULTS_TABLE), results)
        # Rebuilt marts use the raw build's timestamp rather than the current date.
        mart_name = "transit_route_frequency"
        rebuilt_df = MartCatalog(dataset.served())[mart_name]
        assert_matches_sql(
            rebuilt_df, builds_sql.MART_QUERIES[mart_name], small_landing
        )

    def test_source_attributions_come_from_city_config(
        self, released, tmp_path, capsys
    ):
        config_path = tmp_path / "city.toml"
        config_path.write_text(
            '[attributions.parks]\npublisher = "Parks Office"\nlicense = "CC0"'
        )
        assert (
            main(["sources", "--output", released.path, "--city", str(config_path)])
            == 0
        )
        (attribution,) = (
            line for line in capsys.readouterr().out.splitlines() if "CC0" in line
        )
        assert attribution.startswith("|parks ") and "Parks Office" in attribution

    def test_city_config_extends_default_request_statuses(self, tmp_path):
        config_path = tmp_path / "city.toml"
        config_path.write_text('request_statuses = { "On Hold" = "Open" }')
        statuses = City.from_toml(config_path).request_statuses
        assert statuses == {**City().request_statuses, "on hold": "Open"}

    def test_job_runs_with_custom_city_config(self, tmp_path, warehouse):
        config_path = tmp_path / "city.toml"
        config_path.write_text(
            'time_zone = "Europe/Lisbon"\nweather_start = 1900-01-01\n'
        )
        landing_dir = land(
            tmp_path, "weather_daily", [{"station": "S", "date_local": "1910-05-01"}]
        )
        options = [
            "--landing",
            landing_dir,
            "--output",
            warehouse.path,
            "--city",
            str(config_path),
        ]
        assert main(["run", "weather_load", *options]) == 0
        assert Dataset(warehouse / "weather").read().count() == 1
