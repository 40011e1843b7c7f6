"""Shared fixtures for the Spark session and sample input data."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from townledger.operators.frames import constant_rows
from townledger.plans.checks import GRAIN_CHECKS
from townledger.plans.mart_build import build_marts
from townledger.plans.raw_build import build_raw
from townledger.run import Run
from townledger.session import build_session
from townledger.settings import Settings
from townledger.storage.folders import Location

SESSION_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    # Far from both UTC and the city's local time, to expose any reliance on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Test inputs are too small to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start outside the repository so Python workers cannot import the package, as on a stock cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", SESSION_OPTIONS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def landing() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.01")


@pytest.fixture(scope="session")
def small_landing() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.001")


@pytest.fixture(scope="session")
def released(spark, small_landing, tmp_path_factory) -> Location:
    """Return a warehouse with one raw build and one published release of the marts."""
    location = Location(spark, str(tmp_path_factory.mktemp("released")))
    settings = Settings(output_dir=location.path)
    raw_build = build_raw(Run(spark, small_landing, settings))
    assert (
        build_marts(raw_build.tables, location, settings, GRAIN_CHECKS).first().released
    )
    return location


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: constant_rows(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(warehouse) -> Settings:
    return Settings(output_dir=warehouse.path)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
