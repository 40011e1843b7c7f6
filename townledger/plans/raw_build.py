"""Raw layer build: load all sources, tag point layers, save snapshots and record provenance.

Each source is written once, as its latest known-good snapshot. The build then publishes a release
of the ``raw`` dataset, which holds the provenance and quarantine tables and maps each raw table
to its snapshot. Readers therefore switch between builds atomically, and an interrupted build
does not affect them.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from townledger.operators.polygons import PolygonIndex, index_polygons
from townledger.plans.models import RAW_TABLES, LandedTables
from townledger.plans.provenance import provenance, stale_tables
from townledger.plans.quarantine import set_aside
from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.sources.schedules import SCHEDULE_FILES
from townledger.storage.folders import Location
from townledger.storage.releases import Dataset, Release
from townledger.storage.snapshots import (
    SNAPSHOT_TIME_COLUMN,
    FetchResult,
    SnapshotStore,
)
from townledger.topics import inspections, requests

log = logging.getLogger(__name__)

PROVENANCE_TABLE = "build_metadata"
# All maps depend on these polygons, so they never fall back to a stale snapshot.
NEIGHBORHOODS = "neighborhoods"
# Groups of tables that fall back to a snapshot together, with the slowest to load first.
FALLBACK_TABLE_GROUPS = (
    tuple(SCHEDULE_FILES),
    *((name,) for name in RAW_TABLES if name != NEIGHBORHOODS),
)
TAGGED_TABLES = ("building_permits", "crime", "service_requests", "historic", "trees")


@dataclass(frozen=True)
class RawBuild:
    """The stored tables and provenance of a raw build."""

    tables: Mapping[str, DataFrame]
    provenance: DataFrame

    @classmethod
    def served(cls, warehouse: Location) -> "RawBuild":
        """Load the latest completed build from ``warehouse``."""
        release = Dataset(warehouse / "raw").served()
        snapshot_paths = release.note()["tables"]

        def read_table(name: str) -> DataFrame:
            return (
                Release(warehouse / snapshot_paths[name])
                .read(name)
                .drop(SNAPSHOT_TIME_COLUMN)
            )

        return cls(
            run_concurrently(warehouse.spark, read_table, snapshot_paths),
            release.read(PROVENANCE_TABLE),
        )


def build_raw(run: Run) -> RawBuild:
    """Load and publish all raw tables. Failed or empty sources require a fallback snapshot."""
    built_at = run.settings.built_at_utc
    landed = LandedTables(run)
    fallback_tables = {name for tables in FALLBACK_TABLE_GROUPS for name in tables}
    store = SnapshotStore(run.state / "snapshots", fallback_tables)

    polygons_result = store.refresh(
        [NEIGHBORHOODS], lambda: {NEIGHBORHOODS: landed[NEIGHBORHOODS]}, built_at
    )
    index = index_polygons(polygons_result.tables[NEIGHBORHOODS])
    fetchers = {
        tables: partial(_fetch_tables, landed, index, tables)
        for tables in FALLBACK_TABLE_GROUPS
    }
    with Dataset(run.state / "raw").draft() as release:
        steps = [
            partial(store.serve_all, fetchers, built_at),
            partial(set_aside, run, release),
        ]
        fetch_results, _ = run_concurrently(run.spark, call, steps).values()
        build = _publish(run, release, [polygons_result, *fetch_results])
    for row in stale_tables(build.provenance).take(len(build.tables)):
        log.warning(
            "%s is stale, with data as of %s", row.table_name, row.snapshot_as_of
        )
    return build


def _fetch_tables(
    landed: LandedTables, index: PolygonIndex, tables: Collection[str]
) -> dict[str, DataFrame]:
    run = landed.run
    fetched_tables = {name: landed[name] for name in tables}
    if "service_requests" in fetched_tables:
        requests.validate_layers(requests.load_unified_requests(run), run.settings)
    if "restaurant_inspections" in fetched_tables:
        inspections.check_dates(fetched_tables["restaurant_inspections"], run.settings)
    return {
        name: index.tag(df) if name in TAGGED_TABLES else df
        for name, df in fetched_tables.items()
    }


def _publish(run: Run, release: Release, fetch_results: list[FetchResult]) -> RawBuild:
    tables, snapshot_paths = {}, {}
    for result in fetch_results:
        tables.update(result.tables)
        snapshot_paths.update(
            dict.fromkeys(result.tables, result.release.folder.relative_to(run.state))
        )
    provenance_df = release.write(
        PROVENANCE_TABLE, provenance(fetch_results, run.settings.built_at_utc)
    )
    release.mark(note={"tables": snapshot_paths})
    return RawBuild(tables, provenance_df)


def warehouse_raw_build(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the raw layer and return its provenance.

    ``settings`` supplies the city, build time and output directory.
    """
    return build_raw(Run(spark, landing, settings)).provenance
