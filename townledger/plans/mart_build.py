"""Build all marts as a single release using the write-audit-publish pattern."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.operators.frames import TableProvider, row_counts
from townledger.operators.quality import Suite, run_suite
from townledger.plans.checks import RELEASE_CHECKS, RESULTS_TABLE
from townledger.plans.models import MARTS, STAGING, Models
from townledger.plans.raw_build import build_raw
from townledger.run import Run
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.storage.folders import Location
from townledger.storage.marts import MART_PREFIX, write_mart
from townledger.storage.releases import CANDIDATE_MARKER, Dataset

log = logging.getLogger(__name__)

STATUS_TABLE = "build_status"


def get_mart_dataset(warehouse: Location) -> Dataset:
    """Return the dataset that holds the warehouse's mart releases."""
    return Dataset(warehouse / "marts")


def build_marts(
    raw_tables: TableProvider,
    warehouse: Location,
    settings: Settings,
    suite: Suite = RELEASE_CHECKS,
    waived: Collection[str] = (),
) -> DataFrame:
    """Build a candidate release from the raw tables and publish it atomically if checks pass.

    A failed candidate is kept with its test results for inspection, and the previous release
    stays live. Returns one row per mart with its ``row_count``, whether the candidate was
    ``released``, and its ``status``: ``failed`` (one of its own checks failed), ``blocked`` (an
    upstream staging view failed a check) or ``passed``.

    Failures in ``waived`` models are still recorded but do not block the release. Use this for
    source data issues that have been reviewed and accepted.
    """
    spark = warehouse.spark
    lineage = {name: Models(raw_tables, settings) for name in MARTS}
    with get_mart_dataset(warehouse).draft() as candidate:
        marts = run_concurrently(
            spark,
            lambda name: write_mart(candidate, MART_PREFIX + name, lineage[name][name]),
            MARTS,
        )
        staging_views = {
            name: Models(raw_tables, settings)[name]
            for name in suite
            if name in STAGING
        }
        results = candidate.write(
            RESULTS_TABLE, run_suite(spark, marts | staging_views, suite)
        )
        failed_rows = (
            results.filter("not passed").select("model").distinct().take(len(suite))
        )
        failed_models = {row.model for row in failed_rows}
        blocked_marts = [
            name for name in marts if lineage[name].used & failed_models & set(STAGING)
        ]
        should_publish = failed_models <= set(waived)
        mart = F.col("mart")
        status = F.when(mart.isin(failed_models), "failed").when(
            mart.isin(blocked_marts), "blocked"
        )
        report = row_counts(marts, "mart").withColumns(
            {"status": status.otherwise("passed"), "released": F.lit(should_publish)}
        )
        stored_report = candidate.write(STATUS_TABLE, report)
        candidate.mark(CANDIDATE_MARKER)
        if should_publish:
            candidate.mark()
    if failed_models:
        outcome = "released by waiver" if should_publish else "not released"
        log.warning(
            "%s: checks failed on %s", outcome, ", ".join(sorted(failed_models))
        )
    return stored_report


def warehouse_mart_build(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end build, from landed feeds through raw tables to validated marts."""
    run = Run(spark, landing, settings)
    return build_marts(build_raw(run).tables, run.state, settings)
