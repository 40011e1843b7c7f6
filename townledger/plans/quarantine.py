"""Quarantine tables for all records rejected from the landed feeds.

A non-strict build skips invalid input. These tables show what was skipped: which pages to
refetch, which values to add to a mapping and which issues to report to a publisher.
"""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.operators.frames import union_with_labels
from townledger.run import Run, warn_if_quarantined
from townledger.session import run_concurrently
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import invalid_pages
from townledger.sources.schedules import validate_fetches, unusable_fetches
from townledger.storage.releases import Dataset, Release
from townledger.topics import inspections, passengers, requests, river

log = logging.getLogger(__name__)


def _rejected_requests(run: Run) -> DataFrame:
    return requests.filter_rejected_requests(
        requests.load_unified_requests(run)
    ).withColumnRenamed("reason", "problem")


def _unmapped_resolutions(run: Run) -> DataFrame:
    valid_df = requests.filter_past_requests(
        requests.filter_valid_requests(requests.load_unified_requests(run)),
        run.settings,
    )
    unmapped_df = requests.unmapped_outcomes(valid_df, run.settings)
    return unmapped_df.withColumn("problem", F.lit("unmapped_resolution"))


def _invalid_date_inspections(run: Run) -> DataFrame:
    deduplicated_df = inspections.deduplicate_inspections(
        run.feed("inspection_results")
    )
    return inspections.misdated(deduplicated_df).withColumn(
        "problem", F.lit("unreadable date")
    )


def _rejected_passenger_lines(run: Run) -> DataFrame:
    parsed_df = passengers.parse_route_records(run.feed("report_files"))
    return parsed_df.dropna(subset="reason").withColumnRenamed("reason", "problem")


def _unusable_responses(run: Run) -> DataFrame:
    responses_df = river.unusable_responses(
        river.parse_responses(run.feed("gauge_responses"))
    )
    return responses_df.withColumn("problem", F.lit("no readings"))


# Maps each quarantine table to its builder. Every table has a ``problem`` column.
QUARANTINE_TABLES: dict[str, Callable[[Run], DataFrame]] = {
    "invalid_pages": lambda run: invalid_pages(run.feed("layer_pages")),
    "unusable_responses": _unusable_responses,
    "unusable_fetches": lambda run: unusable_fetches(
        validate_fetches(run.feed("transit_files"))
    ),
    "rejected_requests": _rejected_requests,
    "unmapped_outcomes": _unmapped_resolutions,
    "misdated_inspections": _invalid_date_inspections,
    "rejected_passenger_lines": _rejected_passenger_lines,
}


def set_aside(run: Run, release: Release) -> None:
    """Write the quarantine tables to ``release`` and log a warning for each non-empty one."""

    def write_table(name: str) -> None:
        try:
            stored_df = release.write(name, QUARANTINE_TABLES[name](run))
        except (PySparkException, Py4JJavaError) as exc:
            # The build itself handles an unreadable source by using its snapshot or failing.
            log.warning(
                "no %s, as the source is unreadable: %s", name, type(exc).__name__
            )
        else:
            warn_if_quarantined(stored_df, release.folder / name)

    run_concurrently(run.spark, write_table, QUARANTINE_TABLES)


def quarantine_report(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the ``quarantine`` dataset and return its row counts by table and problem."""
    run = Run(spark, landing, settings)
    with Dataset(run.warehouse / "quarantine").draft() as release:
        stored_tables = run_concurrently(
            spark,
            lambda name: release.write(name, QUARANTINE_TABLES[name](run)),
            QUARANTINE_TABLES,
        )
        release.mark()
    problems_df = union_with_labels(stored_tables, "table_name", "problem")
    return problems_df.groupBy("table_name", "problem").agg(
        F.count("*").alias("row_count")
    )
