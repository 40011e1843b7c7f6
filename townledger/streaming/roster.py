"""Incrementally maintain the latest inspection for each food establishment.

An inspection's current record is the one with the lowest ``row_seq``. It may arrive out of order
and move the inspection to another permit or out of the food program. Streaming state holds the
current record for each inspection. Each batch appends changed records to a history table and the
affected permits to the roster, so its cost is proportional to its size. The history is scanned only
when a batch supersedes an existing record.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.deltas import DeltaTable
from townledger.storage.releases import Dataset
from townledger.storage.scratch import Scratch
from townledger.streaming.runner import StreamJob, large_state_options
from townledger.streaming.sinks import BatchLog
from townledger.topics import inspections

_RECORD_COLUMNS = (
    "row_seq",
    "permit_id",
    "inspection_date",
    "sanitation_score",
    "loadable",
)
_INSPECTION_COLUMNS = (
    "permit_id",
    "inspection_id",
    "inspection_date",
    "sanitation_score",
)
_HISTORY_SCHEMA = """
    inspection_id string, row_seq bigint, permit_id string, inspection_date date,
    sanitation_score int, loadable boolean, change int"""
_ROSTER_SCHEMA = """
    permit_id string, inspection_id string, inspection_date date, sanitation_score int,
    inspections bigint, batch bigint, recounted boolean"""


def get_current_records(results_df: DataFrame) -> DataFrame:
    """Return the inspection records that became current in each batch.

    Requires update output mode. ``displaces`` is true if the record supersedes an earlier one.
    """
    return (
        inspections.parse_inspections(inspections.drop_missing_ids(results_df))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("inspection_id")
        .agg(
            F.min(F.struct(*_RECORD_COLUMNS, "batch_time")).alias("standing"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter(F.col("standing.batch_time") == F.col("last_seen"))
        .selectExpr(
            "inspection_id", "standing.*", "first_seen < last_seen AS displaces"
        )
        .drop("batch_time")
    )


def build_inspection_changelog(current_df: DataFrame, history: BatchLog) -> DataFrame:
    """Return inserts (``change`` 1) of current records and retractions (-1) of superseded ones."""
    inserts_df = current_df.drop("displaces").withColumn("change", F.lit(1))
    updates_df = current_df.filter("displaces")
    if updates_df.isEmpty():
        return inserts_df
    retractions_df = (
        history.read()
        .join(updates_df, "inspection_id", "left_semi")
        .groupBy("inspection_id")
        .agg(F.min(F.struct(*_RECORD_COLUMNS)).alias("old"))
        .selectExpr("inspection_id", "old.*", "-1 AS change")
    )
    return inserts_df.unionByName(retractions_df)


def compute_roster_changes(
    changes_df: DataFrame, history: BatchLog, batch_id: int
) -> DataFrame:
    """Aggregate changes per permit, recomputing permits with retractions from the history."""
    deltas_df = changes_df.selectExpr(
        *_INSPECTION_COLUMNS, "change AS inspections", "false AS recounted"
    )
    stale_permits_df = changes_df.filter(F.col("change") < 0).select(
        F.col("permit_id").alias("loser")
    )
    if not stale_permits_df.isEmpty():
        stale_permits_df = stale_permits_df.distinct()
        join_condition = F.col("permit_id").eqNullSafe(F.col("loser"))
        recomputed_df = (
            history.read()
            .filter("loadable")
            .join(stale_permits_df, join_condition, "left_semi")
            .groupBy(*_INSPECTION_COLUMNS)
            .agg(F.sum("change").alias("inspections"), F.lit(True).alias("recounted"))
        )
        deltas_df = deltas_df.join(
            stale_permits_df, join_condition, "left_anti"
        ).unionByName(recomputed_df)
    return _aggregate_by_permit(
        deltas_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    )


def resolve_roster(rows: DataFrame) -> DataFrame:
    """Merge each permit's latest full recount, if any, with all subsequent deltas."""
    last_recount_batch = F.max(F.when(F.col("recounted"), F.col("batch"))).over(
        Window.partitionBy("permit_id")
    )
    return _aggregate_by_permit(
        rows.withColumn("since", last_recount_batch).filter(
            "since IS NULL OR batch >= since"
        )
    )


def _aggregate_by_permit(rows: DataFrame) -> DataFrame:
    inspection = F.struct(
        *inspections.latest_first_order(), "inspection_date", "sanitation_score"
    )
    return (
        rows.groupBy("permit_id")
        .agg(
            F.min(F.when(F.col("inspections") > 0, inspection)).alias("latest"),
            F.sum("inspections").alias("inspections"),
            F.max("batch").alias("batch"),
            F.bool_or("recounted").alias("recounted"),
        )
        .select("*", "latest.*")
        .select(*_INSPECTION_COLUMNS, "inspections", "batch", "recounted")
    )


@dataclass(frozen=True)
class Roster:
    """The inspection changelog and the per-permit roster derived from it."""

    history: BatchLog
    permits: DeltaTable

    def apply(self, current_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to both tables. On replay, each table skips a batch it has committed."""
        with Scratch() as scratch:
            changelog_df = build_inspection_changelog(
                scratch.materialize(current_df), self.history
            )
            loadable_df = self.history.append(changelog_df, batch_id).filter("loadable")
        self.permits.merge(
            compute_roster_changes(loadable_df, self.history, batch_id), str(batch_id)
        )

    def read(self) -> DataFrame:
        """Return the permits with at least one inspection."""
        return (
            self.permits.read()
            .filter(F.col("inspections") > 0)
            .drop("batch", "recounted")
        )


def stream_inspections_latest(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each establishment's latest inspection and inspection count."""
    job = StreamJob(Run(spark, landing, settings), "inspections_latest")
    roster = Roster(
        BatchLog(Dataset(job.folder / "history"), _HISTORY_SCHEMA),
        DeltaTable(Dataset(job.folder / "roster"), _ROSTER_SCHEMA, resolve_roster),
    )
    writer = get_current_records(job.feed("inspection_results")).writeStream.outputMode(
        "update"
    )
    job.drain(large_state_options(spark), roster=writer.foreachBatch(roster.apply))
    return roster.read()
