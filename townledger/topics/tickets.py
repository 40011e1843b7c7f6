"""Service request deduplication: redelivered tickets and duplicate reports of one incident."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import epoch_millis, valid_millis_or_null
from townledger.operators.components import connected_components
from townledger.operators.proximity import build_proximity_links
from townledger.operators.ranking import first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.releases import Dataset
from townledger.storage.scratch import materialize
from townledger.storage.upserts import UpsertTable

# Compared in order to break ties between states of a ticket with the same update time.
TIEBREAKER_COLUMNS = ("objectid", "status", "graffiti_status", "updated_at")
BATCH_CUTOFFS = (datetime(2026, 1, 1),)
# Ticket ids are sequential and most updates affect recent tickets. Bucketing by id range means
# a daily batch rewrites only a few buckets instead of the whole table.
_ID_BUCKET_SIZE = 65_536

# Pothole reports are duplicates if they are within one day and about 13 metres of each other.
DUPLICATE_TOLERANCES = {
    "reported": 86_400_000,
    "longitude": 1 / 8192,
    "latitude": 1 / 8192,
}


def newest_states(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each ticket's latest state, regardless of duplicate or out-of-order updates.

    Invalid timestamps are treated as null; otherwise one corrupt record would permanently
    block updates to its ticket.
    """
    newest_first = [
        F.desc_nulls_last(column) for column in (_update_time(), *TIEBREAKER_COLUMNS)
    ]
    return first_per_key(stored.unionByName(delivered), ["id"], newest_first)


def split_update_batches(
    updates: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split updates into batches at ascending UTC cutoffs; undated rows go in the first batch."""
    batches, updated_at = [], _update_time()
    for cutoff in map(epoch_millis, cutoffs):
        batches.append(updates.filter(updated_at.isNull() | (updated_at < cutoff)))
        updates = updates.filter(updated_at >= cutoff)
    return [*batches, updates]


def cluster_pothole_reports(reports: DataFrame) -> DataFrame:
    """Label each pothole report id with the minimum id and the size of its connected component."""
    points = reports.filter(F.col("item_id").isNotNull()).withColumn(
        "reported", valid_millis_or_null(F.col("item_date_created"))
    )
    components = connected_components(
        build_proximity_links(points, "item_id", DUPLICATE_TOLERANCES)
    )
    incidents = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("incident_id"), F.count("*").alias("incident_size")
        )
    )
    clustered_reports = components.join(incidents, "component").withColumnRenamed(
        "node", "item_id"
    )
    report_ids = points.select("item_id").distinct()
    return report_ids.join(clustered_reports, "item_id", "left").select(
        "item_id",
        F.coalesce("incident_id", "item_id").alias("incident_id"),
        F.coalesce("incident_size", F.lit(1)).alias("incident_size"),
    )


def _update_time() -> Column:
    return valid_millis_or_null(F.col("updated_at"))


def graffiti_status_upsert(
    spark: SparkSession,
    landing: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert batches of graffiti updates into a table of each ticket's current state.

    Rows without a ticket id are quarantined. A rerun into the same ``output_dir`` skips batches
    that were already merged.
    """
    run = Run(spark, landing, settings)
    reports = run.feed("graffiti_reports")
    run.publish("graffiti_tickets_quarantine", reports.filter(F.col("id").isNull()))
    updates = reports.filter(F.col("id").isNotNull()).select(
        "id", "objectid", "updated_at", "status", "graffiti_status"
    )
    id_bucket = F.floor(F.col("id") / _ID_BUCKET_SIZE)
    tickets = UpsertTable(
        Dataset(run.state / "graffiti_tickets"), updates.schema, id_bucket
    )
    for batch in split_update_batches(updates, cutoffs):
        tickets.merge(batch, newest_states)
    return tickets.read()


def pothole_repeat_clusters(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster reports into incidents by time and location, so each pothole is counted once."""
    return cluster_pothole_reports(
        Run(spark, landing, settings).feed("pothole_reports")
    )
