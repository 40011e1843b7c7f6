"""Daily service request counts, deduplicated so that redelivered requests count only once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.releases import Dataset
from townledger.streaming.runner import StreamJob, large_state_options
from townledger.streaming.sinks import SummaryTable
from townledger.topics import requests

_DAILY_KEYS = ["request_type", "created_date"]
_COUNTS_SCHEMA = "request_type string, created_date date, request_count bigint"


def flag_new_requests(requests_df: DataFrame) -> DataFrame:
    """Set ``request_count`` to 1 for new requests and 0 for those seen in an earlier batch.

    Requires update output mode. ``dropDuplicates`` would shuffle every copy of a request to one
    task. An aggregation keeps the same state, but combines a batch's duplicates before the shuffle.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        requests_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_DAILY_KEYS, "request_id")
        .agg(is_new.cast("bigint").alias("request_count"))
    )


def add_sightings(counts: SummaryTable, sightings: DataFrame, batch: int) -> None:
    """Add a batch's new requests to the stored counts, unless the batch was already applied."""
    if batch <= counts.last_batch():
        # A replayed batch must still be evaluated so Spark records its requests in the state store.
        sightings.write.format("noop").mode("append").save()
        return
    combined_df = sightings.drop("request_id").unionByName(counts.read(_COUNTS_SCHEMA))
    counts.replace(
        combined_df.groupBy(*_DAILY_KEYS).agg(
            F.sum("request_count").alias("request_count")
        ),
        batch,
    )


def stream_requests_daily(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally count distinct requests per type and local day, and quarantine rejected rows.

    In strict mode, all newly landed data is validated first, and nothing is counted if any row is
    rejected.
    """
    job = StreamJob(Run(spark, landing, settings), "requests_daily")
    requests_df = requests.union_request_layers(
        job.feed("graffiti_reports"), job.feed("pothole_reports"), settings
    )
    if settings.strict:
        job.inspect(requests_df, partial(requests.refuse_rejected, settings=settings))
    flagged_df = flag_new_requests(
        requests.filter_past_requests(
            requests.filter_valid_requests(requests_df), settings
        )
    )
    counts = SummaryTable(Dataset(job.folder / "summary"))
    update_counts = partial(add_sightings, counts)
    quarantine_writer = requests.filter_rejected_requests(
        requests_df
    ).writeStream.format("parquet")
    job.drain(
        large_state_options(spark),
        summary=flagged_df.writeStream.outputMode("update").foreachBatch(update_counts),
        quarantine=quarantine_writer.options(path=(job.folder / "quarantine").path),
    )
    return counts.read(_COUNTS_SCHEMA)
