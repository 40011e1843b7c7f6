"""Streaming aggregations whose state is bounded by the date range, regardless of input volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import month_start
from townledger.operators.ranking import argmax
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.releases import Dataset
from townledger.streaming.runner import StreamJob, small_state_options
from townledger.streaming.sinks import SummaryTable
from townledger.topics import air, crime
from townledger.topics.boundaries import build_neighborhood_index


def offenses_by_neighborhood(tagged_df: DataFrame) -> DataFrame:
    """Return the offense count and latest report time per local month and neighborhood."""
    return tagged_df.groupBy(
        month_start("reported_date").alias("month"), "hood_name"
    ).agg(
        F.count("*").alias("offense_count"),
        F.max("reported_at").alias("last_reported_at"),
    )


def worst_air_by_day(readings_df: DataFrame) -> DataFrame:
    """Return the highest AQI, its site and an unhealthy flag per day and pollutant."""
    return (
        readings_df.dropna(subset="aqi")
        .groupBy("obs_date", air.pollutant())
        .agg(
            F.count("*").alias("readings"),
            F.max("aqi").alias("worst_aqi"),
            argmax("site_num", F.col("aqi").cast("bigint")).alias("worst_site_num"),
            (F.max("aqi") > air.UNHEALTHY_AQI_THRESHOLD).alias("unhealthy"),
        )
    )


def _run_summary_stream(job: StreamJob, summary_df: DataFrame) -> DataFrame:
    """Run the stream, overwriting the full summary after each batch so replays are idempotent."""
    table = SummaryTable(Dataset(job.folder / "summary"))
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(table.replace)
    job.drain(small_state_options(job.run.spark), summary=writer)
    return table.read(summary_df.schema)


def stream_crime_neighborhoods(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the monthly offense counts per neighborhood."""
    job = StreamJob(Run(spark, landing, settings), "crime_neighborhoods")
    offenses_df = crime.offenses(
        crime.normalize_reports(job.feed("crime_reports")), settings
    )
    tagged_df = build_neighborhood_index(job.run).tag(offenses_df)
    return _run_summary_stream(job, offenses_by_neighborhood(tagged_df))


def stream_air_daily_worst(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the metro area's highest AQI reading per day and pollutant."""
    job = StreamJob(Run(spark, landing, settings), "air_daily_worst")
    return _run_summary_stream(
        job,
        worst_air_by_day(air.filter_metro_readings(job.feed("air_daily"), settings)),
    )
