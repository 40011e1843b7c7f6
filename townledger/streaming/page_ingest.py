"""Incremental page ingestion for any inventory layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import number
from townledger.operators.frames import with_computed_once
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.pages import (
    POINT_OR_POLYGON_SCHEMA,
    parse_features,
    page_rejection_reason,
)
from townledger.storage.releases import Dataset
from townledger.streaming.runner import StreamJob

FEATURE = "feature"
EMPTY_PAGE = "empty_page"
QUARANTINED = "quarantined"

_GENERIC_FEATURE_SCHEMA = (
    f"struct<attributes:map<string,string>,geometry:{POINT_OR_POLYGON_SCHEMA}>"
)


def parse_page_entries(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per feature, keeping one row for each empty or invalid page.

    ``kind`` identifies the row type. Invalid pages retain their raw ``payload`` and record the
    rejection reason in ``problem``.
    """
    is_invalid = F.col("features").isNull()
    kind = F.when(is_invalid, QUARANTINED).when(
        F.array_size("features") == 0, EMPTY_PAGE
    )
    page_columns = ["page_id", "layer", "kind", "problem", "payload"]
    return (
        with_computed_once(pages_df, features=parse_features(_GENERIC_FEATURE_SCHEMA))
        .withColumns(
            {
                "kind": kind.otherwise(FEATURE),
                "problem": F.when(is_invalid, page_rejection_reason()),
                "payload": F.when(is_invalid, F.col("payload")),
            }
        )
        .select(
            *page_columns, F.posexplode_outer("features").alias("position", "feature")
        )
        .select(*page_columns, (F.col("position") + 1).alias("feature_no"), "feature.*")
    )


def ingest_summary(entries_df: DataFrame) -> DataFrame:
    """Count pages, invalid pages, features and features with valid point coordinates per layer."""
    kind = F.col("kind")
    has_coordinates = (
        number(F.col("geometry.x")).isNotNull()
        & number(F.col("geometry.y")).isNotNull()
    )
    return entries_df.groupBy("layer").agg(
        F.count_if((kind != FEATURE) | (F.col("feature_no") == 1)).alias("pages"),
        F.count_if(kind == QUARANTINED).alias("bad_pages"),
        F.count_if(kind == FEATURE).alias("features"),
        F.count_if(has_coordinates).alias("located"),
    )


def stored_pages(entries_df: DataFrame) -> DataFrame:
    """Return each ingested page's ``stream_run`` and feature count (null for invalid pages)."""
    feature_count = F.when(F.col("kind") != QUARANTINED, F.count("feature_no")).alias(
        "features"
    )
    return (
        entries_df.groupBy("page_id", "layer", "stream_run", "kind")
        .agg(feature_count)
        .drop("kind")
    )


def ingest(run: Run) -> DataFrame:
    """Ingest the pages that have landed since the last run and return all entries stored so far.

    Features and quarantined pages are partitions of one table, so each page is parsed once and
    Spark's file sink commits both atomically. ``stream_run`` is the 1-based run number.
    """
    job = StreamJob(run, "layer_ingest")
    runs = Dataset(job.folder / "runs")
    run_number = previous.note()["run"] + 1 if (previous := runs.latest()) else 1
    with runs.draft() as release:
        release.mark(note={"run": run_number})
    entries_df = parse_page_entries(job.feed("layer_pages")).withColumn(
        "stream_run", F.lit(run_number)
    )
    table_path = (job.folder / "entries").path
    job.drain(
        entries=entries_df.writeStream.format("parquet")
        .partitionBy("kind")
        .options(path=table_path)
    )
    return run.spark.read.schema(entries_df.schema).parquet(table_path)


def stream_layer_ingest(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each landed feature exactly once, quarantine invalid pages and return a summary."""
    return ingest_summary(ingest(Run(spark, landing, settings)))
