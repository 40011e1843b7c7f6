"""River discharge per gauge, in cubic feet per second."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townledger.functions.dates import month_name, month_start, timestamp_literal
from townledger.functions.numbers import rounded_mean
from townledger.operators.frames import with_computed_once
from townledger.operators.ranking import first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources import gauges
from townledger.storage.deltas import DeltaTable
from townledger.storage.releases import Dataset
from townledger.storage.scratch import materialize
from townledger.storage.upserts import digest

_DAILY_KEY = ["site_no", "obs_date"]
# When a day has multiple readings, keep the one that sorts highest by these columns.
_PRECEDENCE_COLUMNS = ["fetched_at", "response_id", "position"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's payload with parsed ``points`` and add a ``usable`` flag."""
    parsed = with_computed_once(responses, points=gauges.discharge_points()).drop(
        "payload"
    )
    return parsed.withColumn("usable", gauges.has_reading(F.col("points")))


def select_candidate_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, keeping each gauge's latest usable response and all unusable ones."""
    # Usable responses are deduplicated per gauge; unusable ones get a unique key so all are kept.
    unusable_id = F.when(~F.col("usable"), F.col("response_id"))
    candidates = parse_responses(responses).withColumn("unusable_id", unusable_id)
    return first_per_key(candidates, ["site_no", "unusable_id"], _newest_first()).drop(
        "unusable_id"
    )


def unusable_responses(parsed_responses: DataFrame) -> DataFrame:
    """Filter ``parse_responses`` output to responses with malformed JSON or no readings."""
    return parsed_responses.filter(~F.col("usable")).drop("points", "usable")


def gauges_without_data(parsed_responses: DataFrame) -> DataFrame:
    """Return the gauges with no usable response in the ``parse_responses`` output."""
    by_gauge = parsed_responses.groupBy("site_no").agg(F.max("usable").alias("usable"))
    return by_gauge.filter(~F.col("usable")).drop("usable")


def get_daily_discharge(responses: DataFrame) -> DataFrame:
    """Return the readings from each gauge's latest usable response.

    The latest response is selected using only its key columns. Older responses are parsed only
    for gauges whose latest has no readings, in which case ``snapshot_as_of`` is the fetch time
    of the fallback response.
    """
    keys = responses.select("site_no", "fetched_at", "response_id")
    latest_keys = materialize(first_per_key(keys, ["site_no"], _newest_first()))
    points = gauges.discharge_points()
    latest_responses = responses.join(latest_keys, "response_id", "semi")
    latest_readings = materialize(
        gauges.readings(latest_responses, points, "site_no").drop("position")
    )
    unusable_keys = materialize(
        latest_keys.join(
            latest_readings.select("site_no").distinct(), "site_no", "anti"
        )
    )
    older_keys = keys.join(unusable_keys, "site_no", "semi").join(
        unusable_keys, "response_id", "anti"
    )
    older_responses = responses.join(
        materialize(older_keys.select("response_id")), "response_id", "semi"
    )
    fallback_readings = (
        gauges.readings(older_responses, points, *keys.columns)
        .withColumn(
            "age", F.rank().over(Window.partitionBy("site_no").orderBy(_newest_first()))
        )
        .filter(F.col("age") == 1)
        .select(*latest_readings.columns, F.col("fetched_at").alias("snapshot_as_of"))
    )
    return latest_readings.unionByName(fallback_readings, allowMissingColumns=True)


def extract_served_readings(
    selected_responses: DataFrame, responses: DataFrame
) -> DataFrame:
    """Extract readings from ``selected_responses``, which holds one parsed response per gauge.

    ``snapshot_as_of`` is that response's fetch time if ``responses`` has a newer one, else null.
    """
    latest_ids = first_per_key(responses, ["site_no"], _newest_first()).select(
        "site_no", F.col("response_id").alias("newest_id")
    )
    snapshot_as_of = F.when(
        F.col("response_id") != F.col("newest_id"), F.col("fetched_at")
    )
    snapshots = selected_responses.join(latest_ids, "site_no").withColumn(
        "snapshot_as_of", snapshot_as_of
    )
    return gauges.readings(
        snapshots, F.col("points"), "site_no", "snapshot_as_of"
    ).select("site_no", "obs_date", "discharge_cfs", "provisional", "snapshot_as_of")


def by_month(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum discharge per gauge and month."""
    return readings.groupBy("site_no", month_start("obs_date").alias("month")).agg(
        rounded_mean("discharge_cfs", 0).alias("avg_cfs"),
        F.min("discharge_cfs").alias("min_cfs"),
        F.max("discharge_cfs").alias("max_cfs"),
    )


def records(readings: DataFrame) -> DataFrame:
    """Compute each gauge's date range, latest reading and record high and low discharge."""
    latest = F.max(F.struct("obs_date", "discharge_cfs", "provisional"))
    return readings.groupBy("site_no").agg(
        F.min("obs_date").alias("first_date"),
        latest["obs_date"].alias("latest_date"),
        latest["discharge_cfs"].alias("latest_cfs"),
        latest["provisional"].alias("latest_provisional"),
        F.max("discharge_cfs").alias("record_high_cfs"),
        F.min("discharge_cfs").alias("record_low_cfs"),
    )


def by_season(readings: DataFrame) -> DataFrame:
    """Compute the mean daily discharge per gauge and calendar month across all years."""
    month_label = month_name(F.col("month_num")).alias("month_name")
    return (
        readings.groupBy("site_no", F.month("obs_date").alias("month_num"))
        .agg(F.avg("discharge_cfs").alias("avg_cfs"))
        .select("site_no", "month_num", month_label, "avg_cfs")
    )


def extract_revisions(responses: DataFrame) -> DataFrame:
    """Extract the readings from all responses, in the schema used by ``merge_revisions``."""
    rows = gauges.readings(
        responses, gauges.discharge_points(), "site_no", "fetched_at", "response_id"
    )
    discharge = F.col("discharge_cfs")
    return rows.withColumns({"lowest_seen": discharge, "highest_seen": discharge})


def merge_revisions(rows: DataFrame) -> DataFrame:
    """Keep the latest revision per gauge and day, with the range of values across all revisions.

    Only min and max aggregates are used, so the merge is idempotent and order-independent.
    """
    latest_revision = F.max(
        F.struct(*_PRECEDENCE_COLUMNS, "discharge_cfs", "provisional")
    )
    return (
        rows.groupBy(*_DAILY_KEY)
        .agg(
            latest_revision.alias("last_word"),
            F.min("lowest_seen").alias("lowest_seen"),
            F.max("highest_seen").alias("highest_seen"),
        )
        .select(*_DAILY_KEY, "last_word.*", "lowest_seen", "highest_seen")
    )


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


def _load_daily_discharge(run: Run) -> DataFrame:
    return get_daily_discharge(run.feed("gauge_responses"))


def river_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each gauge's latest usable data; report unusable responses and gauges with no data."""
    run = Run(spark, landing, settings)
    responses = run.feed("gauge_responses")
    candidates = materialize(select_candidate_responses(responses))
    return run.load(
        "river",
        extract_served_readings(candidates.filter("usable"), responses),
        unusable_responses=unusable_responses(candidates),
        gauges_without_data=gauges_without_data(candidates),
    )


def river_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each gauge's monthly mean, minimum and maximum discharge."""
    run = Run(spark, landing, settings)
    return run.mart("river_monthly", by_month(_load_daily_discharge(run)))


def river_records(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gauge's latest discharge, record high and low, and date range."""
    return records(_load_daily_discharge(Run(spark, landing, settings)))


def river_seasonal(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gauge's mean discharge by calendar month."""
    return by_season(_load_daily_discharge(Run(spark, landing, settings)))


def river_revision_merge(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge daily response batches into one table, so revised readings replace provisional ones.

    ``revised`` flags the days whose discharge differs between fetches. A rerun into the same
    ``output_dir`` skips batches that were already merged.
    """
    run = Run(spark, landing, settings)
    responses = run.feed("gauge_responses")
    schema = extract_revisions(responses).schema
    table = DeltaTable(Dataset(run.state / "river_revisions"), schema, merge_revisions)
    keys = responses.select("response_id", "fetched_at")
    fetched_at = F.col("fetched_at")
    # Safe to collect: the result has only one small row per fetch date.
    batches = keys.groupBy(fetched_at.cast("date")).agg(digest(keys)).collect()
    merged_batch_ids = table.batches()
    for fetch_date, batch_id in sorted(batches):
        if batch_id not in merged_batch_ids:
            bounds = (
                timestamp_literal(datetime.combine(fetch_date, t))
                for t in (time.min, time.max)
            )
            table.merge(
                extract_revisions(responses.filter(fetched_at.between(*bounds))),
                batch_id,
            )
    is_revised = F.col("lowest_seen") != F.col("highest_seen")
    return table.read().select(
        *_DAILY_KEY,
        "discharge_cfs",
        "provisional",
        "response_id",
        is_revised.alias("revised")
    )
