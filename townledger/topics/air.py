"""Air quality metrics for the metro area, derived from the national daily monitor files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import iso_date, month_start
from townledger.functions.numbers import nan_to_null, rounded_integer_mean, rounded_mean
from townledger.functions.text import first_match
from townledger.operators.frames import union_all, with_computed_once
from townledger.operators.ranking import argmax, first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings

# Matched against parameter names as case-insensitive substrings; the first match is the label.
POLLUTANTS = ("PM2.5", "Ozone")
# An AQI above this value is unhealthy for sensitive groups.
UNHEALTHY_AQI_THRESHOLD = 100


def filter_metro_readings(readings_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter readings to the city's counties, years and sample durations, and add ``obs_date``."""
    city = settings.city
    first_year, last_year = city.air_years
    duration_filters = [
        (F.col("parameter_code") == code) & F.col("sample_duration").isin(*durations)
        for code, durations in city.air_durations.items()
    ]
    # Filter on source columns only, so predicate pushdown skips data outside the metro area.
    in_scope = (
        (F.col("state_code") == city.air_state)
        & F.col("county_code").isin(*city.air_counties)
        & F.col("date_local").between(
            f"{first_year:04d}-01-01", f"{last_year:04d}-12-31"
        )
        & reduce(or_, duration_filters)
    )
    metro_df = with_computed_once(
        readings_df.filter(in_scope), obs_date=iso_date(F.col("date_local"))
    )
    return metro_df.dropna(subset="obs_date")


def pollutant() -> Column:
    """Normalize ``parameter_name`` to a pollutant label, since its spelling varies by publisher."""
    name = F.col("parameter_name")
    labels = [(name.ilike(f"%{label}%"), label) for label in POLLUTANTS]
    return first_match(labels, name).alias("pollutant")


def observations(readings_df: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate metro readings by site, day and parameter.

    Keeps a reading with a null AQI if there is one, and otherwise the one with the highest AQI.
    """
    return first_per_key(
        filter_metro_readings(readings_df, settings),
        ["obs_date", "county_code", "site_num", "parameter_name"],
        [F.desc_nulls_first("aqi"), F.desc("row_seq")],
    ).select(
        "row_seq",
        F.col("county_name").alias("county"),
        "site_num",
        F.col("local_site_name").alias("site_name"),
        "obs_date",
        pollutant(),
        F.col("arithmetic_mean").alias("concentration"),
        F.col("units_of_measure").alias("units"),
        "aqi",
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
    )


def unhealthy_days(observations_df: DataFrame) -> DataFrame:
    """Count the days on which any monitor reported an unhealthy AQI, per year and pollutant."""
    return (
        observations_df.dropna(subset="aqi")
        .groupBy("obs_date", "pollutant")
        .agg(F.max("aqi").alias("worst_aqi"))
        .groupBy(F.year("obs_date").alias("year"), "pollutant")
        .agg(
            F.count_if(F.col("worst_aqi") > UNHEALTHY_AQI_THRESHOLD).alias(
                "unhealthy_days"
            )
        )
    )


def by_site(observations_df: DataFrame) -> DataFrame:
    """Return AQI statistics, coordinates and map marker radius per site and pollutant."""
    return (
        observations_df.dropna(subset=["aqi", "longitude", "latitude"])
        .groupBy("county", "site_name", "pollutant")
        .agg(
            *_aqi_aggregates(),
            F.count("*").alias("observations"),
            F.avg("longitude").alias("longitude"),
            F.avg("latitude").alias("latitude"),
        )
        .withColumn("dot_radius", F.col("avg_aqi") * 30 + 150)
    )


def by_month(observations_df: DataFrame) -> DataFrame:
    """Return the mean and maximum AQI per month and pollutant, weighting site-days equally."""
    return (
        observations_df.dropna(subset="aqi")
        .groupBy(month_start("obs_date").alias("month"), "pollutant")
        .agg(*_aqi_aggregates())
    )


def headlines(months: DataFrame, years: DataFrame) -> DataFrame:
    """Return each pollutant's mean monthly AQI and the year with the most unhealthy days."""
    avg_aqi_df = months.groupBy(F.col("pollutant").alias("label")).agg(
        rounded_mean("avg_aqi", 0).alias("value")
    )
    worst_year_df = (
        years.groupBy("year")
        .agg(F.sum("unhealthy_days").alias("days"))
        .agg(
            argmax("year", F.col("days")).cast("string").alias("label"),
            F.max("days").cast("double").alias("value"),
        )
    )
    return union_all(
        [
            avg_aqi_df.select(F.lit("avg_aqi").alias("measure"), "*"),
            worst_year_df.select(
                F.lit("worst_year_unhealthy_days").alias("measure"), "*"
            ).dropna(),
        ]
    )


def _aqi_aggregates() -> list[Column]:
    return [
        rounded_integer_mean("aqi", 1).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
    ]


def _load_observations(run: Run) -> DataFrame:
    return observations(run.feed("air_daily"), run.settings)


def air_quality_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the metro area's daily observations, failing if the national files contain none."""
    run = Run(spark, landing, settings)
    return run.load("air_quality", _load_observations(run))


def air_unhealthy_days(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the number of unhealthy days per year and pollutant."""
    run = Run(spark, landing, settings)
    return run.mart("air_unhealthy_days", unhealthy_days(_load_observations(run)))


def air_by_site(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish per-site AQI statistics for the monitor map."""
    run = Run(spark, landing, settings)
    return run.mart("air_by_site", by_site(_load_observations(run)))


def air_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish monthly AQI statistics per pollutant."""
    run = Run(spark, landing, settings)
    return run.mart("air_monthly", by_month(_load_observations(run)))


def air_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the KPIs: average AQI per pollutant and the year with the most unhealthy days."""
    observations_df = _load_observations(Run(spark, landing, settings))
    return headlines(by_month(observations_df), unhealthy_days(observations_df))
