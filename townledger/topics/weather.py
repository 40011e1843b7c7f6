"""Daily weather per station: precipitation, climatology and record extremes.

Stations report integer tenths of a millimetre and tenths of a degree Celsius. The marts sum these
integers and convert units last, so their rounding is exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import iso_date, month_name
from townledger.functions.numbers import rounded_ratio
from townledger.operators.frames import with_computed_once
from townledger.operators.ranking import argmax, top_n_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings

MM_PER_INCH = 25.4
TENTH_MM_PER_INCH = 254
RAINY_DAY_THRESHOLD_INCHES = 0.01
# Years with this many observed days or fewer are excluded, as they would understate precipitation.
INCOMPLETE_YEAR_DAYS = 350
WETTEST_DAYS = 25


def parse_observation_dates(raw_observations: DataFrame) -> DataFrame:
    """Add ``obs_date``, which is null for unparseable dates. Readings keep their source units."""
    return with_computed_once(raw_observations, obs_date=iso_date(F.col("date_local")))


def build_daily_observations(observations: DataFrame, settings: Settings) -> DataFrame:
    """Filter to observations since the city's start date and add Fahrenheit and inch columns."""
    return observations.filter(
        F.col("obs_date") >= settings.city.weather_start
    ).withColumns(
        {
            "tmax_f": F.col("tmax") / 10 * 9 / 5 + 32,
            "tmin_f": F.col("tmin") / 10 * 9 / 5 + 32,
            "precip_in": F.col("prcp") / 10 / MM_PER_INCH,
            "snow_in": F.col("snow") / MM_PER_INCH,
            "snow_depth_in": F.col("snwd") / MM_PER_INCH,
        }
    )


def by_year(observations: DataFrame) -> DataFrame:
    """Aggregate rain, rainy days and temperature extremes per station and nearly complete year."""
    return (
        observations.groupBy("station", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            _to_inches(F.sum("prcp"), 2).alias("total_precip_in"),
            _count_rainy_days().alias("rainy_days"),
            _to_fahrenheit(F.max("tmax")).alias("record_high_f"),
            _to_fahrenheit(F.min("tmin")).alias("record_low_f"),
        )
        .filter(F.col("days") > INCOMPLETE_YEAR_DAYS)
        .drop("days")
    )


def compute_climatology(observations: DataFrame) -> DataFrame:
    """Compute daily averages per station and calendar month. Null ``prcp`` counts as a dry day."""
    return (
        observations.groupBy("station", F.month("obs_date").alias("month_num"))
        .agg(
            _to_inches(F.sum("prcp"), 3, F.count("prcp")).alias("avg_precip_in"),
            rounded_ratio(_count_rainy_days(), F.count("*"), 3).alias("rainy_day_frac"),
            _to_fahrenheit(F.sum("tmax"), F.count("tmax")).alias("avg_tmax_f"),
            _to_fahrenheit(F.sum("tmin"), F.count("tmin")).alias("avg_tmin_f"),
        )
        .select(
            "station",
            "month_num",
            month_name(F.col("month_num")).alias("month_name"),
            "avg_precip_in",
            "rainy_day_frac",
            "avg_tmax_f",
            "avg_tmin_f",
        )
    )


def rank_wettest_days(observations: DataFrame) -> DataFrame:
    """Rank each station's wettest days to the nearest 0.01 inch, breaking ties by earliest date."""
    # Integer tenths of a millimetre never convert to an exact half, so any rounding mode works.
    hundredths = F.rint(F.col("precip_in") * 100)
    measured = observations.dropna(subset="prcp").withColumn(
        "precip_in", hundredths / 100
    )
    ranked = top_n_per_key(
        measured, ["station"], [F.desc("precip_in"), "obs_date"], WETTEST_DAYS
    )
    return ranked.select("station", "place", "obs_date", "precip_in")


def records(years: DataFrame) -> DataFrame:
    """Compute each station's mean annual rain, wettest year and extremes from ``by_year`` rows."""
    return years.groupBy("station").agg(
        F.count("*").alias("years"),
        F.avg("total_precip_in").alias("avg_yearly_precip_in"),
        argmax("year", F.col("total_precip_in")).alias("wettest_year"),
        F.max("record_high_f").alias("record_high_f"),
        F.min("record_low_f").alias("record_low_f"),
    )


def _to_inches(
    total_tenths_mm: Column, digits: int, num_readings: Column | int = 1
) -> Column:
    return rounded_ratio(
        total_tenths_mm, F.lit(TENTH_MM_PER_INCH * num_readings), digits
    )


def _to_fahrenheit(total_tenths_c: Column, num_readings: Column | int = 1) -> Column:
    """Convert a sum in tenths of a degree Celsius to a mean in Fahrenheit, to one decimal place."""
    total_fiftieths_f = total_tenths_c.cast("bigint") * 9 + 32 * 50 * num_readings
    return rounded_ratio(total_fiftieths_f, F.lit(50 * num_readings), 1)


def _count_rainy_days() -> Column:
    return F.count_if(F.col("precip_in") > RAINY_DAY_THRESHOLD_INCHES)


def _load_daily_observations(run: Run) -> DataFrame:
    return build_daily_observations(
        parse_observation_dates(run.feed("weather_daily")), run.settings
    )


def weather_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each station's daily observations in Fahrenheit and inches."""
    run = Run(spark, landing, settings)
    observations = _load_daily_observations(run).select(
        "station",
        "obs_date",
        "tmax_f",
        "tmin_f",
        "precip_in",
        "snow_in",
        "snow_depth_in",
    )
    return run.load("weather", observations)


def weather_annual(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each station's annual summaries, excluding incomplete years."""
    run = Run(spark, landing, settings)
    return run.mart("weather_annual", by_year(_load_daily_observations(run)))


def weather_climatology(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each station's average precipitation and temperatures by calendar month."""
    run = Run(spark, landing, settings)
    return run.mart(
        "weather_climatology", compute_climatology(_load_daily_observations(run))
    )


def weather_wettest_days(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each station's wettest days on record."""
    run = Run(spark, landing, settings)
    return run.mart(
        "weather_wettest_days", rank_wettest_days(_load_daily_observations(run))
    )


def weather_records(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each station's mean annual precipitation, wettest year and record temperatures."""
    return records(by_year(_load_daily_observations(Run(spark, landing, settings))))
