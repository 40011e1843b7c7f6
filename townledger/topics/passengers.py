"""International air passengers per airport, aggregated from one CSV file per route."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import whole_number
from townledger.functions.text import first_match
from townledger.operators.frames import union_all, with_computed_once
from townledger.operators.ranking import argmax
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.csv_files import parse_csv_rows
from townledger.sources.downloads import PASSENGER_TOTALS
from townledger.storage.scratch import materialize

PANDEMIC_YEAR = 2020
_COLUMNS = {
    "airport": "usg_apt",
    "raw_year": "year",
    "raw_month": "month",
    "raw_total": "total",
}


def parse_route_records(reports: DataFrame) -> DataFrame:
    """Read CSV rows as strings and add typed ``year``, ``month`` and any rejection ``reason``."""
    files = reports.filter(F.col("report") == "passengers").select("file_id", "content")
    records = with_computed_once(
        parse_csv_rows(files, _COLUMNS),
        year=whole_number(F.col("raw_year")),
        month=whole_number(F.col("raw_month")),
    )
    reason = first_match(
        [
            (F.col("airport").isNull(), "no airport"),
            (_is_null_or_out_of_range("year", 1, 9999), "bad year"),
            (_is_null_or_out_of_range("month", 1, 12), "bad month"),
        ]
    )
    return records.withColumn("reason", reason)


def aggregate_by_month(records: DataFrame, **subtotals: Column) -> DataFrame:
    """Sum passengers per airport and month, dropping months with a null total.

    Each entry in ``subtotals`` adds a column summing only the records that match its condition.
    """
    total = whole_number(F.col("raw_total"), "bigint")
    return (
        records.filter(F.col("reason").isNull())
        .groupBy("airport", "year", "month")
        .agg(
            F.make_date("year", "month", F.lit(1)).alias("month_date"),
            F.sum(total).alias("passengers"),
            *(
                F.sum(F.when(condition, total)).alias(name)
                for name, condition in subtotals.items()
            ),
        )
        .filter(F.col("passengers").isNotNull())
    )


def aggregate_by_year(monthly_totals: DataFrame) -> DataFrame:
    """Sum passengers and count reported months per airport and year."""
    return monthly_totals.groupBy("airport", "year").agg(
        F.sum("passengers").alias("passengers"),
        F.count("*").cast("int").alias("months_reported"),
    )


def peak_and_drop(years: DataFrame) -> DataFrame:
    """Return each airport's latest and peak complete years, and 2020's percent drop from peak."""
    year = F.col("year")
    passengers = F.col("passengers")
    is_complete_year = F.col("months_reported") == 12
    ratio_to_peak = F.try_divide("passengers_2020", "peak_passengers")
    return (
        years.groupBy("airport")
        .agg(
            F.max(F.when(is_complete_year, year)).alias("latest_year"),
            F.max_by(passengers, F.when(is_complete_year, year)).alias(
                "latest_passengers"
            ),
            argmax("year", F.when(is_complete_year, passengers)).alias("peak_year"),
            F.max(F.when(is_complete_year, passengers)).alias("peak_passengers"),
            F.max(F.when(year == PANDEMIC_YEAR, passengers)).alias("passengers_2020"),
        )
        .filter(F.col("latest_year").isNotNull())
        .withColumn("drop_pct", (1 - ratio_to_peak) * 100)
    )


def _is_null_or_out_of_range(column: str, lower_bound: int, upper_bound: int) -> Column:
    return F.col(column).isNull() | ~F.col(column).between(lower_bound, upper_bound)


def _load_annual_passengers(run: Run) -> DataFrame:
    return aggregate_by_year(
        aggregate_by_month(parse_route_records(run.feed("report_files")))
    )


def load_by_origin(run: Run) -> DataFrame:
    """Load monthly passenger totals, with the pre-aggregated portion in ``summed_passengers``."""
    reports = run.feed("report_files")
    is_preaggregated = F.col("publisher").eqNullSafe(PASSENGER_TOTALS)
    records = materialize(
        union_all(
            parse_route_records(reports.filter(is_preaggregated == flag)).withColumn(
                "summed", F.lit(flag)
            )
            for flag in (True, False)
        )
    )
    monthly_totals = aggregate_by_month(records, summed_passengers=F.col("summed"))
    return run.load(
        "tourism_by_origin", monthly_totals, quarantine=records.dropna(subset="reason")
    )


def passengers_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load monthly passengers per airport; quarantine records lacking an airport or valid date."""
    run = Run(spark, landing, settings)
    records = materialize(parse_route_records(run.feed("report_files")))
    return run.load(
        "tourism",
        aggregate_by_month(records),
        quarantine=records.dropna(subset="reason"),
    )


def passengers_annual(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish annual passenger totals per airport."""
    run = Run(spark, landing, settings)
    return run.mart("passengers_annual", _load_annual_passengers(run))


def passengers_peak_drop(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each airport's latest and peak complete years, and 2020's percent drop from peak."""
    return peak_and_drop(_load_annual_passengers(Run(spark, landing, settings)))
