"""Marriages per county and year, parsed from workbook sheets whose layout varies by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.numbers import rounded_ratio, whole_number
from townledger.functions.text import folded, strip
from townledger.operators.ranking import argmax, first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.sources.csv_files import parse_csv_rows

# Data sheets are named by year, with a "p" suffix for preliminary data.
YEAR_SHEET_PATTERN = r"\A\d{4}[pP]?\z"
_COLUMNS = {"county": 0, "total": "total", "same_sex": "same sex"}


def parse_yearly_county_totals(reports: DataFrame) -> DataFrame:
    """Parse the first row per county in each yearly sheet, dropping it if its total is null."""
    sheet_name = F.col("sheet")
    sheets = (
        reports.filter(F.col("report") == "marriages")
        .select(
            "file_id", "publisher", strip(F.col("file_name")).alias("sheet"), "content"
        )
        .filter(sheet_name.rlike(YEAR_SHEET_PATTERN))
    )
    records = (
        parse_csv_rows(sheets, _COLUMNS, normalize_header=folded, title_lines=1)
        .withColumns(
            {
                "county": folded(F.col("county")),
                "total": whole_number(F.col("total")),
                "same_sex": whole_number(F.col("same_sex")),
            }
        )
        .filter(F.col("county") != "")
    )
    total = F.col("total")
    same_sex_pct = rounded_ratio(F.col("same_sex").cast("bigint") * 100, total, 1)
    return (
        first_per_key(records, ["file_id", "county"], ["line_no"])
        .filter(total.isNotNull())
        .select(
            "file_id",
            "county",
            "publisher",
            F.substring(sheet_name, 1, 4).try_cast("int").alias("year"),
            "total",
            "same_sex",
            F.when(total > 0, same_sex_pct).alias("same_sex_pct"),
            (F.length(sheet_name) > 4).alias("preliminary"),
        )
    )


def latest_and_peak(years: DataFrame) -> DataFrame:
    """Return the latest final figures and the peak year per publisher and county.

    Preliminary figures are included when determining the peak.
    """
    final_record = F.when(
        ~F.col("preliminary"), F.struct("year", "file_id", "total", "same_sex_pct")
    )
    latest = F.max(final_record)
    return years.groupBy("publisher", "county").agg(
        latest["year"].alias("latest_year"),
        latest["total"].alias("latest_total"),
        latest["same_sex_pct"].alias("latest_same_sex_pct"),
        argmax("year", F.col("total").cast("bigint")).alias("peak_year"),
        F.max("total").alias("peak_total"),
    )


def marriages_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load yearly marriage totals and same-sex percentages per county; fail if there are none."""
    run = Run(spark, landing, settings)
    return run.load("marriage", parse_yearly_county_totals(run.feed("report_files")))


def marriages_latest_peak(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each county's latest final marriage figures and its peak year."""
    return latest_and_peak(
        parse_yearly_county_totals(Run(spark, landing, settings).feed("report_files"))
    )
