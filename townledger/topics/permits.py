"""Residential building permits: construction trends and declared valuations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import epoch_millis, local_date, month_start
from townledger.functions.numbers import number, rounded_mean, whole_number
from townledger.functions.text import fill_null
from townledger.operators.polygons import index_polygons
from townledger.operators.quality import key
from townledger.operators.ranking import top_n
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.topics.boundaries import load_neighborhoods, build_neighborhood_index

MONTHLY_CHECKS = key("issue_month")
TOP_WORK_CLASSES = 15

# Publishers use 1900 or 1970 as sentinels for missing dates; real permits start well after 1990.
MIN_VALID_DATE = datetime(1990, 1, 1)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the maximum relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def parse_permits(
    permits: DataFrame, settings: Settings, *extra_columns: Column
) -> DataFrame:
    """Parse raw permits into typed columns. Invalid values become null; no rows are dropped."""
    time_zone = settings.city.time_zone
    return permits.select(
        "objectid",
        F.col("foldernumb").alias("permit_number"),
        "status",
        F.col("newclass").alias("work_class"),
        F.col("newtype").alias("structure_type"),
        F.col("workdesc").alias("work_description"),
        "is_adu",
        number(F.col("valuation")).alias("valuation"),
        number(F.col("new_units")).alias("new_units"),
        whole_number(F.col("sqft")).alias("sqft"),
        local_date(F.col("issuedate"), time_zone).alias("issue_date"),
        local_date(F.col("indate"), time_zone).alias("intake_date"),
        F.col("prop_addre").alias("address"),
        *extra_columns,
        number(F.col("longitude")).alias("longitude"),
        number(F.col("latitude")).alias("latitude"),
    )


def parse_permits_with_labels(permits: DataFrame, settings: Settings) -> DataFrame:
    """Extend ``parse_permits`` with the publisher's labels, which are null if a feed lacks them."""
    return parse_permits(
        permits,
        settings,
        F.col("folder_des").alias("folder_description"),
        F.col("nbrhood").alias("neighborhood"),
        whole_number(F.col("year_")).alias("permit_year"),
    )


def by_month(permits: DataFrame) -> DataFrame:
    """Aggregate permit count, valuation and new units by issue month in local time."""
    return (
        permits.filter(F.col("issue_date").isNotNull())
        .groupBy(month_start("issue_date").alias("issue_month"))
        .agg(*_count_and_valuation_aggs(), F.sum("new_units").alias("total_new_units"))
    )


def aggregate_by_work_class(permits: DataFrame) -> DataFrame:
    """Aggregate permit count and valuation by work class, including undated permits."""
    return permits.groupBy(fill_null("work_class").alias("work_class")).agg(
        *_count_and_valuation_aggs()
    )


def headlines(months: DataFrame) -> DataFrame:
    """Roll up ``by_month`` into one row with permit count, valuation, new units and month range."""
    return months.agg(
        F.sum("permit_count").alias("permits"),
        F.sum("total_valuation").alias("total_valuation"),
        F.sum("total_new_units").alias("total_new_units"),
        F.min("issue_month").alias("first_month"),
        F.max("issue_month").alias("last_month"),
    )


def top_work_classes(classes: DataFrame) -> DataFrame:
    """Return the top work classes by permit count from ``aggregate_by_work_class`` output."""
    return top_n(classes, [F.desc("permit_count"), "work_class"], TOP_WORK_CLASSES)


def compute_valuation_quantiles(permits: DataFrame) -> DataFrame:
    """Estimate valuation quantiles per work class using mergeable, bounded-size sketches."""
    quantiles = F.percentile_approx(
        "valuation", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        permits.groupBy(fill_null("work_class").alias("work_class"))
        .agg(F.count("valuation").alias("valued"), quantiles.alias("quantiles"))
        .filter(F.col("valued") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def audit_polygon_overlaps(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Count the points each polygon contains, is assigned, and shares with other polygons."""
    counts = (
        index_polygons(polygons)
        .with_containing(points, "owners")
        .select(
            F.array_size("owners").alias("owner_count"),
            F.posexplode("owners").alias("precedence", "feature_id"),
        )
        .groupBy("feature_id")
        .agg(
            F.count("*").alias("contained"),
            F.count_if(F.col("precedence") == 0).alias("tagged"),
            F.count_if(F.col("owner_count") > 1).alias("shared"),
        )
    )
    neighborhoods = polygons.select("feature_id", F.col("name").alias("neighborhood"))
    return neighborhoods.join(counts, "feature_id", "left").fillna(0)


def _count_and_valuation_aggs() -> list[Column]:
    return [
        F.count("*").alias("permit_count"),
        F.sum("valuation").alias("total_valuation"),
        rounded_mean("valuation", 0).alias("avg_valuation"),
    ]


def _format_valid_date(millis: Column) -> Column:
    return F.when(
        millis >= epoch_millis(MIN_VALID_DATE), local_date(millis, "UTC").cast("string")
    )


def _load_permits(run: Run) -> DataFrame:
    return parse_permits(run.feed("building_permits"), run.settings)


def permits_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load every permit, parsed and tagged with its neighborhood.

    The stored table also includes the publisher's labels from ``parse_permits_with_labels``.
    """
    run = Run(spark, landing, settings)
    labeled_permits = parse_permits_with_labels(run.feed("building_permits"), settings)
    stored_permits = run.load(
        "building_permits", build_neighborhood_index(run).tag(labeled_permits)
    )
    return stored_permits.drop("folder_description", "neighborhood", "permit_year")


def permits_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish monthly permit totals after validating that ``issue_month`` is a unique key."""
    run = Run(spark, landing, settings)
    return run.mart("permits_monthly", by_month(_load_permits(run)), MONTHLY_CHECKS)


def permits_by_work_class(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish permit counts and valuation per work class."""
    run = Run(spark, landing, settings)
    return run.mart(
        "permits_by_work_class", aggregate_by_work_class(_load_permits(run))
    )


def permits_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row with the issued permit count, valuation, new units and month range."""
    return headlines(by_month(_load_permits(Run(spark, landing, settings))))


def permits_top_work_classes(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top work classes by permit count."""
    return top_work_classes(
        aggregate_by_work_class(_load_permits(Run(spark, landing, settings)))
    )


def permit_valuation_quantiles(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the approximate median and upper valuation quantiles, which are robust to outliers."""
    return compute_valuation_quantiles(_load_permits(Run(spark, landing, settings)))


def permit_sentinel_dates(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each permit's UTC intake and issue dates as ISO strings, nulling sentinel dates."""
    permits = Run(spark, landing, settings).feed("building_permits")
    return permits.select(
        "objectid",
        _format_valid_date(F.col("indate")).alias("intake_day"),
        _format_valid_date(F.col("issuedate")).alias("issue_day"),
    )


def boundary_overlap_audit(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many permits per neighborhood are assigned to an earlier overlapping polygon."""
    run = Run(spark, landing, settings)
    return audit_polygon_overlaps(_load_permits(run), load_neighborhoods(run))
