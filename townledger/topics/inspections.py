"""Health inspections of food establishments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import leading_date, month_start
from townledger.functions.numbers import (
    rounded_integer_mean,
    rounded_ratio,
    whole_number,
)
from townledger.functions.text import first_match
from townledger.operators.frames import with_computed_once
from townledger.operators.quality import key, fail_on_invalid_rows
from townledger.operators.ranking import first_per_key
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.releases import require_rows

PERFECT_SCORE = 100
# Score bands from worst to best, and the lower bounds of all but the first and last band.
SCORE_BANDS = ("< 70", "70-79", "80-89", "90-94", "95-99", "100")
BAND_LOWER_BOUNDS = (70, 80, 90, 95)
MONTHLY_CHECKS = key("month")
# Distinct counts up to 2^14 are exact; larger ones have a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def drop_missing_ids(raw_df: DataFrame) -> DataFrame:
    """Drop records with a null or empty ``inspection_id``."""
    return raw_df.filter(F.col("inspection_id") != "")


def deduplicate_inspections(raw_df: DataFrame) -> DataFrame:
    """Keep the first ingested record per inspection, across all programs.

    Duplicates come from overlapping result pages.
    """
    return first_per_key(drop_missing_ids(raw_df), ["inspection_id"], ["row_seq"])


def parse_inspections(raw_df: DataFrame) -> DataFrame:
    """Parse inspection dates and scores. A score of zero means the inspection was not scored.

    A record is ``loadable`` if it is a food inspection with a parseable or null date.
    """
    raw_date = F.col("inspection_date")
    parsed_date = F.col("day")
    parsed_score = F.col("points")
    parsed_df = with_computed_once(
        raw_df, day=leading_date(raw_date), points=whole_number(F.col("score"))
    )
    return parsed_df.withColumns(
        {
            "loadable": _is_food() & (raw_date.isNull() | parsed_date.isNotNull()),
            "inspection_date": parsed_date,
            "score": parsed_score,
            "sanitation_score": F.when(parsed_score > 0, parsed_score),
        }
    )


def food_inspections(raw_df: DataFrame) -> DataFrame:
    """Return the loadable food inspections with typed columns and a single-line address."""
    address_line2 = F.coalesce("address_line2", F.lit(""))
    valid_df = parse_inspections(raw_df).filter("loadable")
    return valid_df.select(
        "inspection_id",
        "permit_id",
        "establishment_name",
        F.trim(F.concat("address_line1", F.lit(" "), address_line2)).alias("address"),
        "city",
        "zip",
        "inspection_type",
        "purpose",
        "permit_type",
        "inspection_date",
        "score",
        "sanitation_score",
    )


def misdated(raw_df: DataFrame) -> DataFrame:
    """Return food inspections whose date is present but cannot be parsed."""
    raw_date = F.col("inspection_date")
    return raw_df.filter(
        _is_food() & raw_date.isNotNull() & leading_date(raw_date).isNull()
    )


def check_dates(raw_df: DataFrame, settings: Settings) -> None:
    """Fail on unparseable dates in strict mode; non-strict runs quarantine those rows instead."""
    if settings.strict:
        invalid_dates = misdated(raw_df).select("inspection_date")
        fail_on_invalid_rows(
            invalid_dates, "inspection dates are unreadable", settings.output_dir
        )


def latest_first_order() -> list[Column]:
    """Return ascending sort keys for latest date first (nulls last), with ties broken by id."""
    inspection_date = F.col("inspection_date")
    return [
        inspection_date.isNull().alias("undated"),
        (-F.unix_date(inspection_date)).alias("age"),
        F.col("inspection_id"),
    ]


def latest_per_establishment(inspections: DataFrame) -> DataFrame:
    """Return the latest inspection for each permit, even if it has no score."""
    sort_keys = [F.desc_nulls_last("inspection_date"), "inspection_id"]
    return first_per_key(inspections, ["permit_id"], sort_keys).select(
        "permit_id",
        "inspection_id",
        "establishment_name",
        "address",
        "city",
        "zip",
        "inspection_type",
        "permit_type",
        "purpose",
        "inspection_date",
        "sanitation_score",
    )


def by_month(inspections: DataFrame) -> DataFrame:
    """Compute total and scored inspection counts and the mean score per month."""
    return (
        inspections.filter(F.col("inspection_date").isNotNull())
        .groupBy(month_start("inspection_date").alias("month"))
        .agg(
            F.count("*").alias("inspections"),
            F.count("sanitation_score").alias("scored"),
            rounded_integer_mean("sanitation_score", 1).alias("avg_score"),
        )
    )


def by_score_band(inspections: DataFrame) -> DataFrame:
    """Count scored inspections per score band.

    Only a score of exactly 100 is perfect. Higher scores are treated as data entry errors and
    counted in the 95-99 band.
    """
    score = F.col("sanitation_score")
    band_cases = [
        (score < threshold, band_order)
        for band_order, threshold in enumerate(BAND_LOWER_BOUNDS, start=1)
    ]
    band = first_match(
        [*band_cases, (score == PERFECT_SCORE, len(SCORE_BANDS))], len(SCORE_BANDS) - 1
    )
    label = F.element_at(F.lit(list(SCORE_BANDS)), F.col("band_order"))
    return (
        inspections.filter(score.isNotNull())
        .groupBy(band.alias("band_order"))
        .agg(F.count("*").alias("inspections"))
        .select(label.alias("score_band"), "band_order", "inspections")
    )


def current_scores(roster: DataFrame, *totals: str) -> DataFrame:
    """Return one row with the exact median score and the percentage of perfect scores.

    ``roster`` must have one row per establishment. Columns named in ``totals`` are also summed.
    The median is computed from score frequencies to avoid collecting individual scores.
    """
    score = F.col("sanitation_score")
    establishment_count = F.col("establishments")
    scored_count = F.sum(F.when(score.isNotNull(), establishment_count))
    perfect_count = F.sum(
        F.when(score == PERFECT_SCORE, establishment_count).otherwise(0)
    )
    sum_exprs = [F.sum(column).alias(column) for column in totals]
    return (
        roster.groupBy(score)
        .agg(F.count("*").alias("establishments"), *sum_exprs)
        .agg(
            *sum_exprs,
            F.sum(establishment_count).alias("establishments"),
            scored_count.alias("scored"),
            F.round(F.percentile(score, 0.5, establishment_count)).alias(
                "median_score"
            ),
            rounded_ratio(100 * perfect_count, scored_count, 0).alias("pct_perfect"),
        )
        .fillna(0, [*totals, "establishments", "scored"])
    )


def compute_kpis(inspections: DataFrame) -> DataFrame:
    """Return one row with the inspection count and ``current_scores`` of the latest inspections."""
    latest_inspection = F.min(F.struct(*latest_first_order(), "sanitation_score"))
    establishments = inspections.groupBy("permit_id").agg(
        latest_inspection["sanitation_score"].alias("sanitation_score"),
        F.count("*").alias("inspections"),
    )
    return current_scores(establishments, "inspections")


def estimate_distinct_establishments(raw_df: DataFrame) -> DataFrame:
    """Count raw food inspection rows and estimate distinct permits, per month and for ``all``.

    Theta sketches have a bounded size, can be merged across months and are insensitive to row
    order and duplicates, so the feed does not need to be deduplicated first.
    """
    permit_dates = raw_df.filter(_is_food()).select(
        "permit_id", leading_date(F.col("inspection_date")).alias("day")
    )
    period = F.explode(
        F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    )
    return (
        permit_dates.filter(F.col("permit_id").isNotNull())
        .groupBy(month_start("day").alias("month"))
        # Hash the permit id because the sketch would otherwise skip empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("permit_id"), SKETCH_SIZE_LOG2).alias(
                "permits"
            ),
        )
        .withColumn("period", period)
        .dropna(subset="month")
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("permits", SKETCH_SIZE_LOG2)
            ).alias("establishments"),
        )
    )


def _is_food() -> Column:
    return F.col("program_name") == "Food"


def _load_food_inspections(run: Run) -> DataFrame:
    return food_inspections(deduplicate_inspections(run.feed("inspection_results")))


def inspections_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store each inspection once, quarantine unreadable dates, and return the food inspections."""
    run = Run(spark, landing, settings)

    def audit(stored_df: DataFrame) -> None:
        require_rows(stored_df, "restaurant_inspections")
        check_dates(stored_df, settings)

    deduplicated_df = deduplicate_inspections(run.feed("inspection_results"))
    stored_df = run.publish("restaurant_inspections", deduplicated_df, audit)
    run.publish("restaurant_inspections_quarantine", misdated(stored_df))
    return food_inspections(stored_df)


def inspections_latest(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the latest inspection for each establishment."""
    run = Run(spark, landing, settings)
    return run.mart(
        "inspections_latest", latest_per_establishment(_load_food_inspections(run))
    )


def inspections_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish monthly inspection counts and mean scores after checking that ``month`` is unique."""
    run = Run(spark, landing, settings)
    return run.mart(
        "inspections_monthly", by_month(_load_food_inspections(run)), MONTHLY_CHECKS
    )


def inspections_score_bands(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the distribution of sanitation scores."""
    run = Run(spark, landing, settings)
    return run.mart(
        "inspections_score_bands", by_score_band(_load_food_inspections(run))
    )


def inspections_kpis(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return food safety KPIs, using the score from each establishment's latest inspection."""
    return compute_kpis(_load_food_inspections(Run(spark, landing, settings)))


def inspected_establishments_approx(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct count of inspected food establishments from the raw feed."""
    return estimate_distinct_establishments(
        Run(spark, landing, settings).feed("inspection_results")
    )
