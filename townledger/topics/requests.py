"""Service requests: the graffiti and pothole layers unioned into one normalized table.

Unmapped statuses and outcomes are never inferred. They are quarantined, or fail the run in
strict mode, until they are added to the city's mappings.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.errors import EmptySourceError
from townledger.functions.dates import (
    local_date,
    month_start,
    is_at_or_before,
    valid_millis_or_null,
    to_local_timestamp,
)
from townledger.functions.numbers import nan_to_null
from townledger.functions.text import first_match, folded, lookup
from townledger.operators.choropleth import count_on_polygons
from townledger.operators.frames import with_computed_once
from townledger.operators.polygons import index_polygons
from townledger.operators.quality import fail_on_invalid_rows
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.scratch import materialize
from townledger.topics.boundaries import load_neighborhoods, build_neighborhood_index

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RequestColumnMapping:
    """Mapping from a source layer's column names to the common request schema."""

    request_type: str
    id: str
    status: str
    created: str
    outcome: str | None = None

    def common_columns(self, df: DataFrame) -> DataFrame:
        """Project the layer's rows onto the common request schema."""
        outcome = F.col(self.outcome) if self.outcome else F.lit(None).cast("string")
        return df.select(
            F.lit(self.request_type).alias("request_type"),
            "objectid",
            F.col(self.id).cast("string").alias("request_id"),
            F.col(self.status).alias("raw_status"),
            outcome.alias("resolution_detail"),
            F.col(self.created).alias("created_millis"),
            nan_to_null("longitude").alias("longitude"),
            nan_to_null("latitude").alias("latitude"),
        )


GRAFFITI = RequestColumnMapping(
    "Graffiti", "id", "status", "created_at", "graffiti_status"
)
POTHOLES = RequestColumnMapping(
    "Pothole", "item_id", "item_status", "item_date_created"
)
REQUEST_TYPES = (GRAFFITI.request_type, POTHOLES.request_type)


def union_request_layers(
    graffiti: DataFrame, potholes: DataFrame, settings: Settings
) -> DataFrame:
    """Union both layers and normalize ``status``, which is null for unmapped raw values."""
    unified = GRAFFITI.common_columns(graffiti).unionByName(
        POTHOLES.common_columns(potholes)
    )
    raw_status = F.col("raw_status")
    status_map = settings.city.request_statuses
    # Stripping whitespace is slow and few statuses need it, so it is only a fallback.
    status = F.coalesce(
        lookup(F.lower(raw_status), status_map), lookup(folded(raw_status), status_map)
    )
    return with_computed_once(unified, status=status)


def filter_valid_requests(unified: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a mapped status."""
    return unified.filter(_rejection_reason().isNull()).drop("objectid")


def filter_rejected_requests(unified: DataFrame) -> DataFrame:
    """Return the rows with a null id or an unmapped status, adding a rejection ``reason``."""
    return unified.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def filter_past_requests(requests: DataFrame, settings: Settings) -> DataFrame:
    """Drop undated and future-dated requests, and add the local creation timestamp and date."""
    millis = F.col("created_millis")
    zone = settings.city.time_zone
    return requests.filter(_is_past(settings)).withColumns(
        {
            "created_at": to_local_timestamp(millis, zone),
            "created_date": local_date(millis, zone),
        }
    )


def validate_layers(unified: DataFrame, settings: Settings) -> None:
    """Log undated row counts; fail on an empty layer or, in strict mode, on any rejected row."""
    undated = unified.groupBy("request_type").agg(F.count_if(_is_undated(settings)))
    counts = dict(undated.take(len(REQUEST_TYPES)))
    _require_all_request_types(counts)
    for request_type, count in sorted(counts.items()):
        level = logging.WARNING if count else logging.INFO
        log.log(level, "%s layer: %d undated rows", request_type, count)
    if settings.strict:
        refuse_rejected(unified, settings)


def refuse_rejected(unified: DataFrame, settings: Settings) -> None:
    """Fail if any row has a null id or an unmapped status."""
    invalid_rows = filter_rejected_requests(unified).select(
        "request_type", "reason", "raw_status"
    )
    fail_on_invalid_rows(
        invalid_rows, "service requests were rejected", settings.output_dir
    )


def summary(requests: DataFrame) -> DataFrame:
    """Compute the total, open and closed counts and the date range per request type."""
    return requests.groupBy("request_type").agg(
        F.count("*").alias("total_requests"),
        F.count_if(F.col("status") == "Open").alias("open_requests"),
        F.count_if(F.col("status") == "Closed").alias("closed_requests"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def by_month(requests: DataFrame) -> DataFrame:
    """Count requests by local month and request type."""
    month = month_start("created_date").alias("month")
    return requests.groupBy(month, "request_type").agg(
        F.count("*").alias("request_count")
    )


def build_map_layers(tagged: DataFrame, polygons: DataFrame) -> DataFrame:
    """Build zero-filled counts per polygon for each request type present in the data."""
    counts = materialize(
        tagged.groupBy("request_type", "hood_name").agg(F.count("*").alias("weight"))
    )
    polygon_counts = count_on_polygons(polygons, counts, request_type=REQUEST_TYPES)
    return polygon_counts.join(
        counts.select("request_type").distinct(), "request_type", "left_semi"
    )


def compute_map_coverage(tagged: DataFrame) -> DataFrame:
    """Count requests with and without a matching neighborhood, per request type."""
    return tagged.groupBy("request_type").agg(
        F.count("*").alias("total_requests"),
        F.count("hood_name").alias("mapped"),
        (F.count("*") - F.count("hood_name")).alias("unmapped"),
    )


def published_map_gap(summary: DataFrame, layers: DataFrame) -> DataFrame:
    """Derive the ``compute_map_coverage`` result from the summary and choropleth marts.

    Polygons that share a name each carry that name's full count, so they are deduplicated first.
    """
    neighborhood_counts = layers.select("request_type", "neighborhood", "n").distinct()
    mapped_counts = neighborhood_counts.groupBy("request_type").agg(
        F.sum("n").alias("mapped")
    )
    return (
        summary.select("request_type", "total_requests")
        .join(mapped_counts, "request_type")
        .withColumn("unmapped", F.col("total_requests") - F.col("mapped"))
    )


def aggregate_by_resolution(requests: DataFrame, settings: Settings) -> DataFrame:
    """Count graffiti tickets by resolution category; in strict mode, fail on unmapped outcomes."""
    if settings.strict:
        invalid_rows = unmapped_outcomes(requests, settings).select("resolution_detail")
        fail_on_invalid_rows(
            invalid_rows, "graffiti outcomes have no class", settings.output_dir
        )
    return (
        _classify_graffiti(requests, settings)
        .filter(F.col("resolution").isNotNull())
        .groupBy("resolution")
        .agg(F.count("*").alias("request_count"))
    )


def unmapped_outcomes(requests: DataFrame, settings: Settings) -> DataFrame:
    """Return the graffiti tickets whose outcome matches no resolution rule."""
    classified = _classify_graffiti(requests, settings)
    return classified.filter(F.col("resolution").isNull()).drop("resolution")


def audit_vocabulary(unified: DataFrame, settings: Settings) -> DataFrame:
    """Count data quality violations by request type, check and raw value.

    A row is counted once for each check that it fails.
    """
    is_undated = _is_undated(settings)
    outcome = F.col("resolution_detail")
    null_string = F.lit(None).cast("string")
    checks = {
        "null_id": (F.col("request_id").isNull(), null_string),
        "undated": (is_undated, null_string),
        "future_dated": (~is_undated & ~_is_past(settings), null_string),
        "unmapped_status": (F.col("status").isNull(), F.col("raw_status")),
        "unmapped_resolution": (
            _classify_resolution(F.lower(outcome), settings).isNull(),
            outcome,
        ),
    }
    violations = [
        F.when(
            condition, F.struct(F.lit(name).alias("problem"), value.alias("raw_value"))
        )
        for name, (condition, value) in checks.items()
    ]
    return (
        unified.select("request_type", F.inline(F.array(*violations)))
        .filter(F.col("problem").isNotNull())
        .groupBy("request_type", "problem", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def _is_undated(settings: Settings) -> Column:
    return valid_millis_or_null(
        F.col("created_millis"), settings.city.time_zone
    ).isNull()


def _is_past(settings: Settings) -> Column:
    return is_at_or_before(
        F.col("created_millis"), settings.built_at_local, settings.city.time_zone
    )


def _rejection_reason() -> Column:
    null_id_reason = F.when(F.col("request_id").isNull(), "null_id")
    return null_id_reason.when(F.col("status").isNull(), "unmapped_status")


def _classify_resolution(outcome_lower: Column, settings: Settings) -> Column:
    rules = [
        (outcome_lower.like(pattern), label)
        for pattern, label in settings.city.resolution_rules
    ]
    return first_match(
        [
            (outcome_lower.isNull() | (F.trim(outcome_lower) == ""), "Not recorded"),
            *rules,
        ]
    )


def _classify_graffiti(requests: DataFrame, settings: Settings) -> DataFrame:
    graffiti = requests.filter(F.col("request_type") == GRAFFITI.request_type)
    normalized = graffiti.withColumn("lowered", F.lower("resolution_detail"))
    resolution = _classify_resolution(F.col("lowered"), settings)
    return with_computed_once(normalized, resolution=resolution).drop("lowered")


def _require_all_request_types(present_types: Collection[str]) -> None:
    missing = [
        request_type
        for request_type in REQUEST_TYPES
        if request_type not in present_types
    ]
    if missing:
        raise EmptySourceError(f"no service requests of type {', '.join(missing)}")


def load_unified_requests(run: Run) -> DataFrame:
    """Read and union the run's graffiti and pothole feeds."""
    return union_request_layers(
        run.feed("graffiti_reports"), run.feed("pothole_reports"), run.settings
    )


def _load_requests(run: Run) -> DataFrame:
    return filter_past_requests(
        filter_valid_requests(load_unified_requests(run)), run.settings
    )


def requests_load(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the valid, dated requests with their neighborhoods, and quarantine rejected rows."""
    run = Run(spark, landing, settings)
    unified = load_unified_requests(run)
    validate_layers(unified, settings)
    valid = filter_past_requests(filter_valid_requests(unified), settings).select(
        "request_type",
        "request_id",
        "status",
        "raw_status",
        "resolution_detail",
        "created_at",
        "longitude",
        "latitude",
    )
    tagged = build_neighborhood_index(run).tag(valid)
    return run.load(
        "service_requests", tagged, quarantine=filter_rejected_requests(unified)
    )


def requests_summary(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the volume and backlog per request type; fail if a type has no requests."""
    run = Run(spark, landing, settings)

    def validate_summary(df: DataFrame) -> None:
        _require_all_request_types(
            {row.request_type for row in df.take(len(REQUEST_TYPES))}
        )

    return run.publish(
        "mart_requests_summary", summary(_load_requests(run)), validate_summary
    )


def requests_monthly(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the monthly volume of each request type."""
    run = Run(spark, landing, settings)
    return run.mart("requests_monthly", by_month(_load_requests(run)))


def requests_choropleth(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a zero-filled neighborhood map for each request type."""
    run = Run(spark, landing, settings)
    polygons = load_neighborhoods(run)
    tagged = index_polygons(polygons).tag(_load_requests(run))
    return run.mart("requests_choropleth", build_map_layers(tagged, polygons))


def requests_map_gap(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the choropleth counts with the request totals."""
    run = Run(spark, landing, settings)
    return compute_map_coverage(build_neighborhood_index(run).tag(_load_requests(run)))


def graffiti_resolution(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish graffiti ticket counts by resolution, and quarantine outcomes that match no rule."""
    run = Run(spark, landing, settings)
    requests = _load_requests(run)
    return run.mart(
        "graffiti_resolution",
        aggregate_by_resolution(requests, settings),
        quarantine=unmapped_outcomes(requests, settings),
    )


def request_vocabulary_audit(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report everything a strict load would fail on or drop, so the mappings can be extended."""
    return audit_vocabulary(
        load_unified_requests(Run(spark, landing, settings)), settings
    )
