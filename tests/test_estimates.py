"""Accuracy tests for approximate aggregations and model predictions."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, column, connect_duckdb, land
from townledger.functions.dates import epoch_millis
from townledger.run import Run
from townledger.settings import DEFAULTS
from townledger.storage.releases import Dataset
from townledger.topics import inspections, inspections_sql, permits, permits_sql, trees
from townledger.topics.valuation_model import (
    ValuationModel,
    build_features,
    permit_valuation_model,
)

EARLY = epoch_millis(datetime(2010, 5, 1))
LATE = epoch_millis(datetime(2020, 1, 1))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, landing):
    with connect_duckdb(landing) as conn:
        sql = f"""
            SELECT coalesce(work_class, 'Unknown'), list(valuation ORDER BY valuation)
            FROM ({permits_sql.PERMITS}) WHERE valuation IS NOT NULL GROUP BY 1"""
        groups = dict(conn.sql(sql).fetchall())
    rows = permits.permit_valuation_quantiles(spark, landing).collect()
    assert {row.work_class: row.valued for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        values = groups[row.work_class]
        tolerance = 0.005 * row.valued + 1
        for name, quantile in permits.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.valued <= max_rank + tolerance


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, landing):
    with connect_duckdb(landing) as conn:
        exact_counts = conn.sql(inspections_sql.EXACT_ESTABLISHMENTS).fetchall()
    assert_rows(
        inspections.inspected_establishments_approx(spark, landing), exact_counts
    )


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    results = spark.range(300_000).selectExpr(
        "'Food' AS program_name",
        "if(id % 100000 = 0, '', string(id % 100000)) AS permit_id",
        "if(id < 60000, '2026-05-01', if(id = 100000, '2026-07-01', '2026-06-01'))"
        " AS inspection_date",
    )
    estimates = (
        inspections.estimate_distinct_establishments(results)
        .drop("row_count")
        .collect()
    )
    exact_counts = {"2026-05": 60_000, "2026-06": 100_000, "2026-07": 1, "all": 100_000}
    assert dict(estimates) == pytest.approx(exact_counts, rel=0.03)
    repeated = results.union(results).repartition(5)
    assert_rows(
        inspections.estimate_distinct_establishments(repeated).drop("row_count"),
        estimates,
    )


def test_model_beats_baseline_on_test_split(spark, landing, settings, warehouse):
    rows = permit_valuation_model(spark, landing, settings).collect()
    train = [math.log(row.valuation) for row in rows if row.split == "train"]
    test = [row for row in rows if row.split == "test"]

    def log_rmse(predict):
        return math.sqrt(
            sum(math.log(predict(r) / r.valuation) ** 2 for r in test) / len(test)
        )

    model_error = log_rmse(lambda row: row.predicted_valuation)
    baseline_error = log_rmse(lambda _, mean=sum(train) / len(train): math.exp(mean))
    assert model_error < 0.4 * baseline_error
    assert all(0 < row.predicted_valuation < math.inf for row in rows)
    assert len(rows) == Run(spark, landing, settings).feed("building_permits").count()
    report = Dataset(warehouse / "permit_valuation_error").read()
    assert_rows(
        report.select("model_error", "baseline_error"), [(model_error, baseline_error)]
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_landing):
    feed = Run(spark, small_landing, DEFAULTS).feed("building_permits")
    altered_valuation = F.when(F.col("issuedate") >= LATE, "1").otherwise(
        F.col("valuation")
    )
    original_predictions, refit_predictions = (
        ValuationModel.fit(build_features(df)).predict(build_features(feed))
        for df in (feed, feed.withColumn("valuation", altered_valuation))
    )
    assert_rows(refit_predictions, original_predictions.collect())


def test_model_fits_high_cardinality_work_classes(spark, tmp_path, settings, warehouse):
    rows = [
        {
            "objectid": index,
            "newclass": f"class {index % 200}",
            "sqft": str(500 + index % 7 * 300),
            "valuation": str(
                (500 + index % 7 * 300) * 1.02 ** (index % 200) * (9 + index % 3)
            ),
            "issuedate": EARLY if index < 3000 else LATE,
        }
        for index in range(4000)
    ]
    permit_valuation_model(spark, land(tmp_path, "building_permits", rows), settings)
    report = Dataset(warehouse / "permit_valuation_error").read().first()
    assert report.model_error < 0.2 * report.baseline_error


def test_out_of_range_features_are_treated_as_missing(spark, tmp_path):
    outlier_row = {
        "issuedate": epoch_millis(datetime.min),
        "sqft": "1e12",
        "new_units": "2e9",
    }
    run = Run(spark, land(tmp_path, "building_permits", [outlier_row, {}]), DEFAULTS)
    assert build_features(run.feed("building_permits")).distinct().count() == 1


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], 1.0), (["50"], 50.0), (["50", "50"], 50.0), (["10", "1000"], 100.0)],
)
def test_predicts_geometric_mean_without_informative_features(
    spark, tmp_path, training, expected
):
    rows = [
        {"objectid": 1, "valuation": value, "issuedate": EARLY} for value in training
    ]
    rows += [
        {
            "objectid": 2,
            "valuation": "9",
            "issuedate": LATE,
            "newclass": "unseen",
            "sqft": "1e300",
        },
        {"objectid": 3, "valuation": "-9", "issuedate": EARLY},
        {"objectid": 4, "valuation": "9", "issuedate": 2**62},
    ]
    result = permit_valuation_model(spark, land(tmp_path, "building_permits", rows))
    assert column(result, "predicted_valuation") == pytest.approx(
        [expected] * len(rows)
    )
    splits = column(result.filter("objectid > 1").orderBy("objectid"), "split")
    assert splits == ["test", "unlabelled", "unlabelled"]


def test_imputes_carbon_storage_with_per_genus_regression(frame):
    rows = [(None, diameter, 3 * diameter**2) for diameter in (1.0, 2.0, 5.0)]
    rows += [
        (None, 10.0, None),
        (None, 10.0, None),
        (None, 4.0, 0.0),
        (None, 0.0, None),
    ]
    rows += [("one size", 0.1, 5.0), ("one size", 0.1, 7.0), ("one size", 3.0, None)]
    rows += [("unmeasured", 3.0, None), ("complete", 1.0, 1.0), ("complete", 2.0, 2.0)]
    assert_rows(
        trees.impute_carbon_storage(
            frame("genus string, dbh_in double, carbon_storage_lb double", rows)
        ),
        [
            (None, 3, math.log(3), 2.0, 2, 600.0),
            ("one size", 2, None, None, 1, None),
            ("unmeasured", 0, None, None, 1, None),
            ("complete", 2, 0.0, 1.0, 0, 0.0),
        ],
    )
