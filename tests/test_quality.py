"""Tests for declarative data quality checks and their enforcement before publishing."""

import pytest

from tests.support import assert_rows, column
from townledger.errors import QualityError, RejectedRowsError
from townledger.operators import quality
from townledger.run import Run
from townledger.storage.releases import Dataset

CHECKS = (
    *quality.key("id", within=["scope"]),
    quality.accepted_values("id", ["1", "2"]),
)
SCHEMA = "scope string, id string"


def test_counts_failures_per_check_type(frame):
    duplicate_rows = [("a", "1")] * 3 + [(None, "2")] * 2 + [("a", None)] * 3
    unique_rows = [("b", "1"), ("a", "01"), ("b", "01"), ("", "2")]
    results = quality.run_checks(
        frame(SCHEMA, duplicate_rows + unique_rows), "things", CHECKS
    )
    assert_rows(
        results,
        [
            ("things", "not_null", "id", 3, False),
            ("things", "unique", "id", 2, False),
            ("things", "accepted_values", "id", 1, False),
        ],
    )


def test_empty_table_passes_and_summary_totals_are_correct(spark, frame):
    models = {"empty": frame(SCHEMA, []), "twice": frame(SCHEMA, [("a", "1")] * 2)}
    summary = quality.summarize(
        quality.run_suite(spark, models, dict.fromkeys(models, CHECKS))
    )
    assert_rows(
        summary,
        [
            ("not_null", 2, 2, 0),
            ("unique", 2, 1, 1),
            ("accepted_values", 2, 2, 0),
            ("all", 6, 5, 1),
        ],
    )


def test_failing_mart_does_not_replace_published_version(
    spark, frame, settings, warehouse
):
    run = Run(spark, "unused", settings)
    run.mart("things", frame(SCHEMA, [("a", "1")]), CHECKS)
    with pytest.raises(QualityError, match=r"things failed unique\(id\)"):
        run.mart("things", frame(SCHEMA, [("a", "2")] * 2), CHECKS)
    assert column(Dataset(warehouse / "mart_things").read(), "id") == ["1"]


def test_rejected_rows_error_lists_invalid_values(frame):
    quality.fail_on_invalid_rows(frame(SCHEMA, []), "nothing")
    with pytest.raises(
        RejectedRowsError, match=r"unknown \(2 distinct\): 'a' None; 'b' ' x'"
    ):
        quality.fail_on_invalid_rows(
            frame(SCHEMA, [("b", " x"), ("a", None), ("b", " x")]), "unknown"
        )


def test_writes_all_distinct_rejected_rows(spark, warehouse):
    with pytest.raises(RejectedRowsError, match="361 distinct") as exc_info:
        quality.fail_on_invalid_rows(
            spark.range(361).union(spark.range(5)), "unknown", warehouse.path
        )
    assert exc_info.value.path.startswith(
        warehouse.path
    ) and exc_info.value.path in str(exc_info.value)
    assert_rows(spark.read.parquet(exc_info.value.path), [(i,) for i in range(361)])
