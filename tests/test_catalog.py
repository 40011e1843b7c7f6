"""Tests for mart catalog metadata and pagination."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from townledger.errors import UnknownTableError
from townledger.plans.catalog import MartCatalog
from townledger.storage.marts import write_mart
from townledger.storage.releases import Dataset, Release


@pytest.fixture
def catalog(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxRecordsPerFile", "50")
    unsorted_df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
    with Dataset(warehouse).draft() as release:
        release.write_all(
            {
                "mart_numbers": unsorted_df.orderBy(F.desc("n")),
                "mart_empty": spark.range(0).withColumn("day", F.current_date()),
                "martini": spark.range(1),
            }
        )
    return MartCatalog(release)


def test_describe_lists_only_marts(catalog):
    assert_rows(
        catalog.describe(),
        [
            ("mart_numbers", 1, "n", "bigint", 1000),
            ("mart_empty", 1, "id", "bigint", 0),
            ("mart_empty", 2, "day", "date", 0),
        ],
    )
    for name in ("martini", "mart_absent", "mart_numbers/../martini"):
        with pytest.raises(UnknownTableError):
            catalog.describe(name)


def test_release_without_marts_has_empty_catalog(warehouse):
    assert_rows(MartCatalog(Release(warehouse)).describe(), [])


def test_pagination_preserves_write_order_across_files(catalog):
    mart = catalog.open("mart_numbers")
    assert mart.total == 1000 and len(mart.rows.inputFiles()) >= 20
    for offset, limit in [
        (0, 100),
        (100, 333),
        (433, 10_000),
        (999, 1),
        (1000, 5),
        (5000, 5),
    ]:
        row_numbers = range(offset + 1, min(offset + limit, 1000) + 1)
        assert_rows(
            mart.page(limit, offset),
            [(row_no, 1000 - row_no) for row_no in row_numbers],
        )
    assert_rows(catalog.open("mart_empty").page(), [])
    for limit, offset in [(0, 0), (10_001, 0), (1, -1)]:
        with pytest.raises(ValueError):
            mart.page(limit, offset)


def test_page_reads_only_required_files(spark, warehouse, configure):
    configure("spark.sql.files.maxRecordsPerFile", "10")
    write_mart(Release(warehouse), "mart_numbers", spark.range(49, -1, -1))
    # Corrupt the last Parquet file so that any attempt to read it fails.
    max(Path(warehouse.path).glob("mart_numbers/part-*")).write_text("unreadable")
    mart = MartCatalog(Release(warehouse)).open("mart_numbers")
    assert mart.total == 50
    assert_rows(mart.page(2, 19), [(20, 19), (21, 20)])
