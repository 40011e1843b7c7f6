"""Tests for tables that store each batch as an incremental delta."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, assert_rows, stopped_at_publication
from townledger.storage.deltas import DeltaTable
from townledger.storage.releases import Dataset, Release

SCHEMA = "key bigint, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_write_amplification_is_bounded(spark, warehouse):
    def measure_bytes_written(num_batches: int) -> int:
        table = DeltaTable(Dataset(warehouse / str(num_batches)), SCHEMA, add_up)
        sizes = []
        original_mark = Release.mark

        def patched_mark(release, **metadata):
            sizes.append(release.folder.size())
            original_mark(release, **metadata)

        with patch.object(Release, "mark", patched_mark):
            for batch_id in range(num_batches):
                batch_df = spark.range(batch_id, 60_000, num_batches, 1).selectExpr(
                    "xxhash64(id) key", "1L n"
                )
                table.merge(batch_df, str(batch_id))
        assert table.read().count() == 60_000
        return sum(sizes)

    # A full rewrite for each of the 30 batches would write about 15x the final table size.
    assert measure_bytes_written(30) < 3 * measure_bytes_written(3)


def test_restart_merges_remaining_batches_and_compacts_small_deltas(
    spark, frame, warehouse
):
    table = DeltaTable(Dataset(warehouse), SCHEMA, add_up, most_deltas=2)
    table.merge(spark.range(1, 5000).selectExpr("xxhash64(id) key", "0L n"), "base")
    base_part = table.dataset.served().folder.name

    def merge_all():
        for batch_id in range(4):
            table.merge(frame(SCHEMA, [(7, 1)]), str(batch_id))

    with stopped_at_publication(3), pytest.raises(SimulatedCrash):
        merge_all()
    assert_rows(table.read().filter("n > 0"), [(7, 2)])
    merge_all()
    assert_rows(table.read().filter("n > 0"), [(7, 4)])
    parts = list(table.dataset.served().note()["parts"])
    assert parts[0] == base_part and len(parts) == 3
