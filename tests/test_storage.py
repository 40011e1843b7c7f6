"""Tests for publishing, snapshots and upserts, including recovery from interrupted jobs."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, assert_rows, column, stopped_at_publication
from townledger.errors import (
    EmptySourceError,
    RejectedRowsError,
    UnknownTableError,
    WarehouseError,
)
from townledger.run import Run
from townledger.storage.releases import CANDIDATE_MARKER, SERVED_MARKER, Dataset
from townledger.storage.retention import find_unused_releases
from townledger.storage.scratch import Scratch, materialize, get_scratch_location
from townledger.storage.snapshots import SNAPSHOT_TIME_COLUMN, SnapshotStore
from townledger.storage.upserts import UpsertTable

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 3, day, 2, 30) for day in (9, 10, 11))
PAIR = ("left", "right")


def make_fake_session(master: str, options: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=options, sparkContext=context)


def test_scratch_location_uses_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_location(session).path == "hdfs:///shared/townledger-app"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_location_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_scratch_location(make_fake_session(master, {}))


def test_materialize_reads_from_scratch_location(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_scratch_location(spark).name in path
        for path in materialized_df.inputFiles()
    )
    assert sorted(column(materialized_df, "id")) == [0, 1, 2]


def test_scratch_tables_are_deleted_on_release(spark):
    def exists(table) -> bool:
        return Path(table.inputFiles()[0].removeprefix("file://")).exists()

    with Scratch() as scratch:
        tables = [scratch.materialize(spark.range(3)) for _ in range(2)]
        scratch.release(keep_newest=1)
        assert list(map(exists, tables)) == [False, True]
    assert not any(map(exists, tables))


def test_load_replaces_table_and_rejects_empty_source(spark, settings, warehouse):
    run = Run(spark, "unused", settings)
    dataset = Dataset(warehouse / "things")
    with pytest.raises(UnknownTableError):
        dataset.read()
    first_df = run.load("things", spark.range(5))
    run.load("things", spark.range(2), quarantine=spark.range(1))
    with pytest.raises(EmptySourceError):
        run.load("things", spark.range(0))
    assert (
        dataset.read().count(),
        dataset.read("quarantine").count(),
        first_df.count(),
    ) == (2, 1, 5)
    assert len(dataset.folder.names()) == 2


def test_folder_size_and_file_count_are_recursive(warehouse):
    for name in ("a", "kind=x/b", "kind=x/day=1/c"):
        (warehouse / name).create_text("12345")
    assert (warehouse.size(), warehouse.file_count()) == (15, 3)
    assert [warehouse.smaller_than(limit) for limit in (3, 15, 16)] == [
        False,
        False,
        True,
    ]
    assert [(warehouse / "a").smaller_than(limit) for limit in (5, 6)] == [False, True]


def test_release_is_unused_when_no_retained_release_references_it(warehouse):
    def create_release(
        dataset: str, marker: str = SERVED_MARKER, note: dict | None = None
    ) -> str:
        with Dataset(warehouse / dataset).draft() as draft:
            draft.mark(marker, note)
        return draft.folder.name

    snapshots = [create_release("snapshots/crime") for _ in range(3)]
    builds = [
        create_release("raw", note={"tables": {"crime": name}})
        for name in snapshots[:2]
    ]
    marts = [
        create_release("marts", marker)
        for marker in (
            CANDIDATE_MARKER,
            SERVED_MARKER,
            CANDIDATE_MARKER,
            CANDIDATE_MARKER,
        )
    ]
    (warehouse / "notes/2026-01/by-hand.txt").create_text("not a release")
    unused = {folder.name for folder in find_unused_releases(warehouse, keep=1)}
    assert unused == {snapshots[0], builds[0], marts[0], marts[2]}
    assert [folder.name for folder in find_unused_releases(warehouse)] == [marts[0]]


class TestSnapshots:
    @pytest.fixture
    def store(self, warehouse):
        return SnapshotStore(warehouse, fallback_tables=PAIR)

    @pytest.fixture
    def source(self, spark):
        return lambda left, right: lambda: {
            "left": spark.range(left),
            "right": spark.range(right),
        }

    @staticmethod
    def outage():
        raise ConnectionError("source is down")

    @staticmethod
    def served(result):
        return [result.tables[name].count() for name in PAIR], result.snapshot_as_of

    def test_snapshots_use_zstd_and_include_timestamp(self, store, source, warehouse):
        live = store.refresh_or_fall_back(PAIR, source(1, 2), MONDAY)
        assert self.served(live) == ([1, 2], None)
        assert live.tables["left"].columns == ["id"]
        files = [
            pq.ParquetFile(path)
            for path in Path(warehouse.path).rglob("part-*.parquet")
        ]
        non_empty = [file for file in files if file.metadata.num_rows]
        assert {
            file.metadata.row_group(0).column(0).compression for file in non_empty
        } == {"ZSTD"}
        assert {file.read()[SNAPSHOT_TIME_COLUMN][0].as_py() for file in non_empty} == {
            MONDAY
        }

    def test_tables_fall_back_together_and_recover(self, store, source, caplog):
        store.refresh_or_fall_back(PAIR, source(1, 2), MONDAY)
        for failing_source in (source(9, 0), self.outage):
            stale = store.refresh_or_fall_back(PAIR, failing_source, TUESDAY)
            assert self.served(stale) == ([1, 2], MONDAY)
        assert "right has no rows" in caplog.text and "source is down" in caplog.text
        store.refresh_or_fall_back(PAIR, source(3, 4), TUESDAY)
        stale = store.refresh_or_fall_back(PAIR, self.outage, WEDNESDAY)
        assert self.served(stale) == ([3, 4], TUESDAY)

    def test_task_failure_triggers_fallback(self, spark, store, source):
        store.refresh_or_fall_back(PAIR, source(1, 2), MONDAY)
        corrupt_df = spark.range(3).select(
            F.raise_error("corrupt row").cast("bigint").alias("id")
        )
        stale = store.refresh_or_fall_back(
            PAIR, lambda: dict.fromkeys(PAIR, corrupt_df), TUESDAY
        )
        assert self.served(stale) == ([1, 2], MONDAY)

    def test_rejected_rows_error_does_not_trigger_fallback(self, store, source):
        def raise_rejected_rows():
            raise RejectedRowsError("unknown statuses", "nowhere")

        store.refresh_or_fall_back(PAIR, source(1, 2), MONDAY)
        with pytest.raises(RejectedRowsError):
            store.refresh_or_fall_back(PAIR, raise_rejected_rows, TUESDAY)

    def test_interrupted_refresh_preserves_existing_snapshots(self, store, source):
        store.refresh_or_fall_back(PAIR, source(1, 2), MONDAY)
        with stopped_at_publication(1), pytest.raises(SimulatedCrash):
            store.refresh_or_fall_back(PAIR, source(3, 4), TUESDAY)
        stale = store.refresh_or_fall_back(PAIR, self.outage, WEDNESDAY)
        assert self.served(stale) == ([1, 2], MONDAY)

    def test_raises_original_error_when_no_snapshot_exists(self, store, source):
        with pytest.raises(EmptySourceError):
            store.refresh_or_fall_back(PAIR, source(1, 0), MONDAY)
        with pytest.raises(ConnectionError):
            store.refresh_or_fall_back(PAIR, self.outage, MONDAY)

    def test_rejects_tables_not_in_fallback_allowlist(self, store, source):
        with pytest.raises(UnknownTableError, match="other"):
            store.refresh_or_fall_back(("left", "other"), source(1, 1), MONDAY)


class TestUpserts:
    @pytest.fixture
    def batch(self, frame):
        return lambda *keys: frame("key int, n bigint", [(key, 1) for key in keys])

    @pytest.fixture
    def table(self, warehouse, batch):
        return UpsertTable(Dataset(warehouse), batch().schema, "key", bucket_bytes=200)

    @staticmethod
    def add_up(existing_df, batch_df):
        return (
            existing_df.unionByName(batch_df).groupBy("key").agg(F.sum("n").alias("n"))
        )

    def test_merge_rewrites_only_affected_buckets(self, table, batch):
        table.merge(batch(*range(10), None), self.add_up)
        table.merge(batch(*range(10, 20)), self.add_up)
        assert len((table.dataset.served().folder / "rows").names()) > 1
        table.merge(batch(7), self.add_up)
        assert len((table.dataset.served().folder / "rows").names()) == 1
        assert_rows(table.read(), [(key, 1 + (key == 7)) for key in (*range(20), None)])

    def test_restart_merges_only_uncommitted_batches(self, table, batch):
        def merge_all():
            for keys in ([1, 2], [], [2, 3]):
                table.merge(batch(*keys), self.add_up)

        with stopped_at_publication(2), pytest.raises(SimulatedCrash):
            merge_all()
        assert_rows(table.read(), [(1, 1), (2, 1)])
        merge_all()
        assert_rows(table.read(), [(1, 1), (2, 2), (3, 1)])

    def test_bucket_count_increases_when_buckets_are_oversized(self, warehouse, batch):
        bucket_key = F.floor(F.col("key") / 100_000)
        table = UpsertTable(
            Dataset(warehouse), batch().schema, bucket_key, bucket_bytes=200
        )
        for batch_id in ("first", "second"):
            table.merge(batch(*range(0, 900_000, 100_000)), self.add_up, batch_id)
        initial_bucket_count = table.dataset.served().note()["buckets"]
        table.merge(batch(*range(50_000)), self.add_up, "one block")
        assert table.dataset.served().note()["buckets"] == initial_bucket_count
        table.merge(batch(0), self.add_up, "one key")
        assert table.dataset.served().note()["buckets"] > initial_bucket_count
        assert table.read().groupBy().sum("n").first()[0] == 18 + 50_000 + 1

    def test_run_deletes_only_its_own_old_versions(self, table, batch):
        table.merge(batch(1), self.add_up, "earlier run")
        reopened_table = UpsertTable(table.dataset, table.schema, table.bucket_by)
        for number in range(4):
            reopened_table.merge(batch(1), self.add_up, f"batch {number}")
        assert [int(name[:8]) for name in table.dataset.folder.names()] == [1, 4, 5]
        assert_rows(table.read(), [(1, 5)])

    def test_committed_batch_ids_are_never_evicted(self, table, batch):
        with table.dataset.draft() as release:
            release.mark(
                note={"batches": [f"batch {number}" for number in range(3000, 0, -1)]}
            )
        for batch_id in ("batch 3001", "batch 1"):
            table.merge(batch(1), self.add_up, batch_id)
        assert_rows(table.read(), [(1, 1)])

    def test_merge_can_delete_all_rows_in_bucket(self, table, batch):
        table.merge(batch(1), self.add_up, "add")
        table.merge(
            batch(1),
            lambda existing_df, batch_df: existing_df.join(
                batch_df, "key", "left_anti"
            ),
            "drop",
        )
        assert_rows(table.read(), [])

    def test_rebuckets_only_on_full_rewrite(self, table, batch):
        def get_bucket_count() -> int:
            return table.dataset.served().note()["buckets"]

        table.merge(batch(*range(40)), self.add_up, "first")
        table.merge(batch(*range(40)), self.add_up, "second")
        initial_bucket_count = get_bucket_count()
        large_bucket_table = UpsertTable(table.dataset, table.schema, table.bucket_by)
        large_bucket_table.merge(batch(5), self.add_up, "one key")
        assert get_bucket_count() == initial_bucket_count > 1
        large_bucket_table.merge(batch(*range(40)), self.add_up, "all keys")
        assert get_bucket_count() == 1
        assert_rows(table.read(), [(key, 3 + (key == 5)) for key in range(40)])
