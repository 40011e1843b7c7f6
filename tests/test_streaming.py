"""Tests that streaming results are independent of arrival order, batching and restarts."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    land,
    stopped_at_publication,
)
from townledger.errors import RejectedRowsError, WarehouseError
from townledger.storage.releases import Dataset
from townledger.storage.retention import find_unused_releases
from townledger.streaming import (
    monitors,
    page_ingest,
    request_counts,
    results_sql,
    roster,
)
from townledger.streaming.runner import small_state_options
from townledger.streaming.sinks import BatchLog

STREAMS = {
    monitors.stream_crime_neighborhoods: (
        results_sql.OFFENSES_BY_NEIGHBORHOOD,
        ["crime_reports"],
    ),
    monitors.stream_air_daily_worst: (results_sql.WORST_AIR_BY_DAY, ["air_daily"]),
    request_counts.stream_requests_daily: (
        results_sql.DAILY_REQUESTS,
        ["graffiti_reports", "pothole_reports"],
    ),
    roster.stream_inspections_latest: (results_sql.ROSTER, ["inspection_results"]),
}


def read_sample_rows(landing: str, feed: str) -> list[dict]:
    return pq.read_table(Path(landing) / f"{feed}.parquet").to_pylist()


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_after_failure(
    spark, small_landing, tmp_path, settings, job, after
):
    sql, feeds = STREAMS[job]
    landing = land(
        tmp_path,
        "boundary_features",
        read_sample_rows(small_landing, "boundary_features"),
    )
    for feed in feeds:
        rows = read_sample_rows(small_landing, feed)
        random.Random(5).shuffle(rows)
        for part in range(3):
            land(tmp_path, feed, rows[part::3], f"part-{part}")
    with stopped_at_publication(2, after=after, error=RuntimeError):
        with pytest.raises(StreamingQueryException):
            job(spark, landing, settings)
    assert_matches_sql(job(spark, landing, settings), sql, landing)


def test_single_file_feed_is_processed_once_in_multiple_batches(
    spark, small_landing, settings
):
    for _ in range(2):
        result_df = monitors.stream_air_daily_worst(spark, small_landing, settings)
        assert_matches_sql(result_df, results_sql.WORST_AIR_BY_DAY, small_landing)
    commits = Path(settings.output_dir).rglob("commits/[0-9]")
    assert len(list(commits)) == settings.stream_batches


def test_single_file_folder_is_split_into_batches_and_accepts_new_files(
    spark, tmp_path, settings
):
    pages = [
        {"page_id": page_id, "layer": "benches", "payload": "{}"}
        for page_id in range(50)
    ]
    landing = land(tmp_path, "layer_pages", pages[:40], "first")
    page_ingest.stream_layer_ingest(spark, landing, settings)
    assert (
        len(list(Path(settings.output_dir).rglob("commits/[0-9]")))
        == settings.stream_batches
    )
    land(tmp_path, "layer_pages", pages[40:], "second")
    assert column(
        page_ingest.stream_layer_ingest(spark, landing, settings), "pages"
    ) == [50]


def test_strict_request_stream_writes_no_summary_on_rejected_rows(
    spark, tmp_path, settings
):
    ticket = {
        "objectid": 1,
        "id": 7,
        "status": "on hold",
        "created_at": 1_780_000_000_000,
    }
    land(tmp_path, "pothole_reports", [])
    landing = land(tmp_path, "graffiti_reports", [ticket])
    for _ in range(2):
        with pytest.raises(RejectedRowsError, match="on hold"):
            request_counts.stream_requests_daily(
                spark, landing, replace(settings, strict=True)
            )
    assert not (Path(settings.output_dir) / "streams/requests_daily/summary").exists()


def test_replaced_single_file_feed_raises_error(spark, tmp_path, settings):
    pages = [
        {"page_id": page_id, "layer": "benches", "payload": "{}"}
        for page_id in range(50)
    ]
    page_ingest.stream_layer_ingest(
        spark, land(tmp_path, "layer_pages", pages[:1]), settings
    )
    with pytest.raises(WarehouseError, match="has changed"):
        page_ingest.stream_layer_ingest(
            spark, land(tmp_path, "layer_pages", pages), settings
        )


def test_streams_configure_state_store_and_preserve_session_conf(
    spark, small_landing, settings
):
    original_conf = spark.conf.getAll
    monitors.stream_air_daily_worst(spark, small_landing, settings)
    request_counts.stream_requests_daily(spark, small_landing, settings)
    assert spark.conf.getAll == original_conf
    streams_dir = Path(settings.output_dir) / "streams"
    state_stores = list(
        streams_dir.glob("air_daily_worst/checkpoints/summary/state/0/[0-9]*")
    )
    assert (
        str(len(state_stores))
        == small_state_options(spark)["spark.sql.shuffle.partitions"]
    )
    assert (
        "RocksDB"
        in (streams_dir / "requests_daily/checkpoints/summary/offsets/0").read_text()
    )


def test_late_arriving_earlier_record_retracts_inspection(spark, tmp_path, settings):
    def ingest_batch(part, *results):
        columns = [
            "row_seq",
            "inspection_id",
            "permit_id",
            "inspection_date",
            "program_name",
        ]
        landing = land(
            tmp_path,
            "inspection_results",
            [dict(zip(columns, r)) for r in results],
            part,
        )
        roster_df = roster.stream_inspections_latest(spark, landing, settings)
        return roster_df.select("permit_id", "inspection_id", "inspections")

    first_df = ingest_batch(
        "a",
        (11, "old", "cafe", "2026-05-01", "Food"),
        (12, "new", "cafe", "2026-06-01", "Food"),
        (13, "only", "cart", "2026-06-01", "Food"),
        (14, "undated", None, None, "Food"),
    )
    assert_rows(
        first_df, [("cafe", "new", 2), ("cart", "only", 1), (None, "undated", 1)]
    )
    second_df = ingest_batch(
        "b",
        (1, "new", None, "2026-06-01", "Food"),
        (2, "only", "cart", "2026-06-01", "Pools"),
        (99, "old", "elsewhere", "2026-09-01", "Food"),
    )
    assert_rows(second_df, [("cafe", "old", 1), (None, "new", 2)])


def test_roster_handles_inspections_frequently_reassigned_across_permits(
    spark, tmp_path, settings
):
    rng = random.Random(8)
    results = [
        {
            "row_seq": row_seq,
            "inspection_id": rng.choice(
                ["hot", "", None, *map(str, range(row_seq % 60))]
            ),
            "permit_id": rng.choice([None, "", *"abcdefghijklmnopqrst"]),
            "inspection_date": rng.choice(
                [None, "2026-05-01", "2026-05-02T09:00", "soon"]
            ),
            "score": rng.choice([None, "0", "97"]),
            "program_name": rng.choice(["Food", "Food", "Pools", None]),
        }
        for row_seq in rng.sample(range(400), 400)
    ]
    for part in range(5):
        landing = land(tmp_path, "inspection_results", results[part::5], f"part-{part}")
        roster_df = roster.stream_inspections_latest(spark, landing, settings)
        assert_matches_sql(roster_df, results_sql.ROSTER, landing)


def test_batch_writes_only_changes_without_reading_history(
    spark, tmp_path, settings, warehouse, monkeypatch
):
    monkeypatch.delattr(BatchLog, "read")
    for part, ids in enumerate([range(50), range(51)]):
        results = [
            {"row_seq": 100 * part + key, "program_name": "Food"}
            | dict.fromkeys(["inspection_id", "permit_id"], str(key))
            for key in ids
        ]
        landing = land(tmp_path, "inspection_results", results, f"part-{part}")
        roster.stream_inspections_latest(spark, landing, settings)
    last_batch_df = Dataset(warehouse / "streams/inspections_latest/history").read()
    assert column(last_batch_df, "inspection_id") == ["50"]


def test_batch_log_appends_idempotently_and_compacts_files(spark, warehouse):
    log = BatchLog(Dataset(warehouse / "log"), "id bigint", most_releases=2)
    for batch_id in (0, 0, 1, 2, 2):
        assert column(
            log.append(spark.range(batch_id, batch_id + 1), batch_id), "id"
        ) == [batch_id]
    assert sorted(column(log.read(), "id")) == [0, 1, 2]
    unused = [folder.name for folder in find_unused_releases(warehouse, keep=1)]
    assert unused == log.dataset.folder.names()[:2]


def test_tickets_are_deduplicated_across_runs(spark, tmp_path, settings, warehouse):
    created_ms = 1_780_000_000_000
    ticket = {"objectid": 1, "id": 7, "status": "open", "created_at": created_ms}
    pothole = {
        "objectid": 1,
        "item_id": 7,
        "item_status": "Open",
        "item_date_created": created_ms,
    }
    land(tmp_path, "pothole_reports", [pothole], "a")
    landing = land(tmp_path, "graffiti_reports", [ticket, ticket], "a")
    request_counts.stream_requests_daily(spark, landing, settings)
    second_batch = [
        ticket | {"status": "closed"},
        ticket | {"id": 8},
        ticket | {"id": 9, "status": "?"},
    ]
    land(tmp_path, "graffiti_reports", second_batch, "b")
    counts_df = request_counts.stream_requests_daily(spark, landing, settings)
    assert_rows(counts_df.drop("created_date"), [("Graffiti", 2), ("Pothole", 1)])
    quarantine_df = spark.read.parquet(
        (warehouse / "streams/requests_daily/quarantine").path
    )
    assert_rows(
        quarantine_df.select("request_id", "reason"), [("9", "unmapped_status")]
    )


def test_page_ingest_is_idempotent_on_batch_replay(
    spark, tmp_path, settings, warehouse
):
    features = [
        {"attributes": {"a": 1}, "geometry": {"x": "1.5", "y": 2}},
        {"geometry": None},
    ]
    # The truncated and error payloads are synthetic.
    payloads = [json.dumps({"features": features}), '{"features":[]}']
    payloads += ['{"feat', '{"error":1}', None]
    for page_id, payload in enumerate(payloads):
        page = {"page_id": page_id, "layer": "benches", "payload": payload}
        landing = land(tmp_path, "layer_pages", [page], f"page-{page_id}")
    page_ingest.stream_layer_ingest(spark, landing, settings)
    last_commit = max(Path(warehouse.path).rglob("commits/[0-9]"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()
    summary_df = page_ingest.stream_layer_ingest(spark, landing, settings)
    assert_rows(summary_df, [("benches", 5, 3, 2, 1)])
    entries_df = spark.read.parquet((warehouse / "streams/layer_ingest/entries").path)
    assert column(entries_df.filter("feature_no = 1"), "attributes") == [{"a": "1"}]
    assert_rows(
        entries_df.filter(entries_df.kind == page_ingest.QUARANTINED).select(
            "payload", "problem"
        ),
        zip(
            payloads[2:],
            ["not one complete JSON object", "no features list", "no payload"],
        ),
    )
