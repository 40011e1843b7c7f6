"""Tests for skewed inputs where one id or an entire row is duplicated many times."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import generate_text
from townledger.llm import packing
from townledger.llm.corpus import assign_shards
from townledger.llm.quality_ranker import fit_to_preferences, quality_features
from townledger.llm.repeats import cut_duplicate_spans

TEXTS_SCHEMA = "doc_id bigint, text string"


def test_only_keys_exceeding_shard_size_are_split(frame):
    ids = [-1] * 1000 + [-2] * 10 + list(range(1990))
    df = frame("doc_id bigint, weight int", [(doc_id, 1) for doc_id in ids])
    sharded_df, num_shards = assign_shards(
        df, "share", ["doc_id"], F.col("weight"), 300
    )
    rows = sharded_df.collect()
    assert num_shards == 10 and sharded_df.columns == ["doc_id", "weight", "share"]
    assert sorted(row.doc_id for row in rows) == sorted(ids)
    assert max(Counter(row.share for row in rows).values()) < 400
    assert len({row.share for row in rows if row.doc_id == -2}) == 1


def test_duplicate_chunks_are_packed_across_shards(frame, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_SHARD", 20)
    rows = [(7, 0, 25)] * 400 + [(doc_id, 0, 50) for doc_id in range(10, 110)]
    packed = packing.pack_chunks(
        frame("doc_id bigint, start bigint, length bigint", rows), 100
    ).collect()
    assert sorted(chunk[:3] for chunk in packed) == rows
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed}) == len(rows)
    assert max(chunk.offset + chunk.length for chunk in packed) == 100
    assert max(Counter(chunk.sequence_id >> 32 for chunk in packed).values()) < 150


def test_span_removal_is_consistent_for_duplicate_rows_across_blocks(frame):
    passage_a = generate_text(1, 30)
    passage_b = generate_text(2, 30)
    rows = (
        [(1, f"<{passage_a}>")]
        + [(2, f"[{passage_a}]{passage_b}")] * 60
        + [(3, f"({passage_b})")]
    )
    result = cut_duplicate_spans(frame(TEXTS_SCHEMA, rows), block_bytes=3000).collect()
    row_counts = Counter((row.doc_id, bytes(row.kept).decode()) for row in result)
    assert row_counts == {rows[0]: 1, (2, f"[]{passage_b}"): 60, (3, "()"): 1}


def test_duplicate_rows_do_not_overweight_preferences(frame):
    rows = [
        (1, generate_text(1, 80)),
        (2, "$$ 11 $$ 11"),
        (3, generate_text(3, 40)),
        (4, "BUY BUY BUY!"),
    ]
    preferences_df = frame("winner bigint, loser bigint", [(1, 2), (3, 4)])
    baseline_ranker, skewed_ranker = (
        fit_to_preferences(
            quality_features(frame(TEXTS_SCHEMA, train_rows)),
            preferences_df,
            penalty=0.5,
        )
        for train_rows in (rows, rows + rows[:2] * 50)
    )
    assert skewed_ranker.weights == pytest.approx(baseline_ranker.weights)
