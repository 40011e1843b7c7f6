"""Tests for word splitting, message routing, Golomb coding and salted joins."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import collect_sorted_ids
from townledger.llm import corpus as corpus_module
from townledger.llm import parcels
from townledger.llm.arrays import distinct_hashes
from townledger.llm.corpus import salted_join, only, select_texts, without
from townledger.llm.golomb import decode_ascending, encode_ascending
from townledger.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    serialize_arrays,
    receive_messages,
    deserialize_arrays,
)
from townledger.llm.words import WordCache, Words, slice_batches


def test_word_splitting_respects_document_boundaries():
    texts = ["skipped", "Ab c", "", "d\te\n", " ", "é É x", "ab"]
    words = Words.split(pa.array(texts)[1:], lower=True)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        tokens[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [text.encode().lower().split() for text in texts[1:]]


def test_slice_batches_preserves_rows_and_order():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 500, 3, 3, 90, 0, 40)]}
    )
    slices = list(slice_batches([batch, batch[:0]], 100))
    assert (
        len(slices) > 1
        and pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    )


def test_word_cache_returns_correct_tokens_at_capacity():
    def encode_bytes(words):
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_bytes, capacity=40)
    for text in ["ab cd ab", "ef gh ij ab", "ij kl", ""]:
        tokens, _ = cache.tokens(Words.split(pa.array([text])))
        assert bytes(tokens.tolist()) == text.replace(" ", "").encode()


@pytest.mark.parametrize("count", [0, 1, 2, 1024, 5000])
def test_distinct_hashes_matches_numpy_even_when_only_low_bits_differ(count):
    rng = np.random.default_rng(count)
    base_hashes = rng.choice(rng.integers(0, 2**64, 50, np.uint64), count)
    for hashes in (base_hashes, base_hashes ^ rng.integers(0, 64, count, np.uint64)):
        expected = np.unique(hashes, return_index=True, return_inverse=True)[1:]
        assert all(map(np.array_equal, distinct_hashes(hashes), expected))


def test_array_serialization_round_trip():
    rng = np.random.default_rng(1)
    arrays = [
        np.sort(rng.integers(0, 2**64, 99, np.uint64)),
        rng.integers(-(2**63), 2**63, 99),
        rng.integers(0, 300, (33, 2)),
        rng.integers(0, 256, (20, 7), np.uint8),
        rng.random(20),
        rng.random(20) > 0.5,
        np.empty((0, 3), np.uint32),
    ]
    for expected, actual in zip(
        arrays, deserialize_arrays(serialize_arrays(*arrays)), strict=True
    ):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (8, 2), (4, 3)])
def test_messages_are_delivered_to_their_address_in_order(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    route = Route.to(50)
    rng = np.random.default_rng(2)
    expected = defaultdict(list)
    sent = []
    for sender in range(30):
        addresses = rng.integers(0, 50, 200) << 33
        values = rng.integers(0, 10**6, 200)
        sent.append(route.send(sender, addresses, values))
        for address, value in zip(addresses.tolist(), values.tolist(), strict=True):
            expected[address].append((sender, value))
    assert len(route.strides) == hops and max(map(len, sent)) <= fan_out
    delivered = route.deliver(
        spark.createDataFrame(pa.concat_tables(sent), MESSAGE_SCHEMA)
    ).toArrow()
    for address, items in expected.items():
        senders, values = receive_messages(
            delivered.filter(pa.compute.field("address") == address)
        )
        assert list(zip(senders.tolist(), values.tolist(), strict=True)) == items


@pytest.mark.parametrize(
    "numbers", [[0], [5], [0, 1, 2], [3, 2**40], list(range(0, 9000, 7))]
)
def test_golomb_round_trip(numbers):
    assert decode_ascending(encode_ascending(np.array(numbers))).tolist() == numbers


def test_golomb_encoded_size_is_near_optimal():
    numbers = np.sort(
        np.random.default_rng(3).choice(10_000_000, 10_000, replace=False)
    )
    assert 8 * len(encode_ascending(numbers)) / len(numbers) < np.log2(1000) + 1.7


def test_salted_join_spreads_skewed_key_across_partitions(spark, frame, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 8990, -1).otherwise(F.col("id"))
    )
    sizes_df = frame("key bigint, size bigint", [(-1, 8990), (8995, 1)])
    joined_df = salted_join(df, sizes_df, "key", "size", "id").withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert sorted(row.id for row in rows if row.size) == [*range(8990), 8995]
    assert len(rows) == 9000 and len({row.task for row in rows if row.key == -1}) > 4


@pytest.mark.parametrize("limit", [0, 10])
def test_id_filters_match_above_and_below_broadcast_limit(
    odd_docs, frame, monkeypatch, limit
):
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", limit)
    docs = odd_docs.select(odd_docs.columns[::-1])
    ids_df = frame("doc_id bigint", [(4,), (4,), (7,)])
    assert collect_sorted_ids(only(docs, ids_df)) == [4, 4, 7]
    assert collect_sorted_ids(without(docs, ids_df)) == [-8, 1, 2, 3, 5, 9]
    assert without(docs, ids_df).columns == docs.columns


def test_id_filters_distinguish_ids_at_bitmap_word_boundaries(corpus, frame):
    filter_ids = [-(2**63), -65, -1, 0, 31, 63, 128, 2**63 - 1]
    other_ids = [1 - 2**63, -64, -2, 1, 32, 64, 127, 2**63 - 2]
    docs = corpus(dict.fromkeys(filter_ids + other_ids, "")).selectExpr(
        "*", "0 AS word", "0 AS bits"
    )
    ids_df = frame("doc_id bigint", [(doc_id,) for doc_id in [*filter_ids, None]])
    assert collect_sorted_ids(only(docs, ids_df)) == filter_ids
    assert collect_sorted_ids(without(docs, ids_df)) == other_ids


def test_id_filter_avoids_shuffle_when_ids_far_exceed_broadcast_limit(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", 10)
    docs = spark.range(640).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    filtered_df = without(docs, docs.filter(F.col("doc_id") % 3 > 0))
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_ids(filtered_df) == list(range(0, 640, 3))


def test_invalid_utf8_bytes_are_replaced(frame):
    # The 0xff byte is deliberately invalid UTF-8.
    docs = frame("doc_id int, text binary", [(1, b"a\xffb")])
    assert select_texts(docs).first().text == "a�b"
