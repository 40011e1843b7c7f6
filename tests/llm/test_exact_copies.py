"""Tests for exact deduplication."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import EDGE_CASE_IDS, collect_by_id, collect_sorted_ids
from townledger.llm import queries, queries_sql
from townledger.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from townledger.storage.scratch import Scratch


@pytest.mark.parametrize("false_suspects", [0.001, 10])
def test_groups_do_not_depend_on_fingerprint_collisions(corpus, false_suspects):
    texts = ["a b", "a \t\r\n b", "a\vb", " a b", "  a b", "A b", "a b", "", None, " "]
    texts += [f"text {i % 150}" for i in range(200)] + ["hot"] * 700
    normalized = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    result = collect_by_id(
        find_exact_duplicates(corpus(texts, partitions=5), false_suspects)
    )
    for doc_id, text in enumerate(normalized):
        keep_id = normalized.index(text)
        digest = hashlib.sha256(text.encode()).digest()
        expected = (doc_id, keep_id, normalized.count(text), doc_id == keep_id, digest)
        assert tuple(result[doc_id]) == expected


def test_duplicate_candidates_have_few_false_positives(spark):
    digests_df = spark.range(0, 20_100, numPartitions=6).select(
        F.col("id").alias("doc_id"), (F.col("id") % 20_000).alias("digest")
    )
    with Scratch() as scratch:
        candidate_ids = set(
            collect_sorted_ids(find_duplicate_candidates(digests_df, 0.001, scratch))
        )
    assert {*range(100), *range(20_000, 20_100)} <= candidate_ids and len(
        candidate_ids
    ) < 260


def test_query_matches_reference_sql(spark, landing):
    conn = duckdb.connect()
    conn.read_parquet(f"{landing}/documents.parquet").create_view("documents")
    expected = conn.sql(queries_sql.EXACT_COPIES)
    result = queries.exact_copies(spark, landing)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def test_handles_edge_cases(odd_docs, no_docs):
    rows = find_exact_duplicates(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    duplicates = {
        row.doc_id: (row.keep_id, row.group_size) for row in rows if row.group_size > 1
    }
    assert duplicates == {1: (1, 2), 2: (1, 2), 4: (4, 3), 5: (4, 3)}
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and collect_sorted_ids(deduped_df) == [
        -8,
        1,
        3,
        4,
        7,
        9,
    ]
    assert drop_exact_duplicates(no_docs).collect() == []
