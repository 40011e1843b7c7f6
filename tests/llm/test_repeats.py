"""Tests for substring deduplication against a brute-force reference implementation."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import (
    EDGE_CASE_IDS,
    collect_by_id,
    collect_sorted_ids,
    generate_text,
)
from townledger.llm import parcels, queries, repeats
from townledger.llm.prefix_free import PrefixFreeParser
from townledger.llm.repeats import cut_duplicate_spans, deduplicate_substrings
from townledger.llm.words import to_byte_buffer


def brute_force_dedup(texts: dict, length: int) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                mask[i : i + length] = b"\1" * length
        seen.update(substrings)
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], remaining)
    return results


def generate_overlapping_texts(seed: int, count: int) -> dict:
    """Generate texts from random slices of a few source strings, some of them periodic."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 150),
        generate_text(seed, 150, "é ß 漢 a"),
        "a" * 400,
        "ab " * 150,
        "\0" * 200,
    ]

    def sample_slice():
        source = rng.choice([*sources, generate_text(rng.random(), 20)])
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([3, 30, 49, 50, 51, 70, 160])]

    ids = rng.sample(range(-500, 500), count)
    return {
        doc_id: "".join(sample_slice() for _ in range(rng.randrange(7)))
        for doc_id in ids
    }


def found(df) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


@pytest.mark.parametrize("length", [10, 11, 23, 50, 51, 120])
def test_prefix_free_parse_ranks_all_substrings(length):
    data, offsets = to_byte_buffer(
        pa.array(generate_overlapping_texts(length, 40).values())
    )
    parser = PrefixFreeParser(length)
    text = data.tobytes()
    parse = parser.parse(data, offsets)
    entry_indices, prefix_lengths, ranks = parser.corpus_order(
        parser.entries(data, parse)
    )
    starts = (parse.trigger[entry_indices] - prefix_lengths).tolist()
    expected_starts = [
        i
        for a, b in zip(offsets, offsets[1:], strict=False)
        for i in range(a, b - length + 1)
    ]
    assert sorted(starts) == expected_starts
    sorted_substrings = sorted({text[i : i + length] for i in expected_starts})
    assert [sorted_substrings[rank] for rank in ranks] == [
        text[i : i + length] for i in starts
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "common", "fan_out"),
    [(50, 10**6, 10**6, 64), (50, 4000, 6, 64), (12, 3000, 30, 4)],
)
def test_matches_brute_force_regardless_of_partitioning(
    corpus, monkeypatch, length, block_bytes, common, fan_out
):
    monkeypatch.setattr(repeats, "COMMON_TRIGGER", common)
    monkeypatch.setattr(repeats, "_PHRASES_AT_A_TIME", 700)
    monkeypatch.setattr(repeats, "_ENTRIES_AT_A_TIME", 100)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    texts = generate_overlapping_texts(1, 150)
    result_df = cut_duplicate_spans(corpus(texts), length, block_bytes=block_bytes)
    assert found(result_df) == brute_force_dedup(texts, length)


def test_default_minimum_duplicate_length_is_50_bytes(corpus):
    shared = generate_text(1, 30)
    texts = [
        f"<{shared[:49]}>{shared[60:110]}>",
        f"[{shared[:49]}]{shared[60:110]}]",
        "x" * 200,
    ]
    result = found(cut_duplicate_spans(corpus(texts)))
    assert [result[doc_id][0] for doc_id in range(3)] == [[], [(51, 101)], []]


def test_rows_with_same_id_are_not_deduplicated_across_blocks(frame):
    shared = generate_text(3, 30)
    rows = [(1, f"{i}<{shared}>") for i in range(12)] + [(2, f"[{shared}]")]
    result = cut_duplicate_spans(
        frame("doc_id bigint, text string", rows), block_bytes=600
    ).collect()
    spans = sorted((row.doc_id, list(map(tuple, row.spans))) for row in result)
    assert spans == [(1, [])] * 12 + [(2, [(1, len(shared) + 1)])]


def test_deduplicated_text_has_no_partial_utf8_characters(frame):
    shared = generate_text(2, 30)
    rows = [(1, f"é{shared}é", 0), (2, f"a ©{shared}è z", 0), (3, f"{shared}\n", 0)]
    deduped_df = deduplicate_substrings(
        frame("doc_id bigint, text string, n_chars int", rows)
    )
    assert sorted(map(tuple, deduped_df.collect())) == [rows[0], (2, "a  z", 4)]


def test_job_matches_brute_force(spark, landing, sample):
    expected = brute_force_dedup(
        {doc_id: row.text for doc_id, row in sample.items()}, 50
    )
    result = collect_by_id(queries.repeated_passages(spark, landing))
    assert len(result) == len(sample)
    for doc_id, (spans, remaining) in expected.items():
        size = len(sample[doc_id].text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert tuple(result[doc_id]) == (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            digest,
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = cut_duplicate_spans(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    assert [row.doc_id for row in rows if row.spans] == [5]
    deduped_df = deduplicate_substrings(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and collect_sorted_ids(deduped_df) == [
        i for i in EDGE_CASE_IDS if i != 5
    ]
    assert {(row.kept, row.others) for row in deduped_df.collect()} == {
        ("kept", "others")
    }
    assert deduplicate_substrings(no_docs).collect() == []


def test_rejects_length_too_short_for_a_trigger():
    with pytest.raises(ValueError, match="between"):
        PrefixFreeParser(5)
    assert (
        len(
            PrefixFreeParser(50)
            .parse(np.empty(0, np.uint8), np.zeros(2, np.int64))
            .trigger
        )
        == 0
    )
