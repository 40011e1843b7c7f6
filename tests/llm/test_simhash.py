"""Tests for SimHash fingerprints and connected components against an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.conftest import (
    EDGE_CASE_IDS,
    collect_by_id,
    collect_sorted_ids,
    generate_text,
)
from townledger.llm import queries, simhash
from townledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprints,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(fingerprints: dict, max_distance: int) -> dict:
    components = {}
    for root in sorted(fingerprints):
        queue = [root] if root not in components else []
        components.setdefault(root, root)
        for node in queue:
            for candidate, value in fingerprints.items():
                if (
                    candidate not in components
                    and (value ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    components[candidate] = root
                    queue.append(candidate)
    return components


def test_fingerprints_match_reference(corpus):
    texts = [
        None,
        " ",
        "One",
        "a B\tc",
        "a b c d",
        "a b c d e",
        "É É é",
        generate_text(1, 70_000),
    ]
    result = collect_by_id(compute_fingerprints(corpus(texts)))
    assert [result[doc_id].fingerprint % 2**64 for doc_id in range(8)] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "tile", "depth"), [(4, 2048, 2), (4, 20, 3), (0, 2048, 2), (6, 60, 2)]
)
def test_components_match_all_pairs(frame, monkeypatch, distance, tile, depth):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "DEEPER_FROM", 10**9 if depth == 2 else 0)
    rng, fingerprints = random.Random(distance), []

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(6)):
            fingerprints.append(
                flip_bits(
                    fingerprints[-1], rng.choice([0, distance, distance, distance + 1])
                )
            )
    fingerprints += [flip_bits(2**64 - 1, rng.randrange(7)) for _ in range(300)]
    rng.shuffle(fingerprints)
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    result_df = simhash.cluster_fingerprints(
        frame("doc_id bigint, fingerprint bigint", rows), distance
    )
    expected = expected_components(dict(enumerate(fingerprints)), distance)
    assert {row.doc_id: row.component_id for row in result_df.collect()} == expected


def test_job_matches_all_pairs(spark, landing, sample):
    fingerprints = {doc_id: fingerprint(row.text) for doc_id, row in sample.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in expected_components(fingerprints, 4).items()
    ]
    assert sorted(map(tuple, queries.near_copies(spark, landing).collect())) == sorted(
        expected
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    duplicates = {
        row.doc_id: row.component_id for row in rows if row.doc_id != row.component_id
    }
    assert duplicates == {2: 1, 3: 1, 5: 4}
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and collect_sorted_ids(deduped_df) == [
        -8,
        1,
        4,
        7,
        9,
    ]
    assert drop_near_duplicates(no_docs).collect() == []
