"""Tests for license scanning against brute-force matching of every template at every word offset."""

import random
import re

from tests.llm.conftest import EDGE_CASE_IDS, collect_by_id, generate_text
from townledger.llm import queries
from townledger.llm.license_templates import LICENSE_NAMES, TEMPLATES
from townledger.llm.licenses import MAX_POSITION_DRIFT, scan_licenses


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def places(words: list, phrase: str) -> list[int]:
    pattern = tokenize(phrase)
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(pattern)] == pattern
    ]


def brute_force(text: str) -> list[tuple[str, float]]:
    words, matches = tokenize(text), []
    for template in TEMPLATES:
        pattern, best_score = tokenize(template.text), 0
        for start in range(-len(pattern), len(words) + MAX_POSITION_DRIFT):
            window = words[
                max(0, start - MAX_POSITION_DRIFT) : start
                + len(pattern)
                + MAX_POSITION_DRIFT
            ]
            window_text = b" %s " % b" ".join(window)
            if all(
                b" %s " % b" ".join(tokenize(phrase)) in window_text
                for phrase in template.key_phrases
            ):
                word_matches = (
                    word
                    in words[
                        max(0, pos - MAX_POSITION_DRIFT) : max(
                            0, pos + MAX_POSITION_DRIFT + 1
                        )
                    ]
                    for pos, word in enumerate(pattern, start)
                )
                best_score = max(best_score, sum(word_matches) / len(pattern))
        matches += [(template.label, best_score)] if best_score >= 0.8 else []
    return matches


def test_edited_notices_match_brute_force(corpus):
    rng, texts = random.Random(1), []
    for template in TEMPLATES * 5:
        words = template.text.split()
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["zzz"] * rng.randrange(4)
        texts.append(
            " ".join(
                [
                    generate_text(1, rng.randrange(4)),
                    *words,
                    generate_text(2, rng.randrange(4)),
                ]
            )
        )
    result = collect_by_id(scan_licenses(corpus(texts)))
    expected = list(map(brute_force, texts))
    assert [
        [(notice.label, notice.score) for notice in result[doc_id].notices]
        for doc_id in sorted(result)
    ] == expected
    assert 30 < sum(map(bool, expected)) < len(texts)


def test_labels_spans_and_key_phrases(corpus):
    texts = [
        "Hello. Licensed under CC BY-NC 4.0. And: ALL RIGHTS RESERVED!",
        "we prefer the mit_license to the Apache\nLicense",
        "some rights reserved, all in all",
        "this ends with MIT",
        "License is how this begins",
    ]
    result = collect_by_id(scan_licenses(corpus(texts, partitions=1)))
    assert list(map(tuple, result[0].notices)) == [
        ("cc-by-nc", 1, 8, 1),
        ("proprietary", 9, 12, 1),
    ]
    assert list(map(tuple, result[1].names)) == [("mit", 3), ("apache", 7)]
    assert (result[1].labels, result[1].score) == (["apache", "mit"], 0.5)
    assert [(result[doc_id].labels, result[doc_id].score) for doc_id in (2, 3, 4)] == [
        ([], 0)
    ] * 3


def test_query_finds_licenses_in_sample_documents(spark, landing, sample):
    result = collect_by_id(queries.license_findings(spark, landing))
    for doc_id, document in sample.items():
        words, row = tokenize(document.text), result[doc_id]
        mentions = {
            pos: label
            for name, label in LICENSE_NAMES.items()
            for pos in places(words, name)
        }
        mention_bounds = (min(mentions, default=None), max(mentions, default=None))
        mention_labels = sorted(set(mentions.values()))
        assert row[1:6] == (
            len(words),
            len(mentions),
            *mention_bounds,
            ",".join(mention_labels),
        )
        notice_phrases = {
            "cc-by-nc": "under CC BY-NC 4.0",
            "proprietary": "All rights reserved",
        }
        notice_labels = [
            label for label, phrase in notice_phrases.items() if places(words, phrase)
        ]
        assert row.labels == ",".join(sorted(mention_labels + notice_labels)) and (
            row.score > 0
        ) == bool(row.labels)


def test_handles_edge_cases(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    assert {row.doc_id for row in rows if row.n_words == 0} == {1, 2, 3}
    assert all(row.labels == [] and row.score == 0 for row in rows)
    assert scan_licenses(no_docs).collect() == []
