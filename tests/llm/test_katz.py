"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from tests.llm.conftest import EDGE_CASE_IDS, EDGE_CASE_ROWS, collect_by_id
from townledger.llm import katz, parcels, queries
from townledger.llm.katz import fit_katz


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.following[history[start:]][word] += 1
        self.kinds = Counter(
            (len(history), count)
            for history, word_counts in self.following.items()
            for count in word_counts.values()
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def events(self, text: str | None) -> list:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        ends = range(self.order - 1, len(padded))
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end]) for end in ends
        ]

    def discounted(self, history_length: int, count: int) -> float:
        count_freqs = [self.kinds[history_length, r] for r in range(7)]
        if count > 5 or count_freqs[1] in (0, 6 * count_freqs[6]):
            return count
        correction = 6 * count_freqs[6] / count_freqs[1]
        discount = (
            (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            - correction
        ) / (1 - correction)
        return count * discount if 0 < discount < 1 else count

    def _seen(self, history: tuple) -> dict:
        counts = self.following.get(history, Counter())
        discounted_counts = {
            word: self.discounted(len(history), count) for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: count / total for word, count in discounted_counts.items()}

    def _weight(self, history: tuple) -> float:
        seen_probs = self.seen(history)
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*ngram)) for ngram in self.events(text))


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randrange(80) for _ in range(count)]
    return [
        " ".join(f"W{rng.paretovariate(0.5):.0f}" for _ in range(length))
        for length in lengths
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 64), (2, 3), (3, 64)])
def test_scores_match_normalized_reference_model(corpus, monkeypatch, order, fan_out):
    monkeypatch.setattr(katz, "TOKENS_PER_PART", 1500)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    train_texts = generate_zipf_texts(1, 200)
    test_texts = [*generate_zipf_texts(2, 40), "never seen", ""]
    reference = ReferenceKatzModel(train_texts, order)
    for history in [*list(reference.following)[:40], (b"never",) * (order - 1)]:
        vocabulary = [*reference.following[()], "any unknown word"]
        assert sum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1)
    texts = train_texts[:40] + test_texts
    rows = collect_by_id(fit_katz(corpus(train_texts), order).score(corpus(texts)))
    assert [rows[doc_id].score for doc_id in sorted(rows)] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_query_matches_reference_model(spark, landing, sample):
    held_out_ids = {doc_id for doc_id in sample if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceKatzModel(
        [row.text for doc_id, row in sample.items() if doc_id not in held_out_ids], 2
    )
    unigram_counts = reference.following[()]
    rows = collect_by_id(queries.text_likelihoods(spark, landing))
    total = unigram_counts.total()
    for doc_id, document in sample.items():
        token_counts = [unigram_counts[token] for token in tokenize(document.text)]
        base_score = sum(
            log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert rows[doc_id][1:5] == (
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert rows[doc_id][5:] == pytest.approx(
            (base_score, reference.score(document.text))
        )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )


def test_handles_edge_cases(odd_docs, no_docs):
    texts = [
        (doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
    ]
    reference = ReferenceKatzModel([text for _, text in texts], 2)
    model = fit_katz(odd_docs)
    rows = model.score(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    expected = {doc_id: reference.score(text) for doc_id, text in texts}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)
    assert model.score(no_docs).collect() == []
    untrained_scores = fit_katz(no_docs).score(odd_docs).collect()
    assert {(row.n_known, row.base_score, row.score) for row in untrained_scores} == {
        (0, 0, 0)
    }


def test_training_docs_are_scored_when_held_out_set_is_empty(odd_docs, no_docs):
    texts = [
        (doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
    ]
    reference = ReferenceKatzModel([text for _, text in texts], 2)
    rows = katz.fit_and_score(odd_docs, no_docs)[1].collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    expected = {doc_id: reference.score(text) for doc_id, text in texts}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)
