"""Tests for the Bradley-Terry quality classifier."""

import numpy as np
import pytest

from tests.llm.conftest import EDGE_CASE_IDS, collect_by_id, collect_sorted_ids
from townledger.llm import queries
from townledger.llm.quality_ranker import (
    FEATURES,
    QualityRanker,
    fit_to_labels,
    fit_to_preferences,
    quality_features,
)

FEATURES_SCHEMA = "doc_id bigint, features array<double>"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_features_match_hand_computed_values(corpus):
    result = collect_by_id(
        quality_features(corpus(["go", "Go go go 42 ####", "####"], partitions=1))
    )
    squared = {
        name: value**2 for name, value in zip(FEATURES, result[1].features, strict=True)
    }
    expected = {
        "upper_case": 1 / 16,
        "digits": 2 / 16,
        "symbols": 4 / 16,
        "short_words": 4 / 5,
        "letterless_words": 2 / 5,
        "repeated_words": 2 / 5,
        "repeated_pairs": 1 / 5,
        "stutters": 2 / 5,
        "commonest_word": 3 / 5,
    }
    assert {name: squared[name] for name in expected} == pytest.approx(expected)


def test_weights_are_recovered_from_noisy_preferences(frame):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(400, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES)) / 3
    pairs = rng.integers(0, 400, (20_000, 2))
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    swap_mask = rng.logistic(size=len(pairs)) > margins
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    ranker = fit_to_preferences(
        frame(FEATURES_SCHEMA, enumerate(features.tolist())),
        frame("winner bigint, loser bigint", [*pairs.tolist(), (None, 1), (999, 1)]),
    )
    assert ranker.weights == pytest.approx(weights, abs=0.06)


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 6), (0.17, 5), (0.34, 3), (0.67, 2), (1, 0)]
)
def test_quantile_threshold_does_not_split_ties(frame, share, kept):
    features_df = frame(
        FEATURES_SCHEMA, enumerate([[1.0], [2.0], [2.0], [4.0], [5.0], [9.0]])
    )
    scores_df = (
        QualityRanker((1.0,))
        .rejecting(share, features_df)
        .score(features_df, cutoff=0.3)
    )
    assert collect_sorted_ids(scores_df.filter("score >= 0.3")) == list(
        range(6 - kept, 6)
    )


def test_held_out_accuracy(spark, landing):
    labels_df = spark.read.parquet(f"{landing}/labels.parquet")
    rows = (
        queries.quality_scores(spark, landing)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    )


def test_handles_edge_cases(odd_docs, no_docs, frame):
    features_df = quality_features(odd_docs)
    labels_df = frame(
        LABELS_SCHEMA,
        [(4, 1), (7, 1), (9, 0), (9, 1), (2, 0), (3, None), (None, 1), (77, 0)],
    )
    rows = fit_to_labels(features_df, labels_df).score(features_df).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    scores = {row.doc_id: row.score for row in rows}
    assert (
        0 <= scores[1] == scores[2] < 0.5 < scores[4] == scores[5] <= 1
        and scores[9] < 0.5
    )
    untrained_ranker = fit_to_labels(features_df, frame(LABELS_SCHEMA, []))
    assert {row.score for row in untrained_ranker.score(features_df).collect()} == {0.5}
    assert untrained_ranker.score(quality_features(no_docs)).collect() == []
