"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each document's strength is a linear function of its features, and the probability that one document
is preferred over another is the sigmoid of their strength difference. Training minimises the
logistic loss on pairwise feature differences, with one aggregation over all pairs per Newton step.
Strengths are only defined up to an additive constant, so the decision threshold is a quantile.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townledger.llm.arrays import run_start_mask, offsets_to_segment_ids, segment_sums
from townledger.llm.corpus import count_shards, select_texts
from townledger.llm.words import Words, to_byte_buffer, slice_batches, translate_bytes
from townledger.storage.scratch import Scratch

# ASCII character classes whose ratios are features. All other bytes fall into one extra class.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
    "spaces": " \t\r",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "letterless_words",
    "repeated_words",
    "repeated_pairs",
    "stutters",
    "commonest_word",
    "brevity",
    "word_count",
    "word_length",
)

_ROWS_PER_GROUP = 1000
_NEWTON_STEPS = 25
_QUANTILE_ACCURACY = 100_000


@dataclass(frozen=True)
class QualityRanker:
    """Linear model with weights for ``FEATURES`` and the minimum strength to accept a document."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self) -> Column:
        """Return the Bradley-Terry strength of a ``quality_features`` row."""
        return reduce(
            add, (F.col("features")[i] * w for i, w in enumerate(self.weights))
        )

    def rejecting(self, fraction: float, features: DataFrame) -> "QualityRanker":
        """Return a ranker whose threshold rejects the lowest-ranked ``fraction`` of the rows.

        Tied rows get the same classification. Empty input leaves the threshold unchanged.
        """
        strengths = features.select(self.strength().alias("strength"))
        if not (n_rows := strengths.count()):
            return self
        n_rejected = round(fraction * n_rows)
        quantile = max(0.0, n_rejected - 0.5) / n_rows
        boundary = strengths.agg(
            F.percentile_approx("strength", quantile, _QUANTILE_ACCURACY)
        ).first()[0]
        if not n_rejected:
            return replace(self, threshold=boundary - 1)
        min_accepted = (
            strengths.filter(F.col("strength") > boundary)
            .agg(F.min("strength"))
            .first()[0]
        )
        return replace(
            self,
            threshold=(
                boundary + 1 if min_accepted is None else (boundary + min_accepted) / 2
            ),
        )

    def score(self, features: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``strength`` and a 0-1 ``score`` (``cutoff`` at the threshold)."""
        odds_against = F.exp(
            self.threshold - log(cutoff / (1 - cutoff)) - self.strength()
        )
        return features.select(
            "doc_id",
            self.strength().alias("strength"),
            (1 / (1 + odds_against)).alias("score"),
        )


def quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of the full text. Ratios are 0 for empty text."""
    return select_texts(docs).mapInArrow(
        _extract_features, "doc_id bigint, features array<double>"
    )


def fit_to_labels(
    features: DataFrame, labels: DataFrame, window_size: int = 8
) -> QualityRanker:
    """Fit a ranker to binary ``labels`` (``doc_id``, ``quality``), preferring 1 over 0.

    Labelled ids are hashed into small groups, and each is paired with the oppositely labelled ids
    among the next ``window_size`` rows. The threshold is calibrated so that the rejection rate on
    labelled rows matches the fraction labelled 0. Null labels and unknown ids are ignored, and an
    id with both labels counts as 0. With fewer than two classes, all documents get the same score.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    with Scratch() as scratch:
        labelled = scratch.materialize(
            features.join(
                labels_by_doc.agg(F.min("quality").alias("quality")), "doc_id"
            )
        )
        n_rows, n_negative = labelled.agg(
            F.count("*"), F.count_if(F.col("quality") == 0)
        ).first()
        id_hash = F.xxhash64("doc_id")
        pairing_window = (
            Window.partitionBy(
                F.pmod(id_hash, F.lit(count_shards(n_rows, _ROWS_PER_GROUP)))
            )
            .orderBy(id_hash)
            .rowsBetween(1, window_size)
        )
        candidates = F.collect_list(F.struct("doc_id", "quality")).over(pairing_window)
        is_positive = F.col("quality") == 1
        preferences = (
            labelled.select("doc_id", "quality")
            .distinct()
            .withColumn("rivals", candidates)
            .select("doc_id", "quality", F.explode("rivals").alias("rival"))
            .filter(F.col("quality") != F.col("rival.quality"))
            .select(
                F.when(is_positive, F.col("doc_id"))
                .otherwise(F.col("rival.doc_id"))
                .alias("winner"),
                F.when(is_positive, F.col("rival.doc_id"))
                .otherwise(F.col("doc_id"))
                .alias("loser"),
            )
        )
        return fit_to_preferences(labelled, preferences).rejecting(
            n_negative / max(n_rows, 1), labelled
        )


def fit_to_preferences(
    features: DataFrame, preferences: DataFrame, penalty: float = 1e-4
) -> QualityRanker:
    """Fit a ranker to (``winner``, ``loser``) id pairs, ignoring pairs with an unknown id.

    Features are averaged across rows that share an id.

    Args:
        penalty: L2 regularisation strength, relative to the mean loss per pair.
    """
    n_features = len(FEATURES)
    mean_features = F.array(*(F.avg(F.col("features")[i]) for i in range(n_features)))
    doc_features = features.groupBy("doc_id").agg(mean_features)
    pairs = preferences.select("winner", "loser").join(
        doc_features.toDF("winner", "ahead"), "winner"
    )
    pairs = pairs.join(doc_features.toDF("loser", "behind"), "loser")
    weights = np.zeros(n_features)
    with Scratch() as scratch:
        differences = scratch.materialize(
            pairs.select(
                F.zip_with("ahead", "behind", lambda a, b: a - b).alias("difference")
            )
        )
        n_pairs = differences.count()
        for _ in range(_NEWTON_STEPS if n_pairs else 0):
            terms = differences.mapInArrow(
                partial(_compute_gradient_and_hessian, weights),
                "at bigint, term double",
            )
            means = (
                np.array(sorted(terms.groupBy("at").sum("term").collect()))[:, 1]
                / n_pairs
            )
            hessian = means[n_features:].reshape(
                n_features, n_features
            ) + penalty * np.eye(n_features)
            step = np.linalg.solve(hessian, means[:n_features] + penalty * weights)
            weights = weights - step
            if np.abs(step).max() < 0.01:
                break
    return QualityRanker(tuple(weights.tolist()))


def _compute_gradient_and_hessian(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the gradient of the partition's total loss, followed by its flattened Hessian."""
    n_features = len(weights)
    sums = np.zeros(n_features + n_features * n_features)
    for batch in batches:
        differences = batch["difference"].flatten().to_numpy().reshape(-1, n_features)
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        sums[:n_features] -= error_probs @ differences
        sums[n_features:] += (
            (differences.T * (error_probs * (1 - error_probs))) @ differences
        ).ravel()
    yield pa.record_batch({"at": np.arange(len(sums)), "term": sums})


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        values = _character_features(batch["text"]) | _word_features(batch["text"])
        matrix = np.stack([values[name] for name in FEATURES], axis=1)
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(FEATURES)
        features = pa.ListArray.from_arrays(offsets, matrix.ravel())
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    class_by_byte = {
        ord(char): i
        for i, chars in enumerate(_CHARACTER_CLASSES.values())
        for char in chars
    }
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_ids = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_ids += translate_bytes(
        data, (class_by_byte.get(byte, len(_CHARACTER_CLASSES)) for byte in range(256))
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return {
        name: _sqrt_ratio(counts[:, i], np.diff(offsets))
        for i, name in enumerate(_CHARACTER_CLASSES)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts, lower=True)
    vocab_bytes, vocab_offsets = to_byte_buffer(words.vocabulary)
    is_letter = ((vocab_bytes >= ord("a")) & (vocab_bytes <= ord("z"))) | (
        vocab_bytes > 127
    )
    lengths = np.diff(vocab_offsets)[words.ids]
    has_no_letters = (segment_sums(is_letter, vocab_offsets) == 0)[words.ids]
    word_counts = np.diff(words.bounds)
    row_ids = offsets_to_segment_ids(words.bounds)

    # The row id is the most significant part of each key, so sorting preserves row boundaries.
    base = len(words.vocabulary) + 1
    keys = row_ids * base + words.ids
    prev_word_ids = np.where(run_start_mask(row_ids), base - 1, np.roll(words.ids, 1))
    is_new_word = run_start_mask(np.sort(keys))
    is_new_bigram = run_start_mask(np.sort(keys * base + prev_word_ids))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        row_ids[is_new_word],
        np.diff(np.flatnonzero(is_new_word), append=len(keys)),
    )
    flags = {
        "short_words": lengths <= 3,
        "letterless_words": has_no_letters,
        "repeated_words": ~is_new_word,
        "repeated_pairs": ~is_new_bigram,
        "stutters": prev_word_ids == words.ids,
    }
    return {
        name: _sqrt_ratio(segment_sums(flag, words.bounds), word_counts)
        for name, flag in flags.items()
    } | {
        "commonest_word": _sqrt_ratio(top_word_counts, word_counts),
        "brevity": 1 / np.sqrt(1 + word_counts),
        "word_count": np.log1p(word_counts) / 10,
        "word_length": np.log1p(
            segment_sums(lengths, words.bounds) / np.maximum(word_counts, 1)
        )
        / 3,
    }


def _sqrt_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the square root of ``counts / totals``, which spreads out small ratios."""
    return np.sqrt(counts / np.maximum(totals, 1))
