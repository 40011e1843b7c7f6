"""Document-level and span-level language identification.

A word's script limits its candidate languages to those written in that script. Each candidate
scores the word by its character n-grams. Viterbi decoding then assigns a language to each word,
maximizing the total score minus a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    build_struct_lists,
    offsets_to_segment_ids,
    segment_sums,
)
from townledger.llm.corpus import broadcast_factory, store, select_texts, without
from townledger.llm.words import (
    SLICE_BYTES,
    Words,
    to_byte_buffer,
    to_code_points,
    is_continuation_byte,
    slice_batches,
    slice_batch,
)

UNDETERMINED = "und"
# Caps the collected and broadcast model at 128 MB.
MAX_LANGUAGES = 256

# Maps the first code point of each Unicode range to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
_SCRIPTS = sorted(set(_SCRIPT_RANGES.values()))
# A language is a candidate for a script if at least this fraction of its words use it.
_MIN_SCRIPT_FRACTION = 0.01
_EXCLUDED_SCORE = -1e4
_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.05
_PREDICTIONS_SCHEMA = (
    "doc_id bigint, lang_pred string, score double,"
    " spans array<struct<start:bigint,end:bigint,lang:string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of n-gram hash buckets, and a mask of the scripts used."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    scripts: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 15.0) -> DataFrame:
        """Predict each document's primary language and language spans from its text alone.

        Null text and text without letters are labelled ``und``, with score 0 and no spans, as is
        all text if the model has no languages. A word in a script that no language uses favours no
        language and lowers the score. Ties are broken by language sort order.

        Returns:
            One row per input row with ``doc_id``; ``lang_pred``, the language covering the most
            letters; ``score``, the fraction of letters in that language's spans, weighted by span
            confidence; and ``spans`` covering the text, with ``start``, exclusive ``end`` and
            ``lang``. Offsets are in code points.
        """
        model = broadcast_factory(docs.sparkSession, lambda: self)
        batch_bytes = SLICE_BYTES * 8 // max(8, len(self.languages))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, batch_bytes):
                predictions = _predict_languages(model(), batch["text"], switch_penalty)
                yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

        return select_texts(docs).mapInArrow(predict_batches, _PREDICTIONS_SCHEMA)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on documents that contain a letter and have a ``lang``, without deduplicating."""
    counts_df = (
        select_texts(docs, F.col("lang").cast("string"))
        .filter(F.col("lang").isNotNull())
        .mapInArrow(_count_features, "lang string, cell int, count double")
        .groupBy("lang", "cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(
            F.collect_list("cell").alias("cells"),
            F.collect_list("count").alias("counts"),
        )
    )
    counts_df = store(counts_df)
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    counts_table = counts_df.toArrow().sort_by("lang")
    count_matrix = np.zeros(
        (max(1, counts_table.num_rows), _NUM_BUCKETS + len(_SCRIPTS)), np.float32
    )
    for row, feature_ids, counts in zip(
        count_matrix, counts_table["cells"], counts_table["counts"], strict=False
    ):
        row[feature_ids.values.to_numpy()] = counts.values.to_numpy()
    ngram_probs, script_fractions = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(count_matrix, [_NUM_BUCKETS], axis=1)
    )
    # Smooth with a shared prior so an n-gram scores the same in every language that never saw it.
    prior = ngram_probs.mean(axis=0) + 1 / _NUM_BUCKETS / 100
    return LanguageModel(
        tuple(counts_table["lang"].to_pylist()),
        np.log((1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT * prior),
        script_fractions >= _MIN_SCRIPT_FRACTION,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents whose primary language scores at least ``min_score``.

    Documents without letters are dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    scores_df = (
        model.identify(docs).groupBy("doc_id").agg(F.max("score").alias("score"))
    )
    return without(
        docs,
        store(scores_df.filter((F.col("score") < min_score) | (F.col("score") == 0))),
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language on its text's best path. ``scores`` has one row per language.

    Texts are decoded as a batch, longest first, so each step operates on a contiguous array slice.
    """
    lengths = np.diff(bounds)
    row_ids = offsets_to_segment_ids(bounds)
    order = np.argsort(-lengths, kind="stable")
    step_offsets = sizes_to_offsets(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    )
    packed_indices = (
        step_offsets[np.arange(len(row_ids)) - bounds[row_ids]]
        + np.argsort(order)[row_ids]
    )
    # Score of the best path ending in each language, relative to the best path overall.
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in zip(
        step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True
    ):
        current = path_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    path_scores = path_scores[:, packed_indices]

    # Backtrack, keeping the current language until it trails the best by more than the penalty.
    best_langs = path_scores.argmax(axis=0)
    num_words = len(row_ids)
    switch_points = np.append(-1, np.flatnonzero(path_scores < -penalty))
    is_span_end = np.zeros(num_words, bool)
    starts = bounds[:-1][lengths > 0]
    cursors = bounds[1:][lengths > 0] - 1
    while len(cursors):
        is_span_end[cursors] = True
        offsets = best_langs[cursors] * num_words
        cursors = (
            switch_points[np.searchsorted(switch_points, offsets + cursors) - 1]
            - offsets
        )
        cursors, starts = cursors[cursors >= starts], starts[cursors >= starts]
    return np.repeat(
        best_langs[is_span_end], np.diff(np.flatnonzero(is_span_end), prepend=-1)
    )


class _WordFeatures:
    """The letter count, dominant script and character n-grams of each vocabulary word."""

    def __init__(self, vocabulary: pa.Array):
        code_points, bounds = to_code_points(vocabulary)
        symbols, scripts = (
            table[code_points] for table in _build_character_tables(code_points)
        )
        word_ids = offsets_to_segment_ids(bounds)
        is_letter = scripts >= 0
        self.letters = segment_sums(is_letter, bounds)
        observed_scripts = np.flatnonzero(
            np.bincount(scripts[is_letter], minlength=1)
        ).tolist() or [0]
        script_counts = [
            segment_sums(scripts == script, bounds) for script in observed_scripts
        ]
        self.scripts = np.take(observed_scripts, np.argmax(script_counts, axis=0))
        # Pad each word on both sides with the boundary symbol 0.
        self._owners = offsets_to_segment_ids(sizes_to_offsets(np.diff(bounds) + 2))
        self._symbols = np.zeros(len(self._owners), np.uint32)
        self._symbols[np.arange(len(code_points)) + 2 * word_ids + 1] = symbols

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word IDs and hash buckets for each n-gram size, skipping boundary-only n-grams."""
        hashes = np.zeros(len(self._symbols) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_SIZE):
            hashes = (hashes[:-1] ^ self._symbols[offset:]) * _HASH_FACTOR
            word_ids = self._owners[offset:]
            is_valid = (word_ids == self._owners[: len(word_ids)]) & (hashes != 0)
            buckets = (hashes[is_valid] + np.uint32(offset)) * _HASH_FACTOR >> (
                32 - _BUCKET_BITS
            )
            yield word_ids[is_valid], buckets.astype(np.intp)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and script lookup tables indexed by code point.

    The symbol table holds the lowercase code point for letters and marks, and 0 otherwise. The
    script table holds the script index for letters, and -1 otherwise.
    """
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    size = unique_code_points.max(initial=0) + 1
    symbols = np.zeros(size, np.uint32)
    scripts = np.full(size, -1, np.int8)
    script_names = list(_SCRIPT_RANGES.values())
    range_indices = (
        np.searchsorted(list(_SCRIPT_RANGES), unique_code_points, "right") - 1
    )
    for code_point, range_index in zip(
        unique_code_points.tolist(), range_indices.tolist(), strict=True
    ):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
        if category == "L":
            scripts[code_point] = _SCRIPTS.index(script_names[range_index])
    return symbols, scripts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language. Script feature IDs follow the bucket IDs."""
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + len(_SCRIPTS)))
    for batch in slice_batches(batches, 4 * SLICE_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            for chunk in slice_batch(batch.filter(pc.equal(batch["lang"], lang))):
                words = Words.split(chunk["text"], lower=True)
                features = _WordFeatures(words.vocabulary)
                word_counts = np.bincount(words.ids) * (features.letters > 0)
                totals[lang][_NUM_BUCKETS:] += np.bincount(
                    features.scripts, word_counts, len(_SCRIPTS)
                )
                for word_ids, buckets in features.grams():
                    totals[lang][:_NUM_BUCKETS] += np.bincount(
                        buckets, word_counts[word_ids], _NUM_BUCKETS
                    )
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        langs = pa.repeat(pa.scalar(lang, pa.string()), len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "cell": feature_ids, "count": counts[feature_ids]}
        )


def _score_words(
    model: LanguageModel, features: _WordFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word score matrix and a mask of words with a candidate language."""
    scores = np.zeros((len(model.gram_scores), len(features.letters)))
    candidates = model.scripts[:, features.scripts] & (features.letters > 0)
    for word_ids, buckets in features.grams():
        for language in np.flatnonzero(candidates.any(axis=1)):
            weights = model.gram_scores[language][buckets]
            scores[language] += np.bincount(word_ids, weights, len(features.letters))
    # Normalize, since each character was counted once per n-gram size.
    scores = np.where(candidates, scores / _MAX_NGRAM_SIZE, -np.inf)
    has_candidate = candidates.any(axis=0)
    scores[:, ~has_candidate] = 0
    return (
        np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE).astype(np.float32),
        has_candidate,
    )


def _predict_languages(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> dict[str, pa.Array]:
    words = Words.split(texts, lower=True)
    features = _WordFeatures(words.vocabulary)
    scores, has_candidate = _score_words(model, features)
    scores = scores.take(words.ids, axis=1)
    row_ids = offsets_to_segment_ids(words.bounds)
    path = viterbi_decode(scores, words.bounds, penalty)

    span_starts = np.flatnonzero(run_start_mask(path) | run_start_mask(row_ids))
    span_rows = row_ids[span_starts]
    span_langs = path[span_starts]
    span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=np.float64)
    span_probs = np.exp(span_scores - np.logaddexp.reduce(span_scores, axis=0))
    span_letters = segment_sums(
        (features.letters * has_candidate)[words.ids], np.append(span_starts, len(path))
    )
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(scores)))
    np.add.at(letter_counts, (span_rows, span_langs), span_letters)
    np.add.at(
        weighted_counts,
        (span_rows, span_langs),
        span_letters * span_probs[span_langs, np.arange(len(span_starts))],
    )

    total_letters = segment_sums(features.letters[words.ids], words.bounds)
    primary_langs = letter_counts.argmax(axis=1)
    is_determined = (total_letters > 0) & bool(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    span_mask = is_determined[span_rows]
    starts, ends = _character_spans(
        texts, span_rows[span_mask], words.starts[span_starts[span_mask]]
    )
    return {
        "lang_pred": labels.take(
            np.where(is_determined, primary_langs, len(model.languages))
        ),
        "score": pa.array(
            weighted_counts[np.arange(len(texts)), primary_langs]
            / np.maximum(total_letters, 1)
        ),
        "spans": build_struct_lists(
            span_rows[span_mask],
            len(texts),
            start=starts,
            end=ends,
            lang=labels.take(span_langs[span_mask]),
        ),
    }


def _character_spans(
    texts: pa.Array, row_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert span starts from batch byte offsets to code point ranges that cover each text."""
    data, bounds = to_byte_buffer(texts)
    is_first_span = run_start_mask(row_ids)
    starts = np.where(is_first_span, bounds[row_ids], starts)
    ends = np.where(
        np.roll(is_first_span, -1), bounds[row_ids + 1], np.roll(starts, -1)
    )
    byte_offsets = np.stack([bounds[row_ids], starts, ends])
    continuation_offsets = np.flatnonzero(is_continuation_byte(data))
    text_starts, starts, ends = byte_offsets - continuation_offsets.searchsorted(
        byte_offsets
    )
    return starts - text_starts, ends - text_starts
