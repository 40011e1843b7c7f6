"""An n-gram language model with Katz backoff.

An observed n-gram has probability ``discounted count / history count``, with Good-Turing
discounting applied to counts up to five. The discounted mass is redistributed to the words not
observed after that history, in proportion to their lower-order probability (Katz, "Estimation of
probabilities from sparse data", 1987). Each history's backoff weight is computed from all of its
n-grams, so its probabilities sum to exactly one. No n-grams are pruned.

Counts and weights are stored in partitioned tables (see ``gram_tables``) and are never broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from townledger.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, segment_sums
from townledger.llm.corpus import low_memory_config, count_shards, select_texts
from townledger.llm.gram_tables import (
    Arrays,
    Blocks,
    emit_partial_sums,
    merge_partial_sums,
)
from townledger.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    serialize_arrays,
    build_message_table,
)
from townledger.llm.words import Words, slice_batches
from townledger.storage.scratch import Scratch, materialize

BLOCK_BYTES = 8 << 20
TOKENS_PER_PART = 800_000
# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Reserved word IDs: placeholder, out-of-vocabulary word and start-of-text padding.
_BLANK, _UNKNOWN, _START = range(3)
# The end-of-text token is whitespace, so it cannot collide with a real word.
_END_TOKEN = b"\n"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Discounts:
    """Count totals and Good-Turing discounts for one n-gram order.

    Attributes:
        freed: Discount amounts indexed by count, from 0 to ``MAX_DISCOUNTED_COUNT + 1``.
        total: The sum of the counts.
        kinds: The number of distinct n-grams.
        total_freed: The total discount across all n-grams.
    """

    freed: np.ndarray
    total: int
    kinds: int
    total_freed: float

    def taken_from(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return self.freed.take(counts, mode="clip")

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. A single unknown-word token gets the discounted mass."""
        denominator, unseen_mass = _reserve_unseen_mass(self.total, self.total_freed)
        return (
            np.where(counts > 0, counts - self.taken_from(counts), unseen_mass)
            / denominator
        )


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram counts for one order, plus each history's denominator and backoff weight."""

    grams: Blocks
    histories: Blocks
    discounts: Discounts


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: a ``vocabulary`` of word counts and IDs, plus one level per order above 1."""

    vocabulary: Blocks
    unigrams: Discounts
    levels: tuple[NgramLevel, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document. Null or empty text is scored as a single end-of-text token.

        Returns:
            One row per input row with ``doc_id``; ``n_tokens``, including the end-of-text token;
            ``n_known``, the number of tokens seen in training; ``score``, the log10 probability of
            the text; and ``base_score``, a unigram baseline with add-one smoothing.
        """
        with low_memory_config(docs.sparkSession), Scratch() as scratch:
            return self._scores(self._blocks(docs, scratch), scratch)

    def _blocks(self, docs: DataFrame, scratch: Scratch) -> Blocks:
        with Scratch() as temp_scratch:
            return _encode_blocks(
                _tokenize_blocks(docs, temp_scratch)[0],
                self.vocabulary,
                temp_scratch,
                scratch,
            )

    def _scores(self, blocks: Blocks, scratch: Scratch) -> DataFrame:
        lookups = []
        for order, level in enumerate(self.levels, start=2):
            history_key_fn = (
                _unigram_histories if order == 2 else partial(_extract_ngrams, order, 1)
            )
            lookups += [
                (level.grams, partial(_extract_ngrams, order, 0)),
                (level.histories, history_key_fn),
            ]
        score_fn = partial(
            _score_block, self.unigrams, [level.discounts for level in self.levels]
        )
        if not lookups:
            return materialize(blocks.map(partial(score_fn, found=[]), _SCORES_SCHEMA))
        return materialize(
            blocks.with_values(lookups, score_fn, _SCORES_SCHEMA, scratch.materialize)
        )


def fit_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count all n-grams up to ``order`` and estimate discounts and backoff weights.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is
    appended. Null or empty text contributes only that token. Rows are not deduplicated. A history
    with no discounted mass gets a pseudocount of one to avoid zero probabilities. A model fitted
    on an empty corpus contains only the unknown-word token and assigns probability 1 to every text.
    """
    with low_memory_config(docs.sparkSession), Scratch() as scratch:
        return _fit(docs, order, scratch)[0]


def fit_and_score(
    training: DataFrame, others: DataFrame, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Fit a Katz model on ``training`` and score both DataFrames, tokenizing each text once."""
    with low_memory_config(training.sparkSession), Scratch() as scratch:
        model, training_blocks = _fit(training, order, scratch)
        return model, model._scores(
            training_blocks.beside(model._blocks(others, scratch)), scratch
        )


def _fit(
    docs: DataFrame, order: int, output_scratch: Scratch
) -> tuple[KatzModel, Blocks]:
    """Return the fitted model and the encoded blocks, storing the blocks in ``output_scratch``."""
    if order < 1:
        raise ValueError("the order must be 1 or more")
    with Scratch() as scratch:
        with Scratch() as temp_scratch:
            tokenized, num_tokens = _tokenize_blocks(docs, temp_scratch)
            route = Route.to(count_shards(num_tokens, TOKENS_PER_PART))
            vocabulary = _build_vocabulary(tokenized, route)
            blocks = _encode_blocks(tokenized, vocabulary, temp_scratch, output_scratch)
        unigrams = _estimate_discounts(vocabulary)
        levels = []
        for size in range(2, order + 1):
            ngrams = _count_ngrams(blocks, size, route)
            discounts = _estimate_discounts(ngrams)
            if levels:
                lower = levels[-1]
                lookups = [
                    (lower.grams, _drop_first_word),
                    (lower.histories, _drop_first_and_last_words),
                ]
                stats_fn = partial(
                    _emit_history_stats, route, discounts, lower.discounts
                )
            else:
                lookups = [
                    (
                        _count_ngrams(blocks, 1, route, scratch.materialize),
                        _drop_first_word,
                    )
                ]
                stats_fn = partial(_emit_history_stats, route, discounts, unigrams)
            partial_sums = ngrams.with_values(
                lookups, stats_fn, MESSAGE_SCHEMA, scratch.materialize
            )
            placeholder = _make_placeholder_ngram(
                size - 1, np.int64, np.float64, np.float64
            )
            histories = materialize(
                merge_partial_sums(partial_sums, route, placeholder, _backoff_weights)
            )
            levels.append(NgramLevel(ngrams, Blocks(histories, route), discounts))
    return KatzModel(vocabulary, unigrams, tuple(levels)), blocks


def _tokenize_blocks(docs: DataFrame, scratch: Scratch) -> tuple[Blocks, int]:
    """Tokenize documents and return the blocks and the total token count.

    Each block holds document IDs, lengths, tokens and word hashes. Tokens index into the hashes.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            words = Words.split(batch["text"], lower=True)
            vocabulary = [*words.vocabulary.to_numpy(zero_copy_only=False), _END_TOKEN]
            hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)
            tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
            payload = serialize_arrays(
                batch["doc_id"].to_numpy(), np.diff(words.bounds) + 1, tokens, hashes
            )
            yield pa.record_batch({"tokens": [len(tokens)], "payload": [payload]})

    blocks_df = select_texts(docs).mapInArrow(tokenize, "tokens bigint, payload binary")
    blocks_df = scratch.materialize(
        blocks_df.withColumn("address", F.monotonically_increasing_id())
    )
    num_blocks, num_tokens = blocks_df.agg(F.count("*"), F.sum("tokens")).first()
    return Blocks(blocks_df, Route.to(max(num_blocks, 1))), num_tokens or 0


def _build_vocabulary(tokenized: Blocks, route: Route) -> Blocks:
    """Map each word hash to its count and ID. More frequent words get smaller IDs."""

    def count_words(address: int, arrays: Arrays) -> pa.Table:
        *_, tokens, hashes = arrays
        return emit_partial_sums(route, address, hashes[:, None], np.bincount(tokens))

    def assign_ids(part: int, counts: np.ndarray) -> Arrays:
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        return [counts, ranks * route.addresses + part]

    vocabulary_df = merge_partial_sums(
        tokenized.map(count_words, MESSAGE_SCHEMA),
        route,
        _make_placeholder_ngram(1, np.int64),
        assign_ids,
    )
    return Blocks(materialize(vocabulary_df), route)


def _encode_blocks(
    tokenized: Blocks,
    vocabulary: Blocks,
    temp_scratch: Scratch,
    output_scratch: Scratch,
) -> Blocks:
    """Replace each word hash in the blocks with its word ID and training count."""

    def encode_block(address: int, arrays: Arrays, found: list[Arrays]) -> pa.Table:
        counts, word_ids = found[0]
        word_ids = np.where(counts > 0, word_ids + _START + 1, _UNKNOWN)
        word_ids = word_ids.astype(np.uint32 if word_ids.max() < 1 << 32 else np.uint64)
        return build_message_table(
            [address], 0, [serialize_arrays(*arrays[:-1], word_ids, counts)]
        )

    lookups = [(vocabulary, lambda arrays: arrays[-1][:, None])]
    encoded_df = tokenized.with_values(
        lookups, encode_block, MESSAGE_SCHEMA, temp_scratch.materialize
    )
    return Blocks(output_scratch.materialize(encoded_df), tokenized.route)


def _count_ngrams(
    blocks: Blocks, order: int, route: Route, materialize_fn=materialize
) -> Blocks:
    def count_block_ngrams(address: int, arrays: Arrays) -> pa.Table:
        if order == 1:
            _, _, tokens, word_ids, _ = arrays
            return emit_partial_sums(
                route, address, word_ids[:, None], np.bincount(tokens)
            )
        ngrams = _extract_ngrams(order, 0, arrays)
        return emit_partial_sums(route, address, ngrams, np.ones(len(ngrams), np.int64))

    counts_df = merge_partial_sums(
        blocks.map(count_block_ngrams, MESSAGE_SCHEMA),
        route,
        _make_placeholder_ngram(order, np.int64),
    )
    return Blocks(materialize_fn(counts_df), route)


def _extract_ngrams(order: int, dropped: int, arrays: Arrays) -> np.ndarray:
    """Return the n-gram ending at each encoded token, without its last ``dropped`` words."""
    _, lengths, tokens, word_ids, _ = arrays
    positions = np.arange(len(tokens)) + (order - 1) * offsets_to_segment_ids(
        sizes_to_offsets(lengths)
    )
    padded = np.full(positions[-1] + order, _START, word_ids.dtype)
    padded[positions + order - 1] = word_ids[tokens]
    return sliding_window_view(padded, order - dropped).take(positions, axis=0)


def _unigram_histories(arrays: Arrays) -> np.ndarray:
    """Return the block's vocabulary and ``_START`` as histories, avoiding a lookup per token."""
    _, _, _, word_ids, _ = arrays
    return np.append(word_ids, word_ids.dtype.type(_START))[:, None]


def _drop_first_word(arrays: Arrays) -> np.ndarray:
    return arrays[0][:, 1:]


def _drop_first_and_last_words(arrays: Arrays) -> np.ndarray:
    return arrays[0][:, 1:-1]


def _make_placeholder_ngram(order: int, *dtypes: type) -> Arrays:
    return [
        np.full((1, order), _BLANK, np.uint32),
        *(np.zeros(1, dtype) for dtype in dtypes),
    ]


def _estimate_discounts(table: Blocks) -> Discounts:
    """Estimate Good-Turing discounts. Counts with an out-of-range estimate are not discounted."""
    histogram_df = table.map(
        _count_of_counts, "count bigint, kinds bigint, total bigint"
    )
    histogram = np.zeros(MAX_DISCOUNTED_COUNT + 3)
    total = 0
    for count, num_ngrams, subtotal in (
        histogram_df.groupBy("count").sum("kinds", "total").collect()
    ):
        histogram[count], total = num_ngrams if count else 0, total + subtotal
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * histogram[MAX_DISCOUNTED_COUNT + 1]
            / histogram[1]
        )
        good_turing_ratios = (
            (counts + 1) * histogram[counts + 1] / (counts * histogram[counts])
        )
        ratios = (good_turing_ratios - cutoff_correction) / (1 - cutoff_correction)
    discounts = np.where((ratios > 0) & (ratios < 1), counts * (1 - ratios), 0)
    return Discounts(
        np.pad(discounts, 1),
        total,
        int(histogram.sum()),
        float(discounts @ histogram[counts]),
    )


def _count_of_counts(_: int, arrays: Arrays) -> pa.Table:
    """Build a histogram of n-gram counts, with one overflow bucket for large counts."""
    buckets = np.minimum(arrays[1], MAX_DISCOUNTED_COUNT + 2)
    histogram = np.bincount(buckets)
    totals = np.bincount(buckets, arrays[1]).astype(np.int64)
    return pa.table(
        {"count": np.arange(len(histogram)), "kinds": histogram, "total": totals}
    )


def _emit_history_stats(
    route: Route,
    own: Discounts,
    lower: Discounts,
    part: int,
    arrays: Arrays,
    found: list[Arrays],
) -> pa.Table:
    """Emit per-history partial sums of counts, discounts and lower-order probabilities."""
    ngrams, counts = arrays
    lower_counts = found[0][0]
    if len(found) == 1:
        lower_probs = lower.word_probabilities(lower_counts) * (lower_counts > 0)
    else:
        lower_probs = (lower_counts - lower.taken_from(lower_counts)) / np.maximum(
            found[1][0], 1
        )
    return emit_partial_sums(
        route, part, ngrams[:, :-1], counts, own.taken_from(counts), lower_probs
    )


def _backoff_weights(
    _: int, total: np.ndarray, freed: np.ndarray, covered: np.ndarray
) -> Arrays:
    denominator, unseen_mass = _reserve_unseen_mass(total, freed)
    return [denominator, unseen_mass / denominator / (1 - covered)]


def _reserve_unseen_mass(total, freed):
    """Return a history's denominator and the count reserved for unseen words, which is never 0."""
    return total + (freed == 0), freed + (freed == 0)


def _score_block(
    unigrams: Discounts,
    levels: list[Discounts],
    _: int,
    arrays: Arrays,
    found: list[Arrays],
) -> pa.Table:
    doc_ids, lengths, tokens, _, word_counts = arrays
    offsets = sizes_to_offsets(lengths)
    # Index of each token's predecessor in the output of ``_unigram_histories``.
    history_indices = np.roll(tokens, 1)
    history_indices[offsets[:-1]] = len(word_counts)

    def compute_probabilities(order: int) -> np.ndarray:
        if order == 1:
            return unigrams.word_probabilities(word_counts)[tokens]
        (counts,), (denominators, weights) = found[2 * order - 4 : 2 * order - 2]
        if order == 2:
            denominators = denominators.take(history_indices)
            weights = weights.take(history_indices)
        discounted_probs = (counts - levels[order - 2].taken_from(counts)) / np.maximum(
            denominators, 1
        )
        backoff_probs = np.where(denominators > 0, weights, 1) * compute_probabilities(
            order - 1
        )
        return np.where(counts > 0, discounted_probs, backoff_probs)

    add_one_log_probs = np.log10(
        (word_counts + 1) / (unigrams.total + unigrams.kinds + 1)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "n_known": segment_sums((word_counts > 0)[tokens], offsets),
            "base_score": np.add.reduceat(add_one_log_probs[tokens], offsets[:-1]),
            "score": np.add.reduceat(
                np.log10(compute_probabilities(len(levels) + 1)), offsets[:-1]
            ),
        }
    )
