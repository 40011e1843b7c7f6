"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

The lattice is built by looking up substring hashes in the sorted piece keys. Words are sorted by
length and decoded in lockstep, one character per step, for all words that are long enough. Each
step selects the best-scoring piece ending at that position and stores it as a backpointer.

For a unigram vocabulary, this is the complete algorithm. BPE scores only define merge priority, so
for BPE a piece may follow another only if merging their combined characters yields the same two
pieces. Exactly one path satisfies this constraint throughout, and it matches the BPE output.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from townledger.llm.arrays import distinct, splitmix64, offsets_to_segment_ids
from townledger.llm.words import to_code_points

# SentencePiece's penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_048_573


class PieceLattice:
    """A SentencePiece vocabulary indexed for lattice search."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int, merges: bool
    ):
        """Build the index from the IDs of pieces that can occur in text and the scores of all IDs."""
        self._unknown = unk_id
        self._scores = scores.astype(np.float64)
        self._scores[unk_id] = scores.min() - _UNKNOWN_PENALTY
        self._rule = _MergeRule(ids, self._scores, unk_id) if merges else None
        # Index every suffix of every piece so a search can stop as soon as no piece can match.
        suffixes = sorted(
            {piece[start:] for piece in ids for start in range(len(piece))}
        )
        code_points, offsets = to_code_points(pa.array(suffixes))
        keys = np.zeros(len(suffixes), np.uint64)
        lengths = np.diff(offsets)
        for depth in range(lengths.max()):
            active = lengths > depth
            keys[active] = splitmix64(
                keys[active] ^ code_points[offsets[1:][active] - 1 - depth]
            )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array([ids.get(suffix, -1) for suffix in suffixes], np.int32)[
            order
        ]

    def segment(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best segmentation of all words as flat arrays of piece IDs and end positions."""
        edges = self._edges(code_points, offsets)
        starts, lengths = self._stretches(edges)
        # Index -1 is a sentinel for the position before the start of a word.
        path_scores = np.zeros(len(code_points) + 1)
        pieces = np.full(len(code_points) + 1, self._unknown)
        backpointers = np.zeros(len(code_points), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            pos = starts[:n_active] + step
            candidate_ids = edges[pos, : step + 1]
            word_idx, lookback = np.nonzero(candidate_ids >= 0)
            piece_ids = candidate_ids[word_idx, lookback]
            prev_pos = np.where(lookback < step, pos[word_idx] - lookback - 1, -1)
            scores = path_scores[prev_pos] + self._scores[piece_ids]
            if self._rule:
                scores[~self._rule.allows(pieces[prev_pos], piece_ids)] = -np.inf
            candidate_scores = np.full(candidate_ids.shape, -np.inf)
            candidate_scores[word_idx, lookback] = scores
            best = (np.arange(n_active), candidate_scores.argmax(axis=1))
            path_scores[pos], pieces[pos], backpointers[pos] = (
                candidate_scores[best],
                candidate_ids[best],
                best[1] + 1,
            )

        is_piece_end = np.zeros(len(code_points), bool)
        pos = starts + lengths - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - backpointers[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return pieces[:-1][is_piece_end], np.flatnonzero(is_piece_end)

    def _edges(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece IDs indexed by ``[end position, length - 1]``, or -1 where none matches."""
        ends = np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        pos_in_word = ends - offsets[offsets_to_segment_ids(offsets)]
        matches = []
        while len(ends):
            hashes = splitmix64(hashes ^ code_points[ends - len(matches)])
            key_idx = _lookup_sorted(self._keys, hashes)
            hit = key_idx >= 0
            matches.append((ends[hit], self._ids[key_idx[hit]]))
            hit &= pos_in_word[ends] >= len(matches)
            ends, hashes = ends[hit], hashes[hit]
        edges = np.full((len(code_points), len(matches)), -1, np.int32)
        for lookback, (ends, ids) in enumerate(matches):
            edges[ends, lookback] = ids
        edges[edges[:, 0] < 0, 0] = self._unknown
        return edges

    @staticmethod
    def _stretches(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split words at boundaries no piece spans and return starts and lengths, longest first."""
        spanned = np.zeros(len(edges), bool)
        for lookback in reversed(range(1, edges.shape[1])):
            ends = np.flatnonzero(edges[:, lookback] >= 0)
            spanned[(ends[:, None] - np.arange(lookback)).ravel()] = True
        starts = np.flatnonzero(~spanned)
        lengths = np.diff(starts, append=len(edges))
        order = np.argsort(-lengths, kind="stable")
        return starts[order], lengths[order]


class _MergeRule:
    """Determines which pieces can be adjacent in BPE output.

    Each piece has a merge sequence that builds it from its characters. The sequences of two pieces
    are replayed in score order, and the pair is rejected if, at any step, the symbols on either
    side of the boundary would merge first.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        self._next = np.full(shape, -np.inf, np.float32)
        self._first = np.full(shape, unk_id, np.int32)
        self._last = np.full(shape, unk_id, np.int32)
        self._reachable = np.ones(self._size, bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        pair_scores = {-1: 0.0}
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids.get(symbols[0], unk_id)
                self._last[piece_id, step] = ids.get(symbols[-1], unk_id)
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next[piece_id, step], idx = best_score, merge_scores.index(
                    best_score
                )
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._reachable[piece_id] = len(symbols) == 1
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_scores[
                        ids[piece[:split]] * self._size + ids[piece[split:]]
                    ] = piece_scores[piece]
        self._seams = np.array(sorted(pair_scores))
        self._seam_scores = np.array(
            [*map(pair_scores.get, sorted(pair_scores)), -np.inf], np.float32
        )
        self._memory: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece may follow its left piece. Recent results are cached."""
        if self._memory is None:
            self._memory = np.full(_PAIR_CACHE_SIZE, -1)
        pair_keys = left * self._size + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        cached = self._memory[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            unique_idx, inverse = distinct(pair_keys[misses])
            allowed = self._replay(left[misses[unique_idx]], right[misses[unique_idx]])
            self._memory[slots[misses]] = cached[misses] = (
                pair_keys[misses] << 1 | allowed[inverse]
            )
        return cached & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        allowed = self._reachable[right]
        pending = np.arange(len(left))
        left_step = np.zeros_like(pending)
        right_step = np.zeros_like(pending)
        while len(pending):
            left_idx = (left[pending], left_step)
            right_idx = (right[pending], right_step)
            boundary_key = (
                self._last[left_idx].astype(np.int64) * self._size
                + self._first[right_idx]
            )
            boundary_score = self._seam_scores[
                _lookup_sorted(self._seams, boundary_key)
            ]
            left_score = self._next[left_idx]
            right_score = self._next[right_idx]
            # Break score ties in favor of the leftmost merge.
            merges = (boundary_score > left_score) & (boundary_score >= right_score)
            allowed[pending[merges]] = False
            active = ~merges & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pending = pending[active]
        return allowed


def _lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in sorted ``keys``, or -1. Duplicate queries are searched once."""
    encoded = pa.array(queries).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)[encoded.indices.to_numpy()]
