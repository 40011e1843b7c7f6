"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

A *trigger* is a window of text selected by its rolling hashes. A *phrase* extends from one trigger
to the end of the next. Because no phrase contains an internal trigger, the phrase suffixes that
include the closing trigger are prefix-free. Text suffixes can therefore be compared first by the
remainder of their phrase, ranked by the dictionary's suffix array, with ties broken by the text
after the phrase, ranked by the parse's suffix array (Boucher et al., "Prefix-free parsing for
building big BWTs", 2019).

Two design choices let this be distributed across a cluster. First, triggers are closed syncmers
(Edgar, 2021), so every substring of the target length is guaranteed to contain one. Second,
suffixes are sorted only up to that length, so each phrase occurrence fits in a short fixed-width
*entry*, stored as one row of a byte matrix:

    | lead, up to slack bytes | trigger | reach, up to slack bytes | lead size | reach size |

Here ``lead`` and ``reach`` are the trigger's left and right context. Identical substrings always
fall in entries with identical triggers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from townledger.llm.arrays import (
    sizes_to_offsets,
    distinct,
    min_by_group,
    splitmix64,
    offsets_to_segment_ids,
    expand_ranges,
)

_NGRAM_SIZE = 4
_NGRAM_HASH_FACTOR = np.uint32(0x9E3779B1)


class Parse(NamedTuple):
    """Phrase occurrences: source row, trigger position, and left and right context sizes in bytes."""

    row: np.ndarray
    trigger: np.ndarray
    lead: np.ndarray
    reach: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Parse":
        """Return the occurrences selected by an index array, boolean mask or slice."""
        return Parse(*(field[indexer] for field in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for finding repeated substrings of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 10 <= self.length <= 500:
            raise ValueError("the length of a repeat must be between 10 and 500 bytes")

    @property
    def slack(self) -> int:
        """Maximum number of bytes before the first trigger in a substring of the target length."""
        return (self.length - _NGRAM_SIZE - 1) // 2

    @property
    def window(self) -> int:
        """Trigger length in bytes."""
        return self.length - self.slack

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Parse:
        """Parse the texts delimited by ``offsets``, keeping phrases where a full substring starts."""
        triggers = self._triggers(data)
        row_idx = offsets_to_segment_ids(np.searchsorted(triggers, offsets))
        lead = np.minimum(
            np.diff(triggers, prepend=-1) - 1, triggers - offsets[row_idx]
        )
        reach = offsets[row_idx + 1] - triggers - self.window
        parse = Parse(
            row_idx,
            triggers,
            np.minimum(lead, self.slack),
            np.minimum(reach, self.slack),
        )
        return parse.take(parse.lead + parse.reach >= self.slack)

    def strings(
        self, lead: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and pre-trigger byte count of each substring in the phrases."""
        return expand_ranges(
            self.slack - reach.astype(np.int64), lead.astype(np.int64) + 1
        )

    def singly(self, parse: Parse) -> Parse:
        """Explode the parse into one occurrence per substring."""
        phrase_idx, prefix_len = self.strings(parse.lead, parse.reach)
        return Parse(
            parse.row[phrase_idx],
            parse.trigger[phrase_idx],
            prefix_len,
            self.slack - prefix_len,
        )

    def entries(self, data: np.ndarray, parse: Parse) -> np.ndarray:
        """Build the fixed-width entry for each phrase occurrence."""
        width = self.length + self.slack + 2
        entries = sliding_window_view(np.pad(data, (self.slack, width)), width)[
            parse.trigger
        ]
        masks = np.arange(self.slack + 1)[:, None] > np.arange(self.slack)
        entries[:, : self.slack] *= masks[:, ::-1].take(parse.lead, axis=0)
        entries[:, self.length : -2] *= masks.take(parse.reach, axis=0)
        entries[:, -2], entries[:, -1] = parse.lead, parse.reach
        return entries

    def corpus_order(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry index, pre-trigger byte count and rank of each substring in the entries.

        Ranks are dense and follow lexicographic byte order; identical substrings share a rank.
        """
        dictionary, phrase_idx = distinct_rows(entries[:, [*range(self.length), -2]])
        suffix_offsets, suffix_ranks = self._dictionary_ranks(dictionary)
        inverse_suffix_array, parse_ranks = self._parse_ranks(entries)
        entry_idx, prefix_len = self.strings(entries[:, -2], entries[:, -1])
        dictionary_ranks = suffix_ranks[
            suffix_offsets[phrase_idx][entry_idx] + prefix_len
        ]
        _, ranks = distinct(
            dictionary_ranks * len(entries)
            + parse_ranks[inverse_suffix_array[entry_idx], prefix_len]
        )
        return entry_idx, prefix_len, ranks

    def seen_earlier(self, entries: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Flag substrings that also occur in a document with a smaller ID.

        The returned mask is indexed by entry and pre-trigger byte count.
        """
        unique_entries, inverse = distinct_rows(entries)
        entry_idx, prefix_len, ranks = self.corpus_order(unique_entries)
        entry_min_ids = min_by_group(inverse, doc_ids, len(unique_entries))
        substring_min_ids = np.full(
            (len(unique_entries), self.slack + 1), np.iinfo(np.int64).max
        )
        substring_min_ids[entry_idx, prefix_len] = min_by_group(
            ranks, entry_min_ids[entry_idx], len(ranks)
        )[ranks]
        return substring_min_ids[inverse] < doc_ids[:, None]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        """Return starts of windows whose first or last of ``slack + 2`` hashes is the minimum."""
        n_windows = len(data) - self.window + 1
        span = self.slack + 2
        if n_windows <= 0:
            return np.empty(0, np.int64)
        hashes = _sliding_view(data, "<u4") * _NGRAM_HASH_FACTOR
        rolling_min, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        rolling_min = rolling_min[:n_windows]
        return np.flatnonzero(
            (hashes[:n_windows] == rolling_min)
            | (hashes[span - 1 :][:n_windows] == rolling_min)
        )

    def _dictionary_ranks(
        self, dictionary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-phrase offsets and the dictionary's inverse suffix array that they index."""
        counts = dictionary[:, -1].astype(np.int64) + 1
        phrase_idx, prefix_len = expand_ranges(np.zeros_like(counts), counts)
        padded = np.pad(dictionary[:, :-1], ((0, 0), (0, self.slack)))
        suffixes = sliding_window_view(padded, self.length, axis=1)[
            phrase_idx, self.slack - prefix_len
        ]
        return sizes_to_offsets(counts), distinct(_as_strings(suffixes))[1]

    def _parse_ranks(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's inverse suffix array and each sorted suffix's rank at every depth."""
        suffixes = entries[:, self.slack : -2]
        suffix_array, inverse_suffix_array = distinct(_as_strings(suffixes))
        sorted_suffixes = suffixes[suffix_array]
        lcp = np.append(
            self.length, (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)
        )
        depths = self.length - np.arange(self.slack + 1)
        return inverse_suffix_array, np.cumsum(
            lcp[:, None] < depths, axis=0, dtype=np.int32
        )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start. Requires ``length >= 8``."""
    words = _sliding_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = splitmix64(hashes ^ words[offset:][starts])
    return hashes


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix's distinct rows in first-occurrence order, and the inverse indices."""
    n_rows, width = matrix.shape
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    encoded = pa.Array.from_buffers(
        pa.binary(width), n_rows, buffers
    ).dictionary_encode()
    rows = np.frombuffer(
        encoded.dictionary.buffers()[1], np.uint8, len(encoded.dictionary) * width
    )
    return rows.reshape(-1, width), encoded.indices.to_numpy()


def _sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
