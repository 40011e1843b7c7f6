"""Licence scanning with a positional index of rare terms.

A first pass computes the document frequency of each template term. Each template is then indexed
by its terms with the highest inverse document frequency, along with their positions. Each posting
of such a term gives a candidate start position for the template. Candidates supported by two
postings are checked for the key phrases and compared with the full template.

Each template indexes two more terms than a match may omit, so the index has no false negatives.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.llm.arrays import (
    run_start_mask,
    build_struct_lists,
    offsets_to_segment_ids,
)
from townledger.llm.corpus import select_texts
from townledger.llm.license_templates import LICENSE_NAMES, TEMPLATES, LicenseTemplate
from townledger.llm.words import Words, slice_batches

# Maximum distance that insertions or deletions may shift a word from its template position.
MAX_POSITION_DRIFT = 3
# The score of a text that names a licence but matches no template.
NAME_SCORE = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_POSITION_BATCH_SIZE = 50_000
_FINDINGS_SCHEMA = (
    "doc_id bigint, n_words bigint, names array<struct<label:string,start:bigint>>,"
    " notices array<struct<label:string,start:bigint,end:bigint,score:double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect licence names and notices in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A notice matches when at least ``min_coverage`` of its words are within ``MAX_POSITION_DRIFT``
    of their expected positions and all its key phrases match exactly in that region. A text
    without words has no findings and scores 0.

    Returns:
        One row per input row with ``doc_id``; ``n_words``; ``names``, the ``label`` and ``start``
        word offset of each name match; ``notices``, the best match per template (earliest on a
        tie), with ``label``, ``start``, exclusive ``end`` and coverage as ``score``; the sorted
        ``labels`` from both; and the highest ``score``.
    """
    texts_df = select_texts(docs)
    phrases = [
        *names,
        *(
            text
            for template in templates
            for text in (template.text, *template.key_phrases)
        ),
    ]
    terms = sorted({word for phrase in phrases for word in _words(phrase)})
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    frequencies = _document_frequencies(texts_df, terms)

    def encode_phrase(phrase: str) -> np.ndarray:
        return np.array([term_to_id[word] for word in _words(phrase)])

    def encode_template(template: LicenseTemplate) -> _EncodedTemplate:
        term_ids = encode_phrase(template.text)
        min_matched_words = max(1, ceil(min_coverage * len(term_ids) - 1e-9))
        rarest_positions = np.argsort(frequencies[term_ids], kind="stable")[
            : len(term_ids) - min_matched_words + 2
        ]
        key_phrases = [encode_phrase(phrase) for phrase in template.key_phrases]
        return _EncodedTemplate(
            template.label, term_ids, min_matched_words, rarest_positions, key_phrases
        )

    encoded_names = [(label, encode_phrase(phrase)) for phrase, label in names.items()]
    findings_df = texts_df.mapInArrow(
        partial(
            _scan_batches,
            terms,
            encoded_names,
            [encode_template(template) for template in templates],
        ),
        _FINDINGS_SCHEMA,
    )
    name_score = F.when(F.size("names") > 0, NAME_SCORE).otherwise(0.0)
    return findings_df.withColumns(
        {
            "labels": F.sort_array(F.array_union("names.label", "notices.label")),
            "score": F.greatest(F.array_max("notices.score"), name_score),
        }
    )


def _words(phrase: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", phrase.encode().lower())


def _document_frequencies(texts_df: DataFrame, terms: list[bytes]) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for batch in slice_batches(batches):
            index = _PositionalIndex(batch["text"], terms, gap=1)
            totals += [
                run_start_mask(index.row(index.places(term_id))).sum()
                for term_id in range(len(terms))
            ]
        yield pa.record_batch({"term": np.arange(len(terms)), "docs": totals})

    counts_df = (
        texts_df.mapInArrow(count_docs_per_term, "term bigint, docs bigint")
        .groupBy("term")
        .sum("docs")
    )
    frequencies = dict(counts_df.collect())
    return np.array([frequencies.get(term_id, 0) for term_id in range(len(terms))])


class _PositionalIndex:
    """A positional index of licence terms over a batch of texts joined with ``gap`` padding."""

    def __init__(self, texts: pa.Array, terms: list[bytes], gap: int):
        words = Words.split(texts, _SEPARATORS, lower=True)
        term_ids = pc.index_in(
            words.vocabulary, pa.array(terms, pa.binary())
        ).fill_null(-1)
        self.sizes = np.diff(words.bounds)
        self.origins = words.bounds[:-1] + gap * np.arange(1, len(texts) + 1)
        self.terms = np.full(len(words.ids) + gap * (len(texts) + 1), -1, np.int32)
        positions = np.arange(len(words.ids)) + gap * (
            offsets_to_segment_ids(words.bounds) + 1
        )
        self.terms[positions] = term_ids.to_numpy()[words.ids]
        hits = np.flatnonzero(self.terms >= 0)
        self._postings = hits[np.argsort(self.terms[hits], kind="stable")]
        self._bounds = np.searchsorted(
            self.terms[self._postings], np.arange(len(terms) + 1)
        )

    def places(self, term_id: int) -> np.ndarray:
        return self._postings[self._bounds[term_id] : self._bounds[term_id + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        starts = self.places(terms[0])
        for offset, term_id in enumerate(terms):
            starts = starts[self.terms[starts + offset] == term_id]
        return starts

    def row(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.origins, positions, "right") - 1


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as term IDs. ``rarest`` holds the positions of its indexed terms."""

    label: str
    words: np.ndarray
    needed: int
    rarest: np.ndarray
    key_phrases: list[np.ndarray]

    def best_matches(self, index: _PositionalIndex) -> np.ndarray:
        """Return the start, end and matched word count of the best match in each matching text."""
        candidates = self._agreed_origins(index)
        for phrase in self.key_phrases if len(candidates) else []:
            starts = index.phrase(phrase)
            max_starts = candidates + len(self.words) + MAX_POSITION_DRIFT - len(phrase)
            hit_counts = starts.searchsorted(max_starts, "right") - starts.searchsorted(
                candidates - MAX_POSITION_DRIFT
            )
            candidates = candidates[hit_counts > 0]
        chunks = np.array_split(candidates, len(candidates) // _POSITION_BATCH_SIZE + 1)
        matches = np.concatenate([self._compare(index, chunk) for chunk in chunks])
        row_ids = index.row(matches[:, 0])
        order = np.lexsort((-matches[:, 2], row_ids))
        return matches[order[run_start_mask(row_ids[order])]]

    def _agreed_origins(self, index: _PositionalIndex) -> np.ndarray:
        postings = [index.places(self.words[offset]) - offset for offset in self.rarest]
        candidates = np.sort(np.concatenate(postings))
        if self.needed > 1:
            candidates = candidates[:-1][np.diff(candidates) <= 2 * MAX_POSITION_DRIFT]
        expanded = np.sort(
            (
                candidates[:, None]
                + np.arange(-MAX_POSITION_DRIFT, MAX_POSITION_DRIFT + 1)
            ).ravel()
        )
        return expanded[run_start_mask(expanded)]

    def _compare(self, index: _PositionalIndex, candidates: np.ndarray) -> np.ndarray:
        size = len(self.words)
        windows = sliding_window_view(index.terms, size + 2 * MAX_POSITION_DRIFT)[
            candidates - MAX_POSITION_DRIFT
        ]
        template_matched = np.zeros((len(candidates), size), bool)
        window_matched = np.zeros(windows.shape, bool)
        for shift in range(2 * MAX_POSITION_DRIFT + 1):
            is_match = windows[:, shift : shift + size] == self.words
            template_matched |= is_match
            window_matched[:, shift : shift + size] |= is_match
        starts = candidates - MAX_POSITION_DRIFT + window_matched.argmax(axis=1)
        ends = (
            candidates
            + size
            + MAX_POSITION_DRIFT
            - window_matched[:, ::-1].argmax(axis=1)
        )
        matches = np.stack([starts, ends, template_matched.sum(axis=1)], axis=1)
        return matches[matches[:, 2] >= self.needed]


def _scan_batches(
    terms: list[bytes],
    names: list[tuple[str, np.ndarray]],
    notices: list[_EncodedTemplate],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gap = (
        max((len(notice.words) for notice in notices), default=0)
        + 2 * MAX_POSITION_DRIFT
        + 1
    )
    for batch in slice_batches(batches):
        index = _PositionalIndex(batch["text"], terms, gap)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": index.sizes,
                "names": _find_names(index, names),
                "notices": _find_notices(index, notices),
            }
        )


def _find_names(
    index: _PositionalIndex, names: list[tuple[str, np.ndarray]]
) -> pa.ListArray:
    matches = [index.phrase(phrase) for _, phrase in names]
    name_ids = np.repeat(np.arange(len(names)), list(map(len, matches)))
    starts = np.concatenate([np.empty(0, np.int64), *matches])
    row_ids = index.row(starts)
    labels = pa.array([label for label, _ in names], pa.string()).take(name_ids)
    return build_struct_lists(
        row_ids, len(index.sizes), label=labels, start=starts - index.origins[row_ids]
    )


def _find_notices(
    index: _PositionalIndex, notices: list[_EncodedTemplate]
) -> pa.ListArray:
    matches = [notice.best_matches(index) for notice in notices]
    notice_ids = np.repeat(np.arange(len(notices)), list(map(len, matches)))
    starts, ends, matched_word_counts = np.concatenate(
        [np.empty((0, 3), np.int64), *matches]
    ).T
    row_ids = index.row(starts)
    return build_struct_lists(
        row_ids,
        len(index.sizes),
        label=pa.array([notice.label for notice in notices], pa.string()).take(
            notice_ids
        ),
        start=starts - index.origins[row_ids],
        end=ends - index.origins[row_ids],
        score=matched_word_counts
        / np.array([len(notice.words) for notice in notices], np.int64)[notice_ids],
    )
