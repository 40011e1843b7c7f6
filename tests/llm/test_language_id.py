"""Tests for language identification and span labeling."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.conftest import (
    EDGE_CASE_IDS,
    collect_by_id,
    collect_sorted_ids,
    generate_text,
)
from townledger.llm import queries
from townledger.llm.arrays import sizes_to_offsets
from townledger.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    filter_by_language_score,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu re", "bb": "thr gst ach wyn og", "cc": "да по ми жу ре"}


def test_viterbi_finds_optimal_paths():
    rng = np.random.default_rng(1)
    offsets = sizes_to_offsets(rng.integers(0, 7, 60))
    scores = rng.normal(size=(3, offsets[-1])) * 2

    def score_path(start: int, path) -> float:
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[state, pos] for pos, state in enumerate(path, start))
            - 1.5 * switches
        )

    decoded = viterbi_decode(scores, offsets, 1.5)
    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(start, decoded[start:stop]) == pytest.approx(best_score)


def test_multilingual_texts_are_split_into_spans(frame, corpus):
    train_rows = [
        (i, generate_text(i, 500, syllables), lang)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    model = fit_language_model(
        frame("doc_id bigint, text string, lang string", train_rows)
    )
    aa, bb, cc = (
        generate_text(9, size, SYLLABLES[lang]) + " "
        for lang, size in zip(SYLLABLES, (20, 60, 9))
    )
    docs = corpus(
        [f" {cc}{aa}{bb}", f"{aa}og {aa}", f"{aa}да {aa}", "漢字 漢字", "12 + 3"]
    )
    rows = collect_by_id(model.identify(docs))
    offsets = np.cumsum([0, 1 + len(cc), len(aa), len(bb)]).tolist()
    assert list(map(tuple, rows[0].spans)) == list(
        zip(offsets, offsets[1:], ["cc", "aa", "bb"])
    )
    assert rows[0].lang_pred == "bb" and 0.6 < rows[0].score < 0.85
    assert [span.lang for span in rows[1].spans] == ["aa"]
    assert [span.lang for span in rows[2].spans] == ["aa", "cc", "aa"]
    assert (rows[3].lang_pred, rows[3].score) == ("aa", 0)
    assert rows[4][1:] == ("und", 0, [])
    assert collect_sorted_ids(filter_by_language_score(docs, model)) == [0, 1, 2]


def test_held_out_accuracy(spark, landing, sample):
    rows = queries.predicted_languages(spark, landing).collect()
    assert len(rows) == len(sample) and all(0 <= row.score <= 1 for row in rows)
    ids_with_letters = {
        doc_id
        for doc_id, document in sample.items()
        if any(map(str.isalpha, document.text))
    }
    assert {row.doc_id for row in rows if row.lang_pred != "und"} == ids_with_letters
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in ids_with_letters
    ]
    assert (
        np.mean([row.lang_pred == sample[row.doc_id].lang for row in held_out_rows])
        >= 0.98
    )


def test_handles_edge_cases(odd_docs, no_docs):
    trained_model = fit_language_model(odd_docs)
    untrained_model = fit_language_model(no_docs)
    rows = trained_model.identify(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    assert sorted(row.doc_id for row in rows if row.lang_pred == "und") == [1, 2, 3, 9]
    assert {row.lang_pred for row in untrained_model.identify(odd_docs).collect()} == {
        "und"
    }
    for model in (trained_model, untrained_model):
        filtered_df = filter_by_language_score(odd_docs, model)
        assert filtered_df.dtypes == odd_docs.dtypes and collect_sorted_ids(
            filtered_df
        ) == [-8, 4, 4, 5, 7]
    assert filter_by_language_score(no_docs, trained_model).collect() == []
