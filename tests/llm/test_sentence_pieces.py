"""Tests for SentencePiece encoding and decoding against the library and an exhaustive search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.conftest import EDGE_CASE_IDS, EDGE_CASE_ROWS, collect_by_id
from townledger.llm import queries
from townledger.llm.corpus import resolve_tokenizer_path
from townledger.llm.piece_lattice import PieceLattice
from townledger.llm.sentence_pieces import decode_pieces, encode_pieces
from townledger.llm.words import to_code_points


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(1)
    pieces = sorted(
        {"a", "b"}
        | {"".join(rng.choices("abé", k=rng.randint(2, 4))) for _ in range(30)}
    )
    vocab = {piece: piece_id for piece_id, piece in enumerate(pieces, start=1)}
    scores = np.array([0, *(-rng.uniform(1, 9) for _ in pieces)])
    piece_scores = {"é": scores.min() - 10} | {
        piece: scores[piece_id] for piece, piece_id in vocab.items()
    }

    def get_best_score(word: str) -> float:
        prefixes = [
            word[:size]
            for size in range(1, len(word) + 1)
            if word[:size] in piece_scores
        ]
        return max(
            (
                piece_scores[prefix] + get_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(200)]
    code_points, offsets = to_code_points(pa.array(words))
    piece_ids, ends = PieceLattice(vocab, scores, 0, merges=False).segment(
        code_points, offsets
    )
    for word, path in zip(
        words, np.split(piece_ids, np.searchsorted(ends, offsets[1:-1])), strict=True
    ):
        tokens = [["é", *pieces][piece_id] for piece_id in path]
        assert "".join(tokens) == word
        assert sum(map(piece_scores.get, tokens)) == pytest.approx(get_best_score(word))


def test_edge_case_texts_match_library_ids_and_round_trip(corpus, model_path, library):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pieces, k=200)) for _ in range(100)]
    texts += ["".join(rng.choices("al s=-.\n", k=400)) for _ in range(30)]
    texts += [
        char * count + "x"
        for char in " a=.\t"
        for count in (1, 2, 3, 15, 16, 17, 33, 700)
    ]
    texts += ["", " ", "<s> </s> <0x41> <unk>", "𒀀 😀\x00߿ ﬁ", "trailing  "]
    encoded_df = encode_pieces(corpus(texts), model_path).cache()
    rows = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_pieces(encoded_df, model_path))
    encoded_df.unpersist()
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].ids, rows[doc_id].round_trip) == (
            library.encode(text),
            True,
        )
        assert decoded[doc_id].text == text


def test_decodes_null_special_and_invalid_ids(frame, model_path, library):
    hello_ids = library.encode("hello there")
    input_ids = [
        None,
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [None, 10**6, -1],
        [3 + 0xFF, *hello_ids],
    ]
    rows = collect_by_id(
        decode_pieces(
            frame("doc_id int, ids array<int>", enumerate(input_ids)), model_path
        )
    )
    sanitized_ids = [[], [], input_ids[2], input_ids[3], [0, 0, 0], input_ids[5]]
    assert [rows[doc_id].text for doc_id in range(6)] == [
        library.decode(ids) or "" for ids in sanitized_ids
    ]


def test_job_matches_library(spark, landing, sample, library):
    rows = collect_by_id(queries.piece_encodings(spark, landing))
    for doc_id, document in sample.items():
        ids = library.encode(document.text)
        assert tuple(rows[doc_id]) == (doc_id, len(ids), ids, True)


def test_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, corpus, model_path, library
):
    rows = encode_pieces(odd_docs, model_path).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_ROWS}
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    assert all(
        row.round_trip and row.ids == library.encode(texts[row.doc_id]) for row in rows
    )
    lossy_row = encode_pieces(corpus(["a▁b"]), model_path).first()
    assert (lossy_row.ids, lossy_row.round_trip) == (library.encode("a▁b"), False)
    assert encode_pieces(no_docs, model_path).collect() == []
