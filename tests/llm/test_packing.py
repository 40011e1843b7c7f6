"""Tests for harmonic bin packing, using whole-document tokenization as the reference."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import EDGE_CASE_IDS, generate_text
from townledger.llm import packing, queries
from townledger.llm.corpus import resolve_tokenizer_path
from townledger.llm.packing import (
    chunk_documents,
    pack_chunks,
    compute_chunk_lengths,
    build_sequences,
)

WORD_TOKENIZER = queries.PACKING_TOKENIZER


def expected_token_ids(texts: list, name: str = WORD_TOKENIZER) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4") for ids in encoded]


def group_contiguous_pieces(chunks: list, key_col: str, offset_col: str) -> dict:
    """Group chunks by key in offset order, asserting that there are no gaps or overlaps."""
    grouped = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == sum(prev.length for prev in grouped[chunk[key_col]])
        grouped[chunk[key_col]].append(chunk)
    return grouped


def test_chunks_are_split_only_to_reduce_padding():
    assert compute_chunk_lengths(8792, 4096, 1) == [4096, 4096, 600]
    assert compute_chunk_lengths(600, 4096, 0.02) == [585, 15]
    assert compute_chunk_lengths(675, 4096, 0.02) == [675]
    assert all(
        sum(compute_chunk_lengths(size, 64, 0)) == size for size in range(1, 300)
    )


def test_size_class_packs_fixed_number_of_chunks_per_sequence(frame):
    lengths = [60, 51] + [34, 50, 40, 45, 36] + [26, 33, 30] + [3]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    packed = pack_chunks(
        frame("doc_id bigint, start bigint, length bigint", rows), 100
    ).collect()
    sequences = group_contiguous_pieces(packed, "sequence_id", "offset").values()
    packed_lengths = sorted([chunk.length for chunk in chunks] for chunks in sequences)
    assert packed_lengths == [[26, 33, 30], [34, 50], [36, 3], [40, 45], [51], [60]]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_token_exactly_once(corpus, monkeypatch, name, by_word):
    monkeypatch.setattr(packing, "SEQUENCES_PER_SHARD", 20)
    texts = [generate_text(seed, seed * 3) for seed in range(40)]
    texts += [None, "It's  é ́ ΣΑΣ x\n\n12.5", "a<|endoftext|> b", "  \x1c"]
    packed_df = pack_chunks(
        chunk_documents(
            corpus(texts), resolve_tokenizer_path(name), 2, 64, by_word=by_word
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 0, 64).collect()
    }
    chunks_by_doc = group_contiguous_pieces(packed_df.collect(), "doc_id", "start")
    for doc_id, expected in enumerate(expected_token_ids(texts, name)):
        chunk_bytes = [
            sequences[chunk.sequence_id].ids[
                4 * chunk.offset : 4 * (chunk.offset + chunk.length)
            ]
            for chunk in chunks_by_doc[doc_id]
        ]
        assert b"".join(chunk_bytes) == expected.tobytes()
    assert all(
        row.ids[4 * sum(row.lengths) :].strip(b"\0") == b""
        for row in sequences.values()
    )
    assert {len(row.ids) for row in sequences.values()} == {256}


def test_query_packs_all_documents_with_little_padding(spark, landing, sample):
    chunks = queries.packed_pieces(spark, landing).collect()
    chunks_by_doc = group_contiguous_pieces(chunks, "doc_id", "start")
    for doc_id, token_ids in zip(
        sample, expected_token_ids([row.text for row in sample.values()]), strict=True
    ):
        assert sum(chunk.length for chunk in chunks_by_doc[doc_id]) == len(token_ids)
        for chunk in chunks_by_doc[doc_id]:
            checksum = zlib.crc32(token_ids[chunk.start : chunk.start + chunk.length])
            assert (chunk.ids_crc32, chunk.doc_tokens) == (checksum, len(token_ids))
    sequences = group_contiguous_pieces(chunks, "sequence_id", "offset").values()
    lengths = [sum(chunk.length for chunk in sequence) for sequence in sequences]
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)


def test_handles_edge_cases(odd_docs, no_docs):
    chunks = queries.packing_layout(odd_docs).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == EDGE_CASE_IDS
    assert {chunk.doc_id for chunk in chunks if chunk.doc_tokens == 1} == {1, 2, 3}
    assert sorted(chunks) == sorted(
        queries.packing_layout(odd_docs.repartition(3)).collect()
    )
    assert queries.packing_layout(no_docs).collect() == []
