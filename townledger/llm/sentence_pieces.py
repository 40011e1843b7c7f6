"""Encoding and decoding with a unigram or BPE SentencePiece model.

The ``sentencepiece`` library is only used to load the model and normalise text. Segmentation uses
the batched Viterbi search in ``piece_lattice``, run once per distinct word on each worker.
The resulting token ids match the library's. No shuffle is required.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from townledger.llm.arrays import sizes_to_offsets, run_start_mask
from townledger.llm.corpus import broadcast_factory, select_texts, drop_null_ids
from townledger.llm.piece_lattice import PieceLattice
from townledger.llm.words import (
    WordCache,
    Words,
    from_byte_buffer,
    to_byte_buffer,
    to_code_points,
    slice_batches,
    slice_batch,
)

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_WORD_BATCH_BYTES = 1 << 18
_ID_BATCH_SIZE = 1 << 20


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and a ``round_trip`` success flag.

    Null or empty text produces no ids. Out-of-vocabulary characters use byte fallback if the model
    has byte pieces; otherwise each run of them becomes one unknown id. Ties go to the shorter
    piece. Decoding reproduces the text unless the encoding is lossy: because of unknown ids,
    normalisation, or a literal U+2581 in the text, which decodes as a space.

    Args:
        model_path: Path to a model without user-defined symbols. Only the driver reads the file.
    """
    model = PieceModel(Path(model_path).read_bytes())
    lattice = model.lattice()
    get_worker_state = broadcast_factory(
        docs.sparkSession,
        lambda: (model, WordCache(lambda words: model.encode(lattice, words))),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_model, cache = get_worker_state()
        for batch in slice_batches(batches):
            tokens, offsets = cache.tokens(worker_model.words(batch["text"]))
            ids = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
            round_trip = pc.equal(
                worker_model.decode(ids), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return select_texts(docs).mapInArrow(
        encode, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and token ``ids`` into ``doc_id`` and ``text``.

    Null lists are treated as empty. Control ids produce no output, null and out-of-range ids are
    treated as the unknown id, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    content = Path(model_path).read_bytes()
    get_model = broadcast_factory(encoded.sparkSession, lambda: PieceModel(content))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ID_BATCH_SIZE, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_model().decode(batch["ids"])}
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    rows = drop_null_ids(encoded).select(F.col("doc_id").cast("bigint"), ids)
    decoded = rows.mapInArrow(decode, "doc_id bigint, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class PieceModel:
    """A loaded SentencePiece model, with the pre- and post-processing for segmentation."""

    def __init__(self, content: bytes):
        self._file = processor = SentencePieceProcessor(model_proto=content)
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._spellings = pa.array(
            map(self._spelling, range(len(processor))), pa.binary()
        )
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        pieces = map(processor.id_to_piece, range(len(processor)))
        self._has_prefix = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARKER) for piece in pieces]
        )

    def lattice(self) -> PieceLattice:
        """Build the segmentation lattice from the model's non-special pieces."""
        processor = self._file
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab):
            raise ValueError("the model has pieces that span several words")
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        # BPE scores are integer merge ranks; unigram scores are log probabilities.
        return PieceLattice(
            vocab, scores, self._unknown, merges=bool((scores % 1 == 0).all())
        )

    def words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them into words before each run of spaces."""
        normalised = [
            self._file.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, text_offsets = to_byte_buffer(pa.array(normalised, pa.binary()))
        marker = _SPACE_MARKER.encode()
        space_offsets = np.flatnonzero(data == marker[0])
        for i in range(1, len(marker)):
            space_offsets = space_offsets[data[space_offsets + i] == marker[i]]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[space_offsets] = True
        is_word_start[space_offsets + len(marker)] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return Words.of(
            from_byte_buffer(data, word_offsets), word_offsets[:-1], text_offsets
        )

    def encode(self, lattice: PieceLattice, words: pa.Array) -> pa.ListArray:
        """Encode each normalised word as a list of token ids."""
        batches = slice_batch(pa.record_batch({"text": words}), _WORD_BATCH_BYTES)
        return pa.concat_arrays(
            [self._encode_some(lattice, batch["text"]) for batch in batches]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, piece_offsets = to_byte_buffer(self._spellings.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        # The first non-empty piece may start with the dummy prefix space added during encoding.
        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        prefix_offsets = starts[
            self._has_prefix[ids[np.searchsorted(piece_offsets, starts, "right") - 1]]
        ]
        return from_byte_buffer(
            np.delete(data, prefix_offsets),
            text_offsets - np.searchsorted(prefix_offsets, text_offsets),
        )

    def _encode_some(self, lattice: PieceLattice, words: pa.Array) -> pa.ListArray:
        code_points, word_offsets = to_code_points(words)
        ids, ends = lattice.segment(code_points, word_offsets)
        is_unknown = ids == self._unknown
        repeat_counts = np.ones(len(ids), np.int64)
        if self._byte_ids[0] == self._unknown:
            word_indices = np.searchsorted(word_offsets, ends, "right")
            repeat_counts[
                is_unknown & ~run_start_mask(is_unknown) & ~run_start_mask(word_indices)
            ] = 0
            ids = np.repeat(ids, repeat_counts)
        else:
            oov_code_points = code_points[ends[is_unknown]]
            repeat_counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], oov_code_points, "right"
            )
            ids = np.repeat(ids, repeat_counts)
            utf8_bytes = np.frombuffer(
                oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self._unknown] = self._byte_ids[utf8_bytes]
        offsets = sizes_to_offsets(repeat_counts)[np.searchsorted(ends, word_offsets)]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._file.id_to_piece(piece_id)
        if self._file.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._file.is_control(piece_id) or self._file.is_unknown(piece_id):
            return self._file.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARKER, " ").encode()
