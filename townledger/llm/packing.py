"""Pack tokenized documents into training sequences using harmonic bin packing.

A chunk belongs to size class ``k`` if ``k`` chunks of its length fit in a sequence but ``k + 1`` do
not. A sequence of that class holds exactly ``k`` chunks, in any combination (Lee and Lee, "A simple
on-line bin-packing algorithm", 1985). Corpus shards can therefore be packed independently.

Plain harmonic packing can leave up to half of a sequence as padding. Here, a chunk that would need
too much padding is split to fill a slot of the next class, and the remainder is handled the same
way.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from townledger.llm.arrays import sizes_to_offsets, run_start_mask, expand_ranges
from townledger.llm.corpus import assign_shards, broadcast_factory, store, select_texts
from townledger.llm.words import (
    WHITE_SPACE,
    WordCache,
    Words,
    from_byte_buffer,
    slice_batches,
)

SEQUENCES_PER_SHARD = 2048

_WORD_BATCH_SIZE = 2000
_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    by_word: bool = True,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split into chunks for ``pack_chunks``.

    Every token belongs to exactly one chunk. A null or empty text yields only the EOS token.
    Duplicate rows are each tokenized and packed.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        max_padding: Maximum padding a document may cause, as a fraction of its token count, before
            it is split again. With 1, only documents longer than ``capacity`` are split.
        by_word: Tokenize each distinct word once. This is exact, and many times faster, for
            tokenizers that split on whitespace and discard it. Disable it for any other tokenizer.

    Returns:
        One row per chunk, with ``doc_id``, the chunk's ``start`` and ``length`` in tokens, the
        document's token count ``doc_tokens``, and the token ``ids`` as little-endian int32 values.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_cache = broadcast_factory(
        docs.sparkSession,
        lambda: WordCache(partial(_encode, Tokenizer.from_str(tokenizer_json))),
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], WHITE_SPACE if by_word else b"")
            tokens, doc_offsets = get_cache().tokens(words)
            tokens, doc_sizes = (
                np.insert(tokens, doc_offsets[1:], eos_id),
                np.diff(doc_offsets) + 1,
            )
            lengths_by_doc = [
                compute_chunk_lengths(size, capacity, max_padding)
                for size in doc_sizes.tolist()
            ]
            row_idx = np.repeat(
                np.arange(len(lengths_by_doc)), list(map(len, lengths_by_doc))
            )
            lengths = np.fromiter(chain.from_iterable(lengths_by_doc), np.int64)
            chunk_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": chunk_offsets[:-1] - sizes_to_offsets(doc_sizes)[row_idx],
                    "length": lengths,
                    "doc_tokens": doc_sizes[row_idx],
                    "ids": from_byte_buffer(
                        tokens.astype("<i4", copy=False), chunk_offsets * 4
                    ),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA)


def compute_chunk_lengths(tokens: int, capacity: int, max_padding: float) -> list[int]:
    """Return the chunk lengths for a document with the given token count."""
    n_full_chunks, remainder = divmod(tokens, capacity)
    lengths = [capacity] * n_full_chunks
    while remainder:
        chunks_per_sequence = capacity // remainder
        within_padding_limit = (
            capacity // chunks_per_sequence - remainder <= max_padding * tokens
        )
        lengths.append(
            remainder if within_padding_limit else capacity // (chunks_per_sequence + 1)
        )
        remainder -= lengths[-1]
    return lengths


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``; other columns are
    passed through. Chunks in a size class are ordered by ``doc_id`` and ``start``, so the result is
    independent of partitioning unless so many chunks share both values that they span multiple
    shards. Leftover chunks that do not fill a sequence of their class are packed together.
    """
    stored_df = store(chunks.drop("sequence_id", "offset"))
    tokens_per_shard = SEQUENCES_PER_SHARD * capacity
    sharded_df, _ = assign_shards(
        stored_df, "sequence_id", ["doc_id", "start"], F.col("length"), tokens_per_shard
    )
    # Each shard assigns sequence IDs starting from its shard ID shifted into the high 32 bits.
    sharded_df = sharded_df.withColumn("sequence_id", F.shiftleft("sequence_id", 32))
    return sharded_df.groupBy("sequence_id").applyInArrow(
        lambda shard: _pack_shard(shard, capacity),
        StructType(list(sharded_df.schema)).add("offset", "long"),
    )


def build_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return token ``ids`` padded to ``capacity`` and chunk ``lengths`` per ``sequence_id``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _encode(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
    tokens = []
    counts = []
    for start in range(0, len(texts), _WORD_BATCH_SIZE):
        batch = texts[start : start + _WORD_BATCH_SIZE].tolist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        tokens.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    offsets = sizes_to_offsets(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(tokens))


def _pack_shard(chunks: pa.Table, capacity: int) -> pa.Table:
    size_classes = capacity // chunks["length"].to_numpy()
    order = np.lexsort(
        (chunks["start"].to_numpy(), chunks["doc_id"].to_numpy(), size_classes)
    )
    size_classes = size_classes[order]
    lengths = chunks["length"].to_numpy()[order]
    class_counts = np.diff(
        np.flatnonzero(run_start_mask(size_classes)), append=len(size_classes)
    )
    class_idx, rank = expand_ranges(np.zeros_like(class_counts), class_counts)
    in_full_bin = rank // size_classes < class_counts[class_idx] // size_classes
    bins = np.cumsum(in_full_bin & (rank % size_classes == 0)) - 1
    bins[~in_full_bin] = (
        bins[-1] + 1 + _assign_best_fit_bins(lengths[~in_full_bin], capacity)
    )

    bin_order = np.argsort(bins, kind="stable")
    bins = bins[bin_order]
    offsets = sizes_to_offsets(lengths[bin_order])[:-1]
    packed = chunks.drop_columns("sequence_id").take(order[bin_order])
    packed = packed.append_column(
        "sequence_id", [chunks["sequence_id"][0].as_py() + bins]
    )
    return packed.append_column(
        "offset", [offsets - offsets[run_start_mask(bins)][bins]]
    )


def _assign_best_fit_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length to the fullest bin that can hold it and return the bin IDs."""
    bins, open_bins = [], []
    for length in lengths.tolist():
        idx = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - length, bin_id))
        bins.append(bin_id)
    return np.array(bins, np.int64)
