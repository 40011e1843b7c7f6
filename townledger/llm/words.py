"""Convert text batches to bytes, words and code points without a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townledger.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    release_memory,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 3 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Apply ``slice_batch`` to all of a task's batches, releasing unused memory before and after."""
    release_memory(garbage=True)
    for batch in batches:
        yield from slice_batch(batch, target_size, column)
    release_memory()


def slice_batch(
    batch: pa.RecordBatch, target_size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice a batch evenly, exceeding ``target_size`` bytes or list items by at most one row."""
    values = batch[column]
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    slice_ids = offsets[:-1] * -(-offsets[-1] // target_size) // max(offsets[-1], 1)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets delimiting each text."""
    data, offsets = to_byte_buffer(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        segment_sums(~is_continuation_byte(data), offsets)
    )


def translate_bytes(data: np.ndarray, table: Iterable[int]) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(bytes(table)), np.uint8)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        ids: The ``vocabulary`` index of each word occurrence, in text order.
        starts: The byte offset of each word occurrence within the batch.
        bounds: The offsets delimiting each text in ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts on ASCII ``separators``, optionally lowercasing ASCII letters first."""
        data, offsets = to_byte_buffer(pc.ascii_lower(texts) if lower else texts)
        is_word_byte = translate_bytes(
            data, (byte not in separators for byte in range(256))
        ).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls.of(
            from_byte_buffer(data[is_word_byte], sizes_to_offsets(lengths)),
            starts,
            offsets,
        )

    @classmethod
    def of(
        cls, words: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Dictionary-encode ``words`` and assign them to texts by their byte offsets."""
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), starts, bounds)


class WordCache:
    """Cache of token ids by word, so that frequent words are tokenized only once."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 64 << 20
    ):
        """``encode`` returns a list of int32 token ids per word; ``capacity`` is in bytes."""
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        token_lists = self._lookup(words.vocabulary).take(words.ids)
        return token_lists.flatten().to_numpy(), token_lists.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _lookup(self, vocabulary: pa.Array) -> pa.ListArray:
        words, tokens = self._words, self._tokens
        # Evict the newer half, since frequent words tend to be cached first.
        while words.nbytes + tokens.nbytes > self._capacity:
            words, tokens = words[: len(words) // 2], tokens[: len(words) // 2]
        vocab_indices = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = vocabulary.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(words) + np.arange(len(cache_misses))
            tokens = pa.concat_arrays([tokens, self._encode(cache_misses)])
            words = pa.concat_arrays([words, cache_misses])
        self._words, self._tokens = words, tokens
        return tokens.take(cache_indices)
