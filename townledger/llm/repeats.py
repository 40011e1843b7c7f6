"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

Documents are shuffled once into blocks of a few megabytes, which are then read in three passes.

1. Each block counts its triggers, and the counts are aggregated to find those that repeat in the
   corpus. Phrases ending in a unique trigger, the majority in typical text, cannot be duplicates.
2. Each block sends the deduplicated dictionary entries of its candidate phrases to their trigger's
   bucket. The bucket sorts its substrings in corpus order (see ``prefix_free``), making equal ones
   adjacent, and flags those that also occur under a smaller id. Hot triggers, which are too
   frequent for one bucket, are partitioned across all buckets by substring to avoid skew.
3. Each block applies the flags to every occurrence in its parse and removes the duplicate bytes.

Hashes are only used to route phrases. Substring equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townledger.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    distinct,
    min_by_group,
    build_struct_lists,
    release_memory,
)
from townledger.llm.corpus import assign_shards, count_shards, select_texts
from townledger.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    build_message_table,
    receive_messages,
)
from townledger.llm.prefix_free import (
    Parse,
    PrefixFreeParser,
    distinct_rows,
    hash_substrings,
)
from townledger.llm.words import from_byte_buffer, to_byte_buffer, is_continuation_byte

BLOCK_BYTES = 4 << 20
COMMON_TRIGGER = 20_000

_PHRASES_AT_A_TIME = 1 << 17
_ENTRIES_AT_A_TIME = 1 << 14
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def cut_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Texts
    shorter than ``length``, including null and empty ones, are left intact. So are substrings that
    repeat only within a document, or only between rows that share an id.

    Args:
        whole_characters: Extend spans to UTF-8 character boundaries so the remaining text is valid.

    Returns:
        Per row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets (``start``
        and exclusive ``end``), the ``kept`` bytes, and the input's other columns as ``others``.
    """
    passthrough = F.struct(*(_column(name) for name in docs.columns if name != "text"))
    texts = select_texts(docs, passthrough.alias("others"))
    parser = PrefixFreeParser(length)
    size = F.octet_length("text").cast("bigint") + length
    texts, n_blocks = assign_shards(
        texts, "block", ["doc_id", "text"], size, block_bytes
    )
    search = _DuplicateSpanSearch(parser, Route.to(n_blocks), COMMON_TRIGGER)
    blocks = texts.groupBy("block")
    deliver = search.route.deliver

    trigger_counts = deliver(
        blocks.applyInArrow(lambda key, rows: search.count(key, rows), MESSAGE_SCHEMA)
    )
    repeated_triggers = deliver(
        trigger_counts.groupBy("address").applyInArrow(
            lambda key, rows: search.share(key, rows), MESSAGE_SCHEMA
        )
    )
    entries = deliver(
        blocks.cogroup(repeated_triggers.groupBy("address")).applyInArrow(
            lambda key, rows, messages: search.describe(key, rows, messages),
            MESSAGE_SCHEMA,
        )
    )
    duplicate_flags = deliver(
        entries.groupBy("address").applyInArrow(
            lambda key, rows: search.order(key, rows), MESSAGE_SCHEMA
        )
    )
    responses = repeated_triggers.withColumn("answer", F.lit(False)).union(
        duplicate_flags.withColumn("answer", F.lit(True))
    )
    return blocks.cogroup(responses.groupBy("address")).applyInArrow(
        lambda rows, messages: search.cut(rows, messages, whole_characters),
        StructType.fromDDL(_RESULT_SCHEMA).add(texts.schema["others"]),
    )


def deduplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove duplicate spans from ``docs`` with ``cut_duplicate_spans`` and update ``n_chars``.

    Documents that deduplication leaves empty or all whitespace are dropped. Null text becomes empty.
    """
    text = F.col("kept").cast("string")
    deduplicated = cut_duplicate_spans(docs, length, whole_characters=True)
    columns = {name: F.col("others")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        char_count = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("spans") > 0, char_count).otherwise(
            columns["n_chars"]
        )
    remaining = deduplicated.filter((F.size("spans") == 0) | text.rlike(r"\S"))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


class _Dictionary(NamedTuple):
    """A dictionary-encoded chunk of a block's parse; ``numbers`` indexes into ``entries``."""

    parse: Parse
    numbers: np.ndarray
    entries: np.ndarray
    first_ids: np.ndarray
    buckets: np.ndarray


class _Block:
    """A block's documents, sorted so that their order is deterministic after a shuffle."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].to_numpy()
        self.data, self.bounds = to_byte_buffer(self.rows["text"])


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Executor-side steps of the duplicate span search, listed in execution order."""

    parser: PrefixFreeParser
    route: Route
    common: int

    def count(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Count a block's triggers and send each count to the trigger's bucket."""
        release_memory()
        data, offsets = to_byte_buffer(rows["text"])
        fingerprints = np.sort(
            self._fingerprints(data, self.parser.parse(data, offsets))
        )
        run_starts = np.flatnonzero(run_start_mask(fingerprints))
        counts = np.diff(run_starts, append=len(fingerprints))
        return self.route.send(
            key[0].as_py(),
            fingerprints[run_starts] >> 32,
            fingerprints[run_starts],
            counts,
        )

    def share(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Sum a bucket's counts and send repeated triggers to their blocks, flagging hot ones."""
        block_ids, fingerprints, counts = receive_messages(messages)
        _, group_ids = distinct(fingerprints)
        totals = np.bincount(group_ids, counts)[group_ids]
        repeated_indices = np.flatnonzero(totals > 1)
        is_hot = totals[repeated_indices] > self.common
        return self.route.send(
            key[0].as_py(),
            block_ids[repeated_indices],
            fingerprints[repeated_indices],
            is_hot,
        )

    def describe(
        self, key: tuple, rows: pa.Table, repeated_triggers: pa.Table
    ) -> pa.Table:
        """Send a block's dictionary entries to their buckets, each with its minimum document id."""
        chunks = [
            (chunk.buckets, chunk.entries, chunk.first_ids)
            for chunk in self._dictionaries(_Block(rows), repeated_triggers)
        ]
        if not chunks:
            return build_message_table([], 0, [])
        return self.route.send(
            key[0].as_py(), *map(np.concatenate, zip(*chunks, strict=True))
        )

    def order(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Reply to each entry in a bucket with a bitmask of substrings seen under a smaller id."""
        block_ids, entries, doc_ids = receive_messages(messages)
        trigger_offsets = np.arange(len(entries)) * entries.shape[1] + self.parser.slack
        n_shards = count_shards(len(entries), _ENTRIES_AT_A_TIME)
        shard_ids = (
            hash_substrings(entries.ravel(), trigger_offsets, self.parser.window)
            % (1 << 32)
            % n_shards
        )
        seen = np.zeros((len(entries), self.parser.slack + 1), bool)
        for shard_id in range(n_shards):
            if len(indices := np.flatnonzero(shard_ids == shard_id)):
                seen[indices] = self.parser.seen_earlier(
                    entries[indices], doc_ids[indices]
                )
        return self.route.send(key[0].as_py(), block_ids, np.packbits(seen, axis=1))

    def cut(
        self, rows: pa.Table, responses: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove a block's substrings that occur under a smaller id, in this block or another."""
        block = _Block(rows)
        starts, ends = self._spans(
            block, self._repeated(block, responses), whole_characters
        )
        row_ids = np.searchsorted(block.bounds, starts, "right") - 1
        run_lengths = np.diff(
            np.stack([starts, ends], 1).ravel(), prepend=0, append=len(block.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        sizes = np.diff(block.bounds)
        doc_starts = block.bounds[row_ids]
        removed_bytes = np.bincount(row_ids, ends - starts, len(sizes)).astype(np.int64)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": sizes,
                "spans": build_struct_lists(
                    row_ids,
                    len(sizes),
                    start=starts - doc_starts,
                    end=ends - doc_starts,
                ),
                "kept": from_byte_buffer(
                    block.data[keep_mask], sizes_to_offsets(sizes - removed_bytes)
                ),
                "others": block.rows["others"],
            }
        )

    def _fingerprints(self, data: np.ndarray, parse: Parse) -> np.ndarray:
        """Return each trigger's fingerprint: the bucket id in the high bits, then a 32-bit hash."""
        hashes = hash_substrings(data, parse.trigger, self.parser.window)
        return (hashes % np.uint64(self.route.addresses << 32)).astype(np.int64)

    def _dictionaries(
        self, block: _Block, repeated_triggers: pa.Table
    ) -> Iterator[_Dictionary]:
        """Yield dictionaries of candidate duplicate phrases in chunks of bounded size."""
        if not repeated_triggers.num_rows:
            return
        _, fingerprints, is_hot = receive_messages(repeated_triggers)
        parse = self.parser.parse(block.data, block.bounds)
        trigger_indices = pc.index_in(
            self._fingerprints(block.data, parse), pa.array(fingerprints)
        )
        parse = parse.take(trigger_indices.is_valid().to_numpy(zero_copy_only=False))
        trigger_indices = trigger_indices.drop_null().to_numpy()
        for indices in _chunk_indices(~is_hot[trigger_indices], _PHRASES_AT_A_TIME):
            yield self._dictionary(
                block, parse.take(indices), fingerprints[trigger_indices[indices]] >> 32
            )
        for indices in _chunk_indices(
            is_hot[trigger_indices], _PHRASES_AT_A_TIME // self.parser.slack
        ):
            exploded = self.parser.singly(parse.take(indices))
            hashes = hash_substrings(
                block.data, exploded.trigger - exploded.lead, self.parser.length
            )
            yield self._dictionary(
                block, exploded, (hashes % self.route.addresses).astype(np.int64)
            )

    def _dictionary(
        self, block: _Block, parse: Parse, buckets: np.ndarray
    ) -> _Dictionary:
        entries, entry_ids = distinct_rows(self.parser.entries(block.data, parse))
        min_doc_ids = min_by_group(entry_ids, block.doc_ids[parse.row], len(entries))
        buckets = min_by_group(entry_ids, buckets, len(entries))
        return _Dictionary(parse, entry_ids, entries, min_doc_ids, buckets)

    def _repeated(self, block: _Block, responses: pa.Table) -> np.ndarray:
        """Return a per-byte mask marking the starts of substrings that occur under a smaller id."""
        is_duplicate = np.zeros(len(block.data), bool)
        chunks = list(self._dictionaries(block, responses.filter(~pc.field("answer"))))
        if not chunks:
            return is_duplicate
        _, received = receive_messages(responses.filter(pc.field("answer")))
        bitmasks = np.empty_like(received)
        buckets = np.concatenate([chunk.buckets for chunk in chunks])
        bitmasks[np.argsort(buckets, kind="stable")] = received
        for chunk in chunks:
            chunk_bitmasks, bitmasks = np.split(bitmasks, [len(chunk.entries)])
            seen = np.unpackbits(chunk_bitmasks, axis=1).view(bool)[chunk.numbers]
            seen[block.doc_ids[chunk.parse.row] > chunk.first_ids[chunk.numbers]] = True
            for bytes_before in range(self.parser.slack + 1):
                bytes_after = self.parser.slack - bytes_before
                in_bounds = (bytes_before <= chunk.parse.lead) & (
                    bytes_after <= chunk.parse.reach
                )
                is_duplicate[
                    chunk.parse.trigger[in_bounds & seen[:, bytes_before]]
                    - bytes_before
                ] = True
        return is_duplicate

    def _spans(
        self, block: _Block, is_duplicate: np.ndarray, whole_characters: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate substrings into maximal spans per document; return starts and ends."""
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] - 1 + self.parser.length
        if whole_characters:
            is_continuation = np.append(is_continuation_byte(block.data), False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_new_span = run_start_mask(np.searchsorted(block.bounds, starts, "right"))
        is_new_span[1:] |= starts[1:] > ends[:-1]
        return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _chunk_indices(mask: np.ndarray, size: int) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _column(name: str):
    return F.col("`" + name.replace("`", "``") + "`")
