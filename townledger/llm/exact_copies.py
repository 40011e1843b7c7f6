"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Each partition sorts short fingerprints of its texts and sends them to the shard that owns their
range, at two to four bytes per document. The owner replies to each message with a bitmap of the
fingerprints it saw more than once. Only the flagged documents are duplicate candidates, and only
their texts are shuffled for byte-by-byte comparison (Sanders, Schlag and Mueller, "Communication
efficient algorithms for fundamental big data problems", 2013).

A large group of duplicates costs one fingerprint and one text per partition.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.llm.arrays import run_start_mask, distinct, build_struct_lists
from townledger.llm.corpus import (
    salted_join,
    only,
    count_shards,
    shuffle_partitions,
    store,
    filter_kept_documents,
    select_texts,
)
from townledger.llm.golomb import decode_ascending, encode_ascending
from townledger.storage.scratch import Scratch, materialize

_FINGERPRINT_BATCH_SIZE = 1_000_000
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
_MESSAGES_SCHEMA = "owner bigint, code binary, docs array<struct<doc_id:bigint,bit:bigint,twice:boolean>>"


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    The smallest id in each group is kept. Null and empty texts form one group. Rows with the same
    id and text all count towards the group size and get the same ``kept`` flag.

    Args:
        false_positive_rate: The fraction of unique texts that may be compared unnecessarily. It
            sets the fingerprint length and does not affect the result.

    Returns:
        For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, the SHA-256
        of the normalised text, which identifies the group.
    """
    normalised_text = _normalise_whitespace(F.col("text")).alias("text")
    digest = _digest(F.col("text")).alias("digest")
    digests = store(
        select_texts(docs).select("doc_id", normalised_text).select("doc_id", digest)
    )
    with Scratch() as scratch:
        candidates = scratch.materialize(
            find_duplicate_candidates(digests, false_positive_rate, scratch)
        )
        duplicate_groups = store(
            only(select_texts(docs), candidates)
            .groupBy(normalised_text)
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter(F.col("group_size") > 1)
            .select(digest, "keep_id", "group_size")
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(
        digests, duplicate_groups, "digest", "group_size", "doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group.

    Rows that share an id are evaluated individually.
    """
    keep_flags = find_exact_duplicates(docs).select(
        "doc_id", F.col("digest").alias("key"), "kept"
    )
    return filter_kept_documents(
        docs, keep_flags, lambda text: _digest(_normalise_whitespace(text))
    )


def find_duplicate_candidates(
    digests: DataFrame, false_positive_rate: float, scratch: Scratch
) -> DataFrame:
    """Return the ``doc_id`` of each row with a duplicate ``digest``, plus a few false positives."""
    num_docs = digests.count()
    num_owners = max(
        shuffle_partitions(digests.sparkSession),
        count_shards(num_docs, _FINGERPRINT_BATCH_SIZE),
    )
    range_size = int(count_shards(num_docs, num_owners) / false_positive_rate) + 1
    fingerprint = F.pmod(F.xxhash64("digest"), F.lit(num_owners * range_size)).alias(
        "fingerprint"
    )
    # The materialized messages map each bit back to its document; owners never receive that mapping.
    messages = scratch.materialize(
        digests.select("doc_id", fingerprint)
        .mapInArrow(partial(_emit_fingerprint_messages, range_size), _MESSAGES_SCHEMA)
        .withColumn("message", F.monotonically_increasing_id())
    )
    bitmaps = (
        messages.drop("docs")
        .groupBy("owner")
        .applyInArrow(
            _find_fingerprint_collisions, "message bigint, bitmap array<tinyint>"
        )
    )
    has_collision = F.expr(
        "bit_get(bitmap[cast(bit div 8 AS int)], cast(bit % 8 AS int)) = 1"
    )
    return (
        messages.join(bitmaps, "message", "left")
        .select("bitmap", F.inline("docs"))
        .filter(F.col("twice") | has_collision)
        .select("doc_id")
    )


def _normalise_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _emit_fingerprint_messages(
    owned: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + batch.num_rows) >= _FINGERPRINT_BATCH_SIZE:
            yield _build_messages(pa.Table.from_batches(buffer), owned)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _build_messages(pa.Table.from_batches(buffer), owned)


def _build_messages(table: pa.Table, owned: int) -> pa.RecordBatch:
    """Build one message of distinct fingerprints per owner. ``owned`` is an owner's range size."""
    fingerprints = table["fingerprint"].to_numpy()
    unique_indices, ranks = distinct(fingerprints)
    owners, offsets = np.divmod(fingerprints[unique_indices], owned)
    starts = np.flatnonzero(run_start_mask(owners))
    message_indices = np.searchsorted(starts, ranks, "right") - 1
    docs = build_struct_lists(
        message_indices,
        len(starts),
        doc_id=table["doc_id"].to_numpy(),
        bit=ranks - starts[message_indices],
        twice=np.bincount(ranks)[ranks] > 1,
    )
    encoded = [
        encode_ascending(offsets[a:b]) for a, b in pairwise([*starts, len(offsets)])
    ]
    return pa.record_batch({"owner": owners[starts], "code": encoded, "docs": docs})


def _find_fingerprint_collisions(messages: pa.Table) -> pa.Table:
    """Return a collision bitmap for each message that shares a fingerprint with another."""
    decoded = [decode_ascending(encoded) for encoded in messages["code"].to_pylist()]
    _, ranks = distinct(np.concatenate(decoded))
    masks = np.split(
        np.bincount(ranks)[ranks] > 1, np.cumsum(list(map(len, decoded)))[:-1]
    )
    bitmaps = [np.packbits(mask, bitorder="little").view(np.int8) for mask in masks]
    responses = {
        "message": messages["message"],
        "bitmap": pa.array(bitmaps, pa.list_(pa.int8())),
    }
    return pa.table(responses).filter(pa.array([bool(mask.any()) for mask in masks]))
