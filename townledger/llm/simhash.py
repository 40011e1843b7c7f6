"""Near-duplicate detection using SimHash and an inverted index keyed by byte position and value.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Candidate
pairs are generated from the index, filtered by their number of matching bytes, and then verified
by exact Hamming distance.

The posting list of a single byte would hold 1/256 of all fingerprints, so lists are intersected
before generating pairs. A qualifying pair has its first ``k`` matching bytes within the first
``d + k`` positions. Spark groups the postings by two or three such bytes, and each task subdivides
them by one more. Lists that remain oversized, as happens with many near-duplicates, are split into
tiles for separate tasks. Tasks emit a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from townledger.llm.arrays import distinct
from townledger.llm.corpus import (
    salted_join,
    broadcast_if_small,
    count_shards,
    shuffle_partitions,
    store,
    filter_kept_documents,
    select_texts,
)
from townledger.llm.words import slice_batches
from townledger.operators.components import with_components
from townledger.storage.scratch import Scratch, materialize

TILE = 2048
# Fingerprint count at which two-byte posting lists would average half a tile.
DEEPER_FROM = TILE // 2 * 256**2

_SEED = 42
_POSTING_BATCH_SIZE = 200_000
_SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` over shingles of ``shingle`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle), "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Identical texts and
    duplicate rows therefore always share a component, as do all texts with no words.
    """
    return cluster_fingerprints(
        store(compute_fingerprints(docs, shingle)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_near_duplicates`` component.

    Rows that share an id are evaluated independently and deduplicated by id and fingerprint.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return _fingerprint_texts(texts, shingle)

    is_representative = (F.col("doc_id") == F.col("component_id")).alias("kept")
    keep_flags = find_near_duplicates(docs, shingle, max_distance).select(
        "doc_id", F.col("fingerprint").alias("key"), is_representative
    )
    return filter_kept_documents(docs, keep_flags, fingerprint)


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= 6:
        raise ValueError("the distance must be between 0 and 6 bits")
    with Scratch() as scratch:
        nodes = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("docs")
            )
        )
        members = scratch.materialize(
            with_components(
                nodes, "fingerprint", _build_edges(nodes, max_distance, scratch)
            )
        )
        components = scratch.materialize(
            members.groupBy("component")
            .agg(F.min("first_id").alias("least_id"), F.count("*").alias("nodes"))
            .filter(F.col("nodes") > 1)
        )
        duplicates = materialize(
            salted_join(members, components, "component", "nodes", "fingerprint")
            .filter(F.col("least_id").isNotNull() | (F.col("docs") > 1))
            .select(
                "fingerprint",
                "docs",
                F.coalesce("least_id", "first_id").alias("least_id"),
            )
        )
    return salted_join(
        fingerprints, duplicates, "fingerprint", "docs", "doc_id"
    ).select(
        "doc_id", "fingerprint", F.coalesce("least_id", "doc_id").alias("component_id")
    )


def _fingerprint_batches(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = _fingerprint_texts(batch["text"], shingle)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _fingerprint_texts(texts: pa.Array, shingle: int) -> pa.Array:
    packed = b"".join(
        _fingerprint(text.as_py(), shingle) for text in texts.cast(pa.large_binary())
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shifted = (islice(words, shift, None) for shift in range(min(shingle, len(words))))
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _build_edges(nodes: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """Build edges between distinct fingerprints with the same connectivity as all matching pairs."""
    node_count = nodes.count()
    num_key_bytes = min(2 if node_count < DEEPER_FROM else 3, 7 - max_distance)
    key_masks = [
        F.struct(
            F.lit(_byte_mask(positions)).cast("bigint").alias("mask"),
            F.lit(positions[-1]).cast("tinyint").alias("last"),
        )
        for positions in combinations(
            range(max_distance + num_key_bytes), num_key_bytes
        )
    ]
    postings = nodes.select("fingerprint", F.inline(F.array(*key_masks))).select(
        "fingerprint",
        "last",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "list"
        ),
    )
    oversized_lists = scratch.materialize(
        postings.groupBy("list").count().filter(F.col("count") > TILE)
    )
    # Split each oversized posting list into blocks; every pair of blocks forms one tile.
    num_blocks = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    tile_id = F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other"))
    tiled_postings = (
        postings.join(broadcast_if_small(oversized_lists), "list", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_blocks))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))
        )
        .filter((F.col("own") != F.col("other")) | (num_blocks == 1))
        .select("fingerprint", "last", tile_id.alias("tile"))
    )
    replicated_count = (
        oversized_lists.agg(F.sum(F.col("count") * num_blocks)).first()[0] or 0
    )
    num_shards = max(
        4 * shuffle_partitions(nodes.sparkSession),
        count_shards(
            node_count * len(key_masks) + replicated_count, _POSTING_BATCH_SIZE
        ),
    )
    return (
        tiled_postings.withColumn("shard", F.pmod("tile", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_spanning_forest(shard, max_distance, num_key_bytes),
            "low bigint, high bigint",
        )
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * position for position in positions)


def _build_spanning_forest(
    postings: pa.Table, max_distance: int, num_key_bytes: int
) -> pa.Table:
    """Build a spanning forest of the near-duplicate pairs in the given tiles."""
    fingerprints, last_positions, tile_ids = (
        postings[name].to_numpy() for name in ("fingerprint", "last", "tile")
    )
    unique_indices, node_ids = distinct(fingerprints)
    parents = np.arange(len(unique_indices))
    for position in range(num_key_bytes, max_distance + num_key_bytes + 1):
        row_indices = np.flatnonzero(last_positions < position)
        bucket_keys = (
            tile_ids[row_indices] << 8
            | fingerprints[row_indices] >> 8 * position & 0xFF
        )
        for left, right in _iter_candidate_pairs(row_indices, bucket_keys):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(matching_bytes >= 8 - max_distance)
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            ]
            _union(parents, node_ids[left[matches]], node_ids[right[matches]])
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table(
        {
            "low": fingerprints[unique_indices[_find_roots(parents, non_roots)]],
            "high": fingerprints[unique_indices[non_roots]],
        }
    )


def _iter_candidate_pairs(
    row_indices: np.ndarray, bucket_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices that share a bucket key, in chunks no larger than the input."""
    order = np.argsort(bucket_keys)
    row_indices = row_indices[order]
    bucket_keys = bucket_keys[order]
    left, offset = np.arange(len(row_indices)), 1
    while len(left := left[left + offset < len(row_indices)]):
        left = left[bucket_keys[left] == bucket_keys[left + offset]]
        yield row_indices[left], row_indices[left + offset]
        offset += 1


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(roots, ancestors := parents[roots]):
        parents[nodes] = roots = ancestors
    return roots
