"""Tables keyed by n-gram, split into shards that Spark shuffles and tasks search as sorted arrays.

An n-gram is a row of word ids, and its hash determines its shard. The unit of work is a *block*: a
row with an ``address`` and a ``payload`` of serialized arrays. Table shards are also blocks.
Each block sends each distinct n-gram once, so a shard receives one item per block even for a very
frequent n-gram, and the n-grams containing a common word are spread across all shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.llm.arrays import distinct_hashes, splitmix64, release_memory
from townledger.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    serialize_arrays,
    build_message_table,
    receive_messages,
    deserialize_arrays,
)
from townledger.operators.frames import union_all

Arrays = list[np.ndarray]

# Small enough for a batch of hashes to stay in the CPU cache through all mixing steps.
_HASH_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks and the route used to send messages to them.

    When used as a table, each block holds n-grams sorted by hash, followed by their values.
    """

    rows: DataFrame
    route: Route

    def beside(self, other: "Blocks") -> "Blocks":
        """Union two sets of blocks. This reassigns addresses, so do not use it on table shards."""
        combined = union_all(
            blocks.rows.select(
                (2 * F.col("address") + side).alias("address"), "payload"
            )
            for side, blocks in enumerate((self, other))
        )
        return Blocks(combined, Route.to(self.route.addresses + other.route.addresses))

    def map(self, func: Callable[[int, Arrays], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's address and arrays, and return the resulting rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            for batch in batches:
                for address, payload in zip(
                    batch["address"], batch["payload"], strict=True
                ):
                    yield from func(
                        address.as_py(), deserialize_arrays(payload.as_py())
                    ).to_batches()

        return self.rows.mapInArrow(map_batches, schema)

    def with_values(
        self,
        lookups: Sequence[tuple["Blocks", Callable[[Arrays], np.ndarray]]],
        func: Callable[[int, Arrays, list[Arrays]], pa.Table],
        schema: str,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` values looked up in tables (0 for missing n-grams).

        Args:
            lookups: Pairs of a table and a function that returns a block's n-grams to look up.
            materialize: Persists the responses from one table before the next is queried.
        """
        responses = union_all(
            materialize(self._ask(table, get_ngrams)).withColumn(
                "lookup", F.lit(lookup_id)
            )
            for lookup_id, (table, get_ngrams) in enumerate(lookups)
        )
        ngram_getters = [get_ngrams for _, get_ngrams in lookups]

        def process_block(key: tuple, block: pa.Table, messages: pa.Table) -> pa.Table:
            arrays = deserialize_arrays(block["payload"][0].as_py())
            lookup_results = []
            for lookup_id, get_ngrams in enumerate(ngram_getters):
                _, *values = receive_messages(
                    messages.filter(pc.field("lookup") == lookup_id)
                )
                _, ranks = distinct_hashes(_hash_ngrams(get_ngrams(arrays)))
                lookup_results.append([column[ranks] for column in values])
            release_memory()
            return func(key[0].as_py(), arrays, lookup_results)

        blocks = self.rows.select(F.col("address").alias("block"), "payload").groupBy(
            "block"
        )
        return blocks.cogroup(responses.groupBy("address")).applyInArrow(
            process_block, schema
        )

    def _ask(
        self, table: "Blocks", get_ngrams: Callable[[Arrays], np.ndarray]
    ) -> DataFrame:
        request_route = table.route
        response_route = self.route

        def emit_requests(address: int, arrays: Arrays) -> pa.Table:
            return emit_partial_sums(request_route, address, get_ngrams(arrays))

        def handle_requests(
            key: tuple, shard: pa.Table, messages: pa.Table
        ) -> pa.Table:
            if not messages.num_rows:
                return build_message_table([], 0, [])
            senders, query_ngrams = receive_messages(messages)
            ngrams, *values = deserialize_arrays(shard["payload"][0].as_py())
            hashes = _hash_ngrams(ngrams)
            query_hashes = _hash_ngrams(query_ngrams)
            indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
            found = hashes[indices] == query_hashes
            return response_route.send(
                key[0].as_py(), senders, *(column[indices] * found for column in values)
            )

        requests = request_route.deliver(
            self.map(emit_requests, MESSAGE_SCHEMA)
        ).groupBy("address")
        shards = table.rows.select(F.col("address").alias("part"), "payload").groupBy(
            "part"
        )
        return response_route.deliver(
            shards.cogroup(requests).applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )


def emit_partial_sums(
    route: Route, sender: int, ngrams: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Sum values per distinct n-gram within a task and return messages for the n-grams' shards."""
    hashes, *aggregated = _sum_by_ngram(ngrams, values)
    return route.send(
        sender, (hashes >> 32) * np.uint64(route.addresses) >> 32, *aggregated
    )


def merge_partial_sums(
    messages: DataFrame,
    route: Route,
    sentinel: Arrays,
    finalize: Callable[..., Sequence] | None = None,
) -> DataFrame:
    """Merge the messages from ``emit_partial_sums`` into table shards of totals per n-gram.

    Args:
        sentinel: An n-gram that occurs in no text, with zero sums, for shards with no messages.
        finalize: Computes the values to store from a shard's id and its sums.
    """

    def merge_shard(key: tuple, received: pa.Table) -> pa.Table:
        received = received.drop_null()
        ngrams, *values = (
            receive_messages(received)[1:] if received.num_rows else sentinel
        )
        _, ngrams, *sums = _sum_by_ngram(ngrams, values)
        shard_id = key[0].as_py()
        return build_message_table(
            [shard_id],
            0,
            [
                serialize_arrays(
                    ngrams, *(finalize(shard_id, *sums) if finalize else sums)
                )
            ],
        )

    all_shards = messages.sparkSession.range(route.addresses).toDF("address")
    delivered = route.deliver(messages).unionByName(
        all_shards, allowMissingColumns=True
    )
    return delivered.groupBy("address").applyInArrow(merge_shard, MESSAGE_SCHEMA)


def _sum_by_ngram(ngrams: np.ndarray, values: Sequence[np.ndarray]) -> Arrays:
    hashes = _hash_ngrams(ngrams)
    indices, ranks = distinct_hashes(hashes)
    sums = [
        np.bincount(ranks, column, len(indices)).astype(column.dtype)
        for column in values
    ]
    return [hashes[indices], ngrams.take(indices, axis=0), *sums]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for start in range(0, len(ngrams), _HASH_BATCH_SIZE):
        batch_slice = slice(start, start + _HASH_BATCH_SIZE)
        for word_ids in ngrams[batch_slice].T:
            hashes[batch_slice] = splitmix64(hashes[batch_slice] ^ word_ids)
    return hashes
