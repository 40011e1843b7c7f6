"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edge partition, and each node is
assigned the minimum-rank leader proposed by any task. The edges between leaders form the next,
smaller graph. Ranks are reseeded in every iteration, which makes the expected number of iterations
logarithmic for any graph topology (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). No task needs to hold an entire component or all edges of one node.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townledger.storage.scratch import Scratch, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_IN_MEMORY = 2_000_000


def with_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` for the bigint column ``node``. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", F.col(node)),
        "component",
        connected_components(edges),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by a representative node.

    Args:
        edges: Undirected edges as two bigint columns; duplicates and self-loops are ignored.
    """
    with Scratch() as edge_scratch, Scratch() as leader_scratch:
        remaining_edges = edge_scratch.materialize(_normalise_edges(edges))
        leader_mappings = [
            leader_scratch.materialize(_elect_leaders(remaining_edges, seed=0))
        ]
        # Once no node spans multiple edge chunks, each component was fully merged within one chunk.
        while not leader_mappings[-1].filter("contested").isEmpty():
            contracted_edges = _relabel_nodes(
                _relabel_nodes(remaining_edges, "low", leader_mappings[-1]),
                "high",
                leader_mappings[-1],
            )
            remaining_edges = edge_scratch.materialize(
                _normalise_edges(contracted_edges)
            )
            edge_scratch.release(keep_newest=1)
            leader_mappings.append(
                leader_scratch.materialize(
                    _elect_leaders(remaining_edges, seed=len(leader_mappings))
                )
            )
        # Compose the mappings in reverse to join the small tables first and the largest only once.
        components = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            components = _relabel_nodes(leaders, "component", components)
        return materialize(components.drop("contested"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return ordered.filter(F.col("low") != F.col("high")).distinct()


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select("node", "component").toDF("moved_from", "moved_to")
    return (
        df.join(mapping, F.col(column) == F.col("moved_from"), "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .drop(*mapping.columns)
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``'s leader as ``component``; ``contested`` flags multiple proposals."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("low", "high")
    }
    # Nearby ids tend to be connected, so range partitioning merges far more per task than hash
    # partitioning. Sorting keeps proposals deterministic if a task is retried after executor loss.
    proposals = (
        edges.repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high")
        .withColumns(ranks)
        .mapInArrow(_propose_leaders, "node bigint, leader bigint, rank bigint")
    )
    return proposals.groupBy("node").agg(
        F.min_by("leader", "rank").alias("component"),
        (F.count("*") > 1).alias("contested"),
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _LINKS_IN_MEMORY:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-rank node reachable through ``edges``."""
    endpoints = np.concatenate([edges["low"], edges["high"]])
    endpoint_ranks = np.concatenate([edges["low_rank"], edges["high_rank"]])
    # Hashing a single bigint is collision-free, so the unique ranks index the nodes in rank order.
    ranks, first_indices, node_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    left, right = np.split(node_indices, 2)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
    )
