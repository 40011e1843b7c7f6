"""Executor-side NumPy helpers shared by several operators."""

import ctypes
import gc

import numpy as np
import pyarrow as pa


def release_memory(garbage: bool = False) -> None:
    """Return freed memory to the OS so reused workers do not retain their peak allocation.

    Args:
        garbage: First garbage-collect objects left by earlier tasks, such as models. This is slow.
    """
    if garbage:
        gc.collect()
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 step, using its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into parallel arrays of range ids and values."""
    offsets = sizes_to_offsets(stops - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and every key's dense rank."""
    order = np.argsort(keys)
    return _dense_rank_sorted(order, keys[order])


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``distinct`` for uint64 keys, optimized for keys that differ in their high bits.

    A value sort is much cheaper than an argsort, so each key's index is packed into its low bits.
    A second sort fixes the few keys that this leaves out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    return _dense_rank_sorted(order, sorted_hashes)


def _dense_rank_sorted(
    order: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start)
    ranks -= 1
    return order.compress(is_run_start), ranks


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum int64 value in each of ``num_groups`` groups."""
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def build_struct_lists(
    row_ids: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group structs of ``fields`` into ``num_rows`` lists by ``row_ids``, preserving order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, structs.take(np.argsort(row_ids, kind="stable"))
    )
