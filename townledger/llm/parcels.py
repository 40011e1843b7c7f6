"""Batched shuffle for items that are too small and numerous to shuffle as individual rows.

An n-gram or phrase is only a few bytes, and a corpus has several per word. Items sent from one
block of work to another are therefore batched as compressed arrays in a single row, called a
*message*. Spark shuffles and groups these rows as usual.

With a direct all-to-all exchange, messages would shrink as the corpus grows. With more than
``FAN_OUT`` addresses, they are instead regrouped over multiple shuffle stages, as in a radix sort.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from townledger.llm.arrays import sizes_to_offsets, run_start_mask, splitmix64

MESSAGE_SCHEMA = "address bigint, sender bigint, payload binary"
FAN_OUT = 1024

# Per-array header: original dtype, stored dtype, delta encoding flag, length, width (-1 if 1-D).
_HEADER_FORMAT = "<cc?qq"


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D and 2-D numeric arrays to compressed bytes."""
    parts = []
    for array in arrays:
        encoded, delta_encoded = array, False
        if (
            array.dtype.kind in "iu"
            and array.itemsize > 1
            and array.size > 8
            and array.min() >= 0
        ):
            if delta_encoded := bool(
                array.ndim == 1 and (array[1:] >= array[:-1]).all()
            ):
                encoded = array.copy()
                encoded[1:] -= array[:-1]
            encoded = encoded.astype(np.min_scalar_type(encoded.max()))
        dtype_codes = (array.dtype.char.encode(), encoded.dtype.char.encode())
        width = array.shape[1] if array.ndim == 2 else -1
        parts.append(
            struct.pack(_HEADER_FORMAT, *dtype_codes, delta_encoded, len(array), width)
        )
        # Split into byte planes: bytes of equal significance are similar and compress well together.
        parts.append(
            encoded.ravel().view(np.uint8).reshape(-1, encoded.itemsize).T.tobytes()
        )
    return zstandard.compress(b"".join(parts), 1)


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload produced by ``serialize_arrays``."""
    data = zstandard.decompress(payload)
    offset = 0
    arrays = []
    while offset < len(data):
        original_dtype, stored_dtype, delta_encoded, length, width = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        array = np.empty(
            (length, width) if width >= 0 else length, stored_dtype.decode()
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        for byte_plane in (
            array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            byte_plane[:] = np.frombuffer(data, np.uint8, array.size, offset)
            offset += array.size
        array = array.astype(original_dtype.decode(), copy=False)
        arrays.append(np.cumsum(array, dtype=array.dtype) if delta_encoded else array)
    return arrays


def build_message_table(
    addresses: list[int], sender: int, payloads: list[bytes]
) -> pa.Table:
    """Build an Arrow table that conforms to ``MESSAGE_SCHEMA``."""
    return pa.table(
        {
            "address": pa.array(addresses, pa.int64()),
            "sender": pa.array([sender] * len(addresses), pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def receive_messages(messages: pa.Table) -> list[np.ndarray]:
    """Return ``[senders, *arrays]``, with items sorted by sender and then by send order."""
    _, senders, *arrays = _deserialize_messages(messages)
    return _sort_by_keys(senders, [senders, *arrays])


@dataclass(frozen=True)
class Route:
    """A plan for routing messages to their addresses over one or more shuffle stages.

    Attributes:
        strides: Number of addresses that share a message at each shuffle stage.
    """

    strides: tuple[int, ...]
    addresses: int

    @classmethod
    def to(cls, n_addresses: int) -> "Route":
        """Build the route with the fewest hops for ``n_addresses`` arbitrary bigint addresses."""
        hops = 1
        while FAN_OUT**hops < n_addresses:
            hops += 1
        radix = int(np.ceil(n_addresses ** (1 / hops)))
        return cls(tuple(radix**hop for hop in reversed(range(hops))), n_addresses)

    def send(self, sender: int, addresses: np.ndarray, *arrays: np.ndarray) -> pa.Table:
        """Build the messages that route each array item to its address. Runs inside a task."""
        columns = [addresses.astype(np.int64), np.full(len(addresses), sender), *arrays]
        return self._forward(sender, self.strides[0], columns)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Run the intermediate shuffles so messages can be grouped by ``address`` and received."""
        for stride in self.strides[1:]:
            messages = messages.groupBy("address").applyInArrow(
                self._relay(stride), MESSAGE_SCHEMA
            )
        return messages

    def _relay(self, stride: int):
        return lambda key, messages: self._forward(
            key[0].as_py(), stride, _deserialize_messages(messages)
        )

    def _forward(
        self, current_address: int, stride: int, columns: list[np.ndarray]
    ) -> pa.Table:
        next_hops = columns[0]
        if stride > 1:
            slots = (splitmix64(next_hops) % self.addresses).astype(np.int64)
            next_hops = (
                slots
                - slots % stride
                + int(splitmix64(np.array([current_address]))[0]) % stride
            )
            next_hops, *columns = _sort_by_keys(columns[0], [next_hops, *columns])
        next_hops, addresses, senders, *arrays = _sort_by_keys(
            next_hops, [next_hops, *columns]
        )
        # Run-length encode the (address, sender) pairs.
        run_starts = np.flatnonzero(run_start_mask(addresses) | run_start_mask(senders))
        rle_columns = (
            addresses[run_starts],
            senders[run_starts],
            np.diff(run_starts, append=len(next_hops)),
        )
        offsets = sizes_to_offsets(rle_columns[2])
        first_runs = np.flatnonzero(run_start_mask(next_hops[run_starts]))
        payloads = [
            serialize_arrays(
                *(col[lo:hi] for col in rle_columns),
                *(x[offsets[lo] : offsets[hi]] for x in arrays),
            )
            for lo, hi in pairwise([*first_runs, len(run_starts)])
        ]
        return build_message_table(
            next_hops[run_starts[first_runs]].tolist(), current_address, payloads
        )


def _deserialize_messages(messages: pa.Table) -> list[np.ndarray]:
    decoded = [
        deserialize_arrays(payload.as_py())
        for payload in messages.sort_by("sender")["payload"]
    ]
    addresses, senders, run_lengths, *arrays = map(
        np.concatenate, zip(*decoded, strict=True)
    )
    return [np.repeat(addresses, run_lengths), np.repeat(senders, run_lengths), *arrays]


def _sort_by_keys(keys: np.ndarray, arrays: list[np.ndarray]) -> list[np.ndarray]:
    if (keys[1:] >= keys[:-1]).all():
        return arrays
    order = np.argsort(keys, kind="stable")
    return [array.take(order, axis=0) for array in arrays]
