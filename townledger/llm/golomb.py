"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Each delta is split into a unary-coded quotient and a fixed-width remainder. All remainders are
stored before all quotients so that decoding of both can be vectorized. Uniformly distributed
values take about ``log2(mean delta) + 1.5`` bits each.
"""

import struct

import numpy as np

# The number of values and the bit width of each remainder.
_HEADER_FORMAT = "<IB"


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative int64 values."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    remainders = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    quotient_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(quotient_ends[-1], np.uint8)
    quotients[quotient_ends - 1] = 1
    bits = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER_FORMAT, len(values), bit_width) + bits.tobytes()


def decode_ascending(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode_ascending``."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, axis=1, bitorder="little").view("<i8").ravel()
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
