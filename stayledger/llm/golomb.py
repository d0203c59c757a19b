"""Golomb-Rice coding (power-of-two divisor) for sorted sets of non-negative integers.

Deltas between uniformly distributed hashes are approximately geometric, so each costs about 1.5
bits more than log2 of the mean delta. All remainders are stored before the unary quotients, so
both encoding and decoding can be vectorized.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode `values`, which must be sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(int(deltas.sum()) // max(len(deltas), 1), 1).bit_length() - 1
    delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, bitorder="little")[:, :bit_width]
    code_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(code_lengths.sum(), np.uint8)
    quotients[np.cumsum(code_lengths) - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original values."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(
        quotients << bit_width | np.packbits(remainders, bitorder="little").view("<i8")
    )
