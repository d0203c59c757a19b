"""Varint codec for lists of small non-negative integers: 7 data bits plus a continuation bit."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.frames import lengths_to_offsets

_MAX_BYTES = 5


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode `values` into one byte string per list, with lists delimited by `offsets`."""
    lengths = 1 + sum(values >> 7 * i > 0 for i in range(1, _MAX_BYTES))
    starts = lengths_to_offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    for i in range(_MAX_BYTES):
        indices = np.flatnonzero(lengths > i)
        data[starts[indices] + i] = (
            values[indices] >> 7 * i & 0x7F | (lengths[indices] > i + 1) << 7
        )
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `pack` output into values and offsets. Concatenated bytes give concatenated lists."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    lengths = np.diff(starts)
    values = np.zeros(len(lengths), np.int32)
    for i in range(_MAX_BYTES):
        indices = np.flatnonzero(lengths > i)
        values[indices] |= (data[starts[indices] + i] & 0x7F).astype(np.int32) << 7 * i
    return values, np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(packed).to_numpy())
    )
