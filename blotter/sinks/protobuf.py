"""Vectorized Protocol Buffers encoding. Fields are encoded as one byte string per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each integer as a varint: 7-bit groups, least significant first."""
    values = np.asarray(values).astype(np.uint64)
    max_bytes = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    shifted = values[:, None] >> np.arange(0, 7 * max_bytes, 7, dtype=np.uint64)
    byte_mask = (shifted > 0) | (np.arange(max_bytes) == 0)
    data = (shifted.astype(np.uint8) & 127 | (shifted > 127).view(np.uint8) << 7)[
        byte_mask
    ]
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def encode_zigzag(values: np.ndarray) -> np.ndarray:
    """ZigZag-encode signed integers so that small magnitudes map to small unsigned values."""
    return (values << 1) ^ (values >> 63)


def encode_varint_field(field_number: int, values: np.ndarray) -> pa.Array:
    """Encode each integer as a varint field."""
    return concat_by_row(encode_varints([field_number << 3])[0], encode_varints(values))


def encode_bytes_field(field_number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload (string, packed numbers or message) as a length-delimited field."""
    payloads = payloads.cast(pa.binary())
    return concat_by_row(
        encode_varints([field_number << 3 | 2])[0],
        encode_varints(pc.binary_length(payloads)),
        payloads,
    )


def concat_by_row(*parts: pa.Array | pa.Scalar) -> pa.Array:
    """Concatenate `parts` element-wise."""
    return pc.binary_join_element_wise(*parts, b"")


def concat_by_group(
    parts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Concatenate `parts` by zero-based group ID, preserving order within each group."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(num_groups + 1))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts.take(order)), b"")
