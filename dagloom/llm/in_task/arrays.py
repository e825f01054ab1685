"""Vectorized conversions between Arrow variable-length columns and flat NumPy arrays.

*Offsets* hold the start position of each row in a flat array, followed by the end position of the last row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def column_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column."""
    _, offsets_buffer, data_buffer = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, column.offset + len(column) + 1
    )[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_column(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary column from flat bytes and row offsets."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def flatten_list_column(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a list column. Null lists become empty and null elements -1."""
    return lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_uint32_bytes(lists: pa.Array) -> pa.Array:
    """Serialize each list to a binary value of little-endian unsigned 32-bit integers."""
    values, offsets = flatten_list_column(lists)
    return bytes_to_column(
        values.astype("<u4").view(np.uint8), 4 * offsets, pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode the values within each row, leaving the first value of each row unchanged."""
    deltas = np.diff(values, prepend=values[:1])
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the original values from the output of ``delta_encode``."""
    prefix_sums = np.cumsum(np.insert(deltas, 0, 0))
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``: return the distinct values in first-seen order and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def random_bits(seeds: np.ndarray, start: int, count: int) -> np.ndarray:
    """Return one row per seed, holding 64-bit draws ``start`` to ``start + count - 1`` of its SplitMix64 stream."""
    return mix64(
        seeds[:, None]
        + np.arange(start + 1, start + count + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as a binary column of varints (7 bits per byte), so small values take one byte."""
    remaining = values.astype(np.int64)
    sizes = np.ones(len(remaining), np.int8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    varint_offsets = sizes_to_offsets(sizes)
    data = np.empty(varint_offsets[-1], np.uint8)
    write_positions = varint_offsets[:-1]
    while len(remaining):
        data[write_positions] = remaining & 127
        pending_indices = np.flatnonzero(remaining > 127)
        data[write_positions[pending_indices]] |= 128
        remaining = remaining[pending_indices] >> 7
        write_positions = write_positions[pending_indices] + 1
    return bytes_to_column(data, varint_offsets[offsets], pa.binary())


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and row offsets from the output of ``encode_varints``."""
    data, row_byte_offsets = column_to_bytes(column)
    varint_offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = np.zeros(len(varint_offsets) - 1, np.int64)
    pending_indices = np.arange(len(values))
    byte_index = 0
    while len(pending_indices):
        current_bytes = data[varint_offsets[pending_indices] + byte_index]
        values[pending_indices] |= (current_bytes & 127).astype(
            np.int64
        ) << 7 * byte_index
        pending_indices = pending_indices[current_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(varint_offsets, row_byte_offsets)


def encode_sparse(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as a sparse binary column. Zeros are omitted, and small entries take two bytes."""
    nonzero_indices = np.flatnonzero(values)
    nonzero_offsets = np.searchsorted(nonzero_indices, offsets)
    index_deltas = delta_encode(
        nonzero_indices - np.repeat(offsets[:-1], np.diff(nonzero_offsets)),
        nonzero_offsets,
    )
    return encode_varints(
        np.column_stack([index_deltas, values[nonzero_indices]]).ravel(),
        2 * nonzero_offsets,
    )


def decode_sparse(column: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Recover the dense values from the output of ``encode_sparse``, given the original ``offsets``."""
    pairs, pair_offsets = decode_varints(column)
    values = np.zeros(offsets[-1], np.int64)
    nonzero_offsets = pair_offsets // 2
    values[
        delta_decode(pairs[::2], nonzero_offsets)
        + np.repeat(offsets[:-1], np.diff(nonzero_offsets))
    ] = pairs[1::2]
    return values


def compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, splitting them into byte planes first so unused high bytes compress well."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_int64(data: bytes) -> np.ndarray:
    """Recover the integers from the output of ``compress_int64``."""
    byte_planes = pa.decompress(
        data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.flatten().view("<i8")
