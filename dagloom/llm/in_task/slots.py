"""A fixed-size cache for short strings, with vectorized lookups and inserts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dagloom.llm.in_task.arrays import column_to_bytes, mix64

# A key is the zero-padded string, with its length in the last byte.
KEY_BYTES = 24


@dataclass(frozen=True)
class DirectMappedCache:
    """Maps strings shorter than ``KEY_BYTES`` to rows of ``values``. Each string hashes to exactly one slot.

    Slots store the full key, so a hash collision causes a cache miss, never an incorrect result.
    """

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def empty(n_slots: int, width: int, dtype: np.dtype) -> DirectMappedCache:
        """Create a cache with every slot initialized to the empty string and a row of ``width`` zeros."""
        return DirectMappedCache(
            np.zeros((n_slots, KEY_BYTES // 8), np.uint64),
            np.zeros((n_slots, width), dtype),
        )

    def lookup(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache hit mask and one row per string. Rows are only valid for hits."""
        keys, slots = self._locate(strings)
        return (self.keys.take(slots, axis=0) == keys).all(axis=1), self.values.take(
            slots, axis=0
        )

    def store(self, strings: pa.Array, values: np.ndarray) -> None:
        """Insert the ``strings`` that fit in a key, evicting existing entries. If several collide, keep the first."""
        keys, slots = self._locate(strings)
        cacheable = np.flatnonzero(keys.view(np.uint8)[:, -1] < KEY_BYTES)
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self.keys[unique_slots], self.values[unique_slots] = (
            keys[cacheable[first_indices]],
            values[cacheable[first_indices]],
        )

    def _locate(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = column_to_bytes(strings)
        sizes = np.minimum(np.diff(offsets), KEY_BYTES).astype(np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, KEY_BYTES)), KEY_BYTES
        )
        padded = windows[offsets[:-1]] * (
            np.arange(KEY_BYTES, dtype=np.uint8) < sizes[:, None]
        )
        padded[:, -1] = sizes
        keys = np.ascontiguousarray(padded).view(np.uint64)
        hashes = np.uint64(0)
        for column in keys.T:
            hashes = mix64(hashes + column)
        return keys, (hashes % np.uint64(len(self.keys))).astype(np.int64)
