"""Distance matrices with one row per node and one column per pivot.

They use the narrowest signed integer dtype that fits, usually a single byte. ``UNREACHED`` has the same value
in every width and is greater than any distance when viewed as unsigned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNREACHED = -1
_SLOT_BATCH_SIZE = 64


def pack_hops(hops: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each row into the binary column ``packed``, with the bytes per element in ``width``."""
    offsets = np.arange(len(hops) + 1, dtype=np.int32) * (hops.shape[1] * hops.itemsize)
    rows = pa.Array.from_buffers(
        pa.binary(),
        len(hops),
        [None, pa.py_buffer(offsets), pa.py_buffer(hops.tobytes())],
    )
    return {
        "packed": rows,
        "width": pa.array(np.full(len(hops), hops.itemsize, np.int8)),
    }


def unpack_hops(table: pa.Table) -> np.ndarray:
    """Deserialize ``packed`` rows, which may differ in width and length, into one matrix."""
    widths = table["width"].to_numpy().astype(np.int64)
    lengths = pc.binary_length(table["packed"]).to_numpy() // widths
    hops = np.full(
        (len(table), lengths.max(initial=0)), UNREACHED, f"i{widths.max(initial=1)}"
    )
    for width, length in set(zip(widths.tolist(), lengths.tolist())):
        row_indices = np.flatnonzero((widths == width) & (lengths == length))
        data = table["packed"].take(row_indices).combine_chunks().buffers()[2]
        hops[row_indices, :length] = np.frombuffer(
            data, f"i{width}", len(row_indices) * length
        ).reshape(-1, length)
    return hops


def widen_dtype(hops: np.ndarray, max_distance: int) -> np.ndarray:
    """Upcast ``hops`` if necessary so that its dtype can also hold ``max_distance``."""
    return hops.astype(
        np.promote_types(hops.dtype, np.min_scalar_type(-int(max_distance) - 1)),
        copy=False,
    )


def min_hops_per_node(
    hops: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``nodes`` and the element-wise minimum of each node's rows.

    ``nodes`` must be sorted. Rows are reduced pairwise in place, overwriting ``hops``.
    """
    group_starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    ranks = np.arange(len(nodes)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(nodes))
    )
    pending, stride = np.flatnonzero(ranks), 1
    while len(pending):
        merge_mask = (ranks[pending] & stride) > 0
        to_merge = pending[merge_mask]
        pending = pending[~merge_mask]
        hops[to_merge - stride] = _unsigned_minimum(
            hops[to_merge - stride], hops[to_merge]
        )
        stride *= 2
    return nodes[group_starts], hops[group_starts]


def relax_edges(hops: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Relax the edges from ``src`` to the sorted ``dst`` until no distance improves. May overwrite ``hops``.

    Each step copies one row per edge, so columns are processed in batches to limit memory use.
    """
    batches = (
        hops[:, start : start + _SLOT_BATCH_SIZE]
        for start in range(0, hops.shape[1], _SLOT_BATCH_SIZE)
    )
    return np.hstack(
        [
            _relax_column_batch(np.ascontiguousarray(batch), src, dst)
            for batch in batches
        ]
    )


def _relax_column_batch(
    hops: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    is_updated = hops.max(axis=1) != UNREACHED
    max_distance = int(hops.max())
    while len(active_edges := np.flatnonzero(is_updated[src])):
        hops = widen_dtype(hops, max_distance + 1)
        nodes, candidates = min_hops_per_node(
            hops[src[active_edges]], dst[active_edges]
        )
        candidates += candidates != UNREACHED
        previous = hops[nodes]
        best = _unsigned_minimum(previous, candidates)
        is_updated[:] = False
        is_updated[nodes], hops[nodes], max_distance = (
            (best != previous).any(axis=1),
            best,
            int(best.max()),
        )
    return hops


def _unsigned_minimum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    unsigned_dtype = f"u{left.itemsize}"
    return np.minimum(left.view(unsigned_dtype), right.view(unsigned_dtype)).view(
        left.dtype
    )
