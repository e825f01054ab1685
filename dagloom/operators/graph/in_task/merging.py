"""Per-block connected components and hop distances, treating edges as undirected."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dagloom.operators.graph.in_task.block import GraphBlock
from dagloom.operators.graph.in_task.hops import (
    UNREACHED,
    min_hops_per_node,
    pack_hops,
    relax_edges,
    unpack_hops,
    widen_dtype,
)

_LIST_BATCH_SIZE = 2_000


def connect(edges: pa.Table) -> dict:
    """Return each ``node`` of a block with its component representative (``leader``) and ``shared`` flag."""
    block = GraphBlock(edges)
    parent = np.arange(block.size)
    while (is_unmerged := parent[block.src] != parent[block.dst]).any():
        roots = np.sort(
            [parent[block.src[is_unmerged]], parent[block.dst[is_unmerged]]], axis=0
        )
        np.minimum.at(parent, roots[1], roots[0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return {
        "node": block.names,
        "leader": block.names.take(parent),
        "shared": block.shared,
    }


def shared_ends(edges: pa.Table) -> dict:
    """Flag the edge endpoints that also appear in other blocks."""
    block = GraphBlock(edges)
    return {
        "src_shared": block.shared[block.src],
        "dst_shared": block.shared[block.dst],
    }


def propagate_hops(edges: pa.Table, starts: pa.Table, only_shared: bool) -> pa.Table:
    """Compute shortest distances within a block from the initial distances in ``starts``.

    Each ``starts`` row holds a ``node`` and either its ``cost`` for one ``slot`` or its ``packed`` distances for
    all slots. Returns ``(node, hops)`` with nulls for unreached slots. With ``only_shared``, returns packed rows
    for the nodes shared with other blocks instead.
    """
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    names = endpoints.dictionary
    node_ids = endpoints.indices.to_numpy()
    order = np.argsort(node_ids)
    hops = relax_edges(
        _build_initial_hops(names, starts),
        np.roll(node_ids, len(edges))[order],
        node_ids[order],
    )
    if only_shared:
        shared_ids = np.unique(
            node_ids[np.concatenate([edges["src_shared"], edges["dst_shared"]])]
        )
        return pa.table({"node": names.take(shared_ids), **pack_hops(hops[shared_ids])})
    chunks = (
        _to_list_array(hops[offset : offset + _LIST_BATCH_SIZE])
        for offset in range(0, len(hops), _LIST_BATCH_SIZE)
    )
    return pa.table({"node": names, "hops": pa.chunked_array(chunks)})


def offer_hops(edges: pa.Table, starts: pa.Table) -> pa.Table:
    """Return ``(node, packed, width, holder)`` distances for a block's shared nodes. ``holder`` is the block ID."""
    distances = propagate_hops(edges, starts, only_shared=True)
    return distances.append_column(
        "holder", pa.repeat(edges["block"][0], len(distances))
    )


def share_hops(offers: pa.Table) -> pa.Table:
    """Replace the distances in each row of ``offers`` with the element-wise minimum for its node.

    ``fresh`` marks rows whose distances improved. ``is_copy`` marks all but one row per node as duplicates.
    """
    node_ids = offers["node"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(node_ids)
    node_ids = node_ids[order]
    hops = unpack_hops(offers)[order]
    min_hops = min_hops_per_node(hops.copy(), node_ids)[1][node_ids]
    return pa.table(
        {
            "node": offers["node"].take(order),
            **pack_hops(min_hops),
            "holder": offers["holder"].take(order),
            "fresh": (min_hops != hops).any(axis=1),
            "is_copy": np.diff(node_ids, prepend=-1) == 0,
        }
    )


def final_hops(edges: pa.Table, starts: pa.Table) -> pa.Table:
    """Return ``(node, part, hops)`` for the nodes of a block once ``starts`` has converged.

    Nodes marked ``is_copy`` in ``starts`` are skipped because another block emits them.
    """
    distances = propagate_hops(edges, starts, only_shared=False)
    if "is_copy" in starts.column_names:
        distances = distances.filter(
            pc.invert(
                pc.is_in(distances["node"], starts["node"].filter(starts["is_copy"]))
            )
        )
    edge_indices = pc.coalesce(
        *(
            pc.index_in(distances["node"], edges[endpoint])
            for endpoint in ("src", "dst")
        )
    )
    return distances.add_column(1, "part", edges["part"].take(edge_indices))


def _build_initial_hops(names: pa.Array, starts: pa.Table) -> np.ndarray:
    """Convert ``starts`` to a distance matrix with one row per node in ``names``."""
    row_indices = pc.index_in(starts["node"], names).to_numpy()
    has_slot = starts["slot"].is_valid().to_numpy()
    slots, costs = (starts[name].drop_null().to_numpy() for name in ("slot", "cost"))
    unpacked_hops = (
        np.empty((0, 0), np.int8)
        if has_slot.all()
        else unpack_hops(starts.filter(~has_slot))
    )
    shape = len(names), max(slots.max(initial=0) + 1, unpacked_hops.shape[1])
    hops = widen_dtype(
        np.full(shape, UNREACHED, unpacked_hops.dtype), costs.max(initial=0)
    )
    hops[row_indices[~has_slot], : unpacked_hops.shape[1]] = unpacked_hops
    hops[row_indices[has_slot], slots] = costs
    return hops


def _to_list_array(hops: np.ndarray) -> pa.Array:
    """Convert a distance matrix to an Arrow list array, trimming trailing unreached slots from each row."""
    keep_mask = np.logical_or.accumulate(hops[:, ::-1] != UNREACHED, axis=1)[:, ::-1]
    values = hops[keep_mask].astype(np.int32)
    offsets = np.append(0, keep_mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=values == UNREACHED))
