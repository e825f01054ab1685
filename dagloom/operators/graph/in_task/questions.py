"""Per-block edge computations. Each public function returns new columns for the block's edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dagloom.operators.graph.in_task.block import (
    UNBOUNDED,
    GraphBlock,
    build_adjacency_lists,
)

_FLOW_EPSILON = 1e-9


def find_cycles(edges: pa.Table) -> dict:
    """Label each cyclic edge with the ``leader`` of its strongly connected component.

    An edge is ``open`` if it could be part of a cycle through other blocks.
    """
    block = GraphBlock(edges)
    on_transit_path = block.between(block.entries, block.exits)
    leaders = block.names.take(pa.array(block.leader[block.src], mask=~block.cyclic))
    return {"leader": leaders, "open": on_transit_path, "needed": on_transit_path}


def judge_edges(edges: pa.Table) -> dict:
    """Return each edge's ``state`` (kept, redundant or cyclic) and the flags from ``GraphBlock.doubts``."""
    block = GraphBlock(edges)
    states = np.where(block.cyclic, "cyclic", "kept").tolist()
    # Bit k of node n's bitset is set if n reaches node n - k. Nearer successors are processed first.
    reachable = [1] * block.size
    order = block.upward
    for edge, src, dst in zip(
        order.tolist(), block.src[order].tolist(), block.dst[order].tolist()
    ):
        if reachable[src] >> (src - dst) & 1:
            states[edge] = "redundant"
        else:
            reachable[src] |= reachable[dst] << (src - dst)
    return {"state": states, **block.doubts(edges["asked"].to_numpy())}


def trace_detours(edges: pa.Table) -> dict:
    """Find the shortest ``detour`` over ``kept`` edges for each requested edge that is not ``kept``.

    Ties are broken by node name. Also returns the flags from ``GraphBlock.doubts``.
    """
    block = GraphBlock(edges)
    is_kept = edges["kept"].to_numpy()
    flags = block.doubts(is_requested := edges["asked"].to_numpy() & ~is_kept)
    dst_order = pc.sort_indices(edges["dst"]).to_numpy()
    kept_edges = dst_order[is_kept[dst_order]]
    pending_edges = np.flatnonzero(is_requested & ~flags["open"])
    successors = build_adjacency_lists(
        block.src[kept_edges], block.dst[kept_edges], block.size
    )

    names = block.names.to_pylist()
    dst = block.dst.tolist()
    detours = [None] * len(edges)
    for source, dropped_edges in enumerate(
        build_adjacency_lists(block.src[pending_edges], pending_edges, block.size)
    ):
        parents = (
            _breadth_first_search(
                successors, source, {dst[edge] for edge in dropped_edges}
            )
            if dropped_edges
            else {}
        )
        for edge in dropped_edges:
            path = [dst[edge]]
            while path[-1] != source:
                path.append(parents[path[-1]])
            detours[edge] = [names[node] for node in reversed(path)]
    return {"detour": pa.array(detours, pa.list_(block.names.type)), **flags}


def longest_paths(edges: pa.Table) -> dict:
    """Compute the maximum weight (``value``) of a path ending with each edge.

    The optional ``head_start`` column gives the initial distance of the edge's ``src``.
    """
    block = GraphBlock(edges)
    weights = edges["weight"].to_numpy()
    start_offsets = np.zeros(block.size, np.int64)
    start_offsets[block.src] = _get_start_offsets(edges)
    start_offsets[block.src[block.cyclic]] = UNBOUNDED
    distances = start_offsets.tolist()
    for src, dst, weight in zip(
        *(column[block.downward].tolist() for column in (block.src, block.dst, weights))
    ):
        if (length := distances[src] + weight) > distances[dst]:
            distances[dst] = min(length, UNBOUNDED)
    lengths = np.minimum(np.array(distances)[block.src] + weights, UNBOUNDED)
    return {"value": lengths, "needed": block.leading_to(block.exits)}


def flows(edges: pa.Table) -> dict:
    """Compute the flow (``value``) on each edge as ``weight * (1 + total inflow of src)``."""
    block = GraphBlock(edges)
    weights = edges["weight"].to_numpy()
    total_flow = delta = weights * (1 + _get_start_offsets(edges))
    while delta.max() > _FLOW_EPSILON:
        delta = weights * np.bincount(block.dst, delta, block.size)[block.src]
        total_flow = total_flow + delta
    return {"value": total_flow, "needed": block.leading_to(block.exits)}


def _get_start_offsets(edges: pa.Table) -> np.ndarray | int:
    return edges["head_start"].to_numpy() if "head_start" in edges.column_names else 0


def _breadth_first_search(
    successors: list[list[int]], source: int, targets: set[int]
) -> dict[int, int]:
    """Return the BFS parent of each visited node, stopping once all ``targets`` are found.

    Nodes with an index below the smallest target are skipped.
    """
    parents = {}
    queue = [source]
    min_target = min(targets)
    for node in queue:
        for successor in successors[node]:
            if successor >= min_target and successor not in parents:
                parents[successor] = node
                queue.append(successor)
                targets.discard(successor)
        if not targets:
            break
    return parents
