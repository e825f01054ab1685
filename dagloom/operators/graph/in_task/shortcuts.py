"""Node contraction: replace a block's internal nodes with shortcut edges between its shared nodes."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dagloom.operators.graph.in_task.block import UNBOUNDED, GraphBlock

# Skip a node if contracting it would add more than about this many edges beyond those it removes.
_MAX_EXTRA_SHORTCUTS = 1_000
# Leave a block uncontracted if it would need more shortcuts and route legs than this per input edge.
_MAX_ROWS_PER_EDGE = 40

_EDGE_ROLES = ("core", "rise", "fall", "loop")

# Weighted adjacency list: for each node, a mapping from neighbour to path weight.
_NeighbourWeights = list[dict[int, int]]


def contract(edges: pa.Table, heaviest: bool = False) -> dict:
    """Contract a block and return the endpoints, endpoint loads, ``weight`` and ``role`` of its replacement edges.

    Nodes are contracted one at a time. ``core`` rows preserve the minimum-weight paths between the remaining
    nodes, or the maximum-weight paths with ``heaviest``. A ``rise`` leads from a contracted node to one
    contracted later or never, a ``fall`` is the opposite direction, and a ``loop`` is a cycle contracted to a
    self-loop. A node's load carries over its degrees from lower levels so that hubs remain identifiable.
    """
    block = GraphBlock(edges)
    sign = -1 if heaviest else 1
    weights = sign * np.where(
        block.cyclic & heaviest, UNBOUNDED, edges["weight"].to_numpy()
    )
    load = (block.in_degree + 1.0) * (block.out_degree + 1)
    load = np.maximum(load, block.per_node("load", load))

    edges_by_role = _contract_block(block, weights, load)
    if edges_by_role is None or edges_by_role[0].shape[1] > len(edges):
        edges_by_role = [np.stack([block.src, block.dst, weights])]
    src, dst, weight = np.hstack(edges_by_role)
    return {
        "src": block.names.take(src),
        "dst": block.names.take(dst),
        "src_load": load[src],
        "dst_load": load[dst],
        "weight": sign * weight,
        "role": pa.array(_EDGE_ROLES).take(
            np.repeat(
                range(len(edges_by_role)), [group.shape[1] for group in edges_by_role]
            )
        ),
    }


def _contract_block(
    block: GraphBlock, weights: np.ndarray, load: np.ndarray
) -> list[np.ndarray] | None:
    """Return ``(src, dst, weight)`` arrays for each of ``_EDGE_ROLES``, or ``None`` if the row budget is exceeded."""
    after, before, self_loops = ([{} for _ in range(block.size)] for _ in range(3))

    def upsert_edge(src: int, dst: int, weight: int) -> bool:
        out_edges = (self_loops if src == dst else after)[src]
        is_new = dst not in out_edges
        if is_new or weight < out_edges[dst]:
            out_edges[dst] = weight
            if src != dst:
                before[dst][src] = weight
        return is_new

    row_budget = _MAX_ROWS_PER_EDGE * sum(
        map(upsert_edge, block.src.tolist(), block.dst.tolist(), weights.tolist())
    )
    order = []
    for node in _iter_contraction_order(
        after, before, load, np.flatnonzero(~block.shared).tolist()
    ):
        order.append(node)
        for target in after[node]:
            del before[target][node]
        for source, in_weight in before[node].items():
            del after[source][node]
            row_budget -= sum(
                upsert_edge(source, target, in_weight + out_weight)
                for target, out_weight in after[node].items()
            )
        if row_budget < 0:
            return None

    contracted = set(order)
    for node in reversed(order):
        row_budget -= _extend_legs(after, node, contracted) + _extend_legs(
            before, node, contracted
        )
        if row_budget < 0:
            return None

    outgoing = _rows(after)
    is_rise = np.isin(outgoing[0], order)
    return [
        outgoing[:, ~is_rise],
        outgoing[:, is_rise],
        _rows(before)[[1, 0, 2]],
        _rows(self_loops),
    ]


def _iter_contraction_order(
    after: _NeighbourWeights,
    before: _NeighbourWeights,
    load: np.ndarray,
    nodes: list[int],
) -> Iterator[int]:
    """Yield ``nodes`` cheapest first, updating costs lazily as the caller contracts them.

    A node's cost grows with its load, the shortcuts it needs, and its depth in the contraction hierarchy.
    This spreads contractions evenly, so each node of a deep graph gets only logarithmically many route legs.
    """
    base_cost = (np.log2(load) + np.random.default_rng(0).random(len(load))).tolist()
    depth = [0] * len(load)

    def compute_cost(node: int) -> float:
        return (
            base_cost[node]
            + depth[node]
            + 2 * math.sqrt(len(before[node]) * len(after[node]))
        )

    heap = sorted((compute_cost(node), node) for node in nodes)
    while heap:
        queued_cost, node = heapq.heappop(heap)
        if (current_cost := compute_cost(node)) > queued_cost:
            heapq.heappush(heap, (current_cost, node))
        elif (len(before[node]) - 1) * (len(after[node]) - 1) <= _MAX_EXTRA_SHORTCUTS:
            for neighbour in (*before[node], *after[node]):
                if depth[neighbour] <= depth[node]:
                    depth[neighbour] = depth[node] + 1
            yield node


def _extend_legs(legs: _NeighbourWeights, node: int, contracted: set[int]) -> int:
    """Extend a node's route legs with the finalized legs of its contracted neighbours and return the new count."""
    node_legs = legs[node]
    for neighbour, neighbour_weight in list(node_legs.items()):
        if neighbour in contracted:
            for endpoint, leg_weight in legs[neighbour].items():
                if (
                    endpoint not in node_legs
                    or neighbour_weight + leg_weight < node_legs[endpoint]
                ):
                    node_legs[endpoint] = neighbour_weight + leg_weight
    return len(node_legs)


def _rows(adjacency: _NeighbourWeights) -> np.ndarray:
    """Flatten an adjacency list into stacked ``(node, neighbour, weight)`` arrays."""
    nodes = np.repeat(np.arange(len(adjacency)), list(map(len, adjacency)))
    neighbours = np.fromiter(
        (neighbour for node_edges in adjacency for neighbour in node_edges), np.int64
    )
    weights = np.fromiter(
        (
            max(weight, -UNBOUNDED)
            for node_edges in adjacency
            for weight in node_edges.values()
        ),
        np.int64,
    )
    return np.stack([nodes, neighbours, weights])
