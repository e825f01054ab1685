"""In-memory representation of one block of edges and its boundary with the rest of the graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Sentinel length for a path that can loop indefinitely. Twice this value still fits in a bigint.
UNBOUNDED = 2**61

_NONE, _SEVERAL = -1, -2


class GraphBlock:
    """An Arrow table of ``src`` and ``dst``, with nodes numbered so that acyclic edges point to lower indices.

    Comparing global and local node degrees identifies the block's ``entries``, which have incoming edges in
    other blocks, and its ``exits``, which have outgoing ones. Without degree columns, the block is treated
    as the whole graph.
    """

    def __init__(self, edges: pa.Table) -> None:
        endpoints = pa.concat_arrays(
            [*edges["src"].chunks, *edges["dst"].cast(edges["src"].type).chunks]
        )
        _, first_occurrence, codes = np.unique(
            _factorize(endpoints), return_index=True, return_inverse=True
        )
        order, leaders = _find_strongly_connected_components(
            *np.split(codes, 2), len(first_occurrence)
        )
        node_index = np.argsort(order)
        self._mentions = first_occurrence[order]
        self._edges = edges
        self.size = len(order)
        self.names = endpoints.take(self._mentions)
        self.leader = node_index[leaders]
        self.src, self.dst = np.split(node_index[codes], 2)
        self.cyclic = self.leader[self.src] == self.leader[self.dst]

        # Acyclic edges in reverse topological order (upward) and in topological order (downward).
        edge_order = np.lexsort((-self.dst, self.src))
        self.upward = edge_order[~self.cyclic[edge_order]]
        self.downward = self.upward[::-1]

        local_in, local_out = (
            np.bincount(endpoint, minlength=self.size)
            for endpoint in (self.dst, self.src)
        )
        self.in_degree, self.out_degree = self.per_node(
            "in_degree", local_in
        ), self.per_node("out_degree", local_out)
        self.entries, self.exits = (
            self.in_degree > local_in,
            self.out_degree > local_out,
        )
        self.shared = self.entries | self.exits

    def per_node(self, name: str, default: np.ndarray) -> np.ndarray:
        """Return the columns ``src_<name>`` and ``dst_<name>`` as one value per node, or ``default`` if absent."""
        if f"src_{name}" not in self._edges.column_names:
            return default
        return np.concatenate(
            [self._edges[f"{endpoint}_{name}"] for endpoint in ("src", "dst")]
        )[self._mentions]

    def marks(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean node mask that is true for ``nodes``."""
        return np.bincount(nodes, minlength=self.size) > 0

    def leading_to(self, target_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the edges on a path to any node in ``target_mask``."""
        return self._flood(target_mask, self.dst[self.upward], self.src[self.upward])[
            self.dst
        ]

    def between(self, source_mask: np.ndarray, target_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the edges on a path from any node in ``source_mask`` to any node in ``target_mask``."""
        return self._flood(
            source_mask, self.src[self.downward], self.dst[self.downward]
        )[self.src] & self.leading_to(target_mask)

    def doubts(self, query_mask: np.ndarray) -> dict[str, np.ndarray]:
        """Return masks of the unresolved (``open``) queried edges and the edges ``needed`` to resolve any block's.

        An edge is open if a cycle through it or an alternative path could involve other blocks. That requires
        an exit other than its own ``dst`` and an entry other than its own ``src``, so a hub's edges are not
        open merely because the hub appears in many blocks. An edge between an entry and an exit counts as
        both, since it may still turn out to be cyclic.
        """
        src = self.src
        dst = self.dst
        up = self.upward
        down = self.downward
        is_transit = self.between(self.entries, self.exits)
        exit_node = _propagate_marks(
            self.exits | self.marks(src[is_transit]), dst[up], src[up]
        )[src]
        entry_node = _propagate_marks(
            self.entries | self.marks(dst[is_transit]), src[down], dst[down]
        )[dst]
        is_open = (
            query_mask
            & (exit_node != _NONE)
            & (exit_node != dst)
            & (entry_node != _NONE)
            & (entry_node != src)
        )
        is_needed = self.between(
            self.shared | self.marks(src[is_open]),
            self.shared | self.marks(dst[is_open]),
        )
        return {"open": is_open, "needed": is_needed}

    def _flood(
        self, seed_mask: np.ndarray, senders: np.ndarray, receivers: np.ndarray
    ) -> np.ndarray:
        labels = _propagate_marks(
            self.marks(self.leader[seed_mask]),
            self.leader[senders],
            self.leader[receivers],
        )
        return labels[self.leader] != _NONE


def build_adjacency_lists(
    src: np.ndarray, values: np.ndarray, num_nodes: int
) -> list[list[int]]:
    """Return the ``values`` of each node's outgoing edges, in input order."""
    adjacency: list[list[int]] = [[] for _ in range(num_nodes)]
    for node, value in zip(src.tolist(), values.tolist()):
        adjacency[node].append(value)
    return adjacency


def _propagate_marks(
    seed_mask: np.ndarray, senders: np.ndarray, receivers: np.ndarray
) -> np.ndarray:
    """Label each node with the only seed that reaches it, or with ``_NONE`` or ``_SEVERAL``."""
    labels = np.where(seed_mask, np.arange(len(seed_mask)), _NONE).tolist()
    if seed_mask.any():
        for sender, receiver in zip(senders.tolist(), receivers.tolist()):
            if (label := labels[sender]) != _NONE and label != labels[receiver]:
                labels[receiver] = label if labels[receiver] == _NONE else _SEVERAL
    return np.array(labels)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes that are equal if and only if the values are."""
    if not pa.types.is_struct(values.type):
        return values.dictionary_encode().indices.to_numpy()
    codes = np.zeros(len(values), np.int64)
    for field in values.flatten():
        codes = _factorize(pa.array(codes * len(values) + _factorize(field))).astype(
            np.int64
        )
    return codes


def _find_strongly_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return all nodes ordered by component, sinks first, and each node's component leader (Sharir, 1981)."""
    transpose_postorder = [
        node
        for node, _ in _dfs_postorder(
            build_adjacency_lists(dst, src, num_nodes), range(num_nodes)
        )
    ]
    return np.array(
        list(
            zip(
                *_dfs_postorder(
                    build_adjacency_lists(src, dst, num_nodes),
                    reversed(transpose_postorder),
                )
            )
        )
    )


def _dfs_postorder(
    adjacency: list[list[int]], roots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(node, root)`` in depth-first postorder, consuming the lists in ``adjacency``."""
    visited = [False] * len(adjacency)
    for root in roots:
        stack = [] if visited[root] else [root]
        visited[root] = True
        while stack:
            if not (successors := adjacency[stack[-1]]):
                yield stack.pop(), root
            elif not visited[successor := successors.pop()]:
                visited[successor] = True
                stack.append(successor)
