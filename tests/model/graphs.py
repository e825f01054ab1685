"""Brute-force reference implementations of graph algorithms."""

from __future__ import annotations

import functools
from collections import defaultdict


class Graph:
    """A directed graph of deduplicated edges, excluding self-loops and edges with a null endpoint."""

    def __init__(self, pairs):
        self.edges = {
            (src, dst)
            for src, dst in pairs
            if src is not None and dst is not None and src != dst
        }
        self.nodes = {node for edge in self.edges for node in edge}
        self.after = defaultdict(list)
        self.before = defaultdict(list)
        for src, dst in sorted(self.edges):
            self.after[src].append(dst)
            self.before[dst].append(src)
        self.hops = functools.cache(lambda node: self.hops_from([node]))

    def hops_from(self, sources):
        """Return the shortest path length from ``sources`` to each node reachable by one or more edges."""
        distances, frontier, depth = {}, set(sources), 0
        while frontier:
            depth += 1
            frontier = {
                dst
                for src in frontier
                for dst in self.after[src]
                if dst not in distances
            }
            distances.update(dict.fromkeys(frontier, depth))
        return distances

    def cyclic_edges(self):
        return {(src, dst) for src, dst in self.edges if src in self.hops(dst)}

    def cycle_groups(self):
        cyclic_nodes = {src for src, _ in self.cyclic_edges()}
        return {
            node: {other for other in self.hops(node) if node in self.hops(other)}
            for node in cyclic_nodes
        }

    def states(self):
        cyclic_edges = self.cyclic_edges()
        dag = Graph(self.edges - cyclic_edges)
        edge_states = dict.fromkeys(cyclic_edges, "cyclic")
        for node in dag.nodes:
            indirect_descendants = dag.hops_from(dag.after[node])
            edge_states.update(
                {
                    (node, dst): "redundant" if dst in indirect_descendants else "kept"
                    for dst in dag.after[node]
                }
            )
        return edge_states

    def reduction(self):
        return [
            (src, dst, state == "cyclic")
            for (src, dst), state in self.states().items()
            if state != "redundant"
        ]

    def reduced(self):
        return Graph(row[:2] for row in self.reduction())

    def reversed(self):
        return Graph((dst, src) for src, dst in self.edges)

    def starts(self, duration=lambda node: 1):
        """Return the earliest start time of each node, or None for nodes on or downstream of a cycle."""
        start_times, pending = {}, set(self.nodes)
        while ready := [
            node
            for node in pending
            if all(src in start_times for src in self.before[node])
        ]:
            start_times.update(
                {
                    dst: max(
                        (start_times[src] + duration(src) for src in self.before[dst]),
                        default=0,
                    )
                    for dst in ready
                }
            )
            pending.difference_update(ready)
        return start_times | dict.fromkeys(pending)

    def first_shortest_path(self, source, target):
        path = [source]
        while target not in self.after[path[-1]]:
            remaining_hops = self.hops(path[-1])[target] - 1
            path.append(
                next(
                    node
                    for node in self.after[path[-1]]
                    if self.hops(node).get(target) == remaining_hops
                )
            )
        return [*path, target]

    def components(self):
        undirected = Graph(self.edges | self.reversed().edges)
        component_by_node = {}
        for node in self.nodes:
            if node not in component_by_node:
                members = undirected.hops_from([node])
                component_by_node.update(
                    dict.fromkeys(members, (min(members), len(members)))
                )
        return component_by_node

    def importance(self, damping=0.85):
        n_nodes = len(self.nodes)
        scores = dict.fromkeys(self.nodes, 1 / n_nodes) if n_nodes else {}
        for _ in range(150):
            dangling_mass = sum(
                score for node, score in scores.items() if not self.before[node]
            )
            scores = {
                node: (1 - damping + damping * dangling_mass) / n_nodes
                + damping
                * sum(scores[dst] / len(self.before[dst]) for dst in self.after[node])
                for node in self.nodes
            }
        return scores
