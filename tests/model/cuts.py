"""Brute-force checks of the invariants that any proposed cut (feedback arc set) must satisfy."""

from __future__ import annotations

from tests.model.graphs import Graph
from tests.model.platform import group_by_key


def is_acyclic(edges) -> bool:
    return None not in Graph(edges).starts().values()


def assert_valid_cuts(rows, graph: Graph) -> None:
    scc_by_node = graph.cycle_groups()
    expected = [(src, dst, min(scc_by_node[src])) for src, dst in graph.cyclic_edges()]
    assert sorted((row.src, row.dst, row.group_id) for row in rows) == sorted(expected)
    assert all(row.cut is not None for row in rows)
    for group_id, group_rows in group_by_key(
        (row.group_id, row) for row in rows
    ).items():
        group_edges = {(row.src, row.dst) for row in group_rows}
        cut_edges = {(row.src, row.dst) for row in group_rows if row.cut}
        remaining_graph = Graph(group_edges - cut_edges)
        assert is_acyclic(remaining_graph.edges), f"group {group_id} keeps a cycle"
        assert all(
            src in remaining_graph.hops(dst) for src, dst in cut_edges
        ), f"group {group_id} has a needless cut"
        assert 2 * len(cut_edges) <= len(
            group_edges
        ), f"group {group_id} loses over half of its edges"
        assert len(cut_edges) == 1 or not any(
            is_acyclic(group_edges - {edge}) for edge in group_edges
        ), f"one cut frees {group_id}"
