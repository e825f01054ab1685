"""Tests that per-block functions are exact for any graph and partitioning. Spark is not required."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dagloom.operators.graph.in_task import merging, questions, shortcuts
from dagloom.operators.graph.in_task.block import UNBOUNDED
from tests.model.graphs import Graph
from tests.model.platform import group_by_key

property_test_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@st.composite
def cut_graphs(draw, acyclic=False):
    """Generate an edge-to-block mapping for a small graph in which most edges point to a higher node ID."""
    pairs = st.lists(
        st.integers(0, draw(st.integers(2, 12))), min_size=2, max_size=2, unique=True
    )
    edges = {
        tuple(sorted(pair)) for pair in draw(st.lists(pairs, min_size=1, max_size=25))
    }
    edges |= {
        tuple(pair) for pair in draw(st.lists(pairs, max_size=0 if acyclic else 3))
    }
    return {
        edge: draw(st.sampled_from([0, 0, 0, 0, 1, 1, 2])) for edge in sorted(edges)
    }


def build_block_tables(block_by_edge, **column_fns):
    """Yield one Arrow table per block, with extra columns computed by applying ``column_fns`` to each edge."""
    graph = Graph(block_by_edge)
    for edges in group_by_key(
        (block, edge) for edge, block in block_by_edge.items()
    ).values():
        columns = {
            name: [column_fn(edge) for edge in edges]
            for name, column_fn in column_fns.items()
        }
        for endpoint, nodes in zip(("src", "dst"), zip(*edges)):
            columns[endpoint] = nodes
            columns[f"{endpoint}_in_degree"] = [
                len(graph.before[node]) for node in nodes
            ]
            columns[f"{endpoint}_out_degree"] = [
                len(graph.after[node]) for node in nodes
            ]
        yield pa.table(columns)


def collect_results_by_edge(block_fn, block_by_edge, **column_fns):
    results = {}
    for block in build_block_tables(
        block_by_edge, asked=lambda edge: True, **column_fns
    ):
        edges = zip(block["src"].to_pylist(), block["dst"].to_pylist())
        results.update(zip(edges, pa.table(block_fn(block)).to_pylist()))
    return results


def collect_block_rows(block_fn, block_by_edge, **column_fns):
    return [
        row
        for block in build_block_tables(block_by_edge, **column_fns)
        for row in pa.table(block_fn(block)).to_pylist()
    ]


def build_required_edge_graph(results):
    return Graph(edge for edge, row in results.items() if row["needed"])


@property_test_settings
@given(cut_graphs())
def test_edge_states_resolve_in_block_or_from_required_edges(block_by_edge):
    results = collect_results_by_edge(questions.judge_edges, block_by_edge)
    deferred_states = build_required_edge_graph(results).states()
    assert {
        edge: deferred_states[edge] if row["open"] else row["state"]
        for edge, row in results.items()
    } == Graph(block_by_edge).states()


@property_test_settings
@given(cut_graphs())
def test_cycles_resolve_in_block_or_from_required_edges(block_by_edge):
    results = collect_results_by_edge(questions.find_cycles, block_by_edge)
    resolved_by_leader = group_by_key(
        (row["leader"], src) for (src, _), row in results.items() if not row["open"]
    )
    groups = {
        node: set(nodes)
        for leader, nodes in resolved_by_leader.items()
        if leader is not None
        for node in nodes
    }
    assert (
        groups | build_required_edge_graph(results).cycle_groups()
        == Graph(block_by_edge).cycle_groups()
    )


@property_test_settings
@given(cut_graphs(acyclic=True))
def test_detours_resolve_in_block_or_from_required_edges(block_by_edge):
    reduced_graph = Graph(block_by_edge).reduced()
    results = collect_results_by_edge(
        questions.trace_detours, block_by_edge, kept=reduced_graph.edges.__contains__
    )
    residual_graph = Graph(
        build_required_edge_graph(results).edges & reduced_graph.edges
    )
    for edge in block_by_edge.keys() - reduced_graph.edges:
        detour = (
            residual_graph.first_shortest_path(*edge)
            if results[edge]["open"]
            else results[edge]["detour"]
        )
        assert detour == reduced_graph.first_shortest_path(*edge)


@property_test_settings
@given(cut_graphs())
def test_longest_paths_are_exact_given_offsets_from_required_edges(block_by_edge):
    def fill_unbounded(start_times):
        return {
            node: UNBOUNDED if start is None else start
            for node, start in start_times.items()
        }

    offsets = fill_unbounded(
        build_required_edge_graph(
            collect_results_by_edge(
                questions.longest_paths, block_by_edge, weight=lambda edge: 1
            )
        ).starts()
    )
    column_fns = {
        "weight": lambda edge: 1,
        "head_start": lambda edge: offsets.get(edge[0], 0),
    }
    results = collect_results_by_edge(
        questions.longest_paths, block_by_edge, **column_fns
    )
    lengths = group_by_key((dst, row["value"]) for (_, dst), row in results.items())
    assert {
        node: max(lengths[node], default=0) for node in Graph(block_by_edge).nodes
    } == fill_unbounded(Graph(block_by_edge).starts())


@property_test_settings
@given(cut_graphs())
def test_contraction_preserves_distances(block_by_edge):
    graph = Graph(block_by_edge)
    rows = collect_block_rows(shortcuts.contract, block_by_edge, weight=lambda edge: 1)

    def relax_edges(distances, role):
        updated = dict(distances)
        for row in rows:
            if row["role"] == role and row["src"] in distances:
                candidate = distances[row["src"]] + row["weight"]
                updated[row["dst"]] = min(candidate, updated.get(row["dst"], candidate))
        return updated

    for start in graph.nodes:
        distances = {start: 0}
        for role in ("rise", *["core"] * len(graph.nodes), "fall"):
            distances = relax_edges(distances, role)
        assert distances == graph.hops(start) | {start: 0}


@pytest.mark.parametrize("width", [1, 3])
def test_chain_contraction_emits_few_shortcuts(width):
    chain = {
        (node, node + step + 1): 0 for node in range(5_000) for step in range(width)
    }
    rows = collect_block_rows(shortcuts.contract, chain, weight=lambda edge: 1)
    assert {row["role"] for row in rows} == {"rise", "fall"}
    assert len(rows) < 20 * len(chain)


def test_contraction_does_not_cross_join_hub_neighbours():
    star = {edge: 0 for node in range(1, 100) for edge in [(-node, 0), (0, node)]}
    outer_edges = {
        edge: 1
        for node in range(1, 100)
        for edge in [(-node - 100, -node), (node, node + 100)]
    }
    rows = collect_block_rows(
        shortcuts.contract, star | outer_edges, weight=lambda edge: 1
    )
    assert {
        (row["src"], row["dst"]) for row in rows if row["role"] == "core"
    } == star.keys()


def test_block_over_row_budget_is_not_contracted(monkeypatch):
    monkeypatch.setattr(shortcuts, "_MAX_ROWS_PER_EDGE", 1)
    chain = {(node, node + 1): 0 for node in range(200)}
    rows = collect_block_rows(shortcuts.contract, chain, weight=lambda edge: 1)
    assert [(row["src"], row["dst"], row["role"]) for row in rows] == [
        (*edge, "core") for edge in chain
    ]


def test_hub_edges_resolve_in_neighbour_blocks():
    block_by_edge = {(-1, 0): 0} | {
        edge: node
        for node in range(1, 9)
        for edge in [(0, node), (node, -node - 1), (0, -node - 1)]
    }
    results = collect_results_by_edge(questions.judge_edges, block_by_edge)
    assert not any(row["open"] for row in results.values())
    assert Counter(row["state"] for row in results.values()) == {
        "kept": 17,
        "redundant": 8,
    }


@property_test_settings
@given(cut_graphs())
def test_shared_nodes_merge_components_across_blocks(block_by_edge):
    rows = collect_block_rows(merging.connect, block_by_edge)
    merged_components = Graph(
        (row["leader"], row["node"]) for row in rows if row["shared"]
    ).components()
    groups = group_by_key(
        (merged_components.get(row["leader"], row["leader"]), row["node"])
        for row in rows
    )
    component_by_node = {
        node: (min(nodes), len(set(nodes)))
        for nodes in groups.values()
        for node in nodes
    }
    assert component_by_node == Graph(block_by_edge).components()


@property_test_settings
@given(cut_graphs())
def test_hop_propagation_treats_edges_as_undirected(block_by_edge):
    graph = Graph([*block_by_edge, *(edge[::-1] for edge in block_by_edge)])
    pivots = sorted(graph.nodes)[:2]
    edges = pa.Table.from_pylist(
        [
            {"src": a, "dst": b, "src_shared": False, "dst_shared": False}
            for a, b in block_by_edge
        ]
    )
    seeds = pa.Table.from_pylist(
        [{"node": node, "slot": slot, "cost": 0} for slot, node in enumerate(pivots)]
    )
    for row in (
        merging.propagate_hops(edges, seeds, only_shared=False).to_pylist()
        if block_by_edge
        else []
    ):
        expected = [
            0 if pivot == row["node"] else graph.hops(pivot).get(row["node"])
            for pivot in pivots
        ]
        assert [*row["hops"], None, None][:2] == expected
