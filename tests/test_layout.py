"""Tests for the compute and memory cost of graph layout, and that optimizations preserve node positions."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dagloom.operators.graph import blocks, distances
from dagloom.operators.graph.in_task.merging import propagate_hops
from dagloom.operators.graph.in_task.stress import place_pivots
from dagloom.operators.graph.layout import DEFAULT_PIVOT_COUNT, compute_layout
from dagloom.scratch import ScratchTable
from tests.model.graphs import Graph
from tests.support import assert_same_rows, create_dataframe


def test_small_components_need_no_iteration_regardless_of_id_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 25)
    monkeypatch.setattr(
        ScratchTable,
        "advance",
        lambda *_: pytest.fail("a part that fits a block was cut"),
    )
    chains = {
        graph_id: [100 * graph_id + 5 * step % 11 for step in range(11)]
        for graph_id in range(7)
    }
    nodes_df = create_dataframe(
        spark,
        [(graph_id, node) for graph_id in chains for node in chains[graph_id]],
        "graph int, node bigint",
    )
    edges = [
        (*edge, graph_id)
        for graph_id, chain in chains.items()
        for edge in zip(chain, chain[1:])
    ]
    rows = compute_layout(
        nodes_df, create_dataframe(spark, edges, "src bigint, dst bigint, home int")
    ).collect()
    positions = {row.node: complex(row.x, row.y) for row in rows}
    assert len(rows) == len(positions) == 77
    assert [
        abs(positions[chain[0]] - positions[chain[-1]]) for chain in chains.values()
    ] == pytest.approx([10] * 7, abs=0.2)


def test_batched_pivot_placement_matches_per_component_placement():
    def build_ring_pivots(
        component_id: int, num_pivots: int, ring_size: int
    ) -> list[dict]:
        hops = [
            [min(abs(a - b), ring_size - abs(a - b)) for b in range(num_pivots)]
            for a in range(num_pivots)
        ]
        return [
            {
                "node": 1_000 * component_id + i,
                "part": component_id,
                "slot": i + 1,
                "hops": hops[i],
            }
            for i in range(num_pivots)
        ]

    def compute_positions(rows: list[dict]) -> dict:
        placed_rows = place_pivots(pa.Table.from_pylist(rows)).to_pylist()
        return {row["node"]: complex(row["x"], row["y"]) for row in placed_rows}

    shapes = [(2, 2), (9, 9), (9, 99), (9, 12), (160, 160), (160, 999), (160, 200)]
    components = [
        build_ring_pivots(component_id, *shape)
        for component_id, shape in enumerate(shapes)
    ]
    expected = {
        node: position
        for rows in components
        for node, position in compute_positions(rows).items()
    }
    assert compute_positions(
        [row for rows in components for row in rows][::-1]
    ) == pytest.approx(expected, abs=1e-9)


def test_blocks_exchange_one_row_per_shared_node_and_compute_exact_distances(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 120)
    iteration_tables = []
    original_advance = ScratchTable.advance
    monkeypatch.setattr(
        ScratchTable,
        "advance",
        lambda table, df: iteration_tables.append(table) or original_advance(table, df),
    )
    edges = [(node, node + 1, node, 0) for node in range(300)] + [
        (20, 170, 20, 0),
        (500, 501, 0, 1),
    ]
    pivots = {0: range(0, 301, 10), 1: [501, 500]}
    pivot_rows = [
        (node, component_id, slot)
        for component_id in pivots
        for slot, node in enumerate(pivots[component_id])
    ]
    distances_df = distances.compute_pivot_distances(
        create_dataframe(spark, edges, "src bigint, dst bigint, home int, part bigint"),
        create_dataframe(spark, pivot_rows, "node bigint, part bigint, slot int"),
    )
    graph = Graph(edge for src, dst, *_ in edges for edge in ((src, dst), (dst, src)))
    hops = {pivot: {**graph.hops(pivot), pivot: 0} for pivot, *_ in pivot_rows}
    component_by_node = {node: node // 500 for node in graph.nodes}
    assert_same_rows(
        distances_df,
        [
            (node, component_id, [hops[pivot][node] for pivot in pivots[component_id]])
            for node, component_id in component_by_node.items()
        ],
    )
    assert max(table.count for table in iteration_tables) <= 12
    assert len(iteration_tables[-1].totals["due"]) < len(
        iteration_tables[0].totals["due"]
    )


def test_full_block_memory_overhead_is_under_two_bytes_per_distance():
    children = np.arange(1, blocks.MAX_BLOCK_EDGES + 1)
    shared_flags = np.zeros(len(children), bool)
    tree = pa.table(
        {
            "src": children // 40,
            "dst": children,
            "src_shared": shared_flags,
            "dst_shared": shared_flags,
        }
    )
    seeds = pa.table(
        {
            "node": children[:DEFAULT_PIVOT_COUNT],
            "slot": np.arange(DEFAULT_PIVOT_COUNT),
            "cost": np.zeros(DEFAULT_PIVOT_COUNT, int),
        }
    )
    tracemalloc.start()
    try:
        result = propagate_hops(tree, seeds, only_shared=False)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(result) == len(children) + 1
    assert result[:1].to_pylist() == [
        {
            "node": 0,
            "hops": [
                1 if pivot < 40 else 2 for pivot in children[:DEFAULT_PIVOT_COUNT]
            ],
        }
    ]
    assert peak_bytes - result.nbytes < 2 * DEFAULT_PIVOT_COUNT * len(result)
