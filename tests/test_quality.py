"""Quality tests for heuristic and approximate operators that have no single correct result."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from dagloom.operators.categories import compute_holdout_accuracy, predict_categories
from dagloom.operators.graph import blocks
from dagloom.operators.graph.layout import DEFAULT_PIVOT_COUNT, compute_layout
from dagloom.operators.graph.partition import partition_graph
from dagloom.operators.graph.reach import approx_reach_counts
from dagloom.operators.grouping import suggest_workflow_groups
from dagloom.operators.references import scan_scripts
from dagloom.plans.lineage import table_graph_segments
from dagloom.sources.tables import Tables
from tests.model.graphs import Graph
from tests.support import assert_same_rows, create_dataframe, get_sample_tables_dir

NODE_SCHEMA = "graph int, node bigint"
EDGE_SCHEMA = "src bigint, dst bigint"


def test_category_predictions_beat_majority_baseline_without_label_leakage(spark):
    tables = Tables(spark, get_sample_tables_dir("sf0.01"))
    predictions_df = predict_categories(tables.tasks, tables.links, tables.attrs)
    report = compute_holdout_accuracy(predictions_df).first()
    assert report.held_out_tasks >= 200
    assert report.accuracy >= report.majority_share + 0.4

    relabelled_df = tables.attrs.withColumn(
        "category", expr("if(node % 5 = 0, 'other', category)")
    )
    rerun_df = predict_categories(
        tables.tasks.repartition(3), tables.links, relabelled_df
    )
    assert_same_rows(
        rerun_df.select("task_id", "predicted"),
        predictions_df.select("task_id", "predicted"),
    )


def build_grid_graph(num_rows: int, num_columns: int, first_id: int = 0) -> Graph:
    cells = {
        first_id + 100 * row + column
        for row in range(num_rows)
        for column in range(num_columns)
    }
    return Graph(
        (cell, cell + step)
        for cell in cells
        for step in (1, 100)
        if cell + step in cells
    )


def compute_layout_positions(spark, graphs: list[Graph], **options) -> dict:
    nodes_df = create_dataframe(
        spark,
        [
            (graph_id, node)
            for graph_id, graph in enumerate(graphs)
            for node in graph.nodes
        ],
        NODE_SCHEMA,
    )
    edges_df = create_dataframe(
        spark, [edge for graph in graphs for edge in graph.edges], EDGE_SCHEMA
    )
    return {
        row.node: (row.x, row.y)
        for row in compute_layout(nodes_df, edges_df, **options).collect()
    }


def compute_hops_and_distances(
    graph: Graph, positions: dict, origins
) -> list[tuple[int, float]]:
    hops_from = Graph(graph.edges | graph.reversed().edges).hops
    return [
        (hops, math.dist(positions[a], positions[b]))
        for a in origins
        for b, hops in hops_from(a).items()
        if a != b
    ]


@pytest.mark.parametrize(
    "pivots", [DEFAULT_PIVOT_COUNT, 20], ids=["all nodes are pivots", "few are"]
)
def test_layout_distances_correlate_with_graph_distances(spark, pivots):
    graph = build_grid_graph(8, 25)
    pairs = compute_hops_and_distances(
        graph, compute_layout_positions(spark, [graph], pivots=pivots), graph.nodes
    )
    assert statistics.correlation(*zip(*pairs)) > 0.95


def test_layout_is_independent_of_other_graphs_and_partitioning(spark, monkeypatch):
    graph = Graph(build_grid_graph(4, 6).edges | {(-1, -2)})
    isolated_positions = compute_layout_positions(spark, [graph], pivots=10)
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 20)
    monkeypatch.setattr(blocks, "ids_are_local", lambda edges, count: True)
    combined_positions = compute_layout_positions(
        spark, [graph, Graph((1_000, leaf) for leaf in range(1_001, 1_300))], pivots=10
    )
    assert {node: combined_positions[node] for node in isolated_positions} == {
        node: pytest.approx(position) for node, position in isolated_positions.items()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_table_graph_layout_has_low_stress_at_each_scale(spark, scale):
    rows = table_graph_segments(spark, get_sample_tables_dir(scale)).collect()
    positions = {
        row[endpoint]: (row[f"{endpoint}_x"], row[f"{endpoint}_y"])
        for row in rows
        for endpoint in ("src", "dst")
    }
    reduced_graph = Graph(row[:2] for row in rows if row.state != "redundant")
    origins = random.Random(0).sample(sorted(positions), 100)
    hops, distances = np.array(
        compute_hops_and_distances(reduced_graph, positions, origins)
    ).T
    ratios = distances / hops
    assert np.corrcoef(hops, distances)[0, 1] >= 0.7
    assert 1 - ratios.mean() ** 2 / np.square(ratios).mean() <= 0.14
    assert len(set(positions.values())) == len(positions)


def test_partitioning_preserves_communities_despite_hub(spark, monkeypatch):
    communities = [range(first_id, 240, 24) for first_id in range(24)]
    edges = [
        (a, b)
        for members in communities
        for a in members
        for b in members
        if 0 < b - a <= 72
    ]
    edges += [(-1, node) for node in range(240)]
    nodes_df = create_dataframe(spark, zip(range(-1, 300)), "node bigint")
    group_by_node = dict(
        partition_graph(
            nodes_df, create_dataframe(spark, edges, EDGE_SCHEMA), max_size=12
        ).collect()
    )
    assert group_by_node.keys() == set(range(-1, 300))
    assert max(Counter(group_by_node.values()).values()) <= 12
    assert all(
        len({group_by_node[node] for node in members}) == 1 for members in communities
    )
    assert len({group_by_node[node] for node in range(240, 300)}) <= 11
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 7)
    assert_same_rows(
        partition_graph(
            nodes_df,
            create_dataframe(spark, edges[::-1], EDGE_SCHEMA).repartition(3),
            12,
        ),
        group_by_node.items(),
    )


def test_input_is_internal_only_if_all_producers_are_in_group(spark):
    rows = [
        ("/first", "c.s.shared", ""),
        ("/second", "c.s.shared", ""),
        ("/reader", "c.s.out", "FROM c.s.shared"),
    ]
    rows += [("/pair/a", "c.s.a", ""), ("/pair/b", "c.s.b", "FROM c.s.a")]
    scanned_df = scan_scripts(
        create_dataframe(spark, rows, "path string, target string, source string")
    )
    catalog_schema = "table_catalog string, table_schema string, table_name string"
    groups_df = suggest_workflow_groups(
        scanned_df,
        create_dataframe(
            spark, [("c", "s", "shared"), ("c", "s", "a")], catalog_schema
        ),
        max_size=2,
    )
    counts_df = groups_df.filter("inner_inputs + outer_inputs > 0").select(
        "path", "inner_inputs", "outer_inputs"
    )
    assert_same_rows(counts_df, [("/reader", 0, 1), ("/pair/b", 1, 0)])


def test_large_reach_count_estimates_are_within_ten_percent(spark):
    length = 8_000
    counts = approx_reach_counts(
        spark.range(length).selectExpr("id AS src", "id + 1 AS dst")
    ).collect()
    assert len(counts) == length + 1
    for row in counts:
        assert (row.descendants, row.ancestors) == pytest.approx(
            (length - row.node, row.node), rel=0.1
        )
