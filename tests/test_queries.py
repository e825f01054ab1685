"""Test every query and job against sample, edge-case and empty tables.

Exact results are compared with a brute-force reference model and the equivalent SQL statement. The
remaining results are checked against their error bounds or invariants.
"""

from __future__ import annotations

import math
from collections import Counter
from types import SimpleNamespace

import pytest

from dagloom.cli import discover_commands
from dagloom.operators.grouping import MAX_WORKFLOW_SCRIPTS
from tests import odd_platform
from tests.model.cuts import assert_valid_cuts
from tests.model.gexf import parse_gexf
from tests.model.platform import PlatformModel, group_by_key
from tests.statements import STATEMENTS
from tests.support import (
    assert_same_rows,
    run_concurrently,
    get_sample_tables_dir,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_tables_dir("sf0.001")
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        **(odd_platform.TABLES if request.param == "odd" else {}),
    )


@pytest.fixture(scope="module")
def model(folder):
    return PlatformModel(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_concurrently(
        {
            name: lambda command=command: command(spark, folder).toArrow()
            for name, command in discover_commands().items()
        }
    )


@pytest.fixture
def rows_of(results):
    return lambda name: [
        SimpleNamespace(**row) for row in results[name].result().to_pylist()
    ]


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_model(results, model, name):
    assert_same_rows(results[name].result(), getattr(model, name)())


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_duckdb_query(results, folder, name):
    actual = results[name].result()
    expected = run_duckdb_query(STATEMENTS[name], folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_growth_estimates_are_within_tolerance(rows_of, model):
    edges_by_day = group_by_key(
        (link.listed_at.date(), (link.src, link.dst))
        for link in model.links
        if (link.src, link.dst) in model.task_graph.edges
    )
    rows = rows_of("approx_graph_growth")
    assert sorted(row.day for row in rows) == sorted(edges_by_day)
    for row in rows:
        edges = {
            edge for day in edges_by_day if day <= row.day for edge in edges_by_day[day]
        }
        exact_counts = len({node for edge in edges for node in edge}), len(edges)
        assert (row.node_count, row.edge_count) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_reach_estimates_are_within_tolerance(rows_of, model):
    graphs = model.task_graph, model.task_graph.reversed()
    rows = rows_of("approx_reach_counts")
    assert sorted(row.node for row in rows) == sorted(model.task_graph.nodes)
    for row in rows:
        exact_counts = [
            len(graph.hops(row.node).keys() - {row.node}) for graph in graphs
        ]
        assert [row.descendants, row.ancestors] == pytest.approx(exact_counts, rel=0.1)


def test_node_importance_matches_reference_pagerank(rows_of, model):
    scores = {row.node: row.score for row in rows_of("node_importance")}
    assert scores == pytest.approx(model.task_graph.importance(), rel=0.01)


def test_proposed_cuts_break_all_cycles(rows_of, model):
    assert_valid_cuts(rows_of("break_cycles"), model.task_graph)


def test_workflow_gexf_contains_original_and_reduced_graphs(rows_of, model):
    rows = rows_of("export_workflow_gexf")
    graphs = model.workflow_graphs()
    assert sorted((row.workflow_id, row.variant) for row in rows) == [
        (workflow_id, variant)
        for workflow_id in sorted(graphs)
        for variant in ("original", "reduced")
    ]
    for row in rows:
        graph = (
            graphs[row.workflow_id]
            if row.variant == "original"
            else graphs[row.workflow_id].reduced()
        )
        nodes, edges = parse_gexf(row.gexf)
        task_ids = model.workflows[row.workflow_id]
        assert_same_rows(
            nodes,
            [
                (str(task_id), model.tasks[task_id].task_key.replace("\x01", ""))
                for task_id in task_ids
            ],
        )
        assert_same_rows(edges, [(str(src), str(dst)) for src, dst in graph.edges])
        assert (row.node_count, row.edge_count) == (len(nodes), len(edges))


def test_table_gexf_counts_match_original_and_reduced_graphs(rows_of, model):
    graphs = {"original": model.table_graph(), "reduced": model.table_graph().reduced()}
    counts = {
        row.variant: (row.node_count, row.edge_count)
        for row in rows_of("export_table_gexf")
    }
    assert counts == {
        variant: (len(graph.nodes), len(graph.edges))
        for variant, graph in graphs.items()
    }


def test_workflow_layout_assigns_each_task_a_unique_position(rows_of, model):
    rows = rows_of("workflow_layout")
    expected = [(task.task_id, task.workflow_id) for task in model.tasks.values()]
    assert_same_rows([(row.task_id, row.workflow_id) for row in rows], expected)
    assert all(math.isfinite(row.x + row.y) for row in rows)
    assert len(
        {(row.workflow_id, round(row.x, 3), round(row.y, 3)) for row in rows}
    ) == len(rows)


def test_drawing_has_degrees_and_coordinates_for_every_table(rows_of, model):
    graph = model.table_graph()
    reduced = model.table_graph().reduced()
    rows = rows_of("table_graph_drawing")
    expected = [
        (node, len(reduced.before[node] + reduced.after[node]), len(graph.after[node]))
        for node in graph.nodes
    ]
    assert_same_rows(
        [(row.node, row.degree, row.connections) for row in rows], expected
    )
    assert all(math.isfinite(row.x + row.y) for row in rows)


def test_segments_use_one_normalized_position_per_table(rows_of, model):
    rows = rows_of("table_graph_segments")
    states = model.table_graph().states()
    assert_same_rows(
        [(row.src, row.dst, row.state) for row in rows],
        [(*edge, states[edge]) for edge in states],
    )
    endpoints = {
        point
        for row in rows
        for point in ((row.src, row.src_x, row.src_y), (row.dst, row.dst_x, row.dst_y))
    }
    assert (
        len(endpoints)
        == len({point[1:] for point in endpoints})
        == len(model.table_graph().nodes)
    )
    expected_positions = {
        row.node: pytest.approx((row.x, row.y), abs=1e-9)
        for row in rows_of("table_graph_drawing")
    }
    assert {point[0]: point[1:] for point in endpoints} == expected_positions
    if endpoints:
        _, xs, ys = zip(*endpoints)
        assert (sum(xs), sum(ys), max(map(abs, xs + ys))) == pytest.approx(
            (0, 0, 1), abs=1e-9
        )


def test_suggested_groups_partition_scripts_within_size_limit(rows_of, model):
    rows = rows_of("suggest_workflow_groups")
    assert sorted(row.path for row in rows) == sorted(model.scripts)
    group_sizes = Counter(row.group_id for row in rows)
    target_tables = set(map(model.target, model.scripts))
    assert all(
        row.group_size == group_sizes[row.group_id] <= MAX_WORKFLOW_SCRIPTS
        for row in rows
    )
    assert all(
        row.inner_inputs + row.outer_inputs
        == len(model.inputs(row.path) & target_tables)
        for row in rows
    )
    assert sum(row.inner_inputs for row in rows) >= 2 * sum(
        row.outer_inputs for row in rows
    )


def test_every_task_is_assigned_a_training_label(rows_of, model):
    rows = rows_of("learn_node_category")
    labels = {task_id: model.attrs.get(task_id, [None])[-1] for task_id in model.tasks}
    expected = [
        (task_id, label, label is not None and task_id % 5 == 0)
        for task_id, label in labels.items()
    ]
    assert_same_rows([(row.task_id, row.label, row.held_out) for row in rows], expected)
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if not row.held_out
    } - {None}
