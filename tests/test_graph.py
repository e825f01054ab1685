"""Tests that compare graph operators with exhaustive search under each execution strategy."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from dagloom.errors import CyclicGraphError
from dagloom.operators.graph import (
    blocks,
    components,
    cycles,
    importance,
    index,
    paths,
    reach,
    reduction,
    waves,
)
from dagloom.operators.graph.coarsening import ids_are_local, with_locality_key
from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.in_task.block import UNBOUNDED
from dagloom.operators.graph.measures import HEAVIEST
from tests.model.graphs import Graph
from tests.support import assert_same_rows, create_dataframe, run_concurrently

EDGE_SCHEMA = "src bigint, dst bigint"


def build_mixed_graph() -> Graph:
    """Build a graph with a chain, a hub, a dense cluster and several kinds of cycles, using random node IDs."""
    rng = random.Random(7)
    chain = [(node, node + 1) for node in range(9)] + [(0, 9), (2, 6)]
    hub = [edge for node in range(21, 35) for edge in [(node, 20), (20, node + 20)]] + [
        (21, 41),
        (22, 42),
        (41, 42),
    ]
    cluster = [
        (a, b) for b in range(60, 70) for a in range(60, b) if rng.random() < 0.5
    ]
    figure_eight = [(80, 81), (81, 82), (82, 80), (82, 83), (83, 84), (84, 82)]
    between_cycles = [(84, 85), (85, 86), (86, 87), (87, 86), (87, 88)]
    cycle_bypasses = [(79, 80), (79, 85), (79, 84), (78, 80), (78, 88), (69, 79)]
    node_ids = rng.sample(range(-500, 500), 100)
    edges = chain + hub + cluster + figure_eight + between_cycles + cycle_bypasses
    return Graph((node_ids[a], node_ids[b]) for a, b in edges)


def compute_expected_detours(graph):
    states = graph.states()
    kept_graph = Graph(edge for edge in states if states[edge] == "kept")
    detours = (
        kept_graph.first_shortest_path(*edge)
        for edge in states
        if states[edge] == "redundant"
    )
    return [(path[0], path[-1], len(path) - 1, path) for path in detours]


def check_states(edges, graph):
    assert_same_rows(
        reduction.edge_states(edges),
        [(*edge, state) for edge, state in graph.states().items()],
    )


def check_detours(edges, graph):
    assert_same_rows(reduction.redundant_edges(edges), compute_expected_detours(graph))


def check_cycle_groups(edges, graph):
    expected = [
        (node, min(group), len(group)) for node, group in graph.cycle_groups().items()
    ]
    assert_same_rows(cycles.cycle_groups(edges), expected)


def check_waves(edges, graph):
    assert_same_rows(waves.execution_waves(edges), graph.starts().items())


def check_weighted_arrivals(edges, graph):
    assert_same_rows(
        waves.longest_arrivals(edges, "abs(src) % 3"),
        graph.starts(lambda node: abs(node) % 3).items(),
    )


def check_reachability(edges, graph):
    assert_same_rows(
        paths.reachability(edges),
        [
            (a, *dst_and_hops)
            for a in graph.nodes
            for dst_and_hops in graph.hops(a).items()
        ],
    )


def check_root_sources(edges, graph):
    roots = [node for node in graph.nodes if not graph.before[node]]
    assert_same_rows(
        paths.root_sources(edges),
        [(b, a, hops) for a in roots for b, hops in graph.hops(a).items()],
    )


def check_unconnected_pairs(edges, graph):
    pairs = [(a, b) for a in sorted(graph.nodes)[::5] for b in [*graph.nodes, 9_999]]
    unreachable_df = paths.find_unreachable_pairs(
        edges, create_dataframe(edges.sparkSession, pairs, EDGE_SCHEMA)
    )
    assert_same_rows(
        unreachable_df, [(a, b) for a, b in pairs if b not in graph.hops(a)]
    )


def check_components(edges, graph):
    components_df = components.label_groups(components.find_connected_components(edges))
    assert_same_rows(
        components_df, [(node, *group) for node, group in graph.components().items()]
    )


def check_importance(edges, graph):
    assert dict(importance.node_importance(edges).collect()) == pytest.approx(
        graph.importance(), rel=0.01
    )


def check_reach_counts(edges, graph):
    directions = graph, graph.reversed()
    expected = [
        (node, *(len(direction.hops(node).keys() - {node}) for direction in directions))
        for node in graph.nodes
    ]
    assert_same_rows(reach.approx_reach_counts(edges), expected)


def check_ranking(edges, graph):
    ranked = sorted(
        (-len(graph.hops(node).keys() - {node}), node)
        for node in graph.nodes
        if graph.after[node]
    )
    expected = [
        (rank, node, len(graph.after[node]), -negated_count)
        for rank, (negated_count, node) in enumerate(ranked[:12], start=1)
    ]
    assert_same_rows(reach.rank_nodes_by_reach(edges, 12), expected)


CHECKS = (
    check_states,
    check_detours,
    check_cycle_groups,
    check_waves,
    check_weighted_arrivals,
    check_reachability,
    check_root_sources,
    check_unconnected_pairs,
    check_components,
    check_importance,
    check_reach_counts,
    check_ranking,
)

# Override thresholds so that a small graph exercises the large-graph code paths.
FORCE_LOCAL_IDS_PATCH = (blocks, "ids_are_local", lambda edges, count: True)
SMALL_BLOCK_PATCHES = [
    FORCE_LOCAL_IDS_PATCH,
    (blocks, "MAX_BLOCK_EDGES", 12),
    (blocks, "MAX_REMAINING_SHARE", 0.95),
]
NO_LOCALITY_PATCHES = [
    FORCE_LOCAL_IDS_PATCH,
    (blocks, "MAX_BLOCK_EDGES", 1),
    (blocks, "MAX_REMAINING_SHARE", 0),
]
ZERO_LABEL_BUDGET_PATCHES = [
    (index, name, 0)
    for name in (
        "FADING_GROWTH",
        "FREE_JOIN_ROWS",
        "STEADY_JOIN_ROWS_PER_EDGE",
        "EXPLOSIVE_JOIN_ROWS_PER_EDGE",
    )
]
STRATEGY_PATCHES = {
    "two_levels": [],
    "many_levels": SMALL_BLOCK_PATCHES,
    "index": NO_LOCALITY_PATCHES,
    "search": NO_LOCALITY_PATCHES + ZERO_LABEL_BUDGET_PATCHES,
}


@pytest.fixture(scope="module", params=STRATEGY_PATCHES)
def outcomes(request, spark):
    graph = build_mixed_graph()
    edges = create_dataframe(spark, graph.edges, EDGE_SCHEMA)
    with pytest.MonkeyPatch.context() as monkeypatch:
        for override in STRATEGY_PATCHES[request.param]:
            monkeypatch.setattr(*override)
        return run_concurrently(
            {check: lambda check=check: check(edges, graph) for check in CHECKS}
        )


@pytest.mark.parametrize("check", CHECKS)
def test_operator_matches_exhaustive_search(outcomes, check):
    outcomes[check].result()


def test_longest_paths_are_unbounded_downstream_of_cycles(spark, monkeypatch):
    for override in SMALL_BLOCK_PATCHES:
        monkeypatch.setattr(*override)
    graph = build_mixed_graph()
    arrivals_df = find_routes(
        create_dataframe(spark, graph.edges, EDGE_SCHEMA),
        HEAVIEST,
        weight="abs(src) % 3",
    ).arriving()
    start_times = graph.starts(lambda node: abs(node) % 3)
    expected = [
        (node, UNBOUNDED if start is None else start)
        for node, start in start_times.items()
        if graph.before[node]
    ]
    assert_same_rows(arrivals_df, expected)


def test_reduction_of_layered_workflow_removes_only_redundant_edges(spark):
    required_edges = [
        ("a", "left"),
        ("b", "left"),
        ("b", "right"),
        ("c", "right"),
        ("left", "final"),
        ("right", "final"),
    ]
    raw_edges = [
        *required_edges,
        *required_edges,
        ("a", "final"),
        ("c", "final"),
        ("a", "a"),
        (None, "a"),
    ]
    edges = graph_edges(create_dataframe(spark, raw_edges, "src string, dst string"))
    assert_same_rows(
        reduction.transitive_reduction(edges, strict=True),
        [(*edge, False) for edge in required_edges],
    )


@pytest.mark.parametrize(
    "operator", [reduction.transitive_reduction, waves.execution_waves]
)
def test_strict_mode_error_lists_cycle_nodes(spark, operator):
    with pytest.raises(CyclicGraphError, match=r"\[1, 2\]"):
        operator(
            create_dataframe(spark, [(1, 2), (2, 1), (2, 3)], EDGE_SCHEMA), strict=True
        )


def test_transitive_reduction_is_idempotent(spark):
    reduced_edges = build_mixed_graph().reduction()
    assert_same_rows(
        reduction.transitive_reduction(
            create_dataframe(spark, reduced_edges, EDGE_SCHEMA).repartition(5)
        ),
        reduced_edges,
    )


def test_adding_edges_updates_states_of_other_edges(spark):
    old_graph = Graph([(1, 2), (3, 4), (1, 4), (5, 6), (6, 7), (5, 7)])
    states_df = create_dataframe(
        spark,
        [(*edge, state) for edge, state in old_graph.states().items()],
        f"{EDGE_SCHEMA}, state string",
    )
    changes_df = reduction.compute_state_changes(
        states_df, create_dataframe(spark, [(1, 2), (2, 3), (6, 5)], EDGE_SCHEMA)
    )
    expected = [
        (2, 3, "absent", "kept"),
        (1, 4, "kept", "redundant"),
        (6, 5, "absent", "cyclic"),
        (5, 6, "kept", "cyclic"),
        (5, 7, "redundant", "kept"),
    ]
    assert_same_rows(changes_df, expected)


def test_deep_chain_triggers_few_spark_jobs(spark):
    depth = 20_000
    chain_df = (
        spark.range(depth)
        .selectExpr("id AS src", "id + 1 AS dst")
        .union(create_dataframe(spark, [(0, depth)], EDGE_SCHEMA))
    )
    spark.sparkContext.setJobGroup("deep", "a deep chain")
    state_counts = Counter(
        reduction.edge_states(chain_df).toArrow()["state"].to_pylist()
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert state_counts == {"kept": depth, "redundant": 1}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep")) < 30


def test_hub_does_not_cause_join_explosion(spark):
    # The transitive closure of this graph has ten billion rows.
    nodes_per_side = 100_000
    star_df = spark.range(1, nodes_per_side + 1).selectExpr(
        "stack(2, -id, 0L, 0L, id) AS (src, dst)"
    )
    edges = star_df.union(create_dataframe(spark, [(-5, 70_000)], EDGE_SCHEMA))
    assert_same_rows(
        reduction.redundant_edges(edges), [(-5, 70_000, 2, [-5, 0, 70_000])]
    )
    assert_same_rows(
        reach.rank_nodes_by_reach(edges, 1),
        [(1, -nodes_per_side, 1, nodes_per_side + 1)],
    )


def test_locality_key_colocates_workflows_with_hashed_ids(spark):
    num_workflows, workflow_size = 3_000, 10
    tasks_df = spark.range(num_workflows * workflow_size).selectExpr(
        "id", f"id DIV {workflow_size} AS workflow"
    )
    links_df = tasks_df.selectExpr(
        "workflow", "explode(array(-1, id - 1, id - 2)) AS src", "id AS dst"
    )
    sequential_df = links_df.filter(
        f"src = -1 OR floor(src / {workflow_size}) = workflow"
    ).distinct()
    hashed_df = sequential_df.selectExpr(
        "workflow", "xxhash64(src) AS src", "xxhash64(dst) AS dst"
    )
    edge_count = sequential_df.count()
    assert edge_count > blocks.MAX_BLOCK_EDGES
    assert ids_are_local(sequential_df, edge_count) and not ids_are_local(
        hashed_df, edge_count
    )

    ordered_workflow_ids = (
        with_locality_key(hashed_df)
        .orderBy("home", "workflow")
        .toArrow()["workflow"]
        .to_pylist()
    )
    assert len(list(itertools.groupby(ordered_workflow_ids))) < 1.1 * num_workflows
    assert (
        reduction.transitive_reduction(hashed_df).count()
        == num_workflows * workflow_size
    )
