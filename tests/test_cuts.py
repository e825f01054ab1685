"""Tests for cycle breaking, validated against a brute-force reference model."""

from __future__ import annotations

import itertools
import random

from dagloom.operators.graph import blocks
from dagloom.operators.graph.cuts import break_cycles
from tests.model.cuts import assert_valid_cuts
from tests.model.graphs import Graph
from tests.support import assert_same_rows, create_dataframe

EDGE_SCHEMA = "src bigint, dst bigint"


def build_disjoint_union(graphs) -> Graph:
    """Combine graphs of at most 100 nodes each, shuffling node IDs so they do not reflect the topology."""
    rng, edges = random.Random(3), []
    for graph_index, pairs in enumerate(graphs, start=-5):
        node_ids = rng.sample(range(100 * graph_index, 100 * graph_index + 100), 100)
        edges += [(node_ids[a], node_ids[b]) for a, b in pairs]
    return Graph(edges)


def build_cycle_edges(nodes):
    return list(itertools.pairwise([*nodes, nodes[0]]))


def test_cuts_are_valid_on_all_four_node_graphs_and_larger_samples(spark):
    rng = random.Random(11)
    pairs = list(itertools.permutations(range(4), 2))
    four_node_graphs = [
        list(itertools.compress(pairs, mask))
        for mask in itertools.product([0, 1], repeat=len(pairs))
    ]
    single_back_edge_graphs = [
        [pair for pair in itertools.combinations(range(14), 2) if rng.random() < 0.3]
        + [(13, 0)]
        for _ in range(60)
    ]
    random_graphs = [
        [pair for pair in itertools.permutations(range(10), 2) if rng.random() < 0.2]
        for _ in range(60)
    ]
    figure_eight = build_cycle_edges(range(40)) + build_cycle_edges(range(39, 90))
    complete_graph = list(itertools.permutations(range(7), 2))
    graph = build_disjoint_union(
        [
            *four_node_graphs,
            *single_back_edge_graphs,
            *random_graphs,
            figure_eight,
            complete_graph,
        ]
    )
    assert_valid_cuts(
        break_cycles(create_dataframe(spark, graph.edges, EDGE_SCHEMA)).collect(), graph
    )


def test_cycle_group_cuts_are_independent_of_other_groups(spark):
    group_edges = (
        build_cycle_edges(range(6)) + build_cycle_edges(range(5, 12)) + [(2, 8)]
    )
    isolated_df = break_cycles(create_dataframe(spark, group_edges, EDGE_SCHEMA))
    combined_df = break_cycles(
        create_dataframe(
            spark,
            [*build_cycle_edges(range(50, 60)), (3, 50), *reversed(group_edges)],
            EDGE_SCHEMA,
        )
    )
    assert_same_rows(combined_df.filter("group_id = 0"), isolated_df)


def test_finds_single_back_edge_in_group_larger_than_block(spark):
    size = blocks.MAX_BLOCK_EDGES
    forward_edges = [
        (node, node + stride) for stride in (1, 2) for node in range(size - stride)
    ]
    named_edges = [
        (f"t{(a + 777) % size:06}", f"t{(b + 777) % size:06}")
        for a, b in [*forward_edges, (size - 1, 0)]
    ]
    cuts_df = break_cycles(
        create_dataframe(spark, named_edges, "src string, dst string")
    ).filter("cut")
    assert_same_rows(cuts_df, [(*named_edges[-1], "t000000", True)])


def test_acyclic_graph_has_no_cuts(spark):
    result_df = break_cycles(
        create_dataframe(spark, [(1, 2), (2, 3), (1, 3)], EDGE_SCHEMA)
    )
    assert result_df.dtypes == [
        ("src", "bigint"),
        ("dst", "bigint"),
        ("group_id", "bigint"),
        ("cut", "boolean"),
    ]
    assert result_df.isEmpty()
