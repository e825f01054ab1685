"""Cycle detection and strongly connected components (SCCs)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dagloom.errors import CyclicGraphError
from dagloom.operators.graph.blocks import resolve_edges
from dagloom.operators.graph.components import find_connected_components, label_groups
from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.edges import edge_endpoints, graph_nodes, reverse_edges
from dagloom.operators.graph.frontier import greatest_upstream
from dagloom.operators.graph.in_task.questions import find_cycles
from dagloom.operators.skew import skew_join, union_all
from dagloom.scratch import materialize

_MAX_NODES_IN_ERROR = 10


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that depend on themselves through other nodes; empty if and only if the graph is acyclic."""
    return _find_scc_leaders(edges).select("node")


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for the SCCs of two or more nodes."""
    return label_groups(_find_scc_leaders(edges))


def raise_on_cycles(cycle_nodes: DataFrame) -> None:
    """Raise ``CyclicGraphError`` with a few example nodes if the single-column DataFrame is not empty."""
    examples = (
        cycle_nodes.toDF("node").distinct().orderBy("node").take(_MAX_NODES_IN_ERROR)
    )
    if examples:
        raise CyclicGraphError(
            f"The graph is cyclic. Nodes on a cycle include {[row.node for row in examples]}."
        )


def find_cyclic_edges_by_joins(edges: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` edges that lie on a cycle.

    This is the fallback for graphs that cannot be resolved block by block. ``edges`` should be cheap to scan.
    """
    results = []
    while (routes := find_routes(edges)) is None:
        cyclic_edges, edges = _split_by_colour(edges)
        results.append(cyclic_edges)
    results.append(reverse_edges(routes.between(reverse_edges(edges))))
    return materialize(union_all(df.select("src", "dst") for df in results))


def _find_scc_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every node on a cycle. Mutually reachable nodes share a leader."""
    resolved = resolve_edges(
        edges,
        find_cycles,
        {"leader": edges.schema["src"].dataType},
        _find_scc_leaders_by_joins,
    )
    return (
        resolved.filter("leader IS NOT NULL")
        .selectExpr("src AS node", "leader")
        .distinct()
    )


def _find_scc_leaders_by_joins(edges: DataFrame) -> DataFrame:
    cyclic_edges = find_cyclic_edges_by_joins(edges)
    return skew_join(
        cyclic_edges,
        materialize(find_connected_components(cyclic_edges)).toDF("src", "leader"),
        "src",
    )


def _split_by_colour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve some SCCs by propagating one value per node; return their edges and the unresolved edges.

    Under a random node ordering, all members of an SCC have the same greatest ancestor and the same
    greatest descendant, so an edge whose endpoints differ in either is not on a cycle. If the ancestor
    and the descendant are the same node, that node belongs to the SCC.
    """
    priorities = graph_nodes(edges).selectExpr(
        "node", "struct(xxhash64(node) AS draw, node) AS value"
    )
    max_ancestors = greatest_upstream(edges, priorities).selectExpr(
        "node", "value.node AS above"
    )
    max_descendants = greatest_upstream(reverse_edges(edges), priorities).selectExpr(
        "node", "value.node AS below"
    )
    coloured = edge_endpoints(
        edges, materialize(max_ancestors.join(max_descendants, "node")), "inner"
    )
    same_colour = materialize(
        coloured.filter("src_above = dst_above AND src_below = dst_below")
    )
    return same_colour.filter("src_above = src_below"), same_colour.filter(
        "src_above <> src_below"
    ).select(*edges.columns)
