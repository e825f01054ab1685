"""Transitive reduction: remove the edges that are implied by longer paths.

On an acyclic graph the result is unique (Aho, Garey and Ullman, 1972). Edges on a cycle cannot
be reduced, so they are all kept and never make another edge redundant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import ArrayType, StringType

from dagloom.operators.graph.blocks import resolve_edges
from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.cycles import (
    cycle_groups,
    find_cyclic_edges_by_joins,
    raise_on_cycles,
)
from dagloom.operators.graph.edges import edge_endpoints, reverse_edges
from dagloom.operators.graph.frontier import find_reachable_bounded, search_between
from dagloom.operators.graph.in_task.questions import judge_edges, trace_detours
from dagloom.operators.graph.index import build_route_index
from dagloom.operators.graph.measures import HEAVIEST, INDIRECT, SHORTEST_WITH_PATH
from dagloom.scratch import materialize, count_rows

# Extracting the affected subgraph is only worthwhile up to this ratio of affected nodes to total edges.
MAX_AFFECTED_FRACTION = 0.01


def edge_states(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Add a ``state`` column that classifies each edge as one of:

    * ``cyclic``: there is a path from ``dst`` back to ``src``;
    * ``redundant``: there is a path of two or more non-cyclic edges from ``src`` to ``dst``;
    * ``kept``: neither.

    With ``strict``, a cycle raises ``CyclicGraphError``.
    """
    states = resolve_edges(
        edges, judge_edges, {"state": StringType()}, _classify_edges_with_joins
    )
    if strict:
        raise_on_cycles(states.filter("state = 'cyclic'").select("src"))
    return states


def transitive_reduction(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Return the non-redundant edges as ``(src, dst, on_cycle)``. Nodes and reachability are preserved."""
    retained_edges = edge_states(edges, strict).filter("state <> 'redundant'")
    return retained_edges.selectExpr("src", "dst", "state = 'cyclic' AS on_cycle")


def summarize_reduction(states: DataFrame) -> DataFrame:
    """Return a single row with the counts of nodes, edges, retained edges and cyclic edges."""
    return states.selectExpr(
        "posexplode(array(src, dst)) AS (side, node)", "state"
    ).selectExpr(
        "count(DISTINCT node) AS node_count",
        "count_if(side = 0) AS edge_count",
        "count_if(side = 0 AND state <> 'redundant') AS reduced_edge_count",
        "count_if(side = 0 AND state = 'cyclic') AS cyclic_edge_count",
    )


def redundant_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops, detour)``: each redundant edge and the shortest path of kept edges that implies it."""
    acyclic_edges = (
        edge_states(edges)
        .filter("state <> 'cyclic'")
        .selectExpr(*edges.columns, "state = 'kept' AS kept")
    )
    with_paths = resolve_edges(
        acyclic_edges,
        trace_detours,
        {"detour": ArrayType(edges.schema["src"].dataType)},
        _find_alternate_paths_with_joins,
    )
    return with_paths.filter("NOT kept").selectExpr(
        "src", "dst", "size(detour) - 1 AS hops", "detour"
    )


def condensed_reduction(edges: DataFrame) -> DataFrame:
    """Return the transitive reduction of the condensation graph as ``(src_unit, dst_unit, edge_count)``.

    Each strongly connected component is collapsed into one unit, identified by its smallest node.
    ``edge_count`` is the number of original edges between the two units.
    """
    edges = materialize(edges)
    component_edges = edge_endpoints(
        edges, materialize(cycle_groups(edges).select("node", "group_id"))
    ).selectExpr(
        "coalesce(src_group_id, src) AS src", "coalesce(dst_group_id, dst) AS dst"
    )
    condensed_edges = (
        component_edges.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(expr("count(1) AS edge_count"))
    )
    return (
        edge_states(condensed_edges)
        .filter("state = 'kept'")
        .selectExpr("src AS src_unit", "dst AS dst_unit", "edge_count")
    )


def compute_state_changes(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, old_state, new_state)``: the changes to stored ``edge_states`` after adding ``edges``.

    New edges have the ``old_state`` ``absent``. Only the subgraph affected by the new edges is reclassified.
    """
    added_edges = materialize(
        edges.select("src", "dst").subtract(states.select("src", "dst"))
    )
    added_states = added_edges.withColumn("old_state", lit("absent"))
    if not count_rows(added_edges):
        return added_states.withColumn("new_state", col("old_state"))
    graph = added_states.union(states.select("src", "dst", "state"))
    reclassified = edge_states(_extract_affected_subgraph(graph, added_edges))
    return reclassified.filter("state <> old_state").selectExpr(
        "src", "dst", "old_state", "state AS new_state"
    )


def _extract_affected_subgraph(edges: DataFrame, changed_edges: DataFrame) -> DataFrame:
    """Return the edges whose state ``changed_edges`` can affect, plus the edges needed to reclassify them.

    An edge's state depends only on paths that end at its ``dst``. It can therefore change only if ``dst`` is
    downstream of a changed edge, and is then determined by the ancestors of ``dst``. If these exceed
    ``MAX_AFFECTED_FRACTION``, fall back to the whole graph, which gives the same states.
    """
    max_nodes = int(edges.count() * MAX_AFFECTED_FRACTION)
    descendants = find_reachable_bounded(
        edges, changed_edges.selectExpr("dst AS node"), max_nodes
    )
    ancestors = (
        None
        if descendants is None
        else find_reachable_bounded(reverse_edges(edges), descendants, max_nodes)
    )
    return (
        edges
        if ancestors is None
        else edges.join(broadcast(ancestors.toDF("dst")), "dst", "left_semi")
    )


def _classify_edges_with_joins(edges: DataFrame) -> DataFrame:
    cyclic_edges = find_cyclic_edges_by_joins(edges)
    acyclic_edges = materialize(edges.join(cyclic_edges, ["src", "dst"], "left_anti"))
    query_edges = acyclic_edges.filter("asked")
    if routes := find_routes(acyclic_edges, HEAVIEST):
        classified = routes.between(query_edges).selectExpr(
            "src", "dst", "cost > 1 AS implied"
        )
    else:
        classified = (
            search_between(acyclic_edges, query_edges, INDIRECT)
            .between(query_edges)
            .withColumnRenamed("cost", "implied")
        )
    states = classified.selectExpr(
        "src", "dst", "if(implied, 'redundant', 'kept') AS state"
    )
    return states.union(cyclic_edges.selectExpr("src", "dst", "'cyclic'"))


def _find_alternate_paths_with_joins(edges: DataFrame) -> DataFrame:
    """Find the shortest alternate path for each queried redundant edge.

    Distances are computed first to avoid materializing paths longer than the longest one needed.
    """
    kept_edges = edges.filter("kept")
    query_edges = edges.filter("asked AND NOT kept")
    if routes := find_routes(kept_edges):
        max_hops = routes.between(query_edges).selectExpr("max(cost)").first()[0]
        routes = build_route_index(
            kept_edges, SHORTEST_WITH_PATH, wanted=f"cost.hops <= {max_hops}"
        )
    routes = routes or search_between(kept_edges, query_edges, SHORTEST_WITH_PATH)
    return routes.between(query_edges).selectExpr(
        "src", "dst", "concat(array(src), cost.nodes) AS detour"
    )
