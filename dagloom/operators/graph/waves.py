"""Longest-path computation for the earliest start of each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.operators.graph import frontier
from dagloom.operators.graph.blocks import GraphLevel, propagate
from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.cycles import cycle_nodes, raise_on_cycles
from dagloom.operators.graph.edges import with_weight
from dagloom.operators.graph.in_task.block import UNBOUNDED
from dagloom.operators.graph.in_task.questions import longest_paths
from dagloom.operators.graph.measures import HEAVIEST
from dagloom.scratch import materialize, count_rows


def execution_waves(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(node, wave)``: 0 for nodes without predecessors, otherwise the highest predecessor wave plus 1.

    Nodes in the same wave can run in parallel. Nodes on or downstream of a cycle can never start and
    have a null wave; with ``strict``, a cycle raises ``CyclicGraphError`` instead.
    """
    edges = materialize(edges)
    if strict:
        raise_on_cycles(cycle_nodes(edges))
    return longest_arrivals(edges).selectExpr("node", "int(length) AS wave")


def longest_arrivals(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Return ``(node, length)`` with the maximum total ``weight`` of any path into each node.

    ``length`` is null on or downstream of a cycle. ``weight`` is a SQL expression that evaluates to a
    non-negative integer. ``edges`` is read several times and should be cheap to scan.
    """
    base_level = GraphLevel.first(
        with_weight(edges, f"bigint({weight})"), count_rows(edges)
    )
    lengths = propagate(
        base_level, longest_paths, "max", _compute_arrivals_with_joins
    ).union(edges.selectExpr("src", "0L"))
    return lengths.groupBy("node").agg(
        expr(f"nullif(max(value), {UNBOUNDED}) AS length")
    )


def _compute_arrivals_with_joins(edges: DataFrame) -> DataFrame:
    routes = find_routes(edges, HEAVIEST, "weight")
    return routes.arriving() if routes else frontier.longest_arrivals(edges, HEAVIEST)
