"""Weakly connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType

from dagloom.operators.graph.blocks import GraphLevel
from dagloom.operators.graph.coarsening import (
    compose_leaders,
    merge_nearest_neighbours,
    contract_links,
)
from dagloom.operators.graph.in_task.merging import connect
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize, count_rows, save

_IS_BOUNDARY_LINK = "shared AND node <> leader"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every endpoint. Connected nodes share a leader, ignoring edge direction."""
    edges = materialize(edges)
    return _find_leaders_by_blocks(GraphLevel.first(edges, count_rows(edges)))


def independent_groups(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for all endpoints and ``nodes``, including isolated ones."""
    components = materialize(find_connected_components(edges))
    isolated = nodes.join(components, "node", "left_anti").selectExpr(
        "node", "node AS group_id", "1L AS group_size"
    )
    return label_groups(components).union(isolated)


def label_groups(leaders: DataFrame) -> DataFrame:
    """Convert ``(node, leader)`` to ``(node, group_id, group_size)``, using each group's smallest node as its id."""
    groups = leaders.groupBy("leader").agg(
        expr("min(node) AS group_id"), expr("count(1) AS group_size")
    )
    return skew_join(leaders, groups, "leader").select("node", "group_id", "group_size")


def _find_leaders_by_blocks(level: GraphLevel) -> DataFrame:
    """Find the components within each block, then merge those that share a boundary node."""
    node_type = level.edges.schema["src"].dataType
    components = level.transform(
        connect, {"node": node_type, "leader": node_type, "shared": BooleanType()}
    )
    components = save(components, ties=f"count_if({_IS_BOUNDARY_LINK})")
    leaders = components.rows.select("node", "leader")
    if components.totals["ties"]:
        links = components.rows.filter(_IS_BOUNDARY_LINK).selectExpr(
            "leader AS src", "node AS dst", "block AS home"
        )
        next_level = level.next(links, components.totals["ties"])
        leaders = compose_leaders(
            leaders,
            (
                _find_leaders_by_blocks(next_level)
                if next_level
                else _find_leaders_by_joins(links)
            ),
        )
    return leaders.distinct()


def _find_leaders_by_joins(edges: DataFrame) -> DataFrame:
    """Repeatedly merge every node with a neighbour. Each iteration shrinks even a chain by a constant factor."""
    leader_mappings = []
    links = save(edges.selectExpr("src", "dst", "1L AS weight"))
    while links.count:
        leader_mappings.append(
            merge_nearest_neighbours(links.rows).select("node", "leader")
        )
        links = links.advance(contract_links(links.rows, leader_mappings[-1]))
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        leaders = compose_leaders(mapping, leaders)
    return leaders
