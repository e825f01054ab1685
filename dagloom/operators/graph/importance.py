"""PageRank on reversed edges, measuring how much downstream work depends on each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dagloom.operators.graph.blocks import GraphLevel, propagate
from dagloom.operators.graph.edges import graph_nodes, reverse_edges, with_weight
from dagloom.operators.graph.in_task.questions import flows
from dagloom.operators.skew import skew_join, union_all
from dagloom.scratch import materialize, save

# Number of propagation steps chained into one query plan between checkpoints.
_STEPS_PER_ITERATION = 6


def node_importance(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Return ``(node, score)`` from a PageRank in which each node passes its rank to its dependencies.

    Scores sum to 1, and each is within the relative ``tolerance`` of the exact solution.

    A node's rank is 1 plus what it receives, and the damped rank is distributed to its predecessors.
    Redistributing the rank of dangling nodes (those without predecessors) would only scale all scores
    uniformly, which the final normalization already accounts for.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    reversed_edges = reverse_edges(materialize(edges))
    edges_with_degree = skew_join(
        reversed_edges, reversed_edges.groupBy("src").count(), "src"
    )
    transitions = save(with_weight(edges_with_degree, f"double({damping}) / count"))

    first_level = GraphLevel.first(transitions.rows, transitions.count)
    contributions = propagate(
        first_level,
        flows,
        "sum",
        lambda remaining: _compute_flows_with_joins(remaining, tolerance),
    )
    by_node = contributions.union(reversed_edges.selectExpr("src", "0D")).groupBy(
        "node"
    )
    ranks = save(
        by_node.agg(expr("1 + sum(value) AS weight")), total="coalesce(sum(weight), 1D)"
    )
    return ranks.rows.select(
        "node", (col("weight") / ranks.totals["total"]).alias("score")
    )


def _compute_flows_with_joins(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Return ``(node, value)`` rows that sum to the rank each node receives.

    Every node starts with a residual (``held``) of 1. In each step it pushes its residual along its edges and
    accumulates what it receives (``banked``). Once no residual exceeds ``tolerance``, no rank can grow by more
    than that fraction. Only nodes with a positive residual take part in later iterations.
    """
    nodes = graph_nodes(transitions)
    # A self-loop with a null weight carries each node's accumulated rank through the same join.
    edges_with_loops = materialize(
        transitions.select("src", "dst", "weight").union(
            nodes.selectExpr("node", "node", "NULL")
        )
    )
    contributions = []
    residuals = nodes.selectExpr("node AS src", "1D AS held")
    max_residual = float("inf")
    while max_residual > tolerance:
        state = residuals.selectExpr("src", "held", "0D AS banked")
        for _ in range(_STEPS_PER_ITERATION):
            state = _propagate_rank(state, edges_with_loops)
        checkpoint = save(state, largest="coalesce(max(held), 0D)")
        contributions.append(checkpoint.rows.select("src", "banked"))
        residuals = checkpoint.rows.filter("held > 0")
        max_residual = checkpoint.totals["largest"]
    return union_all(contributions)


def _propagate_rank(state: DataFrame, edges: DataFrame) -> DataFrame:
    messages = skew_join(edges, state, "src").selectExpr(
        "dst AS src",
        "coalesce(held * weight, 0D) AS held",
        "coalesce(held * weight, banked) AS banked",
    )
    return (
        messages.filter("banked > 0")
        .groupBy("src")
        .agg(expr("sum(held) AS held"), expr("sum(banked) AS banked"))
    )
