"""Breadth-first traversals for graphs that are too interconnected to index.

They take one pass per level, which is cheap when neighbourhoods grow quickly, and they keep
only the state that the current query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dagloom.operators.graph.edges import edge_endpoints, graph_nodes, node_degrees
from dagloom.operators.graph.in_task.block import UNBOUNDED
from dagloom.operators.graph.measures import LONGEST, PathMetric
from dagloom.operators.graph.routes import Routes
from dagloom.operators.skew import MAX_BROADCAST_ROWS, skew_join
from dagloom.scratch import materialize, save

# Beyond this many scans, it is cheaper to process the whole graph.
MAX_NEARBY_PASSES = 32

_GREATEST_VALUE = PathMetric(edge="NULL", chain="{first}", prefer_greater=True)


def greatest_upstream(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Return ``(node, value)`` with the maximum of ``values`` over each node and its ancestors."""
    state = save(
        values.selectExpr("node", "value AS cost", "true AS fresh"),
        fresh="count_if(fresh)",
    )
    while state.totals["fresh"]:
        frontier = state.rows.filter("fresh").selectExpr("node AS src", "cost")
        messages = skew_join(edges, frontier, "src").selectExpr("dst AS node", "cost")
        state = state.advance(_GREATEST_VALUE.merge(state.rows, messages, ["node"]))
    return state.rows.selectExpr("node", "cost AS value")


def find_reachable_bounded(
    edges: DataFrame, seeds: DataFrame, max_nodes: int
) -> DataFrame | None:
    """Return ``seeds.node`` and all nodes reachable from them, or ``None`` if the size or depth limit is hit.

    Each pass scans the edges without shuffling them.
    """
    state = save(
        seeds.selectExpr("node", "true AS fresh").distinct(), fresh="count_if(fresh)"
    )
    for _ in range(MAX_NEARBY_PASSES):
        if state.count > min(max_nodes, MAX_BROADCAST_ROWS):
            break
        if not state.totals["fresh"]:
            return state.rows.select("node")
        frontier = broadcast(state.rows.filter("fresh").selectExpr("node AS src"))
        successors = edges.join(frontier, "src", "left_semi").selectExpr(
            "dst AS node", "true AS fresh"
        )
        combined = successors.union(state.rows.selectExpr("node", "false"))
        state = state.advance(
            combined.groupBy("node").agg(expr("every(fresh) AS fresh"))
        )
    state.discard()
    return None


def longest_arrivals(edges: DataFrame, metric: PathMetric = LONGEST) -> DataFrame:
    """Return ``(node, cost)`` for the longest path into each node; ``UNBOUNDED`` on and downstream of cycles.

    A node stays ``open`` (unresolved) while any predecessor is open. Once a pass resolves no nodes, only
    those reachable from a cycle remain.
    """
    steps = edges.selectExpr("src", "dst", f"{metric.edge} AS step")
    state = save(
        graph_nodes(edges).selectExpr("node", "0L AS cost", "true AS open"),
        open="count_if(open)",
    )
    prev_open_count = None
    while state.totals["open"] not in (0, prev_open_count):
        prev_open_count = state.totals["open"]
        frontier = state.rows.filter("open").selectExpr("node AS src", "cost")
        messages = skew_join(steps, frontier, "src").selectExpr(
            "dst", metric.chained("cost", "step"), "true"
        )
        combined = state.rows.selectExpr("node", "cost", "false AS open").union(
            messages
        )
        state = state.advance(
            combined.groupBy("node").agg(
                expr("max(cost) AS cost"), expr("max(open) AS open")
            )
        )
    return state.rows.selectExpr("node", f"if(open, {UNBOUNDED}, cost) AS cost")


def search_from(edges: DataFrame, origins: DataFrame, metric: PathMetric) -> Routes:
    """Return routes that are complete for the nodes in ``origins.src``."""
    steps = edges.selectExpr("src", "dst", f"{metric.edge} AS step", "0L AS level")
    return _search_from_origins(
        steps, origins.selectExpr("src", "1L AS horizon"), metric
    )


def search_between(edges: DataFrame, pairs: DataFrame, metric: PathMetric) -> Routes:
    """Return routes that are complete for the given ``pairs``.

    Levels increase along every path, so each search stops at the level of its deepest destination.
    """
    levels = longest_arrivals(edges).selectExpr("node AS dst", "cost AS level")
    steps = skew_join(edges, levels, "dst").selectExpr(
        "src", "dst", f"{metric.edge} AS step", "level"
    )
    level_limits = (
        skew_join(pairs, levels, "dst")
        .groupBy("src")
        .agg(expr("max(level) AS horizon"))
    )
    return _search_from_origins(materialize(steps), level_limits, metric)


def _search_from_origins(
    steps: DataFrame, level_limits: DataFrame, metric: PathMetric
) -> Routes:
    """Search from each origin up to its level limit, ``horizon``.

    Searches stop at hubs. Each hub runs a single search that all origins reuse.
    """
    hubs = node_degrees(steps).filter(
        f"double(in_degree) * out_degree > {steps.count()}"
    )
    hubs = materialize(hubs.selectExpr("node", "true AS hub"))
    steps = materialize(
        edge_endpoints(steps, hubs).selectExpr(
            "src",
            "dst",
            "step",
            "level",
            "src_hub IS NOT NULL AS from_hub",
            "dst_hub IS NOT NULL AS at_hub",
        )
    )
    origins = level_limits.union(hubs.selectExpr("node", str(UNBOUNDED))).groupBy("src")
    first_steps = skew_join(
        steps, origins.agg(expr("max(horizon) AS horizon")), "src"
    ).filter("level <= horizon")
    next_steps = steps.selectExpr("src AS via", "dst", "step", "level", "at_hub")

    keys = ["src", "from_hub", "horizon", "dst", "at_hub", "level"]
    stops_at_hub = "at_hub AND NOT from_hub"
    state = save(
        first_steps.selectExpr(*keys, "step AS cost", "true AS fresh"),
        fresh="count_if(fresh)",
    )
    while state.totals["fresh"]:
        frontier = state.rows.filter(
            f"fresh AND NOT ({stops_at_hub}) AND (level < horizon OR horizon = {UNBOUNDED})"
        )
        extended_paths = (
            skew_join(
                frontier.selectExpr("src", "from_hub", "horizon", "dst AS via", "cost"),
                next_steps,
                "via",
            )
            .filter("level <= horizon")
            .selectExpr(*keys, f"{metric.chained('cost', 'step')} AS cost")
        )
        state = state.advance(metric.merge(state.rows, extended_paths, keys))
    return Routes(
        state.rows.selectExpr(
            "src", "dst", "cost", f"{stops_at_hub} AS rising", "true AS falling"
        ),
        metric,
    )
