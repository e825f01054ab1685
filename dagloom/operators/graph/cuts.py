"""Cycle breaking with a minimal feedback arc set.

All strongly connected components (SCCs) are processed together by the same distributed algorithm, so none has
to fit in a task. A single-edge cut is tried first for each SCC. Where cycles remain, the backward edges of a
node ordering are cut instead, and redundant cuts are then restored.

In this module an edge's ``home`` is the id of its SCC, which is also the SCC's *root* node.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dagloom.operators.graph.cycles import cycle_groups, cycle_nodes
from dagloom.operators.graph.edges import edge_endpoints, node_degrees, reverse_edges
from dagloom.operators.graph.paths import (
    compute_shortest_routes,
    find_unreachable_pairs,
)
from dagloom.operators.graph.waves import longest_arrivals
from dagloom.operators.skew import with_running_total, skew_join
from dagloom.scratch import materialize, count_rows

# Random delays range from 1 to this value; a delay of at least ``d`` has probability ``1 / d``.
_MAX_DELAY = 1 << 16


def break_cycles(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, group_id, cut)`` for every edge within one of the ``cycle_groups``.

    Removing the ``cut`` edges makes the graph acyclic, and restoring any one of them creates a cycle. At most
    half of a group's edges are cut, and exactly one if one is enough. The choice depends only on the group's
    own edges. The result is empty for an acyclic graph.
    """
    edges = materialize(edges)
    sccs = materialize(cycle_groups(edges).selectExpr("node", "group_id AS home"))
    scc_edges = edge_endpoints(edges.select("src", "dst"), sccs, "inner").filter(
        "src_home = dst_home"
    )
    cyclic_edges = materialize(scc_edges.selectExpr("src", "dst", "src_home AS home"))
    cuts = (
        _find_feedback_edges(cyclic_edges, sccs)
        if count_rows(cyclic_edges)
        else cyclic_edges
    )
    flagged = cyclic_edges.join(
        cuts.selectExpr("src", "dst", "true AS chosen"), ["src", "dst"], "left"
    )
    return flagged.selectExpr(
        "src", "dst", "home AS group_id", "chosen IS NOT NULL AS cut"
    )


def _find_feedback_edges(edges: DataFrame, sccs: DataFrame) -> DataFrame:
    """Return the edges to cut: a single edge per SCC where that is enough, and a minimal set otherwise."""
    roots = sccs.filter("node = home").selectExpr("node AS src")
    hops = materialize(
        compute_shortest_routes(edges, roots)
        .leaving(roots)
        .selectExpr("dst AS node", "cost AS hops")
    )
    single_cuts = materialize(
        _find_single_edge_cuts(edges, _find_shortest_cycles(edges, hops))
    )
    unresolved_sccs = materialize(
        sccs.join(cycle_nodes(_remove_edges(edges, single_cuts)), "node")
        .select("home")
        .distinct()
    )
    if not count_rows(unresolved_sccs):
        return single_cuts
    remaining = materialize(skew_join(edges, unresolved_sccs, "home", "left_semi"))
    return single_cuts.join(unresolved_sccs, "home", "left_anti").unionByName(
        _minimize_cuts(remaining, _find_backward_edges(remaining, hops))
    )


def _find_shortest_cycles(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """Return the edges of one shortest cycle through each root, with their position ``place`` (0 at the root).

    Every node selects one predecessor on a shortest path from the root, and the root selects its predecessor on
    a shortest cycle. The selected edges of each SCC then contain exactly one cycle.
    """
    path_edges = edge_endpoints(edges, hops, "inner").filter(
        "if(src = home, 0, src_hops) + 1 = dst_hops"
    )
    parent_edges = materialize(
        path_edges.groupBy("dst", "home", "dst_hops").agg(expr("min(src) AS src"))
    )
    cycles = parent_edges.join(
        cycle_nodes(parent_edges.select(edges.columns)).toDF("dst"), "dst"
    )
    return materialize(cycles.selectExpr(*edges.columns, "dst_hops - 1 AS place"))


def _find_single_edge_cuts(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the first edge without a bypass on each SCC's shortest cycle.

    If any edge lies on all cycles of the SCC, this one does. A path of other edges between two nodes of the
    cycle bypasses the segment between them, so no edge in that segment is on every cycle. It is enough to know
    the earliest and latest position that can reach each node.
    """
    positions = cycles.selectExpr(
        "src AS node", "stack(2, 'latest', place, 'earliest', -place) AS (kind, value)"
    )
    bounds = (
        compute_shortest_routes(_remove_edges(edges, cycles), cycles)
        .greatest_upstream(positions)
        .groupBy("node")
        .agg(
            expr("max(if(kind = 'latest', value, NULL)) AS latest"),
            expr("-max(if(kind = 'earliest', value, NULL)) AS earliest"),
        )
    )
    # A bypass from a later position wraps around the root, so it covers the cycle from position 0.
    interval_events = cycles.join(
        bounds.withColumnRenamed("node", "src"), "src"
    ).selectExpr(
        "home",
        "stack(2, if(latest > place, 0, earliest), 1, place, -1) AS (place, opened)",
    )
    deltas = interval_events.groupBy("home", "place").agg(expr("sum(opened) AS opened"))
    uncovered = with_running_total(
        deltas, "bypasses", ["home"], ["place"], col("opened")
    ).filter("bypasses + opened = 0")
    first_uncovered = uncovered.groupBy("home").agg(expr("min(place) AS place"))
    return cycles.join(first_uncovered, ["home", "place"]).select(edges.columns)


def _find_backward_edges(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """Order nodes by distance from the root and return each SCC's backward edges, or its forward edges if fewer."""
    ranks = (
        node_degrees(edges)
        .join(hops, "node")
        .selectExpr("node", "hops", "in_degree - out_degree AS intake")
    )
    src_rank, dst_rank = (
        f"struct(if({endpoint} = home, 0, {endpoint}_hops) AS hops, {endpoint}_intake AS intake, {endpoint} AS node)"
        for endpoint in ("src", "dst")
    )
    ranked = edge_endpoints(edges, ranks, "inner")
    directed = materialize(
        ranked.selectExpr(*edges.columns, f"{src_rank} > {dst_rank} AS backwards")
    )
    minority_direction = directed.groupBy("home").agg(
        expr("2 * count_if(backwards) <= count(1) AS backwards")
    )
    return skew_join(
        directed, minority_direction, ["home", "backwards"], "left_semi"
    ).select(edges.columns)


def _minimize_cuts(edges: DataFrame, cuts: DataFrame) -> DataFrame:
    """Restore ``cuts`` in batches until restoring any remaining one would create a cycle.

    The graph only grows, so a cut that was found necessary is not checked again.
    """
    candidates = cuts = materialize(cuts)
    for seed in itertools.count():
        dag_edges = materialize(_remove_edges(edges, cuts))
        redundant = materialize(
            reverse_edges(find_unreachable_pairs(dag_edges, reverse_edges(candidates)))
        )
        if not count_rows(redundant):
            break
        restored = materialize(_select_restorable_edges(dag_edges, redundant, seed))
        cuts = materialize(_remove_edges(cuts, restored))
        if count_rows(restored) == count_rows(redundant):
            break
        candidates = _remove_edges(redundant, restored)
    return cuts


def _select_restorable_edges(
    dag_edges: DataFrame, candidates: DataFrame, seed: int
) -> DataFrame:
    """Select ``candidates`` that can be added to ``dag_edges`` together without creating a cycle.

    Each candidate must be safe to add on its own. Its destination gets a random delay, which propagates to all
    descendants. Edges that then point forward in time cannot create a cycle. One node per SCC is delayed by more
    than all the others combined, so every SCC restores at least one edge.
    """
    draws = candidates.selectExpr("dst AS node", "home").distinct()
    draws = draws.selectExpr(
        "*",
        f"{_MAX_DELAY} DIV (1 + pmod(xxhash64(node, {seed}), {_MAX_DELAY})) AS draw",
    )
    totals = draws.groupBy("home").agg(
        expr("max(struct(draw, node)).node AS winner"), expr("sum(draw) AS total")
    )
    delays = materialize(
        skew_join(draws, totals, "home").selectExpr(
            "node", "if(node = winner, total, draw) AS time"
        )
    )
    delayed_edges = materialize(
        skew_join(dag_edges, delays.toDF("src", "time"), "src", "left")
    )
    finish_times = (
        delays.union(longest_arrivals(delayed_edges, "coalesce(time, 0)"))
        .groupBy("node")
        .agg(expr("sum(time) AS time"))
    )
    return (
        edge_endpoints(candidates, finish_times)
        .filter("coalesce(src_time, 0) < dst_time")
        .select(candidates.columns)
    )


def _remove_edges(edges: DataFrame, to_remove: DataFrame) -> DataFrame:
    return edges.join(to_remove.select("src", "dst"), ["src", "dst"], "left_anti")
