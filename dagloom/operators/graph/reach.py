"""Descendant and ancestor counts, computed without materializing the transitive closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.edges import graph_nodes, reverse_edges
from dagloom.operators.graph.paths import compute_shortest_routes
from dagloom.operators.graph.routes import Routes
from dagloom.operators.skew import product_join, skew_join
from dagloom.scratch import materialize, save

# 2**11 HyperLogLog registers: at most 1 KB per node, for a standard error of 2.3%.
SKETCH_BITS = 11


def rank_nodes_by_reach(edges: DataFrame, count: int = 100) -> DataFrame:
    """Return ``(pos, node, direct_count, downstream_count)`` for the ``count`` nodes with the most descendants.

    Counts are exact and ties are broken by ascending node. A node's reachable set is the union of the
    member sets of a few hubs, so the sum of their sizes is an upper bound. The nodes with the highest
    bounds are counted first, and any node whose bound cannot outrank the lowest of them is pruned.
    """
    edges = materialize(edges)
    node_hubs, hub_members = _build_two_hop_cover(
        compute_shortest_routes(edges), graph_nodes(edges)
    )
    hub_members = materialize(hub_members)
    hub_sizes = hub_members.groupBy("peak").agg(expr("count(1) AS size"))
    node_hubs = materialize(skew_join(node_hubs, hub_sizes, "peak"))
    bounds = materialize(
        node_hubs.groupBy("node")
        .agg(expr("sum(size) - 1 AS bound"), expr("max(struct(size, peak)) AS largest"))
        .join(
            edges.groupBy(col("src").alias("node")).agg(
                expr("count(1) AS direct_count")
            ),
            "node",
        )
    )

    sort_order = [desc("downstream_count"), "node"]
    top_candidates = bounds.orderBy(desc("bound"), "node").limit(count)
    cutoff = (
        _count_exact_reach(top_candidates, node_hubs, hub_members)
        .orderBy("downstream_count", desc("node"))
        .first()
    )
    if cutoff:
        exceeds_cutoff = col("bound") > cutoff.downstream_count
        bounds = bounds.filter(
            exceeds_cutoff
            | ((col("bound") == cutoff.downstream_count) & (col("node") <= cutoff.node))
        )
    top_nodes = (
        _count_exact_reach(bounds, node_hubs, hub_members)
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_nodes.select(
        row_number().over(Window.orderBy(*sort_order)).alias("pos"), "*"
    )


def approx_reach_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, descendants, ancestors)`` with approximate counts that exclude the node itself.

    Counts up to a few hundred are practically exact; larger ones have an error of a few percent.
    """
    edges = materialize(edges)
    nodes = materialize(graph_nodes(edges))
    if routes := find_routes(edges):
        downstream, upstream = (
            _estimate_reach_from_routes(graph, nodes)
            for graph in (routes, routes.reversed())
        )
    else:
        downstream, upstream = (
            _estimate_reach_by_propagation(graph, nodes)
            for graph in (edges, reverse_edges(edges))
        )
    return downstream.selectExpr("node", "size - 1 AS descendants").join(
        upstream.selectExpr("node", "size - 1 AS ancestors"), "node"
    )


def _build_two_hop_cover(
    routes: Routes, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each node's hubs as ``(node, peak)`` and each hub's members as ``(peak, member)``.

    The members of a node's hubs are the node itself and all of its descendants.
    """
    self_pairs = nodes.selectExpr("node", "node AS peak")
    node_hubs = self_pairs.union(
        routes.rises.filter("src <> peak").select("src", "peak")
    )
    hub_members = self_pairs.union(
        routes.falls.filter("peak <> dst").select("peak", "dst")
    ).toDF("peak", "member")
    return node_hubs, hub_members


def _count_exact_reach(
    candidates: DataFrame, node_hubs: DataFrame, hub_members: DataFrame
) -> DataFrame:
    """Count descendants as the size of a node's largest hub plus the members found only in its other hubs."""
    other_hubs = node_hubs.join(
        candidates.selectExpr("node", "largest.peak AS main"), "node"
    ).filter("peak <> main")
    members = product_join(materialize(other_hubs), hub_members, "peak").selectExpr(
        "node", "main AS peak", "member"
    )
    extra_members = skew_join(members, hub_members, ["peak", "member"], "left_anti")
    extra_counts = extra_members.groupBy("node").agg(
        expr("count(DISTINCT member) AS extra")
    )
    return candidates.join(extra_counts, "node", "left").selectExpr(
        "node",
        "direct_count",
        "largest.size + coalesce(extra, 0) - 1 AS downstream_count",
    )


def _estimate_reach_from_routes(routes: Routes, nodes: DataFrame) -> DataFrame:
    node_hubs, hub_members = _build_two_hop_cover(routes, nodes)
    sketches = hub_members.groupBy("peak").agg(
        expr(f"hll_sketch_agg(xxhash64(member), {SKETCH_BITS}) AS sketch")
    )
    sketches_by_node = skew_join(node_hubs, sketches, "peak").groupBy("node")
    return sketches_by_node.agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS size")
    )


def _estimate_reach_by_propagation(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge successors' sketches into each node until no estimate increases (Boldi, Rosa and Vigna, 2011)."""
    initial_sketches = nodes.groupBy("node").agg(
        expr(f"hll_sketch_agg(xxhash64(node), {SKETCH_BITS}) AS sketch")
    )
    state = save(
        initial_sketches.selectExpr("node", "sketch", "1L AS size", "true AS fresh"),
        fresh="count_if(fresh)",
    )
    while state.totals["fresh"]:
        updated_sketches = state.rows.filter("fresh").selectExpr(
            "node AS dst", "sketch"
        )
        all_sketches = state.rows.drop("fresh").union(
            skew_join(edges, updated_sketches, "dst").selectExpr("src", "sketch", "0L")
        )
        merged = all_sketches.groupBy("node").agg(
            expr("hll_union_agg(sketch) AS sketch"), expr("max(size) AS before")
        )
        estimates = merged.selectExpr(
            "node",
            "sketch",
            "greatest(hll_sketch_estimate(sketch), before) AS size",
            "before",
        )
        state = state.advance(
            estimates.selectExpr("node", "sketch", "size", "size > before AS fresh")
        )
    return state.rows.select("node", "size")
