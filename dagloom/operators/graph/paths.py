"""Path queries that use a route index where feasible and fall back to frontier search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from dagloom.operators.graph import frontier
from dagloom.operators.graph.contraction import find_routes
from dagloom.operators.graph.edges import node_degrees
from dagloom.operators.graph.measures import CONNECTED, SHORTEST
from dagloom.operators.graph.routes import Routes
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize, save


def compute_shortest_routes(
    edges: DataFrame, sources: DataFrame | None = None
) -> Routes:
    """Compute shortest routes from at least the nodes in ``sources.src``, or from all nodes if omitted."""
    edges = materialize(edges)
    return find_routes(edges) or frontier.search_from(
        edges, edges if sources is None else sources, SHORTEST
    )


def find_unreachable_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows of ``pairs`` with no path from ``src`` to ``dst``."""
    edges = materialize(edges)
    pairs = materialize(pairs)
    distinct_pairs = pairs.select("src", "dst").distinct()
    routes = find_routes(edges) or frontier.search_between(
        edges, distinct_pairs, CONNECTED
    )
    return skew_join(pairs, routes.between(distinct_pairs), ["src", "dst"], "left_anti")


def reachability(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``(src, dst, hops)``, where ``hops`` is the shortest path length.

    A node on a cycle is paired with itself, with the length of its shortest cycle.
    """
    return (
        compute_shortest_routes(edges)
        .leaving()
        .selectExpr("src", "dst", "int(cost) AS hops")
    )


def root_sources(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, hops)`` for each node's root ancestors, which are those with no incoming edges."""
    edges = materialize(edges)
    roots = node_degrees(edges).filter("in_degree = 0").selectExpr("node AS src")
    return (
        compute_shortest_routes(edges, roots)
        .leaving(roots)
        .selectExpr("dst AS node", "src AS root", "int(cost) AS hops")
    )


def hops_from(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` with each reachable node's distance from the nearest seed.

    ``seeds.node`` must be distinct. The seeds themselves are included at distance 0.
    """
    seeds = save(seeds.select("node"), smallest="min(node)")
    seed_hops = seeds.rows.selectExpr("node", "0 AS hops")
    if not seeds.count:
        return seed_hops
    # Merge all seeds into one super-source so that a single search finds the distance from the nearest seed.
    super_source = lit(seeds.totals["smallest"])
    edges_to_non_seeds = skew_join(edges, seeds.rows.toDF("dst"), "dst", "left_anti")
    tagged_edges = skew_join(
        edges_to_non_seeds,
        seeds.rows.select(col("node").alias("src"), super_source.alias("seed")),
        "src",
        "left",
    )
    merged_edges = (
        tagged_edges.withColumn("src", coalesce("seed", "src"))
        .select(*edges.columns)
        .distinct()
    )
    source = seeds.rows.filter(col("node") == super_source).toDF("src")
    return seed_hops.union(
        compute_shortest_routes(merged_edges, source)
        .leaving(source)
        .selectExpr("dst", "int(cost)")
    )
