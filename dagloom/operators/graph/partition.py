"""Partition a graph into size-bounded clusters with a small edge cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from dagloom.operators.graph.coarsening import compose_leaders, contract_links
from dagloom.operators.graph.edges import edge_endpoints, node_degrees, reverse_edges
from dagloom.operators.skew import with_running_total, skew_join
from dagloom.scratch import materialize, count_rows, save


def partition_graph(nodes: DataFrame, edges: DataFrame, max_size: int) -> DataFrame:
    """Assign each of ``nodes`` to a cluster of at most ``max_size`` nodes and return ``(node, leader)``.

    Uses agglomerative clustering. Starting from singletons, each cluster merges with the neighbour with the
    highest edge weight normalized by both clusters' total degrees (Bonald, Charpentier, Galland and Hollocou,
    2018), which penalizes hubs. Merging stops when no two neighbours fit within the limit. Clusters of up to
    half the limit are then bin-packed in node order. Edge direction is ignored, and the result is
    deterministic for a given graph.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    cluster_edges = save(edges.selectExpr("src", "dst", "1L AS weight"))
    clusters = nodes.join(node_degrees(cluster_edges.rows), "node", "left").selectExpr(
        "node", "1L AS size", "degree AS volume"
    )
    leaders = nodes.selectExpr("node", "node AS leader")
    clusters = materialize(clusters)
    while count_rows(
        proposals := _propose_merges(cluster_edges.rows, clusters, max_size)
    ):
        merges = materialize(
            _accept_merges(_resolve_merge_conflicts(proposals), max_size)
        )
        leaders = compose_leaders(leaders, merges)
        clusters = materialize(
            clusters.join(merges, "node", "left")
            .groupBy(expr("coalesce(leader, node) AS node"))
            .agg(expr("sum(size) AS size"), expr("sum(volume) AS volume"))
        )
        cluster_edges = cluster_edges.advance(
            contract_links(cluster_edges.rows, merges)
        )
    return compose_leaders(leaders, _bin_pack_clusters(clusters, max_size))


def _propose_merges(
    cluster_edges: DataFrame, clusters: DataFrame, max_size: int
) -> DataFrame:
    """Select each cluster's best merge target among neighbours whose combined size is within ``max_size``."""
    eligible_edges = edge_endpoints(cluster_edges, clusters, "inner").filter(
        f"src_size + dst_size <= {max_size}"
    )
    candidates = eligible_edges.selectExpr(
        "stack(2, src, src_size, dst, dst_size, dst, dst_size, src, src_size) AS (node, size, leader, leader_size)",
        "weight / (double(src_volume) * dst_volume) AS tie",
        "xxhash64(src, dst) AS draw",
    )
    best_candidates = candidates.groupBy("node", "size").agg(
        expr("max(struct(tie, draw, leader, leader_size)) AS best")
    )
    return materialize(best_candidates.select("node", "size", "best.*"))


def _resolve_merge_conflicts(proposals: DataFrame) -> DataFrame:
    """Keep proposals from clusters that are not merge targets. In a mutual pair, the larger ID joins the smaller."""
    proposal_edges = proposals.selectExpr("node AS src", "leader AS dst")
    pairs_to_drop = (
        reverse_edges(proposal_edges).filter("src < dst").toDF("node", "leader")
    )
    remaining = proposals.join(pairs_to_drop, ["node", "leader"], "left_anti")
    return remaining.join(
        remaining.selectExpr("leader AS node").distinct(), "node", "left_anti"
    )


def _accept_merges(proposals: DataFrame, max_size: int) -> DataFrame:
    """Accept each target's proposals, best first, while the merged size stays within ``max_size``.

    At most ``max_size`` proposals can fit, so the rest are filtered out before computing the running total.
    """
    window = Window.partitionBy("leader").orderBy(desc("tie"), "node")
    top_proposals = proposals.withColumn("place", row_number().over(window)).filter(
        col("place") <= max_size
    )
    merged_size = col("leader_size") + F.sum("size").over(window)
    return (
        top_proposals.withColumn("filled", merged_size)
        .filter(col("filled") <= max_size)
        .select("node", "leader")
    )


def _bin_pack_clusters(clusters: DataFrame, max_size: int) -> DataFrame:
    """Pack small clusters into bins of at most ``max_size`` nodes.

    Each bin spans half the limit, and its last cluster overflows it by less than half.
    """
    bin_width = (max_size + 1) // 2
    with_offsets = with_running_total(
        clusters.filter(col("size") <= bin_width), "offset", [], ["node"], col("size")
    )
    binned = with_offsets.selectExpr("node", f"offset DIV {bin_width} AS bin")
    bin_leaders = binned.groupBy("bin").agg(expr("min(node) AS leader"))
    return skew_join(binned, bin_leaders, "bin").select("node", "leader")
