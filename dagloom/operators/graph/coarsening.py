"""Join-based graph coarsening, and the locality-preserving edge order derived from it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.operators.graph.edges import edge_endpoints
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize

# Nearest-neighbour pointers form short chains; this many rounds reach the end of nearly all of them.
_POINTER_JUMP_ROUNDS = 3
# Each level makes the clusters several times larger.
_COARSENING_LEVELS = 4

# Ids have locality if a large enough fraction of sampled edges have endpoints close together in sort order.
_SAMPLE_EDGES = 1_000
_LOCALITY_WINDOW = 10
_LOCALITY_THRESHOLD = 0.2


def merge_nearest_neighbours(links: DataFrame) -> DataFrame:
    """Cluster each node of the weighted ``links`` with its nearest neighbour, returning ``(node, leader, volume)``.

    A node's volume is its weighted degree. Closeness is a link's weight divided by the product of its
    endpoint volumes, which penalizes hubs. Ties are broken by hash.
    """
    volumes = (
        links.selectExpr("explode(array(src, dst)) AS node", "weight")
        .groupBy("node")
        .sum("weight")
    )
    candidates = edge_endpoints(
        links, volumes.toDF("node", "volume"), "inner"
    ).selectExpr(
        "stack(2, src, src_volume, dst, dst, dst_volume, src) AS (node, volume, leader)",
        "weight / (double(src_volume) * dst_volume) * (1 + hash(src, dst) / 1e12) AS closeness",
    )
    pointers = materialize(
        candidates.groupBy("node", "volume").agg(
            expr("max_by(leader, closeness) AS leader")
        )
    )
    # Every chain ends in a pair of mutual nearest neighbours. The one with the smaller id becomes the leader.
    walks = pointers
    for _ in range(_POINTER_JUMP_ROUNDS):
        with_next_hop = skew_join(
            walks, pointers.selectExpr("node AS leader", "leader AS next"), "leader"
        )
        walks = with_next_hop.selectExpr(
            "node", "volume", "leader AS before", "next AS leader"
        )
    return materialize(
        walks.selectExpr("node", "least(before, leader) AS leader", "volume")
    )


def contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return undirected ``(src, dst, weight)`` links between the clusters defined by ``leaders``."""
    relabelled = edge_endpoints(links, leaders.select("node", "leader")).selectExpr(
        "coalesce(src_leader, src) AS one",
        "coalesce(dst_leader, dst) AS other",
        "weight",
    )
    endpoints = expr("least(one, other) AS src"), expr("greatest(one, other) AS dst")
    grouped = relabelled.filter("one <> other").groupBy(*endpoints)
    return grouped.agg(expr("sum(weight) AS weight"))


def compose_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders``, if it has one."""
    leader_lookup = next_leaders.selectExpr("node AS leader", "leader AS next_leader")
    return skew_join(leaders, leader_lookup, "leader", "left").selectExpr(
        "node", "coalesce(next_leader, leader) AS leader"
    )


def ids_are_local(edges: DataFrame, edge_count: int) -> bool:
    """Estimate whether sorting the edges by an endpoint keeps neighbours together, which hashed ids do not.

    Hub edges are excluded as uninformative, since they are partitioned by their other endpoint anyway.
    """
    sample = (
        edges.select("src", "dst")
        .sample(min(1.0, _SAMPLE_EDGES / edge_count), seed=0)
        .collect()
    )
    degrees = Counter(endpoint for edge in sample for endpoint in edge)
    sample = [
        (src, dst)
        for src, dst in sample
        if max(degrees[src], degrees[dst]) <= _LOCALITY_WINDOW
    ]
    ranks = {
        node: rank
        for rank, node in enumerate(
            sorted(endpoint for edge in sample for endpoint in edge)
        )
    }
    return sum(
        abs(ranks[src] - ranks[dst]) <= _LOCALITY_WINDOW for src, dst in sample
    ) >= _LOCALITY_THRESHOLD * len(sample)


def with_locality_key(edges: DataFrame) -> DataFrame:
    """Add a ``home`` sort key that keeps closely connected edges together. ``edges`` should be cheap to scan.

    The key lists the clusters that contain the edge's lower-degree endpoint, from coarsest to finest.
    """
    links = edges.selectExpr("src", "dst", "1L AS weight")
    clusterings = [merge_nearest_neighbours(links)]
    for _ in range(1, _COARSENING_LEVELS):
        links = materialize(contract_links(links, clusterings[-1]))
        clusterings.append(merge_nearest_neighbours(links))

    locality_keys = clusterings.pop().selectExpr("node", "array(hash(leader)) AS home")
    for clustering in reversed(clusterings):
        locality_keys = skew_join(
            clustering,
            locality_keys.selectExpr("node AS leader", "home"),
            "leader",
            "left",
        ).selectExpr(
            "node",
            "volume",
            "array_append(coalesce(home, array()), hash(leader)) AS home",
        )
    keyed_edges = edge_endpoints(edges, materialize(locality_keys), "inner")
    return materialize(
        keyed_edges.selectExpr(
            *edges.columns, "if(src_volume < dst_volume, src_home, dst_home) AS home"
        )
    )
