"""Derive edges, nodes and degrees from raw dependency listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from dagloom.operators.skew import skew_join

CONNECTION_LABEL = " # of connections: "


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Remove rows in which a node depends on itself. Rows with a null endpoint are kept."""
    return links.filter("src IS NULL OR dst IS NULL OR src <> dst")


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Keep the rows whose endpoints are non-null and different."""
    return links.filter("src <> dst")


def graph_edges(links: DataFrame, home: str | None = None) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs of a listing, excluding null endpoints and self-loops.

    ``home`` names a locality column that sorts related links together, such as the path of their source
    script. Its minimum per edge is kept as the column ``home``, which speeds up later steps.
    """
    if home is None:
        return filter_valid_links(links).select("src", "dst").distinct()
    return (
        filter_valid_links(links).groupBy("src", "dst").agg(F.min(home).alias("home"))
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``node``. Duplicate edges are allowed."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, keeping all other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("dst AS src", "src AS dst", *other_columns)


def with_weight(edges: DataFrame, weight: str) -> DataFrame:
    """Select only ``src``, ``dst``, ``home`` if present, and the SQL expression ``weight``."""
    return edges.selectExpr(
        *(name for name in ("src", "dst", "home") if name in edges.columns),
        f"{weight} AS weight",
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, in_degree, out_degree, degree)`` for every endpoint."""
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (side, node)")
    return endpoints.groupBy("node").agg(
        expr("count_if(side = 1) AS in_degree"),
        expr("count_if(side = 0) AS out_degree"),
        expr("count(1) AS degree"),
    )


def graph_size(edges: DataFrame) -> DataFrame:
    """Return a single row with ``node_count`` and ``edge_count``."""
    return node_degrees(edges).selectExpr(
        "count(1) AS node_count", "coalesce(sum(out_degree), 0) AS edge_count"
    )


def connection_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, connections, label)`` with each node's number of direct dependents."""
    counts = node_degrees(edges).selectExpr("node", "out_degree AS connections")
    return counts.withColumn(
        "label",
        concat(
            col("node").cast("string"),
            lit(CONNECTION_LABEL),
            col("connections").cast("string"),
        ),
    )


def edge_endpoints(
    edges: DataFrame, attrs: DataFrame, how: str = "left", *, isolate: bool = True
) -> DataFrame:
    """Add each column of ``attrs``, a table keyed by ``node``, as ``src_<column>`` and ``dst_<column>``.

    An unmatched endpoint gets nulls; with ``how="inner"`` its edge is dropped. ``isolate`` is passed to
    ``skew_join`` and is required if ``attrs`` or the result is aggregated by node.
    """
    attr_columns = [name for name in attrs.columns if name != "node"]
    joined = edges
    for endpoint in ("src", "dst"):
        renamed = attrs.selectExpr(
            f"node AS {endpoint}",
            *(f"`{name}` AS `{endpoint}_{name}`" for name in attr_columns),
        )
        joined = skew_join(joined, renamed, endpoint, how, isolate=isolate)
    return joined.select(
        *edges.columns,
        *(
            f"`{endpoint}_{name}`"
            for endpoint in ("src", "dst")
            for name in attr_columns
        ),
    )
