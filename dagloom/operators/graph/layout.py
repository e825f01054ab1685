"""Compute 2D graph layouts in which Euclidean distances approximate graph distances.

The same algorithm is used for graphs of any size. Each connected component gets up to ``DEFAULT_PIVOT_COUNT``
pivots by default, sampled by a hash of the node name, and the distance from every node to each pivot is computed.
The pivots are positioned to minimise the stress among themselves. Every other node is then positioned
independently to minimise its stress relative to the pivots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, row_number, xxhash64

from dagloom.operators.graph.components import find_connected_components
from dagloom.operators.graph.distances import compute_pivot_distances
from dagloom.operators.graph.edges import (
    connection_counts,
    edge_endpoints,
    graph_nodes,
    node_degrees,
)
from dagloom.operators.graph.in_task.stress import place_others, place_pivots
from dagloom.operators.graph.reduction import edge_states
from dagloom.operators.skew import (
    get_shuffle_parallelism,
    prepare_lookup,
    with_running_total,
    skew_join,
    repartition_by_keys,
)
from dagloom.scratch import materialize, count_rows, save

# Doubling this doubles the work and reduces the stress of a large graph by only a few percent.
DEFAULT_PIVOT_COUNT = 256
# Approximate maximum number of pivots per ``place_pivots`` call. Components are never split across batches.
_PIVOT_BATCH_SIZE = 40_000
# The coordinates of this many pivots take 32 MB.
_MAX_BROADCAST_PIVOTS = 2_000_000


def compute_layout(
    nodes: DataFrame, edges: DataFrame, pivots: int = DEFAULT_PIVOT_COUNT
) -> DataFrame:
    """Compute ``(graph, node, x, y)`` for multiple disjoint graphs from ``(graph, node)`` rows and their edges.

    Each node must belong to exactly one graph. Edges are about one unit long, a graph's connected components
    are placed side by side, and graphs are laid out independently. All steps run until they converge.
    """
    if pivots < 3:
        raise ValueError("at least 3 pivots are needed")
    edges = materialize(
        edges.select(
            *(name for name in ("src", "dst", "home") if name in edges.columns)
        )
    )
    components = materialize(find_connected_components(edges).toDF("node", "part"))
    slot = row_number().over(
        Window.partitionBy("part").orderBy(xxhash64("node"), "node")
    )
    pivot_nodes = (
        components.withColumn("slot", slot)
        .filter(col("slot") <= pivots)
        .withColumn("slot", col("slot") - 1)
    )
    distances = materialize(
        compute_pivot_distances(
            skew_join(edges, components.toDF("src", "part"), "src"), pivot_nodes
        )
    )
    positions = nodes.select("graph", "node").join(
        _layout_components(distances, pivots), "node", "left"
    )
    return _tile_components(
        materialize(
            positions.withColumn("part", coalesce("part", "node")).fillna(
                0.0, ["x", "y"]
            )
        )
    )


def build_node_plot_data(edges: DataFrame) -> DataFrame:
    """Return the ``(node, x, y, degree, connections, label)`` attributes needed to plot one graph's nodes.

    Coordinates and ``degree`` come from the transitive reduction; ``connections`` counts direct dependants in
    the original graph. The coordinates match those of ``build_edge_segments``.
    """
    states = edge_states(edges)
    reduced_edges = states.filter("state <> 'redundant'")
    degrees = node_degrees(reduced_edges).select("node", "degree")
    return (
        _compute_normalized_layout(reduced_edges)
        .join(degrees, "node")
        .join(connection_counts(states), "node")
    )


def build_edge_segments(edges: DataFrame) -> DataFrame:
    """Return each edge as a ``(src, dst, state, src_x, src_y, dst_x, dst_y)`` segment in the reduced graph's layout.

    Node coordinates are centred on the origin and scaled to a maximum absolute value of 1.
    """
    states = edge_states(edges)
    positions = materialize(
        _compute_normalized_layout(states.filter("state <> 'redundant'"))
    )
    return edge_endpoints(states.select("src", "dst", "state"), positions, "inner")


def _layout_components(distances: DataFrame, max_pivots: int) -> DataFrame:
    """Compute ``(node, part, x, y)`` from ``(node, part, hops)``, using local coordinates for each component."""
    output_template = distances.selectExpr(
        "node", "part", "double(NULL) AS x", "double(NULL) AS y"
    )
    pivots = distances.selectExpr("*", "array_position(hops, 0) AS slot").filter(
        "slot > 0"
    )
    n_partitions = get_shuffle_parallelism(distances.sparkSession)
    n_batches = n_partitions * (
        1 + count_rows(distances) // (n_partitions * _PIVOT_BATCH_SIZE)
    )
    batches = pivots.selectExpr(
        "*", f"pmod(hash(part), {n_batches}) AS batch"
    ).repartitionById(n_partitions, "batch")
    pivot_schema = output_template.selectExpr(
        "*", "bigint(NULL) AS slot", "int(NULL) AS slots"
    ).schema
    pivots = materialize(
        batches.groupBy("batch").applyInArrow(place_pivots, pivot_schema)
    )
    # Only components with the maximum number of pivots can have non-pivot nodes.
    large_component_pivots = pivots.filter(col("slots") == max_pivots)
    pivot_coords = large_component_pivots.groupBy("part").agg(
        expr("sort_array(collect_list(struct(slot, x, y))) AS frame")
    )
    pivot_coords = prepare_lookup(
        pivot_coords.select("part", "frame.x", "frame.y"),
        _MAX_BROADCAST_PIVOTS // max_pivots,
    )
    non_pivots = skew_join(
        repartition_by_keys(distances.filter("NOT array_contains(hops, 0)"), "node"),
        pivot_coords,
        "part",
    )
    non_pivots = non_pivots.withColumn("draw", expr("xxhash64(node, 'aside')"))
    return pivots.drop("slot", "slots").union(
        non_pivots.mapInArrow(place_others, output_template.schema)
    )


def _tile_components(positions: DataFrame) -> DataFrame:
    """Pack components into squares with power-of-two sides, arranged largest first along a Z-order curve."""
    boxes = positions.groupBy("graph", "part").agg(
        expr("min(node) AS first"),
        expr("(min(x) + max(x)) / 2 AS middle_x"),
        expr("(min(y) + max(y)) / 2 AS middle_y"),
        expr(
            "shiftleft(1L, int(ceil(log2(greatest(max(x) - min(x), max(y) - min(y)) + 0.9)))) AS side"
        ),
    )
    boxes = boxes.withColumn("rank", -col("side"))
    boxes = with_running_total(
        boxes, "area", ["graph"], ["rank", "first"], expr("side * side")
    )

    def build_shift_expr(axis: str, bit_offset: int) -> str:
        bit_expr = f"shiftleft(bigint(getbit(area, 2 * place + {bit_offset})), place)"
        corner_expr = (
            f"aggregate(sequence(0, 30), 0L, (total, place) -> total + {bit_expr})"
        )
        return f"{corner_expr} + side / 2 - middle_{axis} AS shift_{axis}"

    shifts = boxes.selectExpr(
        "part", build_shift_expr("x", 0), build_shift_expr("y", 1)
    )
    return skew_join(positions, shifts, "part").selectExpr(
        "graph", "node", "x + shift_x AS x", "y + shift_y AS y"
    )


def _compute_normalized_layout(edges: DataFrame) -> DataFrame:
    """Compute ``(node, x, y)`` for one graph, centred and scaled to the range [-1, 1]."""
    positions = save(
        compute_layout(graph_nodes(edges).selectExpr("0 AS graph", "node"), edges),
        middle_x="coalesce(avg(x), 0)",
        middle_y="coalesce(avg(y), 0)",
        reach="coalesce(greatest(max(x) - avg(x), avg(x) - min(x), max(y) - avg(y), avg(y) - min(y)), 1)",
    )
    normalized_cols = (
        (
            (col(axis) - positions.totals[f"middle_{axis}"]) / positions.totals["reach"]
        ).alias(axis)
        for axis in "xy"
    )
    return positions.rows.select("node", *normalized_cols)
