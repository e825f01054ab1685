"""Build a route index for a whole graph in a number of iterations logarithmic in its depth.

Nodes are ranked by degree, with ties broken by hash. Each node acts as a landmark (``peak``) and labels
every node that it reaches, or that reaches it, without passing through a higher-ranked node. The
highest-ranked node on any path therefore labels both endpoints, which makes the labels a two-hop cover
(Cohen, Halperin, Kaplan and Zwick, 2002). Hubs rank highest, so paths are never joined *through* a hub;
on a chain, random ranks give each node about ``2 ln n`` labels. Each iteration joins the new or improved
(``fresh``) labels with all labels, doubling the path length they cover.

Labels covered by a higher-ranked landmark are pruned as in Akiba, Iwata and Yoshida (2013). The label
count can still explode on well-mixed graphs. This is detected before the expensive join runs, and callers
then fall back to frontier search, which suits such shallow graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dagloom.operators.graph.edges import edge_endpoints, node_degrees
from dagloom.operators.graph.measures import PathMetric
from dagloom.operators.graph.routes import Routes
from dagloom.operators.skew import MAX_BROADCAST_ROWS, skew_join
from dagloom.scratch import ScratchTable, save

# A label records a path from ``peak`` to ``node`` if ``forward``, otherwise from ``node`` to ``peak``.
_LABEL_KEYS = ("peak", "peak_rank", "node", "node_rank", "forward")

# Growth is the number of fresh labels in one iteration divided by the number in the previous one.
FADING_GROWTH = 0.75
MAX_GROWTH_FACTOR = 2.0
# Skip the join size check and pruning when the fresh label count is at most this fraction of the edge count.
NEGLIGIBLE_FRACTION = 0.02
# Limits on the join output of one iteration: a row count that is always allowed, and per-edge budgets.
FREE_JOIN_ROWS = 20_000_000
STEADY_JOIN_ROWS_PER_EDGE = 2_000
EXPLOSIVE_JOIN_ROWS_PER_EDGE = 100


def build_route_index(
    edges: DataFrame, metric: PathMetric, wanted: str = "true"
) -> Routes | None:
    """Build the all-pairs route index, or return ``None`` if a join would exceed its row budget.

    Route legs are extended only while their ``cost`` satisfies the SQL predicate ``wanted``. ``edges`` is
    read several times and should be cheap to scan.
    """
    labels = save(_build_edge_labels(edges, metric), fresh="count_if(fresh)")
    edge_count = prev_fresh_count = labels.count
    while labels.totals["fresh"]:
        labels = labels.advance(
            metric.merge(
                labels.rows, _extend_labels(labels, metric).filter(wanted), _LABEL_KEYS
            )
        )
        fresh_count = labels.totals["fresh"]
        growth = fresh_count / prev_fresh_count
        prev_fresh_count = fresh_count
        if growth > FADING_GROWTH and fresh_count > NEGLIGIBLE_FRACTION * edge_count:
            max_rows_per_edge = (
                EXPLOSIVE_JOIN_ROWS_PER_EDGE
                if growth > MAX_GROWTH_FACTOR
                else STEADY_JOIN_ROWS_PER_EDGE
            )
            if _estimate_next_join_size(labels.rows) > max(
                FREE_JOIN_ROWS, max_rows_per_edge * edge_count
            ):
                labels.discard()
                return None
            labels = labels.advance(_prune_covered_labels(labels.rows, metric))
    legs = labels.rows.selectExpr(
        "if(forward, peak, node) AS src",
        "if(forward, node, peak) AS dst",
        "cost",
        "NOT forward AS rising",
        "forward AS falling",
    )
    return Routes(legs, metric)


def _build_edge_labels(edges: DataFrame, metric: PathMetric) -> DataFrame:
    """Create a label per edge with its higher-ranked endpoint as the landmark, or one per endpoint on a tie.

    Edges of a contracted graph already carry their endpoints' loads from before contraction.
    """
    if "src_load" not in edges.columns:
        loads = node_degrees(edges).selectExpr(
            "node", "(in_degree + 1D) * (out_degree + 1) AS load"
        )
        edges = edge_endpoints(edges, loads, "inner")
    ranked_edges = edges.selectExpr(
        "src AS peak",
        "shiftleft(int(log2(src_load)), 24) + shiftrightunsigned(hash(src), 8) AS peak_rank",
        "dst AS node",
        "shiftleft(int(log2(dst_load)), 24) + shiftrightunsigned(hash(dst), 8) AS node_rank",
        "true AS forward",
        f"{metric.edge} AS cost",
    )
    labels = _to_bidirectional_steps(ranked_edges).toDF(*ranked_edges.columns)
    return labels.filter("peak_rank >= node_rank").selectExpr("*", "true AS fresh")


def _to_bidirectional_steps(labels: DataFrame) -> DataFrame:
    """Expand each label into two steps: one from ``peak`` to ``node`` and its reverse."""
    return labels.selectExpr(
        "stack(2, peak, peak_rank, node, node_rank, forward, node, node_rank, peak, peak_rank, NOT forward)"
        " AS (node, start_rank, next, next_rank, forward)",
        "cost AS step_cost",
    )


def _extend_labels(labels: ScratchTable, metric: PathMetric) -> DataFrame:
    """Extend each fresh label by one step, excluding nodes that outrank its landmark."""
    cost_expr = f"if(forward, {metric.chained('cost', 'step_cost')}, {metric.chained('step_cost', 'cost')})"
    if metric.loop:
        cost_expr = f"if(next = peak, {metric.loop}, {cost_expr})"
    fresh_labels = labels.rows.filter("fresh")
    if metric.fixed_width and labels.totals["fresh"] <= MAX_BROADCAST_ROWS:
        fresh_labels = broadcast(fresh_labels)
    return (
        skew_join(
            _to_bidirectional_steps(labels.rows), fresh_labels, ["node", "forward"]
        )
        .filter("next_rank <= peak_rank")
        .selectExpr(
            "peak",
            "peak_rank",
            "next AS node",
            "next_rank AS node_rank",
            "forward",
            f"{cost_expr} AS cost",
        )
    )


def _estimate_next_join_size(labels: DataFrame) -> float:
    """Estimate the number of (label, step) pairs that the next iteration would join."""
    steps_by_key = _to_bidirectional_steps(labels).groupBy("node", "forward")
    pair_counts = steps_by_key.agg(
        expr("double(count_if(next_rank >= start_rank)) * count(1) AS couples")
    )
    return pair_counts.selectExpr("sum(couples)").first()[0]


def _prune_covered_labels(labels: DataFrame, metric: PathMetric) -> DataFrame:
    """Drop fresh labels whose endpoints are connected through a higher-ranked landmark at equal or better cost."""
    higher_rank_labels = labels.filter("peak_rank > node_rank")
    near_labels = higher_rank_labels.selectExpr(
        "node AS peak", "NOT forward AS forward", "peak AS summit", "cost AS near"
    )
    far_labels = higher_rank_labels.selectExpr(
        "node", "forward", "peak AS summit", "cost AS far"
    )
    detour_cost = (
        f"if(forward, {metric.chained('near', 'far')}, {metric.chained('far', 'near')})"
    )
    candidates = skew_join(labels.filter("fresh"), near_labels, ["peak", "forward"])
    covered = skew_join(candidates, far_labels, ["summit", "node", "forward"]).filter(
        metric.no_worse(detour_cost, "cost")
    )
    return labels.join(
        covered.select("peak", "node", "forward").distinct(),
        ["peak", "node", "forward"],
        "left_anti",
    )
