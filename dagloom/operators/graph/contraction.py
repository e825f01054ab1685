"""Routes from block-wise contraction hierarchies (Geisberger, Sanders, Schultes and Delling, 2008).

Each block replaces its interior nodes with shortcuts and records the legs between them and the remaining
core nodes. The shortcuts form a smaller graph, whose routes are then used to extend those legs.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, LongType, StringType

from dagloom.operators.graph.blocks import GraphLevel
from dagloom.operators.graph.edges import with_weight
from dagloom.operators.graph.in_task.shortcuts import contract
from dagloom.operators.graph.index import build_route_index
from dagloom.operators.graph.measures import LIGHTEST, PathMetric
from dagloom.operators.graph.routes import Routes
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize, count_rows, save


def find_routes(
    edges: DataFrame, metric: PathMetric = LIGHTEST, weight: str = "1"
) -> Routes | None:
    """Return all-pairs ``LIGHTEST`` or ``HEAVIEST`` routes, or ``None`` if the graph is too interconnected to index.

    ``weight`` is an SQL expression. ``edges`` is read several times and should be cheap to scan.
    """
    return _build_routes(
        GraphLevel.first(with_weight(edges, f"bigint({weight})"), count_rows(edges)),
        metric,
    )


def _build_routes(level: GraphLevel, metric: PathMetric) -> Routes | None:
    node_type = level.edges.schema["src"].dataType
    endpoint_fields = {
        "src": node_type,
        "dst": node_type,
        "src_load": DoubleType(),
        "dst_load": DoubleType(),
    }
    contracted = level.transform(
        functools.partial(contract, heaviest=metric.prefer_greater),
        {**endpoint_fields, "weight": LongType(), "role": StringType()},
    )
    saved = save(contracted, core="count_if(role = 'core')")
    legs = saved.rows.filter("role <> 'core'").selectExpr(
        "src",
        "dst",
        "weight AS cost",
        "role <> 'fall' AS rising",
        "role <> 'rise' AS falling",
    )
    lower = Routes(legs, metric)
    if not saved.totals["core"]:
        return lower

    core = saved.rows.filter("role = 'core'").drop("role")
    core = (
        core.withColumnRenamed("block", "home")
        if "home" in level.edges.columns
        else core.drop("block")
    )
    next_level = level.next(core, saved.totals["core"])
    upper = (
        _build_routes(next_level, metric)
        if next_level
        else build_route_index(core, metric)
    )
    return upper and _compose_routes(lower, upper)


def _compose_routes(lower: Routes, upper: Routes) -> Routes:
    """Combine the legs of both levels, also extending the ``lower`` legs from their peaks to the ``upper`` peaks."""
    metric = lower.measure
    rises = skew_join(lower.rises, upper.rises.toDF("peak", "dst", "further"), "peak")
    falls = skew_join(lower.falls, upper.falls.toDF("src", "peak", "further"), "peak")
    legs = (
        lower.legs.union(upper.legs.select(*lower.legs.columns))
        .union(
            rises.selectExpr(
                "src", "dst", metric.chained("rise", "further"), "true", "false"
            )
        )
        .union(
            falls.selectExpr(
                "src", "dst", metric.chained("further", "fall"), "false", "true"
            )
        )
    )
    best_legs = legs.groupBy("src", "dst", "rising", "falling").agg(
        expr(f"{metric.best('cost')} AS cost")
    )
    return Routes(materialize(best_legs), metric)
