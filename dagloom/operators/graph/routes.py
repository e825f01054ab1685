"""A compact index of a graph's paths that answers path queries with joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.operators.graph.measures import PathMetric
from dagloom.operators.skew import product_join, skew_join


@dataclass(frozen=True)
class Routes:
    """A two-hop index of path segments (``legs``), stored as ``(src, dst, cost, rising, falling)``.

    Every optimal path is either a single leg, or a ``rising`` leg into a hub (``peak``) followed by a
    ``falling`` leg out of it. A node with a million ancestors and a million descendants therefore
    needs two million legs, whereas the transitive closure would need a trillion rows.
    """

    legs: DataFrame
    measure: PathMetric

    @property
    def rises(self) -> DataFrame:
        """The legs into a hub and their costs, as ``(src, peak, rise)``."""
        return self.legs.filter("rising").selectExpr(
            "src", "dst AS peak", "cost AS rise"
        )

    @property
    def falls(self) -> DataFrame:
        """The legs out of a hub and their costs, as ``(peak, dst, fall)``."""
        return self.legs.filter("falling").selectExpr(
            "src AS peak", "dst", "cost AS fall"
        )

    def reversed(self) -> Routes:
        """Return the routes of the reversed graph. Only valid for metrics with direction-independent costs."""
        legs = self.legs.selectExpr(
            "dst AS src", "src AS dst", "cost", "falling AS rising", "rising AS falling"
        )
        return Routes(legs, self.measure)

    def between(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, cost)`` for the ``pairs`` that are connected by a path."""
        direct_paths = self.legs.join(pairs, ["src", "dst"], "left_semi")
        return self._best(direct_paths, self.over_peaks(pairs), "src", "dst")

    def over_peaks(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, peak, cost)`` for every two-leg route between the ``pairs``."""
        pairs_with_hubs = skew_join(pairs.select("src", "dst"), self.rises, "src")
        return skew_join(pairs_with_hubs, self.falls, ["peak", "dst"]).selectExpr(
            "src", "dst", "peak", self._two_legs
        )

    def leaving(self, origins: DataFrame | None = None) -> DataFrame:
        """Return ``(src, dst, cost)`` for all nodes reachable from ``origins.src``, or from any node if omitted."""
        direct_paths, legs_to_hubs = self.legs, self.rises
        if origins is not None:
            direct_paths, legs_to_hubs = (
                skew_join(legs, origins, "src", "left_semi")
                for legs in (direct_paths, legs_to_hubs)
            )
        hub_paths = product_join(legs_to_hubs, self.falls, "peak").selectExpr(
            "src", "dst", self._two_legs
        )
        return self._best(direct_paths, hub_paths, "src", "dst")

    def arriving(self) -> DataFrame:
        """Return ``(node, cost)`` for the optimal path into each node that has an incoming edge."""
        best_hub_costs = self.rises.groupBy("peak").agg(
            expr(f"{self.measure.best('rise')} AS rise")
        )
        hub_paths = skew_join(self.falls, best_hub_costs, "peak").selectExpr(
            "dst", self._two_legs
        )
        return self._best(self.legs, hub_paths, "dst").withColumnRenamed("dst", "node")

    def greatest_upstream(self, values: DataFrame) -> DataFrame:
        """Return the maximum ``value`` over each ``node`` and its ancestors.

        Any other columns of ``values`` are grouping keys, and each group is propagated independently.
        """
        keys = [name for name in values.columns if name != "value"]
        for legs in (self.legs.filter("rising"), self.legs):
            source_values = skew_join(
                legs.selectExpr("src AS node", "dst"), values, "node"
            )
            propagated_values = source_values.drop("node").withColumnRenamed(
                "dst", "node"
            )
            values = (
                values.unionByName(propagated_values)
                .groupBy(keys)
                .agg(expr("max(value) AS value"))
            )
        return values

    @property
    def _two_legs(self) -> str:
        return f"{self.measure.chained('rise', 'fall')} AS cost"

    def _best(
        self, direct_paths: DataFrame, hub_paths: DataFrame, *keys: str
    ) -> DataFrame:
        candidates = direct_paths.selectExpr(*keys, "cost").union(
            hub_paths.selectExpr(*keys, "cost")
        )
        return candidates.groupBy(*keys).agg(
            expr(f"{self.measure.best('cost')} AS cost")
        )
