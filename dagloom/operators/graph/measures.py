"""Metrics for computing and comparing path costs.

The route index and the frontier search accept any of these metrics. Costs are SQL strings because
the iterative algorithms rebuild these expressions in every iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dagloom.operators.graph.in_task.block import UNBOUNDED


@dataclass(frozen=True)
class PathMetric:
    """Defines the cost of an edge, the cost of two concatenated paths, and how costs are compared."""

    edge: str
    chain: str
    prefer_greater: bool = False
    loop: str | None = None
    """The cost of a cycle, if it differs from the concatenated path cost."""
    fixed_width: bool = True
    """Whether costs have a small fixed size, so that the row count bounds a table's size in bytes."""

    def chained(self, first: str, second: str) -> str:
        """Return the SQL expression for the cost of path ``first`` followed by path ``second``."""
        return self.chain.format(first=first, second=second)

    def best(self, cost: str) -> str:
        """Return the SQL aggregate that selects the best cost."""
        return f"{'max' if self.prefer_greater else 'min'}({cost})"

    def no_worse(self, cost: str, other: str) -> str:
        """Return the SQL predicate that ``cost`` is at least as good as ``other``."""
        return f"{cost} {'>=' if self.prefer_greater else '<='} {other}"

    def merge(
        self, existing: DataFrame, updates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the best ``cost`` per key, setting ``fresh`` where ``updates`` added or improved it."""
        combined = existing.selectExpr(*keys, "cost", "cost AS before").union(
            updates.selectExpr(*keys, "cost", "NULL")
        )
        return combined.groupBy(*keys).agg(
            expr(f"{self.best('cost')} AS cost"),
            expr(f"NOT ({self.best('cost')} <=> {self.best('before')}) AS fresh"),
        )


# Minimum hop count and minimum total ``weight``.
SHORTEST = PathMetric(edge="1", chain="{first} + {second}")
LIGHTEST = replace(SHORTEST, edge="weight")

# Maximum hop count and maximum total ``weight``.
LONGEST = PathMetric(
    edge="1L",
    chain=f"least({{first}} + {{second}}, {UNBOUNDED})",
    prefer_greater=True,
    loop=str(UNBOUNDED),
)
HEAVIEST = replace(LONGEST, edge="bigint(weight)")

# Reachability only.
CONNECTED = PathMetric(edge="true", chain="true")

# True if some path has two or more edges.
INDIRECT = PathMetric(edge="false", chain="true", prefer_greater=True)

# The shortest path and its nodes, excluding the source. Ties are broken lexicographically by node.
SHORTEST_WITH_PATH = PathMetric(
    edge="named_struct('hops', 1, 'nodes', array(dst))",
    chain="named_struct('hops', {first}.hops + {second}.hops, 'nodes', concat({first}.nodes, {second}.nodes))",
    fixed_width=False,
)
