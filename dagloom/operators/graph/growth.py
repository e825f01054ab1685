"""Estimate the growth of a graph over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from dagloom.functions.times import utc_day
from dagloom.operators.graph.edges import filter_valid_links

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def approx_graph_growth(links: DataFrame) -> DataFrame:
    """Return ``(day, node_count, edge_count)`` with approximate cumulative distinct counts per UTC day.

    A single scan builds daily sketches, and only those sketches are shuffled and accumulated.
    """

    def build_sketch(*columns: str):
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    daily_sketches = (
        filter_valid_links(links)
        .groupBy(utc_day("listed_at").alias("day"))
        .agg(
            hll_union(build_sketch("src"), build_sketch("dst")).alias("nodes"),
            build_sketch("src", "dst").alias("edges"),
        )
    )
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "day",
        hll_sketch_estimate(hll_union_agg("nodes").over(cumulative_window)).alias(
            "node_count"
        ),
        hll_sketch_estimate(hll_union_agg("edges").over(cumulative_window)).alias(
            "edge_count"
        ),
    )
