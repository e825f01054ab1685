"""Queries on the task graph, built from the declared task links with duplicates and self-loops removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.operators.graph import (
    components,
    cuts,
    cycles,
    edges,
    growth,
    importance,
    paths,
    reach,
    reduction,
    waves,
)
from dagloom.sources.tables import Tables


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared links, excluding those where a task depends on itself."""
    return edges.drop_self_loops(Tables(spark, data_dir).links)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the task graph, directed from upstream task to downstream task."""
    return edges.graph_edges(Tables(spark, data_dir).links)


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the task graph."""
    return edges.graph_nodes(edges.filter_valid_links(Tables(spark, data_dir).links))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges of the task graph."""
    return edges.graph_size(graph_edges(spark, data_dir))


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's out-degree before transitive reduction, with a plot label."""
    return edges.connection_counts(graph_edges(spark, data_dir))


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the coordinates and category of both endpoints."""
    return edges.edge_endpoints(
        graph_edges(spark, data_dir), Tables(spark, data_dir).attrs, isolate=False
    )


def approx_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative node and edge counts by day."""
    return growth.approx_graph_growth(Tables(spark, data_dir).links)


def reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the task graph, with the shortest distance for each pair."""
    return paths.reachability(graph_edges(spark, data_dir))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of tasks downstream and upstream of each task."""
    return reach.approx_reach_counts(graph_edges(spark, data_dir))


def cycle_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks that are part of a dependency cycle."""
    return cycles.cycle_nodes(graph_edges(spark, data_dir))


def cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks on cycles into strongly connected components, so that each can be fixed as a unit."""
    return cycles.cycle_groups(graph_edges(spark, data_dir))


def break_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges on cycles, flagging a small set whose removal makes the graph acyclic."""
    return cuts.break_cycles(graph_edges(spark, data_dir))


def transitive_reduction(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the task dependencies that are not already implied by a longer path."""
    return reduction.transitive_reduction(graph_edges(spark, data_dir), strict)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's in-degree and out-degree after transitive reduction."""
    return edges.node_degrees(transitive_reduction(spark, data_dir))


def redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge removed by transitive reduction, with the path of remaining edges that implies it."""
    return reduction.redundant_edges(graph_edges(spark, data_dir))


def condensed_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive reduction after collapsing each strongly connected component into one node."""
    return reduction.condensed_reduction(graph_edges(spark, data_dir))


def execution_waves(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assign tasks to execution waves (topological levels) whose tasks can run in parallel."""
    return waves.execution_waves(graph_edges(spark, data_dir), strict)


def independent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tasks into weakly connected components, which can be scheduled or migrated separately."""
    tasks_df = Tables(spark, data_dir).tasks.selectExpr("task_id AS node")
    return components.independent_groups(graph_edges(spark, data_dir), tasks_df)


def node_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PageRank score for how much work depends on each task, directly or transitively."""
    return importance.node_importance(graph_edges(spark, data_dir))
