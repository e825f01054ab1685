"""Streaming jobs over the task links listed by the schedulers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dagloom.functions.times import utc_day
from dagloom.jobs.outputs import resolve_output_dir
from dagloom.operators.graph.edges import filter_valid_links
from dagloom.sources.tables import Tables
from dagloom.sources.versioned import UpsertTable
from dagloom.streaming.runner import (
    process_available_batches,
    open_stream,
    deduplicate_stream,
)

EDGE_REGISTRY_SCHEMA = (
    "src bigint, dst bigint, first_listed_at timestamp, last_listed_at timestamp"
)
DAILY_COUNT_SCHEMA = "day date, node bigint, connections bigint"


def stream_graph_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a registry of task dependencies with the time each was first and last listed."""
    output_path = resolve_output_dir(spark, output_dir)
    edge_registry = UpsertTable(
        spark, f"{output_path}/edges", EDGE_REGISTRY_SCHEMA, ["src", "dst"]
    )
    links_df = filter_valid_links(
        open_stream(Tables(spark, data_dir), "task_links", files_per_batch)
    )
    edges_df = links_df.groupBy("src", "dst").agg(
        expr("min(listed_at) AS first_listed_at"),
        expr("max(listed_at) AS last_listed_at"),
    )
    process_available_batches(
        edges_df, output_path, lambda updates_df, _: edge_registry.upsert(updates_df)
    )
    return edge_registry.read()


def stream_connection_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the exact distinct count of each task's direct downstream tasks per UTC day."""
    output_path = resolve_output_dir(spark, output_dir)
    counts_table = UpsertTable(
        spark, f"{output_path}/daily_counts", DAILY_COUNT_SCHEMA, ["day", "node"]
    )
    links_df = filter_valid_links(
        open_stream(Tables(spark, data_dir), "task_links", files_per_batch)
    )
    daily_links_df = links_df.select(
        utc_day("listed_at").alias("day"), col("src").alias("node"), "dst"
    )
    daily_edges_df = deduplicate_stream(daily_links_df, daily_links_df.columns)
    daily_counts_df = daily_edges_df.groupBy("day", "node").agg(
        expr("count(1) AS connections")
    )
    process_available_batches(
        daily_counts_df,
        output_path,
        lambda updates_df, _: counts_table.upsert(updates_df),
    )
    return counts_table.read()
