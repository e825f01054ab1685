"""Streaming jobs over the notebook export feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.jobs.outputs import resolve_output_dir
from dagloom.jobs.stores import DependencyStore, Quarantine, ScriptStore
from dagloom.operators.exports import (
    decode_deliveries,
    decode_exports,
    classify_exports,
    aggregate_hourly_health,
)
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.reduction import transitive_reduction
from dagloom.operators.lineage import scan_corpus
from dagloom.operators.upstreams import extract_distinct_reads
from dagloom.scratch import scratch_scope
from dagloom.sources.tables import Tables
from dagloom.sources.versioned import UpsertTable, AppendOnlyTable
from dagloom.streaming.runner import (
    process_available_batches,
    open_stream,
    deduplicate_stream,
)

LINEAGE_LOG_SCHEMA = (
    "export_id bigint, src string, dst string, path string, modified_at timestamp"
)
REDUCED_GRAPH_SCHEMA = "src string, dst string, on_cycle boolean"
HEALTH_SCHEMA = "hour_start timestamp, export_count bigint, deleted_count bigint, error_count bigint, late_count bigint"


def stream_latest_scripts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest valid revision of each notebook, keeping deleted ones as tombstones with no source."""
    output_path = resolve_output_dir(spark, output_dir)
    store = ScriptStore(spark, output_path)
    exports_df = open_stream(Tables(spark, data_dir), "script_exports", files_per_batch)
    process_available_batches(
        exports_df, output_path, lambda batch_df, _: store.apply(batch_df)
    )
    return store.scripts.read().select(
        "path", "export_id", "modified_at", "is_deleted", "source"
    )


def stream_export_upstreams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming revision's upstream reads to the lineage log, including superseded and late revisions."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    quarantine = Quarantine(spark, output_path)
    lineage_log = AppendOnlyTable(spark, f"{output_path}/lineage", LINEAGE_LOG_SCHEMA)
    seen_exports = UpsertTable(
        spark, f"{output_path}/seen_exports", "export_id bigint", ["export_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = quarantine.screen(decode_exports(batch_df))
        new_revisions_df = revisions_df.join(
            seen_exports.read(revisions_df), "export_id", "left_anti"
        )
        reads_df = extract_distinct_reads(
            scan_corpus(new_revisions_df, tables.rules), tables.catalog
        )
        lineage_df = reads_df.selectExpr(
            "export_id", "object AS src", "target AS dst", "path", "modified_at"
        )
        lineage_log.append(lineage_df, label=f"batch{batch_id}")
        seen_exports.upsert(new_revisions_df.select("export_id"))

    process_available_batches(
        open_stream(tables, "script_exports", files_per_batch),
        output_path,
        process_batch,
    )
    return lineage_log.read()


def stream_export_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count exports, deletions, corrupt payloads and late arrivals per hour of modification time."""
    output_path = resolve_output_dir(spark, output_dir)
    health_table = UpsertTable(
        spark, f"{output_path}/hourly_health", HEALTH_SCHEMA, ["hour_start"]
    )
    deliveries_df = decode_deliveries(
        open_stream(Tables(spark, data_dir), "script_exports", files_per_batch)
    )
    classified_df = deduplicate_stream(classify_exports(deliveries_df), ["export_id"])
    process_available_batches(
        aggregate_hourly_health(classified_df),
        output_path,
        lambda updates_df, _: health_table.upsert(updates_df),
    )
    return health_table.read()


def stream_minimal_dependencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the transitive reduction of the table graph as notebooks are edited, added and deleted.

    Only changed scripts are scanned. An edit can restore a pruned edge anywhere in the graph, so each batch
    that changes the stored dependencies recomputes and publishes the full reduction. Other batches skip it.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = DependencyStore(spark, output_path, tables.catalog, tables.rules)
    reduced_graph = UpsertTable(
        spark, f"{output_path}/reduced_graph", REDUCED_GRAPH_SCHEMA, ["src", "dst"]
    )

    def publish_reduction() -> None:
        version_label = f"dependencies{store.dependencies.versions.number()}"
        if not reduced_graph.versions.has(version_label):
            reduced_graph.replace_all(
                transitive_reduction(
                    graph_edges(store.dependencies.read(), home="path")
                ),
                version_label,
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.apply(batch_df)
        publish_reduction()

    store.start_from(tables.scripts)
    process_available_batches(
        open_stream(tables, "script_exports", files_per_batch),
        output_path,
        process_batch,
    )
    with scratch_scope(spark):
        publish_reduction()
    return reduced_graph.read()
