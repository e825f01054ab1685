"""Lineage queries: script targets, upstream dependencies and the resulting table graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.operators import (
    audits,
    catalog,
    grouping,
    history,
    lineage,
    targets,
    upstreams,
)
from dagloom.operators.exports import decode_deliveries, get_latest_revisions
from dagloom.operators.graph import layout, paths, reach
from dagloom.operators.references import scan_scripts
from dagloom.sources.tables import Tables


def catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry with the fully qualified name that scripts must use to read it."""
    return catalog.catalog_names(Tables(spark, data_dir).catalog)


def assign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each script a single target table based on its path and the naming rules."""
    tables = Tables(spark, data_dir)
    return targets.assign_targets(tables.script_paths, tables.rules)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts each naming rule matches and is applied to, exposing unused and shadowed rules."""
    tables = Tables(spark, data_dir)
    return targets.rule_coverage(tables.script_paths, tables.rules)


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts whose target table is unassigned, missing from the catalog or shared with another script."""
    return targets.target_audit(
        assign_targets(spark, data_dir), Tables(spark, data_dir).catalog
    )


def known_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog tables that each script reads."""
    tables = Tables(spark, data_dir)
    return upstreams.known_tables(scan_scripts(tables.scripts), tables.catalog)


def path_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the references that read files directly instead of a catalog table."""
    return upstreams.path_sources(scan_scripts(Tables(spark, data_dir).scripts))


def upstream_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and file sources that each script reads, in order."""
    tables = Tables(spark, data_dir)
    return upstreams.upstream_objects(scan_scripts(tables.scripts), tables.catalog)


def near_miss_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references that only match the catalog after name normalization, with their likely tables."""
    tables = Tables(spark, data_dir)
    return audits.near_miss_refs(scan_scripts(tables.scripts), tables.catalog)


def comment_only_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependencies that exist only because of commented-out text."""
    tables = Tables(spark, data_dir)
    return audits.comment_only_reads(tables.scripts, tables.catalog)


def path_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match direct file reads to the catalog tables stored at those locations."""
    tables = Tables(spark, data_dir)
    return audits.path_source_tables(scan_scripts(tables.scripts), tables.catalog)


def dependency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each script's upstream objects with its target table."""
    tables = Tables(spark, data_dir)
    return lineage.dependency_table(_scan_corpus(tables), tables.catalog)


def catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts that build and read each catalog table, to identify heavily used and unused tables."""
    tables = Tables(spark, data_dir)
    return lineage.catalog_usage(_scan_corpus(tables), tables.catalog)


def minimal_dependencies(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute the transitive reduction of the table graph, which preserves the build order."""
    tables = Tables(spark, data_dir)
    return lineage.minimal_dependencies(
        tables.scripts, tables.catalog, tables.rules, strict=strict
    )


def minimal_dependencies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduced table graph with stricter reference matching, flagging edges default matching misses."""
    tables = Tables(spark, data_dir)
    return lineage.compute_clean_minimal_dependencies(
        tables.scripts, tables.catalog, tables.rules
    )


def schema_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate table dependencies by schema, counting the edges that transitive reduction removes."""
    tables = Tables(spark, data_dir)
    return lineage.schema_dependencies(_build_table_graph(tables), tables.catalog)


def root_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target table back to its root source tables and files."""
    return paths.root_sources(_build_table_graph(Tables(spark, data_dir)))


def most_depended_objects(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the tables and file sources with the most direct and transitive dependents."""
    return reach.rank_nodes_by_reach(
        _build_table_graph(Tables(spark, data_dir)), count
    ).withColumnRenamed("node", "object")


def table_graph_drawing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plot coordinates, degree and label of each node in the reduced table graph."""
    return layout.build_node_plot_data(_build_table_graph(Tables(spark, data_dir)))


def table_graph_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table dependency with its state and endpoint coordinates for plotting."""
    return layout.build_edge_segments(_build_table_graph(Tables(spark, data_dir)))


def suggest_workflow_groups(
    spark: SparkSession, data_dir: str, max_size: int = grouping.MAX_WORKFLOW_SCRIPTS
) -> DataFrame:
    """Group scripts into size-limited workflows with few cross-workflow dependencies."""
    tables = Tables(spark, data_dir)
    return grouping.suggest_workflow_groups(
        _scan_corpus(tables), tables.catalog, max_size
    )


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies added to or removed from each script by its latest exported revision."""
    tables = Tables(spark, data_dir)
    return history.dependency_drift(
        tables.scripts, _load_latest_revisions(tables), tables.catalog, tables.rules
    )


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables to rebuild after script edits change their upstream dependencies, with the rebuild order."""
    tables = Tables(spark, data_dir)
    return history.change_impact(
        tables.scripts, _load_latest_revisions(tables), tables.catalog, tables.rules
    )


def _scan_corpus(tables: Tables) -> DataFrame:
    return lineage.scan_corpus(tables.scripts, tables.rules)


def _build_table_graph(tables: Tables) -> DataFrame:
    return lineage.table_graph(_scan_corpus(tables), tables.catalog)


def _load_latest_revisions(tables: Tables) -> DataFrame:
    return get_latest_revisions(decode_deliveries(tables.exports))
