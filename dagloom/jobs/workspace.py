"""Jobs that extract lineage from a workspace's notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.jobs.outputs import RunOutput, new_release
from dagloom.operators import exports, lineage
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.reduction import edge_states, summarize_reduction
from dagloom.operators.history import dependency_history as history_of
from dagloom.operators.parameters import resolve_script_variables, variable_errors
from dagloom.operators.references import explode_variables
from dagloom.operators.targets import assign_targets
from dagloom.scratch import materialize
from dagloom.sources import graph_files
from dagloom.sources.tables import Tables


def optimize_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dependency table and the original and reduced graphs from raw exports.

    Returns each edge classified as kept, redundant or cyclic. Undecodable exports, variable errors,
    scripts without a target and cycles do not fail the job. Each category is written to its own
    table, alongside ``dependencies``, ``edge_states``, ``graph`` and ``counts``.
    """
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        scripts_df = exports.get_current_scripts(
            _ingest_latest_revisions(tables, release)
        )
        scanned_df = materialize(lineage.scan_corpus(scripts_df, tables.rules))
        release.write("variable_errors", variable_errors(explode_variables(scanned_df)))
        release.write(
            "untargeted_scripts", scanned_df.filter("target IS NULL").select("path")
        )
        dependencies_df = release.write(
            "dependencies", lineage.dependency_table(scanned_df, tables.catalog)
        )
        states_df = release.write(
            "edge_states",
            edge_states(graph_edges(dependencies_df, home="path")).drop("home"),
        )
        release.write(
            "cyclic_edges", states_df.filter("state = 'cyclic'").select("src", "dst")
        )
        graph_files.write_graph(
            states_df,
            states_df.filter("state <> 'redundant'"),
            f"{release.folder}/graph",
        )
        release.report("counts", summarize_reduction(states_df))
    return states_df


def script_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each notebook's name, target table and fully resolved variables from raw exports."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        scripts_df = exports.get_current_scripts(
            _ingest_latest_revisions(tables, release)
        )
        return release.write(
            "script_variables",
            resolve_script_variables(assign_targets(scripts_df, tables.rules)),
        )


def dependency_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity intervals of each script's dependencies, for point-in-time lineage queries."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        return release.write(
            "history",
            history_of(exports.decode_deliveries(tables.exports), tables.catalog),
        )


def script_run_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each script's earliest execution wave, plus a separate table of scripts blocked by cycles."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        scanned_df = lineage.scan_corpus(tables.scripts, tables.rules)
        run_order_df = release.write(
            "run_order", lineage.script_run_order(scanned_df, tables.catalog)
        )
        release.write(
            "blocked_scripts", run_order_df.filter("wave IS NULL").drop("wave")
        )
    return run_order_df


def write_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the original and reduced table graphs as Parquet, CSV or JSON, and return their adjacency lists."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        states_df = _compute_table_edge_states(tables)
        graph_files.write_graph(
            states_df,
            states_df.filter("state <> 'redundant'"),
            release.folder,
            file_format,
        )
    return graph_files.build_adjacency_lists(
        *graph_files.read_graph(spark, release.folder, file_format)
    )


def export_table_gexf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the original and reduced table graphs as GEXF files of any size, and return each graph's size."""
    with new_release(spark, output_dir) as release:
        graph_files.write_gexf(
            _compute_table_edge_states(Tables(spark, data_dir)), release.folder
        )
    return graph_files.read_gexf_sizes(spark, release.folder)


def _compute_table_edge_states(tables: Tables) -> DataFrame:
    return edge_states(
        lineage.table_graph(
            lineage.scan_corpus(tables.scripts, tables.rules), tables.catalog
        )
    )


def _ingest_latest_revisions(tables: Tables, release: RunOutput) -> DataFrame:
    """Decode the export feed once, quarantine undecodable rows, and return the latest revision per path."""
    decoded_df = materialize(
        exports.drop_superseded(exports.decode_deliveries(tables.exports))
    )
    release.write("quarantine", exports.get_undecodable_exports(decoded_df))
    return exports.filter_usable_revisions(decoded_df)
