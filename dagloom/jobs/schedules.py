"""Jobs that validate and simplify scheduler task lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.jobs.outputs import new_release, resolve_output_dir
from dagloom.operators import task_links
from dagloom.operators.categories import compute_holdout_accuracy, predict_categories
from dagloom.operators.gexf import assemble_documents, render_workflow_lines
from dagloom.operators.graph.reduction import edge_states
from dagloom.operators.lineage import scan_corpus
from dagloom.operators.script_lists import (
    ListedWorkflows,
    filter_listed_scripts,
    get_rejected_workflows,
    script_lists,
)
from dagloom.operators.workflows import classify_intra_workflow_edges
from dagloom.scratch import materialize, scratch_scope
from dagloom.sources.tables import Tables
from dagloom.sources.versioned import UpsertTable

WORKFLOW_EDGES_SCHEMA = "workflow_id bigint, src string, dst string"
REJECTIONS_SCHEMA = "workflow_id bigint, reasons array<string>"


def simplify_task_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build task lists from the transitive reduction of a scheduler's raw links, preserving execution order.

    Invalid links are written to ``quarantine`` with a reason, and links in a cycle to ``cyclic_edges``.
    ``task_lists`` has one row per link; only the returned DataFrame aggregates a task's predecessors into arrays.
    """
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        links_df = materialize(task_links.validate_links(tables.links, tables.tasks))
        release.write("quarantine", links_df.filter("reason IS NOT NULL"))
        states_df = release.write(
            "edge_states",
            edge_states(links_df.filter("reason IS NULL").select("src", "dst")),
        )
        release.write(
            "cyclic_edges", states_df.filter("state = 'cyclic'").select("src", "dst")
        )
        release.write(
            "task_lists",
            task_links.build_task_list_rows(
                tables.tasks, states_df.filter("state <> 'redundant'")
            ),
        )
    return task_links.task_lists(tables.tasks, states_df)


def derive_task_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the minimal task links required by each workflow's code and flag those already declared."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        lists = script_lists(tables.tasks)
        scanned_df = scan_corpus(
            filter_listed_scripts(tables.scripts, lists), tables.rules
        )
        derived_df = task_links.derive_task_links(
            tables.tasks, tables.links, scanned_df, tables.catalog
        )
        links_df = release.write("links", derived_df)
        script_tasks_df = tables.tasks.filter("script_path IS NOT NULL")
        release.write(
            "proposed_task_lists",
            task_links.build_task_list_rows(script_tasks_df, links_df),
        )
    return links_df


def optimize_listed_workflows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists: DataFrame | None = None,
) -> DataFrame:
    """Reduce each workflow's table graph based on its script list, rejecting lists that fail validation.

    ``lists`` contains ``(workflow_id, path)`` rows and defaults to the scripts of all scheduled tasks.
    Each run overwrites the ``edges`` and ``refused`` rows of the listed workflows only.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    lists = script_lists(tables.tasks) if lists is None else lists
    edges_table = UpsertTable(
        spark, f"{folder}/edges", WORKFLOW_EDGES_SCHEMA, ["workflow_id"]
    )
    rejections_table = UpsertTable(
        spark, f"{folder}/refused", REJECTIONS_SCHEMA, ["workflow_id"]
    )
    with scratch_scope(spark):
        scanned_df = scan_corpus(
            filter_listed_scripts(tables.scripts, lists), tables.rules
        )
        workflows = ListedWorkflows(lists, scanned_df, tables.catalog)
        validation_df = materialize(workflows.verdicts())
        rejections_table.upsert(
            get_rejected_workflows(validation_df), clear=validation_df
        )
        edges_table.upsert(workflows.reduced_edges(validation_df), clear=validation_df)
    return edges_table.read()


def export_workflow_gexf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each workflow's original and reduced task graphs as GEXF documents for graph viewers.

    The ``documents`` table has one row per line; read it with ``assemble_documents`` or ``sort_document_lines``.
    """
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        lines_df = render_workflow_lines(
            tables.tasks, classify_intra_workflow_edges(tables.tasks, tables.links)
        )
        return assemble_documents(release.write("documents", lines_df))


def learn_node_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each task's layer category from the manually labelled tasks and report holdout accuracy."""
    tables = Tables(spark, data_dir)
    with new_release(spark, output_dir) as release:
        predictions_df = release.write(
            "predictions", predict_categories(tables.tasks, tables.links, tables.attrs)
        )
        release.report("accuracy", compute_holdout_accuracy(predictions_df))
    return predictions_df
