"""Queries that analyze workflows and validate their tasks and links against the scripts they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagloom.operators import task_links, task_runs, workflows
from dagloom.operators.lineage import scan_corpus
from dagloom.operators.script_lists import (
    ListedWorkflows,
    filter_listed_scripts,
    script_lists,
    find_unlisted_upstream_scripts,
)
from dagloom.sources.tables import Tables


def task_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's effective variables, with task parameters overriding script defaults."""
    tables = Tables(spark, data_dir)
    return task_runs.task_variables(tables.tasks, tables.params, tables.scripts)


def task_upstreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects each task reads with its parameters applied, flagging differences from script defaults."""
    tables = Tables(spark, data_dir)
    return task_runs.task_upstreams(
        tables.tasks, tables.params, tables.scripts, tables.catalog
    )


def missing_task_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that read a table built in the same workflow without depending on the task that builds it."""
    tables = Tables(spark, data_dir)
    return task_links.missing_task_links(
        tables.tasks, tables.links, _scan_scheduled_scripts(tables), tables.catalog
    )


def unneeded_task_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared task links that have no underlying data dependency and only reduce parallelism."""
    tables = Tables(spark, data_dir)
    scanned_df = scan_corpus(tables.scripts, tables.rules)
    return task_links.unneeded_task_links(
        tables.tasks, tables.links, scanned_df, tables.catalog
    )


def validate_listed_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workflow's script list for problems that would block or invalidate its optimization."""
    tables = Tables(spark, data_dir)
    return ListedWorkflows(
        script_lists(tables.tasks), _scan_scheduled_scripts(tables), tables.catalog
    ).verdicts()


def complete_script_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream scripts missing from each workflow's script list, and flag whether they are scheduled elsewhere."""
    tables = Tables(spark, data_dir)
    scanned_df = scan_corpus(tables.scripts, tables.rules)
    return find_unlisted_upstream_scripts(
        script_lists(tables.tasks), scanned_df, tables.catalog
    )


def workflow_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workflow's change in run time if its declared links are replaced by links derived from lineage."""
    tables = Tables(spark, data_dir)
    derived_links_df = task_links.derive_task_links(
        tables.tasks, tables.links, _scan_scheduled_scripts(tables), tables.catalog
    )
    return workflows.workflow_speedup(
        tables.tasks, tables.links, derived_links_df, tables.script_paths
    )


def workflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each workflow's parallelism and the number of dependencies that transitive reduction removes."""
    tables = Tables(spark, data_dir)
    return workflows.workflow_summary(tables.tasks, tables.links)


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's earliest start and slack to identify its workflow's critical path."""
    tables = Tables(spark, data_dir)
    return workflows.critical_path(tables.tasks, tables.links)


def workflow_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies between workflows, each classified as kept, redundant or cyclic."""
    tables = Tables(spark, data_dir)
    return workflows.workflow_dependencies(tables.tasks, tables.links)


def workflow_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plot coordinates for each workflow's reduced graph."""
    tables = Tables(spark, data_dir)
    return workflows.workflow_layout(tables.tasks, tables.links)


def _scan_scheduled_scripts(tables: Tables) -> DataFrame:
    return scan_corpus(
        filter_listed_scripts(tables.scripts, script_lists(tables.tasks)), tables.rules
    )
