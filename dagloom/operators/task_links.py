"""Validate declared task dependencies and compare them with those derived from script lineage.

``scanned`` is the result of ``scan_corpus``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from dagloom.operators.graph.edges import edge_endpoints, graph_edges
from dagloom.operators.graph.paths import find_unreachable_pairs
from dagloom.operators.graph.reduction import transitive_reduction
from dagloom.operators.lineage import script_inputs, table_graph
from dagloom.operators.skew import product_join, skew_join
from dagloom.scratch import materialize


def validate_links(links: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return ``(src, dst, listings, reason)`` for each distinct declared link.

    ``reason`` is null for a valid link, and otherwise ``null_end``, ``self_link`` or ``unknown_task``.
    """
    link_counts = links.groupBy("src", "dst").agg(expr("count(1) AS listings"))
    reason = (
        when(expr("src IS NULL OR dst IS NULL"), "null_end")
        .when(expr("src = dst"), "self_link")
        .when(expr("src_known IS NULL OR dst_known IS NULL"), "unknown_task")
    )
    known_tasks = tasks.selectExpr("task_id AS node", "true AS known")
    return edge_endpoints(link_counts, known_tasks).select(
        *link_counts.columns, reason.alias("reason")
    )


def task_lists(tasks: DataFrame, classified_edges: DataFrame) -> DataFrame:
    """Return each task's retained and redundant predecessors as ``(task_id, workflow_id, task_key, depends_on, dropped)``."""
    predecessors = classified_edges.groupBy(col("dst").alias("task_id")).agg(
        expr(
            "sort_array(collect_list(if(state = 'redundant', NULL, src))) AS depends_on"
        ),
        expr("sort_array(collect_list(if(state = 'redundant', src, NULL))) AS dropped"),
    )
    return tasks.join(predecessors, "task_id", "left").selectExpr(
        "task_id",
        "workflow_id",
        "task_key",
        "coalesce(depends_on, array()) AS depends_on",
        "coalesce(dropped, array()) AS dropped",
    )


def derive_task_links(
    tasks: DataFrame, links: DataFrame, scanned: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the minimal task links implied by each workflow's scripts as ``(src, dst, workflow_id, on_cycle, declared)``.

    Tasks in the same workflow that run the same script have the same dependencies, so the transitive
    reduction runs at script level and only the remaining edges are expanded to tasks.
    """
    task_mapping, dependencies = _build_script_dependencies(tasks, scanned, catalog)
    task_edges = _expand_to_task_edges(
        transitive_reduction(dependencies.drop("object")), task_mapping
    )
    declared_edges = graph_edges(links).withColumn("listed", lit(True))
    return task_edges.join(declared_edges, ["src", "dst"], "left").selectExpr(
        "src", "dst", "workflow_id", "on_cycle", "listed IS NOT NULL AS declared"
    )


def build_task_list_rows(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(workflow_id, task_id, task_key, depends_on)`` with one row per task and predecessor in ``links``.

    ``depends_on`` is null for a task with no predecessors.
    """
    predecessors = links.selectExpr("dst AS task_id", "src AS depends_on")
    task_keys = tasks.select("workflow_id", "task_id", "task_key")
    root_tasks = task_keys.join(
        predecessors.select("task_id").distinct(), "task_id", "left_anti"
    )
    rows = skew_join(predecessors, task_keys, "task_id").unionByName(
        root_tasks, allowMissingColumns=True
    )
    return rows.select(*task_keys.columns, "depends_on")


def missing_task_links(
    tasks: DataFrame, links: DataFrame, scanned: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(src, dst, workflow_id, object)`` where ``dst`` reads the target of ``src`` but is not downstream of it."""
    task_mapping, dependencies = _build_script_dependencies(tasks, scanned, catalog)
    missing_links = find_unreachable_pairs(
        graph_edges(links),
        _expand_to_task_edges(materialize(dependencies), task_mapping),
    )
    return missing_links.select("src", "dst", "workflow_id", "object")


def unneeded_task_links(
    tasks: DataFrame, links: DataFrame, scanned: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(src, dst, src_target, dst_target)`` for declared links with no lineage path between their targets."""
    scanned = materialize(scanned.select("path", "target", "refs"))
    task_targets = skew_join(
        tasks.selectExpr("task_id AS node", "script_path AS path"), scanned, "path"
    )
    links_with_targets = edge_endpoints(
        graph_edges(links), task_targets.select("node", "target"), "inner"
    )
    cross_table_links = links_with_targets.filter("src_target <> dst_target")
    table_pairs = cross_table_links.selectExpr(
        "src_target AS src", "dst_target AS dst", "src AS src_task", "dst AS dst_task"
    )
    return find_unreachable_pairs(
        table_graph(scanned, catalog), table_pairs
    ).selectExpr(
        "src_task AS src", "dst_task AS dst", "src AS src_target", "dst AS dst_target"
    )


def _build_script_dependencies(
    tasks: DataFrame, scanned: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the dependencies within each workflow, using one representative task (``stand_in``) per script.

    Returns the task mapping ``(stand_in, task_id, workflow_id)`` and the edges ``(home, object, dst, src)``.
    """
    # Paths are long, so key a script's many reads by a surrogate ID. Materializing keeps the IDs stable.
    scanned = materialize(
        scanned.select(
            "path", monotonically_increasing_id().alias("script"), "target", "refs"
        )
    )
    script_tasks = tasks.filter("script_path IS NOT NULL").selectExpr(
        "workflow_id", "script_path AS path", "task_id"
    )
    representatives = materialize(
        script_tasks.groupBy("workflow_id", "path").agg(
            expr("min(task_id) AS stand_in"), expr("count(1) > 1 AS shared")
        )
    )
    scheduled_scripts = skew_join(representatives, scanned, "path", isolate=False)
    scheduled_scripts = materialize(
        scheduled_scripts.select("workflow_id", "stand_in", "script", "target")
    )
    producers = scheduled_scripts.selectExpr(
        "workflow_id", "target AS object", "stand_in AS src"
    )
    consumers = skew_join(
        scheduled_scripts,
        script_inputs(scanned.drop("path"), catalog),
        "script",
        isolate=False,
    ).selectExpr("workflow_id", "object", "stand_in AS dst")
    # A task that does not share its script is its own representative, so it can skip the join.
    unshared_tasks = representatives.filter(
        "NOT shared AND workflow_id IS NOT NULL"
    ).selectExpr("stand_in", "stand_in", "workflow_id")
    shared_tasks = skew_join(
        script_tasks,
        representatives.filter("shared"),
        ["workflow_id", "path"],
        isolate=False,
    )
    task_mapping = shared_tasks.select("stand_in", "task_id", "workflow_id").union(
        unshared_tasks
    )
    dependencies = product_join(
        materialize(consumers), producers, ["workflow_id", "object"]
    )
    return materialize(task_mapping), dependencies.withColumnRenamed(
        "workflow_id", "home"
    )


def _expand_to_task_edges(edges: DataFrame, task_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint of ``edges`` with the tasks it represents, and add their ``workflow_id``."""
    passthrough_cols = [name for name in edges.columns if name not in ("src", "dst")]
    with_src_tasks = materialize(
        product_join(edges, task_mapping.toDF("src", "src_task", "workflow_id"), "src")
    )
    task_edges = product_join(
        with_src_tasks,
        task_mapping.selectExpr("stand_in AS dst", "task_id AS dst_task"),
        "dst",
    )
    return task_edges.selectExpr(
        "src_task AS src", "dst_task AS dst", "workflow_id", *passthrough_cols
    )
