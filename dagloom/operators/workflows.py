"""Questions about each workflow's own task graph.

Workflows are never gathered one per task. Their inner edges form one graph of separate parts, whose
blocks hold many small workflows or a piece of a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from dagloom.operators.graph.edges import edge_endpoints, graph_edges
from dagloom.operators.graph.layout import compute_layout
from dagloom.operators.graph.reduction import edge_states
from dagloom.operators.graph.waves import longest_arrivals
from dagloom.operators.skew import skew_join
from dagloom.scratch import materialize


def get_intra_workflow_edges(
    tasks: DataFrame, links: DataFrame, *columns: str
) -> DataFrame:
    """``(src, dst, home)``: the distinct links between two tasks of one workflow, which is their home.

    Further ``columns`` of the tasks are added for both ends, as in ``edge_endpoints``.
    """
    inner = _join_links_to_tasks(tasks, links, *columns).filter(
        "src_workflow_id = dst_workflow_id"
    )
    return inner.withColumnRenamed("src_workflow_id", "home").drop("dst_workflow_id")


def classify_intra_workflow_edges(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """``(src, dst, workflow_id, state)``: the ``inner_edges``, each judged within its workflow alone."""
    return edge_states(get_intra_workflow_edges(tasks, links)).withColumnRenamed(
        "home", "workflow_id"
    )


def workflow_summary(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """Per workflow: its size, the links that the reduction drops, and how many and how wide its waves are.

    ``wave_count`` and ``max_width`` are null for a ``cyclic`` workflow.
    """
    states = classify_intra_workflow_edges(tasks, links)
    edge_counts = states.groupBy("workflow_id").agg(
        expr("count(1) AS edges"),
        expr("count_if(state = 'redundant') AS dropped"),
        expr("max(state = 'cyclic') AS cyclic"),
    )
    kept = states.filter("state = 'kept'").selectExpr(
        "src", "dst", "workflow_id AS home", "1L AS weight"
    )
    wave_counts = (
        tasks.join(longest_arrivals(kept).toDF("task_id", "wave"), "task_id", "left")
        .groupBy("workflow_id", expr("coalesce(wave, 0)"))
        .agg(expr("count(1) AS width"))
        .groupBy("workflow_id")
        .agg(
            expr("sum(width) AS task_count"),
            expr("count(1) AS waves"),
            expr("max(width) AS widest"),
        )
    )
    return wave_counts.join(edge_counts, "workflow_id", "left").selectExpr(
        "workflow_id",
        "task_count",
        "coalesce(edges, 0) AS edge_count",
        "coalesce(dropped, 0) AS dropped_count",
        "coalesce(cyclic, false) AS cyclic",
        "if(cyclic, NULL, waves) AS wave_count",
        "if(cyclic, NULL, widest) AS max_width",
    )


def critical_path(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """Each task's earliest start and finish under full parallelism, and its slack, in seconds.

    A task without slack is ``critical``: delaying it delays its workflow. Unknown and negative
    durations count as 0. Cyclic workflows never finish and give no rows.
    """
    tasks = tasks.selectExpr(
        "task_id", "workflow_id", "greatest(bigint(duration_s), 0) AS duration"
    )
    # The work before and the work after each task are found together, in the graph and its mirror image.
    both_ways = materialize(
        get_intra_workflow_edges(tasks, links, "duration")
    ).selectExpr(
        "home",
        "stack(2, false, src, dst, src_duration, true, dst, src, dst_duration) AS (mirrored, src, dst, weight)",
    )
    graph = both_ways.selectExpr(
        "struct(mirrored, src AS task_id) AS src",
        "struct(mirrored, dst AS task_id) AS dst",
        "home",
        "weight",
    )
    work = (
        longest_arrivals(graph, "weight")
        .groupBy(col("node.task_id").alias("task_id"))
        .agg(
            expr("max(length) FILTER (WHERE NOT node.mirrored) AS before"),
            expr("max(length) FILTER (WHERE node.mirrored) AS after"),
            expr("max(length IS NULL) AS blocked"),
        )
    )
    times = materialize(
        tasks.join(work, "task_id", "left").fillna(
            {"before": 0, "after": 0, "blocked": False}
        )
    )
    ends = times.groupBy("workflow_id").agg(
        expr("max(before + duration + after) AS end"), expr("max(blocked) AS cyclic")
    )
    return skew_join(times, ends.filter("NOT cyclic"), "workflow_id").selectExpr(
        "task_id",
        "workflow_id",
        "before AS earliest_start_s",
        "before + duration AS earliest_finish_s",
        "end - before - duration - after AS slack_s",
        "end = before + duration + after AS critical",
    )


def workflow_speedup(
    tasks: DataFrame, links: DataFrame, derived: DataFrame, scripts: DataFrame
) -> DataFrame:
    """For each workflow that runs any of the ``scripts``: its run time as declared, and with the ``derived`` links.

    Those replace the declared links between two such tasks. The others stay, since no code can judge them.
    A run time is the longest path in seconds, or null if the graph has a cycle; ``saved_s`` can be negative.
    """
    tasks = materialize(
        _drop_unscripted_workflows(_flag_scripted_tasks(tasks, scripts))
    )
    graphs = "explode(if(src_scripted AND dst_scripted, array(false), array(false, true))) AS proposed"
    inner = get_intra_workflow_edges(tasks, links, "duration", "scripted")
    declared = inner.selectExpr("src", "dst", "home", "src_duration", graphs)
    needed = skew_join(
        derived, tasks.selectExpr("task_id AS src", "duration"), "src", isolate=False
    )
    both = declared.union(
        needed.selectExpr("src", "dst", "workflow_id", "duration", "true")
    ).selectExpr(
        "struct(proposed, src AS task_id) AS src",
        "struct(proposed, dst AS task_id) AS dst",
        "home",
        "src_duration",
    )
    both = materialize(both)
    sizes = both.groupBy(col("home").alias("workflow_id")).agg(
        expr("count_if(NOT src.proposed) AS declared_edges"),
        expr("count_if(src.proposed) AS proposed_edges"),
    )

    def run_time(in_graph: str) -> Column:
        longest = f"max(if({in_graph}, length, 0) + duration)"
        return expr(f"if(any({in_graph} AND length IS NULL), NULL, {longest})")

    starts = longest_arrivals(both, "src_duration").select("node.*", "length")
    timed = tasks.join(starts, "task_id", "left").groupBy("workflow_id")
    times = timed.agg(
        run_time("NOT proposed").alias("declared_s"),
        run_time("proposed").alias("proposed_s"),
    )
    totals = tasks.groupBy("workflow_id").agg(
        expr("sum(duration) AS serial_s"), expr("any(scripted) AS scripted")
    )
    report = (
        totals.filter("scripted")
        .join(times, "workflow_id")
        .join(sizes, "workflow_id", "left")
    )
    return report.fillna(0, sizes.columns[1:]).selectExpr(
        *sizes.columns,
        "serial_s",
        "declared_s",
        "proposed_s",
        "declared_s - proposed_s AS saved_s",
    )


def workflow_dependencies(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """``(src_workflow_id, dst_workflow_id, edge_count, state)``: task links lifted to whole workflows."""
    crossing = _join_links_to_tasks(tasks, links).selectExpr(
        "src_workflow_id AS src", "dst_workflow_id AS dst"
    )
    pairs = (
        crossing.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(expr("count(1) AS edge_count"))
    )
    return edge_states(pairs).selectExpr(
        "src AS src_workflow_id", "dst AS dst_workflow_id", "edge_count", "state"
    )


def workflow_layout(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """``(workflow_id, task_id, x, y)``: where to draw each task of each workflow's reduced graph."""
    edges = edge_states(get_intra_workflow_edges(tasks, links)).filter(
        "state <> 'redundant'"
    )
    placed = compute_layout(
        tasks.selectExpr("workflow_id AS graph", "task_id AS node"), edges
    )
    return placed.selectExpr("graph AS workflow_id", "node AS task_id", "x", "y")


def _join_links_to_tasks(
    tasks: DataFrame, links: DataFrame, *columns: str
) -> DataFrame:
    return edge_endpoints(
        graph_edges(links),
        tasks.selectExpr("task_id AS node", "workflow_id", *columns),
        "inner",
    )


def _flag_scripted_tasks(tasks: DataFrame, scripts: DataFrame) -> DataFrame:
    """``(task_id, workflow_id, duration, scripted)``. Only the tasks that name a script are looked up."""
    known = scripts.selectExpr("path AS script_path", "true AS known")
    looked_up = skew_join(
        tasks.filter("script_path IS NOT NULL"),
        known,
        "script_path",
        "left",
        isolate=False,
    )
    return looked_up.unionByName(
        tasks.filter("script_path IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "task_id",
        "workflow_id",
        "greatest(bigint(duration_s), 0) AS duration",
        "known IS NOT NULL AS scripted",
    )


def _drop_unscripted_workflows(tasks: DataFrame) -> DataFrame:
    """The ``tasks`` without those of the workflows in which none is ``scripted``.

    A repeated task id lets paths lead from one workflow into another, so a workflow that has one stays.
    """
    tasks = materialize(tasks)
    repeated = materialize(
        tasks.groupBy("task_id")
        .agg(expr("count(1) > 1 AS repeated"))
        .filter("repeated")
    )
    workflows = skew_join(tasks, repeated, "task_id", "left", isolate=False).groupBy(
        "workflow_id"
    )
    unscripted = workflows.agg(
        expr("count_if(scripted OR repeated) AS reasons")
    ).filter("reasons = 0")
    return skew_join(
        tasks, materialize(unscripted), "workflow_id", "left_anti", isolate=False
    )
