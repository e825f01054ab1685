"""Validate each workflow's script list and optimize each workflow independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count_if, expr, lit, when

from dagloom.operators.graph.cycles import cycle_nodes
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.paths import compute_shortest_routes
from dagloom.operators.graph.reduction import edge_states
from dagloom.operators.lineage import script_inputs
from dagloom.operators.skew import product_join, skew_join, union_all
from dagloom.operators.upstreams import extract_distinct_reads
from dagloom.scratch import materialize

# Maps each rejection reason to a SQL predicate on the validation results.
REJECTION_RULES = {
    "missing_scripts": "missing > 0",
    "bad_variables": "bad_variables > 0",
    "untargeted_scripts": "untargeted > 0",
    "cyclic": "cyclic",
}


def script_lists(tasks: DataFrame) -> DataFrame:
    """Return ``(workflow_id, path)`` for every task that runs a script."""
    return tasks.filter("script_path IS NOT NULL").selectExpr(
        "workflow_id", "script_path AS path"
    )


def filter_listed_scripts(scripts: DataFrame, workflow_scripts: DataFrame) -> DataFrame:
    """Return the scripts that appear in at least one workflow's script list."""
    return scripts.join(workflow_scripts.select("path").distinct(), "path", "left_semi")


class ListedWorkflows:
    """Per-workflow table lineage graphs built from ``(workflow_id, path)`` script lists.

    ``scanned`` is the result of ``scan_corpus``, so each script is scanned once even if several workflows
    list it. Nodes are ``struct<workflow_id, name>``, which keeps the graphs disjoint within one DataFrame.
    """

    def __init__(
        self, workflow_scripts: DataFrame, scanned: DataFrame, catalog: DataFrame
    ) -> None:
        scripts = materialize(
            scanned.selectExpr(
                "path",
                "target",
                "refs",
                "exists(variables, v -> v.status <> 'ok') AS faulty",
            )
        )
        # One row per object that a script reads, plus one row with a null object for the script itself.
        facts = extract_distinct_reads(scripts.drop("faulty"), catalog).unionByName(
            scripts.selectExpr("path", "faulty", "refs IS NOT NULL AS present"),
            allowMissingColumns=True,
        )
        self._facts = materialize(
            skew_join(
                workflow_scripts.select("workflow_id", "path").distinct(),
                facts,
                "path",
                "left",
            )
        )
        links = self._facts.filter("object <> target").selectExpr(
            "struct(workflow_id, object AS name) AS src",
            "struct(workflow_id, target AS name) AS dst",
            "concat(workflow_id, ':', path) AS listing",
        )
        self._edges = materialize(graph_edges(links, home="listing"))

    def verdicts(self) -> DataFrame:
        """Return each workflow's validation error counts, graph size and ``accepted`` flag.

        This runs cycle detection but not the transitive reduction.
        """

        def select_script_items(condition: str) -> DataFrame:
            return self._facts.filter(condition).selectExpr(
                "workflow_id", "array(path) AS item"
            )

        def select_node_items(nodes: DataFrame) -> DataFrame:
            return nodes.selectExpr("node.workflow_id", "array(node.name) AS item")

        metric_items = {
            "listed": select_script_items("object IS NULL"),
            "missing": select_script_items("object IS NULL AND present IS NOT TRUE"),
            "bad_variables": select_script_items("faulty"),
            "untargeted": select_script_items("object IS NOT NULL AND target IS NULL"),
            "node_count": select_node_items(
                self._edges.selectExpr("explode(array(src, dst)) AS node")
            ),
            "edge_count": self._edges.selectExpr(
                "src.workflow_id", "array(src.name, dst.name) AS item"
            ),
            "cyclic": select_node_items(cycle_nodes(self._edges)),
        }
        items = union_all(
            df.withColumn("kind", lit(kind)) for kind, df in metric_items.items()
        ).distinct()
        counts = items.groupBy("workflow_id").agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in metric_items)
        )
        metrics = counts.withColumn("cyclic", col("cyclic") > 0)
        return metrics.selectExpr(
            "*", f"NOT ({' OR '.join(REJECTION_RULES.values())}) AS accepted"
        )

    def reduced_edges(self, validation_results: DataFrame) -> DataFrame:
        """Return the transitive reduction of each accepted workflow as ``(workflow_id, src, dst)``."""
        edges = self._edges.withColumn("workflow_id", col("src.workflow_id"))
        classified_edges = edge_states(
            skew_join(
                edges, validation_results.filter("accepted"), "workflow_id", "left_semi"
            )
        )
        return classified_edges.filter("state = 'kept'").selectExpr(
            "workflow_id", "src.name AS src", "dst.name AS dst"
        )


def find_unlisted_upstream_scripts(
    workflow_scripts: DataFrame, scanned: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(workflow_id, path, target, hops, scheduled)`` for upstream scripts that a workflow does not list.

    ``hops`` is the length of the shortest producer-to-consumer path ending at a listed script, and ``scheduled``
    indicates whether any workflow lists the script. Each workflow is added to the table graph as a virtual node
    that reads all of its scripts' inputs, so one traversal covers every workflow without joining producers
    to consumers.
    """
    scanned = materialize(scanned.select("path", "target", "refs"))
    workflow_scripts = materialize(
        workflow_scripts.select("workflow_id", "path").distinct()
    )
    target_tables = scanned.selectExpr("target AS object").distinct()
    inputs = materialize(
        skew_join(script_inputs(scanned, catalog), target_tables, "object", "left_semi")
    )
    table_node_sql = "concat('table ', {})"
    workflow_node_sql = "concat('workflow ', workflow_id)"
    consumers = inputs.selectExpr(
        f"{table_node_sql.format('target')} AS src", "object", "path"
    ).union(
        product_join(workflow_scripts, inputs, "path").selectExpr(
            workflow_node_sql, "object", "path"
        )
    )
    upstream_edges = graph_edges(
        consumers.selectExpr(
            "src", f"{table_node_sql.format('object')} AS dst", "path"
        ),
        home="path",
    )
    workflows = materialize(
        workflow_scripts.selectExpr(
            f"{workflow_node_sql} AS src", "workflow_id"
        ).distinct()
    )
    reachable = materialize(
        skew_join(
            compute_shortest_routes(upstream_edges, workflows).leaving(workflows),
            workflows,
            "src",
        )
    )

    scheduled_scripts = workflow_scripts.selectExpr(
        "path", "true AS scheduled"
    ).distinct()
    producers = scanned.filter("target IS NOT NULL").selectExpr(
        f"{table_node_sql.format('target')} AS dst", "path", "target"
    )
    upstream_scripts = product_join(
        reachable, producers.join(scheduled_scripts, "path", "left"), "dst"
    )
    return upstream_scripts.join(
        workflow_scripts, ["workflow_id", "path"], "left_anti"
    ).selectExpr(
        "workflow_id",
        "path",
        "target",
        "int(cost) AS hops",
        "scheduled IS NOT NULL AS scheduled",
    )


def get_rejected_workflows(validation_results: DataFrame) -> DataFrame:
    """Return ``(workflow_id, reasons)`` for the workflows that failed validation."""
    reasons = array_compact(
        array(
            *(
                when(expr(condition), name)
                for name, condition in REJECTION_RULES.items()
            )
        )
    )
    return validation_results.filter("NOT accepted").select(
        "workflow_id", reasons.alias("reasons")
    )
